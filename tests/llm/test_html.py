from starmart.llm import html

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></ul></nav><div class="cookie-notice">We use cookies</div><header>Site</header>
<article><h1>Big &amp; small</h1><p>One <b>two</b>\n  three<br>four<p>caf&eacute; &#8212; x&lt;y
<div class="ad">Buy</div><form>Name<input></form><section class="comments"><p>First!</p></section></article>
<aside>More</aside><footer>(c)</footer>"""


def pages(spark, rows):
    return spark.createDataFrame([(i, f"http://{host}/{i}", text, "x") for i, (host, text) in enumerate(rows)],
                                 "page_id long, url string, html string, text string")


def test_article_text_without_its_surroundings(spark):
    rows = [("a.org", PAGE), ("a.org", None), ("b.org", ""), ("b.org", "plain <text"), ("b.org", "<p>a<!-- b -->c</p>" + "<i>" * 3000)]
    got = [r.text for r in html.main_texts(pages(spark, rows)).orderBy("page_id").collect()]
    assert got == ["Big & small One two three four café — x<y", "", "", "plain <text", "ac"]
    assert html.main_texts(pages(spark, rows).limit(0)).count() == 0


def test_texts_repeated_over_a_site_are_removed(spark):
    page = "<body><div><p>Story {0} of day {0}.</p></div><div class='x7'><p>All our offers this week</p></div></body>"
    rows = [("shop.org", page.format(i)) for i in range(30)] + [("once.org", page.format(99))]
    got = [r.text for r in html.main_texts(pages(spark, rows)).orderBy("page_id").collect()]
    assert got[:30] == [f"Story {i} of day {i}." for i in range(30)]
    assert got[30] == "Story 99 of day 99. All our offers this week"


def test_copies_of_an_article_are_no_boilerplate(spark):
    page = "<body><article><p>{0} begins.</p><p>{0} ends.</p></article></body>"
    rows = [("news.org", page.format("Copy"))] * 11 + [("news.org", page.format("Other"))]
    got = [r.text for r in html.main_texts(pages(spark, rows)).orderBy("page_id").collect()]
    assert got == ["Copy begins. Copy ends."] * 11 + ["Other begins. Other ends."]


def test_small_sites_lose_their_repeated_texts(spark):
    page = "<body><div><p>Story {0} of day {0}.</p></div><div class='x7'><p>All our offers this week</p></div></body>"
    rows = [(f"shop{n}.org", page.format(i)) for n in (3, 5, 9) for i in range(n)]
    table = pages(spark, rows)
    assert [r.text for r in html.main_texts(table).orderBy("page_id").collect()] == [f"Story {i} of day {i}." for n in (3, 5, 9) for i in range(n)]
    sites = table.selectExpr("split(url, '/')[2] AS host", "html")
    found = html.node_importance(sites).where("place LIKE '%x7%'").orderBy("host").collect()
    assert 0.2 > found[0].importance > found[1].importance > found[2].importance > 0


def test_ordinary_pages_keep_their_text(spark):
    """Made-up pages with telling names in harmless places, a teaser beside the text, and a title in a header."""
    story = "A long story about boats and rivers. " * 3
    cases = [
        (f'<html class="no-sidebar"><body class="single-post right-sidebar"><p>{story}</p></body>', story),
        (f'<body><div><p>{story}</p></div><article class="teaser"><p>Next: cars</p></article></body>', f"{story}Next: cars"),
        (f'<body><article><div class="side-by-side"><p>{story}</p></div></article></body>', story),
        (f'<body><header>Site</header><article><header><h1>Boats</h1></header><p>{story}</p></article></body>', f"Boats {story}")]
    found = html.main_texts(pages(spark, [(f"site{i}.org", page) for i, (page, _) in enumerate(cases)])).orderBy("page_id").collect()
    assert [r.text for r in found] == [text.strip() for _, text in cases]


def test_edited_copies_of_an_article_are_no_boilerplate(spark):
    shared = "".join(f"<p>Paragraph {i} of the report that everyone prints.</p>" for i in range(14))
    rows = [("wire.org", f"<body><div>{shared}<p>Edition {i}</p></div></body>") for i in range(11)]
    rows.append(("wire.org", "<body><div><p>Our own story, found nowhere else.</p></div></body>"))
    found = [r.text for r in html.main_texts(pages(spark, rows)).orderBy("page_id").collect()]
    assert found[11] == "Our own story, found nowhere else."
    assert all(text.startswith("Paragraph 0") and text.endswith(f"Edition {i}") for i, text in enumerate(found[:11]))
