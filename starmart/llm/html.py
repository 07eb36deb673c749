"""Main text of web pages by a site style tree.

The pages of one host are merged: blocks of text at the same place in the document tree (the same
chain of element names, classes and ids) form one node. A node matters little when the same texts
stand there on page after page (content) and when its parent looks the same everywhere
(presentation). Pages lose the branches of little importance and those whose element or class names
say that they are no article: menus, headers, footers, adverts, forms, comments and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textbytes as tb
from starmart.llm.storage import stored
from starmart.sources.tables import read_table

MIN_IMPORTANCE = 0.2
CONTENT_WEIGHT = 0.9
#: Pages of a host whose longest texts are equal count as copies of one page.
LONGEST_TEXTS = 3

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
CLOSES_PARAGRAPH = {"p", "div", "ul", "ol", "dl", "table", "h1", "h2", "h3", "h4", "h5", "h6", "article", "section",
                    "aside", "nav", "footer", "header", "form", "blockquote", "pre", "main", "figure", "hr"}
SAME_LEVEL = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"},
              "dd": {"dt", "dd"}, "option": {"option"}}
APART = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|masthead|footer|sidebar|aside"
    r"|cookies?|consent|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|social|related"
    r"|recommended|comments?|replies|reply|disqus|widget|toolbar|pagination|contentinfo|complementary|navigation)(?:$|[\s_-])", re.I)
ARTICLE = {"article", "main"}
#: These hold the whole page or its article: their names describe it, and say nothing about what does not belong.
WHOLE = ARTICLE | {"html", "body"}


def blocks(html: str) -> list[tuple[str, str, bool, bool]]:
    """The page's blocks of text in order: (place in the tree, text, named as no article, inside an article)."""
    found, open_tags, parts = [], [], []
    lower = None
    path, apart, article = "", False, False

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((path, text, apart, article))

    at, size = 0, len(html)
    while at < size:
        token = TOKEN.search(html, at)
        if not token:
            parts.append(html[at:])
            break
        parts.append(html[at:token.start()])
        at = token.end()
        closing, tag, rest = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW and not closing:
            if not rest.endswith("/"):
                lower = lower or html.lower()
                end = lower.find(f"</{tag}", at)
                at = size if end < 0 else html.find(">", end) + 1 or size
            continue
        if tag in INLINE and not (rest and NAMES.search(rest) and APART_NAMES.search(" ".join(filter(None, NAMES.search(rest).groups())))):
            if not closing or not any(name == tag for name, *_ in open_tags):
                continue
        flush()
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is None:
                continue
            path, apart, article = open_tags[depth][1:]
            del open_tags[depth:]
        elif tag not in VOID:
            ends = {"p"} if tag in CLOSES_PARAGRAPH else SAME_LEVEL.get(tag, ())
            while open_tags and open_tags[-1][0] in ends:
                path, apart, article = open_tags.pop()[1:]
            open_tags.append((tag, path, apart, article))
            names = " ".join("".join(groups) for groups in NAMES.findall(rest)) if "=" in rest else ""
            path = f"{path}/{tag}.{names}" if names else f"{path}/{tag}"
            named = bool(names and tag not in WHOLE and APART_NAMES.search(names))
            apart = apart or named or (tag in APART and not (tag == "header" and article)) or bool(rest and HIDDEN.search(rest))
            article = article or tag in ARTICLE
    flush()
    return found


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - 2**63


def _nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.chunks(batches, "html"):
        hosts, places, contents, looks, copies = [], [], [], [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page: dict[str, list[str]] = {}
            children: dict[str, list[str]] = {}
            for place, text, apart, _ in blocks(html or ""):
                if not apart:
                    page.setdefault(place, []).append(text)
                    parent, _, tag = place.rpartition("/")
                    children.setdefault(parent, []).append(tag)
            longest = sorted({text for texts in page.values() for text in texts}, key=lambda text: (-len(text), text))
            whole = _hash("\0".join(longest[:LONGEST_TEXTS]))
            for place, texts in page.items():
                look = _hash(" ".join(children[place.rpartition("/")[0]]))
                for text in set(texts):
                    hosts.append(host)
                    places.append(place)
                    contents.append(_hash(text))
                    looks.append(look)
                    copies.append(whole)
        yield pa.RecordBatch.from_pydict({"host": pa.array(hosts, pa.string()), "place": pa.array(places, pa.string()),
                                          "content": pa.array(contents, pa.int64()), "look": pa.array(looks, pa.int64()),
                                          "page": pa.array(copies, pa.int64())})


def node_importance(pages: DataFrame) -> DataFrame:
    """(host, place, importance from 0 to 1) of the merged tree's text nodes, from (host, html).

    Content: a text on k of the node's m pages has the entropy log k / log (m + 1) over them; importance is
    what the texts' mean entropy leaves. Pages of a host with the same longest texts count once, so copies
    of an article, edited or not, do not make it look like boilerplate. Presentation: the entropy of the parent's looks over the pages.
    The one page added to m stands for pages not seen: what repeats on all of a few pages matters
    little, and less with every page more.
    """
    texts = (pages.select("host", "html").mapInArrow(_nodes, "host string, place string, content long, look long, page long")
             .distinct()
             .groupBy("host", "place", "look", "content").agg(F.count("*").alias("n")))
    texts = stored(texts, "tree")
    looks = texts.groupBy("host", "place", "look").agg(F.max("n").alias("n")).groupBy("host", "place").agg(
        F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("spread"))
    contents = texts.groupBy("host", "place", "content").agg(F.sum("n").alias("n")).groupBy("host", "place").agg(
        F.sum("n").alias("all"), F.max("n").alias("most"), F.sum(F.col("n") * F.log("n")).alias("shared"))
    pages_there = F.greatest("m", "most") + 1
    content = 1 - F.col("shared") / F.col("all") / F.log(pages_there)
    presentation = (F.log("m") - F.col("spread") / F.col("m")) / F.log(pages_there)
    importance = CONTENT_WEIGHT * content + (1 - CONTENT_WEIGHT) * presentation
    return contents.join(looks, ["host", "place"]).select("host", "place", importance.alias("importance"))


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.chunks(batches, "html"):
        texts = []
        for html, poor in zip(batch.column("html").to_pylist(), batch.column("poor").to_pylist()):
            left = [b for b in blocks(html or "") if not b[2] and b[0] not in (poor or ())]
            inside = [b for b in left if b[3]]
            marked = 2 * sum(len(b[1]) for b in inside) >= sum(len(b[1]) for b in left)
            texts.append(" ".join(b[1] for b in (inside if marked else left)))
        yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})


def main_texts(pages: DataFrame, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """page_id, url and the main text of every page of (page_id, url, html).

    A page without a host forms a site with the others of that kind; null or empty html gives an
    empty text. Where a page marks an article that holds half of its text or more, only text
    inside it is returned; a smaller one is a teaser beside the main text.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    poor = node_importance(pages).where(F.col("importance") < min_importance)
    poor = stored(poor.groupBy("host").agg(F.collect_set("place").alias("poor")), "branches")
    return pages.join(poor, "host", "left").select("page_id", "url", "html", "poor").mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
