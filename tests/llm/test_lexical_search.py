import math
import re
from collections import Counter

from starmart.llm import lexical_search
from tests.llm.samples import documents, empty, texts

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, most):
    """(item_id, rank, doc_id, score), every document scored for every item."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = Counter(term for _, found in counts for term in found)
    n_docs, length = sum(bool(found) for _, found in counts), sum(found.total() for _, found in counts)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    rows = set()
    for item_id, query in wanted.items():
        ranked = []
        for doc_id, found in counts:
            m = 100 - 50 + 50 * found.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * m))
                        for t in query if t in found)
            if score:
                ranked.append((-score, doc_id is None, doc_id))
        rows |= {(item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(ranked, key=lambda r: (r[0], r[1], r[2] or 0))[:most])}
    return rows


def result(table):
    rows = [tuple(r) for r in table.select("item_id", "rank", "doc_id", "score").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 20_000)
    table = documents(spark, texts(7)).withColumnsRenamed({"source": "score", "lang": "item_id"})
    table = table.unionByName(table.where("doc_id % 30 = 0")).unionByName(table.where("doc_id = 9").selectExpr("null doc_id", "text", "score", "item_id", "n_chars"))
    items = [(i, text) for i, text in enumerate(texts(8, 12)[:30])] + [(3, "bi di fi"), (None, "bi"), (77, "A a É é 0"), (78, "?! .")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    docs = [(r.doc_id, r.text) for r in table.collect()]
    for most in (3, 50):
        want = brute_force(docs, items, most)
        assert result(lexical_search.search(table, queries, most)) == want
        assert result(lexical_search.search(table, queries, most, item_bytes=70_000)) == want
    assert lexical_search.search(empty(spark), queries).count() == 0
    assert lexical_search.search(table, queries.limit(0)).count() == 0
