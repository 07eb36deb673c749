import hashlib
import re

from pyspark.sql import functions as F

from starmart.llm import decontamination
from tests.llm.samples import documents, empty, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items):
    found = {}
    for doc_id, text in rows:
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if size and tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids.add(str(item_id))
        found[doc_id] = (len(own), len(hit), sorted(ids))
    return found


def test_hits_equal_brute_force(spark):
    rows = texts()
    table = documents(spark, rows)
    long = [t for t in rows if t and len(t) > 300]
    items = [(1, long[0][40:260].upper()), (2, long[1][:150]), (3, "éé, ß!"), (4, None), (5, ""), (6, long[0][100:300]),
             (7, "never seen anywhere in these texts"), (12, "na na na na na na na na na na na na")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = expected([(r.doc_id, r.text) for r in table.collect()], items)
    for block_bytes in (1 << 24, 300):
        found = decontamination.benchmark_hits(table, bench, block_bytes)
        got = {r.doc_id: (r.n_words, r.n, sorted(set(r.ids))) for r in found.select(
            "doc_id", "n_words", decontamination.words_hit(F.col("hits")).alias("n"), F.col("hits.item_id").alias("ids")).collect()}
        assert got == want
    assert sum(bool(n) for _, n, _ in want.values()) > 3


def test_query_on_files(spark, tmp_path):
    table = documents(spark, ["one two three", None])
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(9, "Two, three"), (10, "one")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    first, second = decontamination.contaminated_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (first.n_hit, first.n_items, first.contaminated) == (3, 2, True)
    assert first.items_sha256 == hashlib.sha256(b"10,9").hexdigest()
    assert (second.n_words, second.n_hit, second.contaminated) == (0, 0, False)


def test_empty_tables(spark):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_hits(empty(spark), bench).count() == 0
    assert decontamination.benchmark_hits(documents(spark, ["a b"]), bench).first().hits == []
