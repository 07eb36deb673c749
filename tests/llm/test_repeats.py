import hashlib

import pytest

from starmart.llm import factor_dedup, suffix_dedup
from tests.llm.samples import documents, empty, texts


def runs(gone):
    return sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def without_strings(rows, length):
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        windows = [data[i:i + length] for i in range(len(data) - length + 1)]
        for i, window in enumerate(windows):
            if window in seen:
                gone[i:i + length] = [True] * length
        seen.update(windows)
        found[doc_id] = (len(data), sum(gone), runs(gone), bytes(b for b, g in zip(data, gone) if not g))
    return found


def without_passages(rows, length):
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        found[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_strings_equal_brute_force(spark, seed):
    table = documents(spark, texts(seed)).cache()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.without_repeated_strings(table).collect()}
    assert got == without_strings([(r.doc_id, r.text) for r in table.collect()], 50)
    assert sum(removed > 0 for _, removed, _, _ in got.values()) > 20


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_equal_brute_force(spark, seed):
    table = documents(spark, texts(seed)).cache()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text.encode()) for r in factor_dedup.without_repeated_passages(table).collect()}
    assert got == without_passages([(r.doc_id, r.text) for r in table.collect()], 20)
    assert sum(removed > 0 for _, removed, _ in got.values()) > 20


def test_groups_longer_than_a_batch(spark):
    table = documents(spark, texts(3)).cache()
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        strings = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.without_repeated_strings(table).collect()}
        passages = {r.doc_id: (r.n_words, r.n_removed, r.kept_text.encode()) for r in factor_dedup.without_repeated_passages(table).collect()}
    finally:
        spark.conf.set(setting, before)
    rows = [(r.doc_id, r.text) for r in table.collect()]
    assert strings == without_strings(rows, 50)
    assert passages == without_passages(rows, 20)


def test_queries_on_files(spark, tmp_path):
    text = " ".join(str(i) for i in range(40))
    documents(spark, [text, None, text + " x", ""]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = factor_dedup.documents_without_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed) for r in rows] == [(40, 0), (0, 0), (41, 40), (0, 0)]
    assert rows[2].kept_sha256 == hashlib.sha256(b"x").hexdigest()
    rows = suffix_dedup.documents_without_strings(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans) for r in rows] == [(109, 0, 0), (0, 0, 0), (111, 109, 1), (0, 0, 0)]
    assert rows[2].kept_sha256 == hashlib.sha256(b" x").hexdigest()


def test_empty_tables(spark):
    assert suffix_dedup.without_repeated_strings(empty(spark)).count() == 0
    assert factor_dedup.without_repeated_passages(empty(spark)).count() == 0
