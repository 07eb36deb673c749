import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starmart.llm import language_model
from tests.llm.samples import documents, texts


def test_base_score_equals_brute_force_and_model_predicts_better(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 50)
    rows = texts(6, 150)
    # Made-up second language, so that the words before tell which words can follow.
    rows += [" ".join(w[::-1] + "q" for w in (t or "").split()) for t in rows[:80]]
    table = documents(spark, rows).withColumn("held_out", F.col("doc_id") % 7 == 3).cache()
    tokens = {r.doc_id: "".join(c.lower() if c < "\x80" else c for c in r.text or "").encode().split() + [None] for r in table.collect()}
    counts = Counter(t for i, own in tokens.items() if i % 7 != 3 for t in own)
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in language_model.score_texts(table).collect()}
    assert got.keys() == tokens.keys()
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
    held = [r for i, r in got.items() if i % 7 == 3]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_every_token_is_trained_on():
    batch = pa.RecordBatch.from_pydict({"text": [t or "" for t in texts(6, 20)]})
    bias = language_model.node_biases(np.ones(language_model.CLASSES))
    trained, = language_model._train(bias, 12, [batch])
    assert sum(trained.column("uses").to_pylist()) == 3 * language_model.LEVELS * len(language_model.tokens(batch.column("text"))[0])


def test_probabilities_of_all_classes_add_up_to_one():
    random, classes = np.random.default_rng(3), np.arange(language_model.CLASSES)
    weights = random.normal(size=(1 << 12, language_model.BRANCHES)).astype(np.float32)
    bias = language_model.node_biases(random.integers(0, 9, len(classes)))
    context = np.tile(random.integers(0, 2**63, 3, dtype=np.uint64), (len(classes), 1))
    node, branch, feature = language_model.choices(context, classes, 12)
    scores, _ = language_model.half_scores(weights.ravel(), bias, node, branch, feature)
    chosen = (1 / (1 + np.exp(-scores.astype(float)))).prod(0)
    assert math.isclose(chosen.reshape(language_model.LEVELS, -1).prod(0).sum(), 1, rel_tol=1e-4)


def test_rows_that_share_id_and_text_score_as_one_alone(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 1)
    table = spark.createDataFrame([(1, "a b c a", False), (2, "b c d", True), (2, "b c d", True), (2, "c", True)],
                                  "doc_id long, text string, held_out boolean")
    rows = sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 9)) for r in language_model.score_texts(table).collect())
    base = lambda *counts: round(sum(math.log10((c + 1) / (5 + 4 + 1)) for c in counts), 9)
    assert rows == [(1, 5, 5, base(2, 1, 1, 2, 1)), (2, 2, 2, base(1, 1)), (2, 4, 3, base(1, 1, 0, 1)), (2, 4, 3, base(1, 1, 0, 1))]


def test_no_training_texts(spark):
    table = documents(spark, ["a b", None]).withColumn("held_out", F.lit(True))
    rows = language_model.score_texts(table).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert language_model.score_texts(table.limit(0)).count() == 0
