"""Scoring texts with a hashed maximum-entropy language model.

A word's probability is factored along a tree of classes: three choices of one branch in 16, each given the
words before, then the word among those of its class by its count in the corpus. The first two choices
follow from the spelling (short words by themselves, others by their ending), the third from the whole
word, so that frequent words hardly share a class. A choice among 16 is made by four choices between two
halves, each a softmax with hashed features for the last word, the word before that (a skip), and both
together. They are trained by gradient steps on every partition of the corpus, whose weights are then averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import textbytes as tb
from starmart.llm.language import held_out
from starmart.llm.storage import stored
from starmart.sources.tables import read_table

HALVINGS = 4
BRANCHES = 1 << HALVINGS
LEVELS = 3
CLASSES = BRANCHES ** LEVELS
MAX_FEATURE_BITS = 20  # 64 MB of weights in each task
BATCH = 4096
TASK_TOKENS = 5_000_000  # tokens that a task trains on if there is enough work for all cores; each task writes weights of its own
RATE = 0.25
SCORE_LIMIT = 60
# For each branch the four halvings that lead to it: their places in a row of weights, and the half taken (-1 or 1).
PLACES = BRANCHES + np.arange(BRANCHES) >> HALVINGS - np.arange(HALVINGS)[:, None]
HALVES = ((BRANCHES + np.arange(BRANCHES) >> HALVINGS - 1 - np.arange(HALVINGS)[:, None]) % 2 * 2 - 1).astype(np.float32)
FREQUENT_WORDS = 100_000
SAMPLE_TEXTS = 5_000
END = np.uint64(0x656E64)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token (words and one end for each text), and the texts' offsets."""
    data, offsets = tb.text_buffer(texts)
    data = tb.LOWER[data]
    starts, ends, word_offsets = tb.word_spans(data, offsets)
    spans = tb.Hashes(tb.BYTE_VALUES[data])
    word = spans.spans(starts, ends)
    short = ends - starts <= 4
    ending = spans.spans(np.where(short, starts, ends - 3), ends)
    kind = (ending % np.uint64(CLASSES // BRANCHES - 1)).astype(np.int64) * BRANCHES + (word >> np.uint64(60)).astype(np.int64)
    return (np.insert(word, word_offsets[1:], END), np.insert(kind, word_offsets[1:], CLASSES - 1),
            word_offsets + np.arange(len(word_offsets)))


def feature_bits(train_tokens: int) -> int:
    """Bits of a feature number: rows of weights grow with the square root of the corpus, up to MAX_FEATURE_BITS."""
    return int(np.clip(np.ceil(np.log2(32 * np.sqrt(train_tokens + 1))), 12, MAX_FEATURE_BITS))


def contexts(word: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes of the three contexts of each token, from the two tokens before it in the same text."""
    place = np.arange(len(word)) - np.repeat(offsets[:-1], np.diff(offsets))
    last = np.where(place >= 1, np.roll(word, 1), END)
    skip = np.where(place >= 2, np.roll(word, 2), END)
    return np.stack([last, skip * np.uint64(3), tb.mixed(last + tb.mixed(skip))], axis=1)


def choices(context: np.ndarray, kind: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The choices that lead to each token's class, level by level: node of the tree, branch taken, feature numbers."""
    above = [kind // BRANCHES ** (LEVELS - level) for level in range(LEVELS)]
    node = np.concatenate([(BRANCHES ** level - 1) // (BRANCHES - 1) + up for level, up in enumerate(above)])
    branch = np.concatenate([kind // BRANCHES ** (LEVELS - 1 - level) % BRANCHES for level in range(LEVELS)])
    salt = tb.mixed(np.arange(1, node.max(initial=0) + 2, dtype=np.uint64))[node]
    feature = tb.mixed(np.tile(context, (LEVELS, 1)) ^ salt[:, None]) >> np.uint64(64 - bits)
    return node, branch, feature.astype(np.int64)


def node_biases(class_tokens: np.ndarray) -> np.ndarray:
    """For each node of the tree and each of its halvings, the log odds of the second half in the training tokens."""
    levels = [class_tokens.reshape(BRANCHES ** (level + 1), -1).sum(1).reshape(-1, BRANCHES) for level in range(LEVELS)]
    counts = np.concatenate(levels) + 1.0
    bias = np.zeros(counts.shape, np.float32)
    for halving in range(HALVINGS):
        halves = counts.reshape(len(counts), 1 << halving, 2, -1).sum(3)
        bias[:, 1 << halving:2 << halving] = np.log(halves[:, :, 1] / halves[:, :, 0])
    return bias


def half_scores(weights: np.ndarray, bias: np.ndarray, node: np.ndarray, branch: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How strongly each halving on the way to ``branch`` favours the half taken, and the places of the weights used.

    Scores stay within SCORE_LIMIT, so that nothing overflows.
    """
    places = PLACES.take(branch, axis=1)
    used = (feature.T * BRANCHES)[:, None] + places
    scores = bias.ravel().take(node * BRANCHES + places)
    for column in used:
        scores += weights.take(column)
    scores *= HALVES.take(branch, axis=1)
    return np.clip(scores, -SCORE_LIMIT, SCORE_LIMIT, out=scores), used


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.chunks(batches):
        word, kind, _ = tokens(batch.column("text"))
        word, first, n = np.unique(word, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "kind": kind[first], "n": n})


def frequent_words(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (in order) and classes of words that are frequent in a seeded sample; which ones are found only affects speed."""
    share = SAMPLE_TEXTS / max(documents.count(), SAMPLE_TEXTS)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1 << 30)) < int(share * (1 << 30))
    counts = documents.where(draw).mapInArrow(_word_counts, "word long, kind long, n long").groupBy("word", "kind").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("word") != int(END)).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    words, first = np.unique(np.append(rows["word"].to_numpy(np.int64).view(np.uint64), END), return_index=True)
    return words, np.append(rows["kind"].to_numpy(np.int64), CLASSES - 1)[first]


def _frequent_counts(frequent: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training tokens of each frequent word; below 0, of each class."""
    known = frequent.value
    counts, classes = np.zeros(len(known), np.int64), np.zeros(CLASSES, np.int64)
    for batch in tb.chunks(batches):
        word, kind, _ = tokens(batch.column("text"))
        at = tb.member(word, known)
        counts += np.bincount(at[at >= 0], minlength=len(known))
        classes += np.bincount(kind, minlength=CLASSES)
    key = np.concatenate([np.arange(len(known)), -1 - np.arange(CLASSES)])
    n = np.concatenate([counts, classes])
    yield pa.RecordBatch.from_pydict({"key": key[n > 0], "n": n[n > 0]})


def _rare_words(frequent: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.chunks(batches):
        word, kind, offsets = tokens(batch.column("text"))
        rare = tb.member(word, frequent.value) < 0
        row = tb.rows_of(offsets)[rare]
        held = batch.column("held_out").to_numpy(zero_copy_only=False)[row]
        yield pa.RecordBatch.from_pydict({"word": word[rare].view(np.int64), "text_key": batch.column("text_key").to_numpy()[row],
                                          "kind": np.where(held, -1, kind[rare]).astype(np.int16)})


def _rare_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the sums over its rare words; for each class its number of distinct trained rare words."""
    distinct = np.zeros(CLASSES, np.int64)
    for word, text, kind in tb.whole_groups(batches):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        count = np.add.reduceat((kind >= 0).astype(np.int64), first)
        distinct += np.bincount(np.maximum.reduceat(kind, first)[count > 0], minlength=CLASSES)
        count = np.repeat(count, np.diff(np.append(first, len(word))))
        keys, row = np.unique(text, return_inverse=True)
        yield pa.RecordBatch.from_pydict({
            "key": keys, "is_class": np.zeros(len(keys), bool),
            "n": np.bincount(row, weights=count > 0).astype(np.int64), "logs": np.bincount(row, weights=np.log10(count + 1))})
    used = np.flatnonzero(distinct)
    yield pa.RecordBatch.from_pydict({"key": used, "is_class": np.ones(len(used), bool), "n": distinct[used], "logs": np.zeros(len(used))})


def _train(bias: np.ndarray, bits: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gradient steps over every token of this partition's texts, shorter the more often a row of weights was used."""
    weights, uses = np.zeros(BRANCHES << bits, np.float32), np.zeros(1 << bits, np.int64)
    for batch in tb.chunks(batches):
        word, kind, offsets = tokens(batch.column("text"))
        context = contexts(word, offsets)
        for begin in range(0, len(word), BATCH):
            node, branch, feature = choices(context[begin:begin + BATCH], kind[begin:begin + BATCH], bits)
            scores, used = half_scores(weights, bias, node, branch, feature)
            np.add.at(uses, feature.ravel(), 1)
            error = HALVES.take(branch, axis=1) / (1 + np.exp(scores))
            rate = RATE / np.sqrt(uses.take(feature.T), dtype=np.float32)
            np.add.at(weights, used.ravel(), (rate[:, None] * error).ravel())
    seen = np.flatnonzero(uses).astype(np.int32)
    yield pa.RecordBatch.from_pydict({"feature": seen, "uses": uses[seen], "weights": _packed(weights.reshape(-1, BRANCHES)[seen].astype(np.float16))})


def _packed(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of numbers."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.itemsize * BRANCHES)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _unpacked(column: pa.Array, kind: type) -> np.ndarray:
    return tb.text_buffer(column)[0].view(kind).reshape(-1, BRANCHES)


def _mean_weights(bits: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Means of the partitions' weights, by number of uses, for the features of this partition."""
    total, uses = np.zeros((1 << bits, BRANCHES), np.float32), np.zeros(1 << bits, np.int64)
    for batch in batches:
        feature, used = (batch.column(name).to_numpy() for name in ("feature", "uses"))
        order = np.argsort(feature)
        rows, first = np.unique(feature[order], return_index=True)
        weights = _unpacked(batch.column("weights"), np.float16) * used[:, None].astype(np.float32)
        if len(rows):
            total[rows] += np.add.reduceat(weights[order], first, axis=0)
            uses[rows] += np.add.reduceat(used[order], first)
    seen = np.flatnonzero(uses).astype(np.int32)
    yield pa.RecordBatch.from_pydict({"feature": seen, "weights": _packed((total[seen] / uses[seen, None]).astype(np.float16))})


def _score(model: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = model.value
    bits, weights = int(known["weights"].shape[0]).bit_length() - 1, known["weights"].astype(np.float32).ravel()
    for batch in tb.chunks(batches):
        word, kind, offsets = tokens(batch.column("text"))
        at = tb.member(word, known["frequent"])
        count = np.where(at >= 0, known["counts"][at], 0)
        context, classes = contexts(word, offsets), np.zeros(len(word))
        for begin in range(0, len(word), BATCH):
            part = slice(begin, begin + BATCH)
            node, branch, feature = choices(context[part], kind[part], bits)
            scores, _ = half_scores(weights, known["bias"], node, branch, feature)
            classes[part] = -np.log1p(np.exp(-scores)).sum(0).reshape(LEVELS, -1).sum(0, dtype=np.float64)
        sums = lambda values: np.add.reduceat(values, offsets[:-1])
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "n_tokens": np.diff(offsets),
            "n_known": sums((count > 0).astype(np.int64)), "logs": sums(np.log10(count + 1)),
            "model": sums(classes / np.log(10) - known["class_logs"][kind])})


def score_texts(documents: DataFrame) -> DataFrame:
    """Scores every row of (doc_id, text, held_out), learning from those not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 probability under add-one word counts) and score (under the model). A null or empty text is
    its end alone. Rows that share an id or a text are scored each by itself. Frequent words are counted
    against a broadcast list of at most FREQUENT_WORDS; all others are shuffled by word, so a common
    word gathers in no task.
    """
    context = documents.sparkSession.sparkContext
    documents = documents.select("doc_id", "text", "held_out", F.xxhash64("doc_id", "text").alias("text_key"))
    training = documents.where("NOT held_out")
    frequent, frequent_kinds = frequent_words(training)
    shared = context.broadcast(frequent)
    rows = training.mapInArrow(partial(_frequent_counts, shared), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    key, n = rows["key"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    counts, class_tokens = np.zeros(len(frequent), np.int64), np.zeros(CLASSES, np.int64)
    counts[key[key >= 0]], class_tokens[-1 - key[key < 0]] = n[key >= 0], n[key < 0]

    rare = documents.mapInArrow(partial(_rare_words, shared), "word long, text_key long, kind short")
    rare = stored(rare.repartition("word").sortWithinPartitions("word").mapInArrow(_rare_sums, "key long, is_class boolean, n long, logs double"), "rare-words")
    distinct = int((counts > 0).sum() + (rare.where("is_class").agg(F.sum("n")).first()[0] or 0))
    train_tokens = int(class_tokens.sum())

    bias, bits = node_biases(class_tokens), feature_bits(train_tokens)
    tasks = max(context.defaultParallelism, train_tokens // TASK_TOKENS)
    trained = training.coalesce(tasks).mapInArrow(partial(_train, bias, bits), "feature int, uses long, weights binary")
    means = trained.repartition("feature").mapInArrow(partial(_mean_weights, bits), "feature int, weights binary").toArrow().combine_chunks()
    weights = np.zeros((1 << bits, BRANCHES), np.float16)
    for part in means.to_batches():
        weights[part.column("feature").to_numpy()] = _unpacked(part.column("weights"), np.float16)

    by_class = rare.where("is_class").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    class_words = np.zeros(CLASSES, np.int64)
    class_words[by_class["key"].to_numpy(np.int64)] = by_class["n"].to_numpy(np.int64)
    class_words += np.bincount(frequent_kinds[counts > 0], minlength=CLASSES)
    class_logs = np.log10(class_tokens + class_words + 1)
    model = context.broadcast({"frequent": frequent, "counts": counts, "weights": weights, "bias": bias, "class_logs": class_logs})
    scored = documents.mapInArrow(partial(_score, model), "doc_id long, text_key long, n_tokens long, n_known long, logs double, model double")
    scored = scored.withColumn("copies", F.count("*").over(Window.partitionBy("text_key")))
    sums = rare.where("NOT is_class").groupBy(F.col("key").alias("text_key")).agg(F.sum("n").alias("rare_known"), F.sum("logs").alias("rare_logs"))
    rare_known = F.coalesce((F.col("rare_known") / F.col("copies")).cast("long"), F.lit(0))
    logs = F.col("logs") + F.coalesce(F.col("rare_logs") / F.col("copies"), F.lit(0.0))
    return scored.join(sums, "text_key", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + rare_known).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"), (logs + F.col("model")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    found = score_texts(read_table(spark, data_dir, "documents").withColumn("held_out", held_out(7)))
    return found.withColumn("held_out", held_out(7))
