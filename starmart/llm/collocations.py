"""Phrases that a language repeats more than its single words explain, mined level by level with joins.

The occurrences of words are a relation, stored in the order of the text. Joined with itself at neighbouring
positions of a piece it gives the occurrences of phrases one word longer. These are counted by phrase, and only
those of frequent phrases are stored for the next length, because a phrase is never more frequent than its parts.

A row of the relation is a block of text in one language: its words, as places in a list of 64-bit hashes, with a
zero between pieces, and at which of them a frequent phrase starts. Counting sends the distinct phrases of a few
neighbouring blocks, a shelf, not their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import textbytes as tb
from starmart.llm.storage import stored
from starmart.sources.tables import read_table

LONGEST = 5
SUPPORT = 100
BEST = 2000
BLOCK_BYTES = 1 << 18
PHRASES_PER_BUCKET = 2_000_000
NO_LANGUAGE = "und"

ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAP = ENDS.copy()
GAP[[0x20, 0x09]] = True

RELATION = "block long, lang string, hashes binary, places binary, starts binary"
SHELF_BITS = 5
SEEN_BITS = 20


def _row(block: int, lang: str, words: np.ndarray, starts: np.ndarray) -> dict[str, list]:
    hashes, places = np.unique(words, return_inverse=True)
    narrow = np.uint16 if len(hashes) <= 1 << 16 else np.uint32
    return {"block": [block], "lang": pa.array([lang], pa.string()), "hashes": [hashes.tobytes()],
            "places": [places.astype(narrow).tobytes()], "starts": [starts.tobytes()]}


def _sequence(texts: pa.Array, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The texts' words as hashes with a zero between pieces; those not just ``seen``, and how they are spelled."""
    data, offsets = tb.text_buffer(texts)
    data = tb.LOWER[data]
    starts, ends, offsets = tb.word_spans(data, offsets, GAP)
    codes = tb.word_hashes(data, starts, ends) | np.uint64(1)
    piece, row = np.cumsum(ENDS[data])[starts], tb.rows_of(offsets)
    new = np.zeros(len(starts), np.int64)
    new[1:] = (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])
    words = np.zeros(len(starts) + new.sum(), np.uint64)
    words[np.arange(len(starts)) + np.cumsum(new)] = codes
    distinct, first = np.unique(codes, return_index=True)
    place = distinct >> np.uint64(64 - SEEN_BITS)
    fresh = seen[place] != distinct
    seen[place] = distinct
    distinct, first = distinct[fresh], first[fresh]
    spelled = [data[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    return words, distinct, pa.array(spelled, pa.binary()).cast(pa.string())


def _occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, seen = TaskContext.get().partitionId() << 32, np.zeros(1 << SEEN_BITS, np.uint64)
    for batch in tb.chunks(batches, most_bytes=BLOCK_BYTES):
        langs = pc.fill_null(batch.column("lang"), NO_LANGUAGE)
        for lang in pc.unique(langs):
            words, fresh, spelled = _sequence(batch.column("text").filter(pc.equal(langs, lang)), seen)
            if len(words):
                vocabulary = pa.StructArray.from_arrays([pa.array(fresh.view(np.int64)), spelled], ["code", "word"])
                yield pa.RecordBatch.from_pydict(_row(block, lang.as_py(), words, words > 0) | {
                    "n_words": [np.count_nonzero(words)], "vocabulary": pa.ListArray.from_arrays(pa.array([0, len(fresh)], pa.int32()), vocabulary)})
                block += 1


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, str, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            cell = {name: batch.column(name)[row] for name in batch.schema.names}
            starts = np.frombuffer(cell["starts"].as_buffer(), bool)
            narrow = np.uint16 if cell["places"].as_buffer().size == 2 * len(starts) else np.uint32
            words = np.frombuffer(cell["hashes"].as_buffer(), np.uint64)[np.frombuffer(cell["places"].as_buffer(), narrow)]
            yield cell["block"].as_py(), cell["lang"].as_py(), words, starts


def _joined(words: np.ndarray, starts: np.ndarray, lang: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``length`` words start, both of whose parts of one word less are frequent; and their hashes."""
    at = np.flatnonzero(starts) if length == 1 else np.flatnonzero(starts[:-1] & starts[1:])
    return at, tb.Hashes(words).spans(at, at + length) ^ np.uint64(xxhash.xxh3_64_intdigest(lang))


def _cut(shelf: int, found: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """The distinct phrases of a shelf and how often they occur there, cut by ranges of their hash."""
    phrases, counts = np.unique(np.concatenate(found), return_counts=True)
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    cuts, counts = [0, *np.searchsorted(phrases, edges).tolist(), len(phrases)], counts.astype(np.uint32)
    full = [i for i in range(buckets) if cuts[i] < cuts[i + 1]]
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(full, pa.int64()), "shelf": pa.array([shelf] * len(full), pa.int64()),
        "phrases": pa.array([phrases[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
        "counts": pa.array([counts[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())})


def _grouped(length: int, buckets: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shelf, blocks in groupby(_blocks(batches), lambda row: row[0] >> SHELF_BITS):
        yield _cut(shelf, [_joined(words, starts, lang, length)[1] for _, lang, words, starts in blocks], buckets)


def _frequent(support: int, bucket: pa.Table) -> pa.Table:
    """The frequent phrases of one range of hashes, returned to each shelf that holds them."""
    parts = [np.frombuffer(cell.as_buffer(), np.uint64) for cell in bucket["phrases"]]
    counts = np.concatenate([np.frombuffer(cell.as_buffer(), np.uint32) for cell in bucket["counts"]])
    phrases = np.concatenate(parts)
    order = np.argsort(phrases)
    first = np.flatnonzero(np.concatenate([[True], np.diff(phrases[order]) > 0]))
    often = np.zeros(len(phrases), bool)
    often[order] = np.repeat(np.add.reduceat(counts[order].astype(np.int64), first) >= support, np.diff(np.append(first, len(order))))
    kept = np.split(often, np.cumsum([len(part) for part in parts])[:-1])
    found = [part[keep].tobytes() for part, keep in zip(parts, kept)]
    return pa.table({"shelf": bucket["shelf"], "phrases": pa.array(found, pa.binary())}).filter(pa.array([len(x) > 0 for x in found]))


def _kept(length: int, blocks: pa.Table, frequent: pa.Table) -> pa.Table:
    """The occurrences of frequent phrases on a shelf; words outside them go."""
    rows = [pa.table(_row(0, "", np.zeros(0, np.uint64), np.zeros(0, bool))).slice(0, 0)]
    if not frequent.num_rows:
        return rows[0]
    known = np.sort(np.concatenate([np.frombuffer(part.as_buffer(), np.uint64) for part in frequent["phrases"]]))
    for block, lang, words, starts in _blocks(blocks.to_batches()):
        at, phrases = _joined(words, starts, lang, length)
        at = at[tb.member(phrases, known) >= 0]
        inside, begins = tb.covered(len(words), at, at + length), np.zeros(len(words), bool)
        begins[at] = True
        left = inside.copy()
        left[1:] |= inside[:-1]  # what follows a run is emptied and divides it from the next one
        if len(at):
            rows.append(pa.table(_row(block, lang, np.where(inside, words, np.uint64(0))[left], begins[left])))
    return pa.concat_tables(rows)


def _spelled_out(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's frequent phrases as lists of words, and how often they occur there."""
    for _, lang, words, starts in _blocks(batches):
        at = np.flatnonzero(starts)
        _, first, counts = np.unique(tb.Hashes(words).spans(at, at + length), return_index=True, return_counts=True)
        codes = words[at[first][:, None] + np.arange(length)].view(np.int64)
        phrases = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * length, pa.int32()), pa.array(codes.ravel()))
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(first), pa.string()), "words": phrases, "f": counts})


def frequent_phrases(relation: DataFrame, n_words: int, longest: int = LONGEST, support: int = SUPPORT) -> DataFrame:
    """(lang, words, f): all phrases up to ``longest`` words that occur ``support`` times or more, words as hashes."""
    buckets = n_words // PHRASES_PER_BUCKET + 1
    counted = []
    for length in range(1, longest + 1):
        grouped = relation.mapInArrow(partial(_grouped, length, buckets), "bucket long, shelf long, phrases binary, counts binary")
        frequent = grouped.groupBy("bucket").applyInArrow(lambda bucket: _frequent(support, bucket), "shelf long, phrases binary")
        shelves = relation.withColumn("shelf", F.shiftright("block", SHELF_BITS)).groupBy("shelf").cogroup(frequent.groupBy("shelf"))
        kept = shelves.applyInArrow(lambda blocks, frequent: _kept(length, blocks, frequent), RELATION)
        relation = stored(kept, f"phrases-{length}", "zstd")
        counted.append(relation.mapInArrow(partial(_spelled_out, length), "lang string, words array<long>, f long")
                       .groupBy("lang", "words").agg(F.sum("f").alias("f")))
    return reduce(DataFrame.union, counted)


def _weakest_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Adds to every phrase of several words ``cut``: score, place and part counts of its lowest-scoring cut."""
    length = F.size("words")
    cuts = phrases.where(length > 1).withColumn("k", F.explode(F.sequence(F.lit(1), length - 1)))
    cuts = cuts.select("lang", "words", F.col("f").alias("a"), "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
                       F.slice("words", F.col("k") + 1, length - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("words").alias(side), F.col("f").alias(name)), ["lang", side])
    exact = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"(CAST(1000 AS DECIMAL(4, 0)) * {exact('a')} * {exact('n')}) DIV ({exact('l')} * {exact('r')})")
    return cuts.join(totals, "lang").groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def collocations(documents: DataFrame, longest: int = LONGEST, support: int = SUPPORT, best: int = BEST) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's strongest phrases.

    Needs (text, lang). Phrases lie within pieces between punctuation marks and line breaks. ``a`` counts the
    phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language; the score is a
    thousand times how much more often the parts meet than by chance. A phrase that only occurs inside a longer
    one is left out. Null texts are empty, and a null lang counts as ``und``. Repeated documents count each time.
    """
    relation = stored(documents.select("lang", "text").mapInArrow(
        _occurrences, RELATION + ", n_words long, vocabulary array<struct<code:long,word:string>>"), "words", "zstd")
    totals = relation.groupBy("lang").agg(F.sum("n_words").alias("n"))
    n_words = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    phrases = stored(frequent_phrases(relation.drop("n_words", "vocabulary"), n_words, longest, support), "counts")

    size = F.size("words")
    inner = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    within = phrases.where(size > 2).select("lang", inner.alias("words"), "f").groupBy("lang", "words").agg(F.max("f").alias("longer"))
    found = _weakest_cuts(phrases, totals).join(within, ["lang", "words"], "left").where("longer IS NULL OR longer < a")

    parts = found.select("lang", "words", F.posexplode("words").alias("at", "code"))
    vocabulary = relation.select(F.explode("vocabulary").alias("v")).select("v.*").join(parts.select("code").distinct(), "code", "left_semi")
    spelled = parts.join(vocabulary.groupBy("code").agg(F.first("word").alias("word")), "code").groupBy("lang", "words").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = found.join(spelled, ["lang", "words"]).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
