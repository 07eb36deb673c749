"""Ranked lexical search of a whole corpus for a set of query texts, by masks of matched terms.

Every term of an item has a bitmap of the documents that hold it. Together these group the documents by
mask: which of the item's terms they hold. All documents of a mask share an upper bound of their score,
so masks are evaluated from the highest bound downwards until no other can reach the best ones found.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import textbytes as tb
from starmart.llm.decontamination import GAP
from starmart.sources.tables import read_table

BEST = 50
ITEM_BYTES = 16 << 20
BLOCK_BYTES = 8 << 20
NO_ID = np.iinfo(np.int64).max


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms (letters, digits and non-ASCII characters, lower case) and each text's offsets."""
    data, offsets = tb.text_buffer(texts)
    data = tb.LOWER[data]
    starts, ends, offsets = tb.word_spans(data, offsets, GAP)
    return tb.word_hashes(data, starts, ends), offsets


@dataclass
class Queries:
    """A block of items: their distinct terms as codes of a sorted vocabulary, and what a term weighs."""

    item_id: pa.Array
    codes: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray | None = None
    documents: int = 0
    length: int = 0

    @classmethod
    def read(cls, items: pa.Table) -> Queries:
        """Rows with the same item_id are one item with the terms of all their texts."""
        words, offsets = _terms(items["text"].combine_chunks())
        vocabulary, code = np.unique(words, return_inverse=True)
        ids = items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        item = ids.indices.to_numpy()[tb.rows_of(offsets)]
        return cls(ids.dictionary, [np.unique(code[item == i]) for i in range(len(ids.dictionary))], vocabulary)


def _count(vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each term stands; then the number of documents with a term, and of all terms."""
    known = len(vocabulary.value)
    counts = np.zeros(known + 2, np.int64)
    for batch in tb.chunks(batches):
        words, offsets = _terms(batch.column("text"))
        code = tb.member(words, vocabulary.value)
        held = np.unique((tb.rows_of(offsets) * known + code)[code >= 0])
        counts[:known] += np.bincount(held % max(known, 1), minlength=known)
        counts[known:] += np.count_nonzero(np.diff(offsets)), len(words)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"term": found, "n": counts[found]})


def _weigh(documents: DataFrame, queries: Queries) -> Queries:
    """Adds the corpus statistics; only counts of the items' own terms reach the driver."""
    known = documents.sparkSession.sparkContext.broadcast(queries.vocabulary)
    rows = documents.select("text").mapInArrow(partial(_count, known), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(queries.vocabulary) + 2, np.int64)
    counts[rows["term"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    queries.documents, queries.length = counts[-2:].tolist()
    queries.weights = np.array([math.floor(1000 * math.log((2 * queries.documents + 2) / (2 * n + 1))) for n in counts[:-2].tolist()], np.int64)
    return queries


class Postings:
    """Where the known terms stand in a block of documents, ordered by term, and what they add to a score."""

    def __init__(self, queries: Queries, texts: pa.Array):
        words, offsets = _terms(texts)
        self.size = len(offsets) - 1
        code = tb.member(words, queries.vocabulary)
        places, tf = np.unique((code * self.size + tb.rows_of(offsets))[code >= 0], return_counts=True)
        term, self.row = np.divmod(places, self.size)
        spread = 50 + 50 * np.diff(offsets) * queries.documents // max(queries.length, 1)
        self.worth = np.append(queries.weights[term] * (10**9 * tf // (1000 * tf + 20 * spread[self.row])), 0)
        self.begin = np.searchsorted(term, np.arange(len(queries.vocabulary) + 1))

    def best(self, codes: np.ndarray, doc_ids: np.ndarray, most: int, best: np.ndarray) -> np.ndarray:
        """``best``, columns of (-score, doc_id) in order, brought up to date for an item with these terms."""
        codes = codes[self.begin[codes + 1] > self.begin[codes]]
        if not len(codes):
            return best
        at = np.full((len(codes), self.size), -1)
        for line, begin, end in zip(at, self.begin[codes], self.begin[codes + 1]):
            line[self.row[begin:end]] = np.arange(begin, end)
        highest = np.array([self.worth[a:b].max() for a, b in zip(self.begin[codes], self.begin[codes + 1])])
        _, first, mask = np.unique(np.packbits(at >= 0, axis=0), axis=1, return_index=True, return_inverse=True)
        bound = ((at[:, first] >= 0) * highest[:, None]).sum(0)[mask.ravel()]
        queue = np.argsort(-bound, kind="stable")
        done, step = 0, most
        while done < self.size and bound[queue[done]] > 0 and (best.shape[1] < most or bound[queue[done]] >= -best[0, -1]):
            some = queue[done:done + step]
            score = self.worth[at[:, some]].sum(0)
            best = np.concatenate([best, [-score[score > 0], doc_ids[some[score > 0]]]], axis=1)
            best = best[:, np.lexsort(best[::-1])[:most]]
            done, step = done + step, 2 * step
        return best


def _search(queries: Broadcast, most: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = queries.value
    best = [np.zeros((2, 0), np.int64)] * len(known.codes)
    for batch in tb.chunks(batches, most_bytes=BLOCK_BYTES):
        postings, doc_ids = Postings(known, batch.column("text")), batch.column("doc_id").fill_null(NO_ID).to_numpy()
        best = [postings.best(codes, doc_ids, most, found) for codes, found in zip(known.codes, best)]
    item = pa.array(np.repeat(np.arange(len(best)), [found.shape[1] for found in best]))
    score, doc_id = np.concatenate([np.zeros((2, 0), np.int64), *best], axis=1)
    yield pa.RecordBatch.from_pydict({"item_id": known.item_id.take(item), "doc_id": doc_id, "score": -score})


def search(documents: DataFrame, items: DataFrame, most: int = BEST, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """item_id, rank, doc_id and score of the ``most`` documents that match each item best.

    Needs (doc_id, text) and (item_id, text). A score sums, over the terms that item and document share,
    the term's rarity times its saturated frequency, damped for long documents; equal scores are ranked by
    doc_id, a null last. Items are broadcast in blocks of limited size, each searched in all documents.
    Null texts hold no terms, items without a match have no rows, repeated documents are ranked one by
    one, and rows with the same item_id are one item with the terms of all their texts.
    """
    context = documents.sparkSession.sparkContext
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // item_bytes + 1
    kind = items.schema["item_id"].dataType.simpleString()
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text")
        queries = context.broadcast(_weigh(documents, Queries.read(part.toArrow())))
        found.append(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            partial(_search, queries, most), f"item_id {kind}, doc_id long, score long"))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
