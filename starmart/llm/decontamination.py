"""Finding benchmark passages in a corpus: a prefix-filtered containment join.

Every benchmark item is cut into windows of ten words. The words are ordered by how often they occur
in the corpus, and as a text can hold a window only if it holds the window's rarest word, that one
word is the whole necessary prefix. Texts are probed with it; position and length then fix where
the window must lie, and the words there are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textbytes as tb
from starmart.sources.tables import read_table

WINDOW = 10
BLOCK_BYTES = 16 << 20

GAP = np.ones(256, bool)
GAP[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

HITS = "array<struct<start:int,end:int,item_id:string>>"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (letters, digits and non-ASCII characters, lower case) and each text's offsets."""
    data, offsets = tb.text_buffer(texts)
    data = tb.LOWER[data]
    starts, ends, word_offsets = tb.word_spans(data, offsets, GAP)
    return tb.word_hashes(data, starts, ends), word_offsets


def _count(vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary.value), np.int64)
    for batch in tb.chunks(batches):
        found = tb.member(_words(batch.column("text"))[0], vocabulary.value)
        counts += np.bincount(found[found >= 0], minlength=len(counts))
    yield pa.RecordBatch.from_pydict({"word": np.arange(len(counts)), "n": counts})


def _corpus_counts(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)
    rows = documents.select("text").mapInArrow(partial(_count, known), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(vocabulary), np.int64)
    counts[rows["word"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def _index(documents: DataFrame, items: pa.Table) -> dict[str, np.ndarray]:
    """The items' windows, ordered by their rarest word."""
    words, offsets = _words(items["text"].combine_chunks())
    sizes = np.diff(offsets)
    first = np.arange(offsets[-1])
    item = tb.rows_of(offsets)
    length = np.minimum(sizes, WINDOW)[item]
    whole = first + length <= offsets[1:][item]
    first, item, length = first[whole], item[whole], length[whole]
    vocabulary, code = np.unique(words, return_inverse=True)
    counts = _corpus_counts(documents, vocabulary)[code]
    places = first[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < length[:, None]
    rarest = np.where(inside, counts[np.minimum(places, len(words) - 1)], np.iinfo(np.int64).max).argmin(1) if len(first) else first
    anchor = words[first + rarest]
    order = np.argsort(anchor, kind="stable")
    anchors, begin = np.unique(anchor[order], return_index=True)
    return {"anchors": anchors, "begin": np.append(begin, len(order)), "shift": rarest[order], "length": length[order],
            "window": tb.Hashes(words).spans(first, first + length)[order], "item": item[order],
            "item_id": items["item_id"].cast(pa.string()).combine_chunks()}


def _find(index: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = index.value
    for batch in tb.chunks(batches):
        words, offsets = _words(batch.column("text"))
        row, anchor = tb.rows_of(offsets), tb.member(words, known["anchors"])
        place = np.flatnonzero(anchor >= 0)
        begin, fan = known["begin"][anchor[place]], np.diff(known["begin"])[anchor[place]]
        place = np.repeat(place, fan)
        window = np.repeat(begin - np.cumsum(fan) + fan, fan) + np.arange(len(place))
        start = place - known["shift"][window]
        end = start + known["length"][window]
        fits = (start >= offsets[row[place]]) & (end <= offsets[row[place] + 1])
        start, end, window, row = start[fits], end[fits], window[fits], row[place[fits]]
        same = tb.Hashes(words).spans(start, end) == known["window"][window]
        start, end, window, row = start[same], end[same], window[same], row[same]
        hits = pa.StructArray.from_arrays(
            [pa.array(start - offsets[row], pa.int32()), pa.array(end - offsets[row], pa.int32()),
             known["item_id"].take(pa.array(known["item"][window]))], ["start", "end", "item_id"])
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))])
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": np.diff(offsets),
                                          "hits": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), hits)})


def _without(index: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.chunks(batches):
        hits = pa.chunked_array([found.column("hits") for found in _find(index, [batch])]).combine_chunks()
        yield batch.filter(pc.equal(pc.list_value_length(hits), 0))


def _indexes(documents: DataFrame, items: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """The items' index in blocks of limited size."""
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text")
        yield documents.sparkSession.sparkContext.broadcast(_index(documents, part.toArrow()))


def benchmark_hits(documents: DataFrame, items: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, n_words and ``hits``: where windows of which items lie in the text, in words.

    Needs (doc_id, text) and (item_id, text). The items' index is broadcast in blocks of limited
    size, each probed by every document, so a benchmark of any size is searched whole. Null or
    empty texts hold no words and match nothing; an item shorter than a window is one window.
    """
    found = [documents.select("doc_id", "text").mapInArrow(partial(_find, index), f"doc_id long, n_words long, hits {HITS}")
             for index in _indexes(documents, items, block_bytes)]
    if len(found) == 1:
        return found[0]
    return reduce(DataFrame.union, found).groupBy("doc_id").agg(F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"))


def without_hits(documents: DataFrame, items: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``documents`` whose text holds no window of any item; each row is judged by itself."""
    left = documents
    for index in _indexes(documents, items, block_bytes):
        left = left.mapInArrow(partial(_without, index), documents.schema)
    return left


def words_hit(hits: Column) -> Column:
    """How many words lie inside any of the hits."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    step = lambda seen, hit: F.struct(
        (seen["n"] + F.greatest(F.lit(0), hit["end"] - F.greatest(hit["start"], seen["reach"]))).alias("n"),
        F.greatest(seen["reach"], hit["end"]).alias("reach"))
    return F.aggregate(F.array_sort(hits), start, step, lambda seen: seen["n"]).cast("long")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("hits.item_id")))
    n_hit = words_hit(F.col("hits"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
