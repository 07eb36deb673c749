"""Removing repeated passages by relative Lempel-Ziv parsing.

The corpus is its own reference: its texts, in blocks, are indexed by the anchors of their word windows.
Each document is parsed against the whole index into factors, the longest runs of windows that stand at
an earlier place; where a factor ends, the windows across its end are looked up one by one. Factors
of at least WINDOW words are duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textbytes as tb
from starmart.llm.repeats import repeated_windows
from starmart.sources.tables import read_table

WINDOW = 20
ANCHOR_WORDS = 8


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tb.text_buffer(texts)
    starts, ends, word_offsets = tb.word_spans(data, offsets)
    return tb.word_hashes(data, starts, ends), word_offsets


def _cut(window: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.chunks(batches):
        data, offsets = tb.text_buffer(batch.column("text"))
        starts, ends, word_offsets = tb.word_spans(data, offsets)
        begin, end = tb.span_bounds(batch.column("spans"), word_offsets, window)
        gone = tb.covered(len(starts), begin, end)
        # A kept word takes the one separator before it along, unless it is the first of its text.
        keep = np.repeat(~gone, ends - starts)
        row = tb.rows_of(word_offsets)[~gone]
        sizes = (ends - starts)[~gone]
        joined = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
        is_word = np.ones(len(joined), bool)
        is_word[np.cumsum(sizes + 1) - 1] = False
        joined[is_word] = data[~tb.SPACE[data]][keep]
        last = np.append(row[1:] != row[:-1], True)[:len(row)]
        drop = (np.cumsum(sizes + 1) - 1)[last]
        text_ends = np.concatenate([[0], np.cumsum(np.bincount(row, weights=sizes + ~last, minlength=batch.num_rows))])
        texts = pa.Array.from_buffers(pa.string(), batch.num_rows, [
            None, pa.py_buffer(text_ends.astype(np.int32)), pa.py_buffer(np.delete(joined, drop))])
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": np.diff(word_offsets),
                                          "n_removed": tb.sums_between(gone, word_offsets), "kept_text": texts})


def without_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words joined by one space.

    A word goes if it lies in ``window`` consecutive words whose sequence also starts earlier: in a
    document with a smaller doc_id, or before in the same one. Windows are judged on the whole input.
    Null and empty texts have no words.
    """
    found = repeated_windows(documents.select("doc_id", "text"), words, window, min(ANCHOR_WORDS, window), same_document=True)
    return found.mapInArrow(partial(_cut, window), "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the others."""
    found = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
