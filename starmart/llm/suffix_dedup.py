"""Removing byte strings that occur in earlier documents, by sorting sampled suffixes.

Suffixes that start at local minima are sorted outside memory by Spark's sort, with a hash of what they
have in common instead of their bytes. The order of the others is induced from them: all suffixes
between two sampled ones share their fate where the surroundings are equal, and only the rest is sorted
in a second, finer pass.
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

MATCH_BYTES = 50
ANCHOR_BYTES = 24


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tb.text_buffer(texts)
    return tb.BYTE_VALUES[data], offsets


def _cut(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.chunks(batches):
        data, offsets = tb.text_buffer(batch.column("text"))
        gone = tb.covered(len(data), *tb.span_bounds(batch.column("spans"), offsets, length))
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        edges = offsets[offsets < len(data)]
        starts[edges] = gone[edges]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets), "n_removed": tb.sums_between(gone, offsets),
            "n_spans": tb.sums_between(starts, offsets), "kept": tb.kept_texts(data, offsets, ~gone, pa.binary())})


def without_repeated_strings(documents: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the bytes that remain.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a
    smaller doc_id. Strings are judged on the whole input. Null and empty texts have no bytes; what
    remains can end inside a character and is binary.
    """
    found = repeated_windows(documents.select("doc_id", "text"), text_bytes, length, min(ANCHOR_BYTES, length), same_document=False)
    return found.mapInArrow(partial(_cut, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document occur in earlier documents, and a digest of the others."""
    found = without_repeated_strings(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
