"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is cut into so few segments that two fingerprints within the maximum distance differ by
at most one bit in some segment. Each is indexed under every segment with every one of its bits left
out, so such a pair shares a key; an equality grouping on the keys finds it and the distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textbytes as tb
from starmart.llm.components import connected_components
from starmart.llm.storage import free_name, stored
from starmart.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BITS = 64
SMALL_GROUP = 8


def _fingerprint(words: list[bytes], length: int) -> int:
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = min(length, len(words))
    digest, seed = xxhash.xxh64_digest, HASH_SEED
    hashes = b"".join([digest(text[a:b], seed) for a, b in zip(starts[:len(words) - length + 1].tolist(), ends[length - 1:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(bits)).tobytes(), "big", signed=True)


def _fingerprints(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.chunks(batches):
        data, offsets = tb.text_buffer(batch.column("text"))
        text = tb.LOWER[data].tobytes()
        found = [_fingerprint(text[a:b].split(), length) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(found, pa.int64())})


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the 64-bit fingerprint of its word shingles; texts without a word have 0."""
    return documents.select("doc_id", "text").mapInArrow(partial(_fingerprints, shingle_words), "doc_id long, fingerprint long")


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one has at most one differing bit."""
    count = max(2, max_distance // 2 + 1)
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _variants(max_distance: int) -> F.Column:
    """One key for each bit: the bit's number, and its segment with that bit cleared."""
    keys = []
    for first, width in _segments(max_distance):
        segment = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))
        keys += [segment.bitwiseAND(F.lit(~(1 << bit))).bitwiseOR(F.lit(first + bit << 40)) for bit in range(width)]
    return F.explode(F.array(*keys)).alias("key")


def _first_shared(differing: np.ndarray, max_distance: int) -> np.ndarray:
    """The lowest bit number under which two fingerprints share a key, given where they differ."""
    found = np.full(len(differing), BITS, np.int64)
    for first, width in reversed(_segments(max_distance)):
        part = (differing >> np.uint64(first)) & np.uint64((1 << width) - 1)
        count = np.bitwise_count(part)
        lowest = np.bitwise_count((part & (~part + np.uint64(1))) - np.uint64(1)).astype(np.int64)
        found = np.where(count == 0, first, np.where(count == 1, first + lowest, found))
    return found


def _spanning(prints: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is linked within one large group, without comparing all its pairs."""
    links, left = [], np.arange(len(prints))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(prints[left] ^ prints[at := queue.pop()]) <= max_distance
            found, left = left[near], left[~near]
            links.append((np.full(len(found), at), found))
            queue.extend(found)
    return links


def _linked(max_distance: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within groups of equal keys; the rows come ordered by key."""
    for keys, nodes, prints in tb.whole_groups(batches):
        prints = prints.view(np.uint64)
        bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        sizes = np.diff(bounds)
        small = np.repeat(sizes <= SMALL_GROUP, sizes)
        pairs = []
        for lag in range(1, min(SMALL_GROUP, len(keys))):
            at = np.flatnonzero((keys[lag:] == keys[:-lag]) & small[lag:])
            at = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= max_distance]
            pairs.append((at, at + lag))
        for group in np.flatnonzero(sizes > SMALL_GROUP):
            pairs += [(bounds[group] + a, bounds[group] + b) for a, b in _spanning(prints[bounds[group]:bounds[group + 1]], max_distance)]
        if pairs:
            a, b = (np.concatenate(side).astype(np.int64) for side in zip(*pairs))
            own = _first_shared(prints[a] ^ prints[b], max_distance) == keys[a] >> 40
            yield pa.RecordBatch.from_pydict({"a": nodes[a[own]], "b": nodes[b[own]]})


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over near fingerprints.

    Null and empty texts have the fingerprint 0 and are linked like any other. Equal fingerprints
    count once in the search, so copies cost nothing there. Within a group of equal keys a spanning
    forest is kept instead of all pairs, and a link is reported under the first key it shares.
    """
    if max_distance > 5:
        raise ValueError("segments are too short to tell fingerprints apart beyond 5 bits")
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    keyed = nodes.select(_variants(max_distance), "node", "fingerprint")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(partial(_linked, max_distance), "a long, b long")
    groups = nodes.join(connected_components(links), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest doc_id.

    Ids can be null or occur several times, so rows are told apart by a hash of all their columns.
    """
    key = free_name(documents, "row_key")
    rows = documents.withColumn(key, F.xxhash64(*documents.columns))
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(key), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(key).alias("row"))
    first = rows.select(key, "doc_id").distinct().join(groups, key).groupBy("component_id").agg(F.min(order)["row"].alias(key)).select(key)
    return rows.join(first, key, "left_semi").dropDuplicates([key]).select(documents.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
