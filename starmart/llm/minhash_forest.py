"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with an LSH forest.

Each tree of the forest is an order of all documents by some values of their MinHash signature. Those that
share the longest prefix stand together, so a document's candidates are its neighbours in each order. How
long the shared prefix is adapts to the region: few documents near a place meet with few equal values, and
in a crowded region only those with more. Every candidate pair is then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textbytes as tb
from starmart.llm.components import connected_components
from starmart.llm.storage import stored
from starmart.sources.tables import read_table

SHINGLE_WORDS = 4
PERCENT = 80
TREES = 16
#: Signature values in a tree's order: documents without these first ones in common are no candidates ...
ROOT = 3
#: ... and these tell which of the others are nearest.
DEEPER = 5
DEEPER_BITS = 12
NEIGHBOURS = 6
ROWS_PER_RANGE = 20_000

FACTORS = np.random.default_rng(20240713).integers(1, 2**31, (TREES, ROOT + DEEPER), dtype=np.uint32) * 2 + 1


def _shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles, and their offsets."""
    data, offsets = tb.text_buffer(texts)
    data = tb.LOWER[data]
    starts, ends, offsets = tb.word_spans(data, offsets)
    size = np.repeat(np.minimum(np.diff(offsets), length), np.diff(offsets))
    at = np.arange(len(starts))
    at = at[at + size <= np.repeat(offsets[1:], np.diff(offsets))]
    values = tb.Hashes(tb.word_hashes(data, starts, ends)).spans(at, at + size[at])
    offsets = np.searchsorted(at, offsets)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(tb.sums_between(new, offsets))])


def _orders(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set and tree: a hash of the first signature values, and the deeper ones packed in a number."""
    low = (tb.mixed(values) >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(starts), TREES, 2), np.uint64)
    for tree, factors in enumerate(FACTORS):
        least = [np.minimum.reduceat(low * factor, starts).astype(np.uint64) for factor in factors]
        for value in least[:ROOT]:
            out[:, tree, 0] = tb.mixed(out[:, tree, 0] + value + np.uint64(tree + 1))
        for value in least[ROOT:]:
            out[:, tree, 1] = out[:, tree, 1] << np.uint64(DEEPER_BITS) | tb.mixed(value) >> np.uint64(64 - DEEPER_BITS)
    return out.view(np.int64)


def _signed(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.chunks(batches):
        values, offsets = _shingles(batch.column("text"), length)
        full = np.flatnonzero(np.diff(offsets))
        node, orders = np.zeros(batch.num_rows, np.uint64), np.zeros((batch.num_rows, TREES, 2), np.int64)
        if len(full):
            starts = offsets[:-1][full]
            node[full] = tb.mixed(np.add.reduceat(tb.mixed(values), starts) + np.diff(offsets)[full].astype(np.uint64))
            orders[full] = _orders(values, starts)
        ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * (TREES * 2))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "n_shingles": np.diff(offsets),
            "node": pa.array(node.view(np.int64), mask=np.diff(offsets) == 0),
            "orders": pa.ListArray.from_arrays(ends, pa.array(orders.ravel()))})


def _sets(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.chunks(batches):
        values, offsets = _shingles(batch.column("text"), length)
        yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "shingles": pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))})


def _first(*columns: str) -> Column:
    """The row with the smallest doc_id, a null last."""
    return F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *columns))


def _neighbours(most: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows that stand close to each other below the same root.

    The rows come ordered by root and deeper values, and are handled as they come: only the last few are
    taken along, however many share a root.
    """
    taken: list[np.ndarray] = []
    for batch in batches:
        columns = [column.to_numpy() for column in batch.columns]
        if not len(columns[0]):
            continue
        old = len(taken[0]) if taken else 0
        if old:
            columns = [np.concatenate(side) for side in zip(taken, columns)]
        root, node, size = columns
        places = [np.flatnonzero(root[lag:] == root[:-lag]) for lag in range(1, min(most + 1, len(root)))]
        a = np.concatenate([np.zeros(0, np.int64), *places])
        b = a + np.repeat(np.arange(len(places)) + 1, [len(found) for found in places])
        a, b = a[b >= old], b[b >= old]
        taken = [column[-most:] for column in columns]
        yield pa.RecordBatch.from_pydict({"a": node[a], "size_a": size[a], "b": node[b], "size_b": size[b]})


def _candidates(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that stand close to each other in any tree, and how often they ``met``.

    In regions with more members than neighbours each member is also paired with the first document, so
    that an original meets all its edited copies, however many they are and however little they resemble
    each other. Where two ranges of a tree's order meet, neighbours are missed in that tree only.
    """
    tree = F.explode(F.array(*[F.struct(F.element_at("orders", 2 * t + 1).alias("root"), F.element_at("orders", 2 * t + 2).alias("deeper"))
                               for t in range(TREES)]))
    entries = nodes.select(tree.alias("tree"), "node", "size", "doc_id").select("tree.*", "node", "size", "doc_id")
    ranges = nodes.count() * TREES // ROWS_PER_RANGE + 1
    ordered = entries.repartitionByRange(ranges, "root", "deeper", "node").sortWithinPartitions("root", "deeper", "node")
    near = ordered.select("root", "node", "size").mapInArrow(partial(_neighbours, NEIGHBOURS), "a long, size_a long, b long, size_b long")
    crowded = entries.groupBy("root").agg(F.count(F.lit(1)).alias("n"), _first("node", "size").alias("first")).where(F.col("n") > NEIGHBOURS + 1)
    central = entries.join(crowded, "root").select(F.col("first.node").alias("a"), F.col("first.size").alias("size_a"), F.col("node").alias("b"), F.col("size").alias("size_b"))
    alike = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return near.union(central).where(alike & (F.col("a") != F.col("b"))).groupBy(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("met"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, compared in full."""
    both = pairs
    for side in ("a", "b"):
        both = both.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed pairs that connect all sets which any confirmed pair connects.

    Each set is first compared with the one it met most often. Pairs within the groups that this gives
    can add nothing, so only those between two groups are compared too, and large groups cost little.
    """
    ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("own"), F.col("a").alias("other")))).alias("end"), "met").select("end.*", "met")
    nearest = ends.groupBy("own").agg(F.max_by("other", F.struct("met", "other")).alias("other"))
    nearest = nearest.select(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).distinct()
    links = stored(_confirmed(nearest, sets, percent), "links")
    groups = connected_components(links)
    between = pairs.select("a", "b")
    for side in ("a", "b"):
        group = groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
        between = between.join(group, side, "left").withColumn(f"group_{side}", F.coalesce(f"group_{side}", side))
    return links.union(_confirmed(between.where("group_a <> group_b").select("a", "b"), sets, percent))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over similar documents.

    Two documents are similar if they share at least ``percent`` % of all their distinct shingles. A text
    with fewer words than a shingle is one shingle; null texts and texts without words are linked with nothing.
    Equal sets count once in the search, so copies cost nothing there. Repeated rows stay, each in its group.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = stored(texts.select("doc_id", "text_key", "text").mapInArrow(
        partial(_signed, shingle_words), "doc_id long, text_key long, n_shingles long, node long, orders array<long>"), "signatures")
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(
        _first("text_key").alias("first"), F.first("orders").alias("orders"), F.first("n_shingles").alias("size"))
    nodes = stored(nodes.select("node", "first.doc_id", "first.text_key", "orders", "size"), "nodes")

    pairs = stored(_candidates(nodes, percent), "candidates")
    members = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.join(members, "node", "left_semi").select("node", "doc_id", "text_key")
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_key"] == wanted["text_key"])
    sets = stored(texts.join(wanted, same).select("node", "text").mapInArrow(partial(_sets, shingle_words), "node long, shingles array<long>")
                  .dropDuplicates(["node"]), "shingles")
    groups = connected_components(_links(pairs, sets, percent))
    found = signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = found.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return found.join(lowest, "component", "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one of its group to keep."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
