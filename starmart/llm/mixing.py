"""Mixing sources to target weights: capped water-filling over sources, seeded sampling of repetitions.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import free_name, stored
from starmart.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SEED = 17
SLICE_BITS = 10


def source_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size, weight); the targets sum to all sizes.

    A target is its weight's share, clamped at ``max_epochs`` times the source's size, with the
    excess shared again by weight among the others until none is above its clamp. That end state
    is one water level: target = min(clamp, level * weight). Sources are clamped in order of
    clamp / weight, so the level follows from running sums over one row per source.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_fill = Window.orderBy(cap / F.col("weight"), F.col("source"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = sources.withColumn("level", level).withColumn("open", cap / F.col("weight") >= level)
    first = F.min(F.when(F.col("open"), F.struct(cap / F.col("weight"), F.col("source"), F.col("level"))))
    final = first.over(everything)["level"]
    return levels.withColumn("target", F.least(cap, F.coalesce(final * F.col("weight"), cap))).drop("level", "open")


def sampled_repetitions(sizes: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds ``copies``: how often the mix takes each row of (doc_id, source, size).

    A source that needs 2.3 epochs takes every document twice and a seeded sample holding 0.3 of
    its words once more. The sample is the front of a random order of the source's documents, so
    the words taken miss the target by half a document at most. The order is cut into slices by the
    high bits of the hash: running sums are taken over slices, then within one, and no task has to
    order a whole source.
    """
    place = F.xxhash64("doc_id", F.lit(seed))
    placed = sizes.withColumn("place", place).withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    slices = placed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    targets = targets.withColumnRenamed("source", "t_source")
    slices = (slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
              .join(targets, F.col("source").eqNullSafe(F.col("t_source")))
              .select(F.col("source").alias("s_source"), F.col("slice").alias("s_slice"),
                      "slice_start", "source_size", "target"))
    inside = Window.partitionBy("source", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("slice_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    whole = F.floor(epochs)
    extra = middle < (epochs - whole) * F.col("source_size")
    return (placed.join(slices, F.col("source").eqNullSafe(F.col("s_source")) & (F.col("slice") == F.col("s_slice")))
            .withColumn("copies", (whole + extra.cast("long")).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Adds ``weight``: the given weights in turn over the sources by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (turn % len(weights) + 1).cast("int")))


def mix_plan(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, source, size in words, source_size, target, copies.

    Null texts have size 0 and null sources form a source of their own; a source without any word
    keeps its documents once. Only (doc_id, source, size) is kept and shuffled, never a text.
    """
    return _planned(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), seed)


def _planned(sizes: DataFrame, seed: int) -> DataFrame:
    sizes = stored(sizes, "sizes")
    sources = cycled_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    return sampled_repetitions(sizes, source_targets(sources), seed)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    plan = mix_plan(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mixed_documents(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: every document as often as its plan says, numbered by ``repetition``.

    Ids can be null or occur several times: rows are planned by a hash of all their columns, and
    equal rows are drawn together. If the documents have a column ``repetition``, it stays and the
    number is called ``repetition_``.
    """
    key, plan = free_name(documents, "row_key"), free_name(documents, "plan")
    rows = documents.withColumn(key, F.xxhash64(*documents.columns))
    sizes = (rows.select(F.col(key).alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
             .groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    copies = _planned(sizes, seed).where("copies > 0").select(F.struct("doc_id", "source", "copies").alias(plan))
    joined = rows.join(copies, (F.col(key) == F.col(plan)["doc_id"]) & F.col("source").eqNullSafe(F.col(plan)["source"]))
    return joined.select(*documents.columns, F.explode(F.sequence(F.lit(1), F.col(plan)["copies"].cast("int"))).alias(free_name(documents, "repetition")))
