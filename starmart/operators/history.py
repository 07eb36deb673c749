"""Member history over all batches at once.

Replaying an audited merge batch by batch is a loop of full-table rewrites. Its outcome
is fixed by which batches hold each member, so the whole history can be derived in one
pass instead: the distinct (member, batch) pairs, keyed by first appearance, give every
snapshot, change row and audit time the batch-by-batch merge would have written. Windows
here are partitioned by member key and hold one row per batch containing that member, so
their size is bounded by the number of batches, never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import null_safe_match
from starmart.operators.batches import attach_batches, batch_table, with_batch_date
from starmart.operators.keys import first_seen_keys
from starmart.schemas import Dimension


def presence(rows: DataFrame, dim: Dimension, batches: DataFrame | None = None) -> DataFrame:
    """Distinct (member, batch) pairs with the member's key: key, attributes, batch_date, version, batch_ts."""
    tagged = rows if "batch_date" in rows.columns else with_batch_date(rows)
    batches = batches if batches is not None else batch_table(rows)
    pairs = tagged.select("batch_date", *dim.attributes).distinct()
    keymap = first_seen_keys(pairs, dim.attributes, dim.key)
    p, k = pairs.alias("p"), keymap.alias("k")
    keyed = p.join(k, null_safe_match(p, k, dim.attributes)).select(
        F.col(f"k.{dim.key}").alias(dim.key), *[F.col(f"p.{c}").alias(c) for c in dim.attributes],
        F.col("p.batch_date").alias("batch_date"))
    return attach_batches(keyed, batches)


def key_map(rows: DataFrame, dim: Dimension) -> DataFrame:
    """The key map after all batches: one row per member with its surrogate key."""
    tagged = rows if "batch_date" in rows.columns else with_batch_date(rows)
    pairs = tagged.select("batch_date", *dim.attributes).distinct()
    return first_seen_keys(pairs, dim.attributes, dim.key).drop("first_batch")


def staged_members(rows: DataFrame, dim: Dimension, keymap: DataFrame, batch_date) -> DataFrame:
    """One batch's staging table: the distinct members of that batch with their keys."""
    tagged = rows if "batch_date" in rows.columns else with_batch_date(rows)
    batch = tagged.where(F.col("batch_date") == F.lit(batch_date)).select(*dim.attributes).distinct()
    b, k = batch.alias("b"), keymap.alias("k")
    return b.join(k, null_safe_match(b, k, dim.attributes)).select(f"k.{dim.key}", *[f"b.{c}" for c in dim.attributes])


def snapshot(history: DataFrame, dim: Dimension, up_to_version: int | None = None) -> DataFrame:
    """The audited table after all batches (or after ``up_to_version``).

    created_at is the time of the member's first batch, updated_at that of its latest one.
    """
    h = history if up_to_version is None else history.where(F.col("version") <= F.lit(up_to_version))
    return h.groupBy(dim.key, *dim.attributes).agg(
        F.min("batch_ts").alias("created_at"), F.max("batch_ts").alias("updated_at"))


def change_feed(history: DataFrame, dim: Dimension) -> DataFrame:
    """The change rows every merge would have recorded.

    For each member and each batch holding it: an 'insert' in its first batch; otherwise an
    'update_preimage' with the previous image (updated_at of its previous batch) and an
    'update_postimage' with the new one, even though only updated_at differs.
    """
    by_key = Window.partitionBy(dim.key)
    in_order = by_key.orderBy("version")
    h = history.select(
        "*", F.min("batch_ts").over(by_key).alias("created_at"),
        F.lag("batch_ts").over(in_order).alias("_prev_ts"))
    def image(change_type: str, updated):
        return F.struct(F.lit(change_type).alias("_change_type"), updated.alias("updated_at"))
    images = F.when(F.col("_prev_ts").isNull(), F.array(image("insert", F.col("batch_ts")))) \
        .otherwise(F.array(image("update_preimage", F.col("_prev_ts")), image("update_postimage", F.col("batch_ts"))))
    exploded = h.select("*", F.explode(images).alias("_img"))
    return exploded.select(
        dim.key, *dim.attributes, "created_at", F.col("_img.updated_at").alias("updated_at"),
        F.col("_img._change_type").alias("_change_type"),
        F.col("version").alias("_commit_version"), F.col("batch_ts").alias("_commit_timestamp"))
