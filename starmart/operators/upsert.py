"""Upsert (merge) of a batch into a snapshot table, with the change rows it implies.

Parquet has no MERGE, so a merge is a full outer join of the current snapshot with the
batch on the surrogate key. Presence flags, not NULL tests, tell the sides apart, since
any attribute may be NULL; a NULL in the batch overwrites the old value. The new snapshot
and its change rows come from the same join and the same batch time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _joined(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    dupes = source.groupBy(key).count().where("count > 1").limit(1).count()
    if dupes:
        raise ValueError(f"merge source holds a {key} more than once")
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    return t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")


def upsert(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Matched keys take the source's values, new keys are inserted, other target rows stay."""
    j = _joined(target, source, key)
    in_s = F.col("_in_s").isNotNull()
    out = [F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key)]
    out += [F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns if c != key]
    return j.select(*out)


def upsert_audited(target: DataFrame, source: DataFrame, key: str, attributes: Sequence[str],
                   batch_ts: Column, version: int | Column) -> tuple[DataFrame, DataFrame]:
    """Audited merge of one batch: returns (new snapshot, change rows).

    New keys get created_at = updated_at = batch_ts; matched keys take the batch's values and
    updated_at = batch_ts even when nothing changed; absent keys stay; nothing is deleted.
    Change rows are 'insert' for new keys and 'update_preimage' / 'update_postimage' for
    matched ones, tagged with the commit version and time.
    """
    j = _joined(target, source, key)
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    k = F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key)
    after_attrs = [F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in attributes]
    created = F.when(in_t, F.col("t.created_at")).otherwise(batch_ts).alias("created_at")
    updated = F.when(in_s, batch_ts).otherwise(F.col("t.updated_at")).alias("updated_at")
    merged = j.select(k, *after_attrs, created, updated, in_t.alias("_was"), in_s.alias("_now"))
    snapshot = merged.select(key, *attributes, "created_at", "updated_at")

    before = j.where(in_t & in_s).select(
        F.col(f"t.{key}").alias(key), *[F.col(f"t.{c}").alias(c) for c in attributes],
        F.col("t.created_at").alias("created_at"), F.col("t.updated_at").alias("updated_at"),
        F.lit("update_preimage").alias("_change_type"))
    after = merged.where("_now").select(
        key, *attributes, "created_at", "updated_at",
        F.when(F.col("_was"), F.lit("update_postimage")).otherwise(F.lit("insert")).alias("_change_type"))
    ver = version if isinstance(version, Column) else F.lit(version)
    changes = before.unionByName(after).select(
        "*", ver.cast("bigint").alias("_commit_version"), batch_ts.alias("_commit_timestamp"))
    return snapshot, changes
