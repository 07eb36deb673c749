"""Reading a change table: high-water marks, changes since a mark, rebuilds and time travel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FLOOR_MARK = dt.datetime(1900, 1, 1)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
CURRENT_TYPES = ["insert", "update_postimage"]


def high_water_mark(target: DataFrame, col: str = "updated_at") -> dt.datetime:
    """Latest applied time in a consumer's table, or 1900-01-01 00:00:00 when it is empty.

    Returned as a Python value so that it reaches the change scan as a literal filter. It is
    read as microseconds and carries its zone, so the clock zone of the machine does not shift it.
    """
    micros = target.agg(F.unix_micros(F.max(col))).first()[0]
    return FLOOR_MARK.replace(tzinfo=dt.timezone.utc) if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def _mark(mark: dt.datetime | Column) -> Column:
    if isinstance(mark, Column):
        return mark
    if mark.tzinfo is None:
        mark = mark.replace(tzinfo=dt.timezone.utc)
    return F.lit(mark)


def latest_per_key(changes: DataFrame, key: str) -> DataFrame:
    """Keep each key's current image: its insert or postimage with the highest commit version."""
    w = Window.partitionBy(key).orderBy(F.col("_commit_version").desc())
    return (changes.where(F.col("_change_type").isin(CURRENT_TYPES))
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def changes_since(changes: DataFrame, mark: dt.datetime | Column, key: str) -> DataFrame:
    """Inserts and postimages committed at or after the mark, reduced to the latest per key.

    Inclusive, so re-reading the last applied commit is harmless; reducing per key makes the
    result a valid merge source even when a lagging consumer spans several commits.
    """
    recent = changes.where(F.col("_commit_timestamp") >= _mark(mark))
    return latest_per_key(recent, key)


def rebuild_from_changes(changes: DataFrame, key: str) -> DataFrame:
    """The snapshot implied by a change table alone: latest image per key, change columns dropped."""
    return latest_per_key(changes, key).drop("_change_type", "_commit_version", "_commit_timestamp")


def snapshot_as_of(changes: DataFrame, key: str, version: int) -> DataFrame:
    """The snapshot as it stood after commit ``version``."""
    return rebuild_from_changes(changes.where(F.col("_commit_version") <= F.lit(version)), key)
