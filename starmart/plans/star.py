"""The star schema rebuilt from the landed feed over all batches in one pass.

This is the backfill path: it gives exactly the tables the batch-by-batch refresh
(``starmart.plans.refresh``) arrives at, without looping over batches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import history as H
from starmart.operators.batches import batch_table, with_batch_date
from starmart.operators.dimensions import enrich_customers, enrich_products, product_sums
from starmart.operators.facts import build_facts, lookup_key
from starmart.operators.keys import number_rows
from starmart.schemas import CUSTOMER, DIMENSIONS, FACT_COLUMNS, GEO, PRODUCT, Dimension
from starmart.sources.tables import read_transactions
from starmart.functions import utc_date

AS_OF = dt.date(2024, 6, 30)


@dataclass
class Star:
    """Lazily built warehouse tables over one landed feed."""

    rows: DataFrame
    as_of: dt.date = AS_OF
    _cache: dict = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> "Star":
        return cls(read_transactions(spark, data_dir), as_of)

    @cached_property
    def tagged(self) -> DataFrame:
        return with_batch_date(self.rows)

    @cached_property
    def batches(self) -> DataFrame:
        return batch_table(self.rows)

    def history(self, dim: Dimension) -> DataFrame:
        if ("h", dim) not in self._cache:
            self._cache[("h", dim)] = H.presence(self.tagged, dim, self.batches)
        return self._cache[("h", dim)]

    def keymap(self, dim: Dimension) -> DataFrame:
        if ("k", dim) not in self._cache:
            self._cache[("k", dim)] = H.key_map(self.tagged, dim)
        return self._cache[("k", dim)]

    def snapshot(self, dim: Dimension, up_to_version: int | None = None) -> DataFrame:
        return H.snapshot(self.history(dim), dim, up_to_version)

    def changes(self, dim: Dimension) -> DataFrame:
        return H.change_feed(self.history(dim), dim)

    def facts(self, null_safe: bool = False, with_batch: bool = False) -> DataFrame:
        """One fact per landed row, numbered in scan order."""
        keymaps = {d: self.keymap(d) for d in (PRODUCT, CUSTOMER, GEO)}
        if not with_batch:
            return build_facts(self.rows, keymaps, null_safe=null_safe)
        numbered = number_rows(self.tagged.drop("order_id"), "order_id")
        out = numbered
        for d, km in keymaps.items():
            out = lookup_key(out, km, d, null_safe)
        return out.withColumn("order_date", utc_date("order_datetime")).select(*FACT_COLUMNS, "batch_date")

    def dim_customers(self) -> DataFrame:
        return enrich_customers(self.snapshot(CUSTOMER), self.as_of)

    def dim_products(self, facts: DataFrame | None = None) -> DataFrame:
        keyed = facts if facts is not None else lookup_key(self.rows, self.keymap(PRODUCT), PRODUCT)
        return enrich_products(self.snapshot(PRODUCT), product_sums(keyed))

    def dim_geo(self) -> DataFrame:
        return self.snapshot(GEO)


__all__ = ["Star", "AS_OF", "DIMENSIONS"]
