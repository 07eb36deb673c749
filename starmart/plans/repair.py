"""Filling gaps in landed rows from what the rest of the feed knows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import all_present, null_safe_match
from starmart.schemas import DIMENSIONS, LANDED_COLUMNS, Dimension
from starmart.sources.tables import read_transactions


def only_fits(rows: DataFrame, dim: Dimension) -> DataFrame:
    """The incomplete tuples of a dimension that exactly one complete tuple fits, with that tuple as ``_fit``.

    Complete tuples are grouped by every subset of their fields. A group of one tuple answers the
    incomplete tuple that holds those fields and NULL elsewhere.
    """
    attributes = list(dim.attributes)
    tuples = rows.select(*attributes).distinct()
    complete = tuples.where(all_present(attributes)).withColumn("_tuple", F.struct(*attributes))
    single = (complete.cube(*attributes).agg(F.count(F.lit(1)).alias("_n"), F.min("_tuple").alias("_fit"))
              .where("_n = 1").drop("_n"))
    known = sum(F.col(a).isNotNull().cast("int") for a in attributes)
    gaps = tuples.where(known.between(1, len(attributes) - 1))
    s, g = single.alias("s"), gaps.alias("g")
    return g.join(s, null_safe_match(g, s, attributes)).select("g.*", "s._fit")


def fill_incomplete(rows: DataFrame) -> DataFrame:
    """Landed rows with customer, product and location filled where only one known member fits.

    Values that are present never change. ``<dimension>_filled`` tells which tuples were filled.
    Rows without a gap pass as they are; only the others are joined to what fits them.
    """
    labels = {dim: "location_filled" if dim.name == "geo" else f"{dim.name}_filled" for dim in DIMENSIONS}
    whole = all_present([a for dim in DIMENSIONS for a in dim.attributes])
    out = rows.select(*LANDED_COLUMNS).where(~whole)
    for dim, label in labels.items():
        r, fits = out.alias("r"), only_fits(rows, dim).alias("f")
        joined = r.join(fits, null_safe_match(r, fits, dim.attributes), "left")
        out = joined.select(
            *[F.coalesce(f"r.{c}", f"f._fit.{c}").alias(c) if c in dim.attributes else F.col(f"r.{c}") for c in out.columns],
            F.col("f._fit").isNotNull().alias(label))
    return out.unionByName(rows.select(*LANDED_COLUMNS, *[F.lit(False).alias(label) for label in labels.values()]).where(whole))


def repair_incomplete_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row, its gaps filled from the only known customer, product or location that fits."""
    return fill_incomplete(read_transactions(spark, data_dir)).select(
        *LANDED_COLUMNS, "customer_filled", "product_filled", "location_filled")


def _fits_sql(name: str, fields: tuple[str, ...]) -> str:
    columns = ", ".join(fields)
    same = " AND ".join(f"(g.{f} IS NULL OR g.{f} = k.{f})" for f in fields)
    return f"""{name} AS (
  SELECT {', '.join(f'g.{f}' for f in fields)}, {', '.join(f'min(k.{f}) AS new_{f}' for f in fields)}
  FROM (SELECT DISTINCT {columns} FROM raw_transactions
        WHERE ({' OR '.join(f'{f} IS NULL' for f in fields)}) AND coalesce({', '.join(f'CAST({f} AS VARCHAR)' for f in fields)}) IS NOT NULL) g
  JOIN (SELECT DISTINCT {columns} FROM raw_transactions
        WHERE {' AND '.join(f'{f} IS NOT NULL' for f in fields)}) k ON {same}
  GROUP BY {', '.join(f'g.{f}' for f in fields)} HAVING count(*) = 1)"""


_ALIASES = {d.name: d for d in DIMENSIONS}
REPAIR_INCOMPLETE_TRANSACTIONS_SQL = (
    "WITH " + ",\n".join(_fits_sql(f"{n}_fits", d.attributes) for n, d in _ALIASES.items())
    + "\nSELECT " + ", ".join(next((f"coalesce(r.{c}, {n}_fits.new_{c})" for n, d in _ALIASES.items() if c in d.attributes),
                                   f"r.{c}") for c in LANDED_COLUMNS)
    + ", " + ", ".join(f"{n}_fits.new_{_ALIASES[n].attributes[0]} IS NOT NULL" for n in ("customer", "product", "geo"))
    + "\nFROM raw_transactions r\n"
    + "\n".join(f"LEFT JOIN {n}_fits ON " + " AND ".join(f"r.{f} IS NOT DISTINCT FROM {n}_fits.{f}" for f in d.attributes)
                for n, d in _ALIASES.items()))
