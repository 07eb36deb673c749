"""The batch-by-batch warehouse: one refresh per arrival of landing files.

A refresh ingests what landed and passes it through every layer: staged members with stable keys,
audited silver merges with their change rows, locations, facts, and the gold dimensions. Each attempt
writes its tables to folders of its own. Once all are complete, a row in the small table of runs makes
them the current ones and the table names are moved to them, so no reader sees a half-written table,
and repeating the latest run replaces it instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart.operators.changes import changes_since, high_water_mark
from starmart.operators.dimensions import add_product_sums, enrich_customers, enrich_products, product_sums
from starmart.operators.facts import build_facts
from starmart.operators.keys import assign_keys
from starmart.operators.upsert import upsert, upsert_audited
from starmart.plans.reports import STORED_VIEWS
from starmart.schemas import CHANGE_COLUMNS, CUSTOMER, GEO, PRODUCT, WAREHOUSE_TABLES, Dimension
from starmart.streaming.ingest import drain_landing

LAYERS = ("bronze", "silver", "gold")
SCHEMAS = {f"{layer}/{name}": ddl for layer, name, ddl, _ in WAREHOUSE_TABLES}
SCHEMAS["gold/product_sums"] = "product_key BIGINT, amount DECIMAL(28,2), amounts BIGINT, quantity BIGINT, quantities BIGINT"
MERGED = {CUSTOMER: "silver/dim_customer_raw", PRODUCT: "silver/dim_products_raw", GEO: "gold/dim_geo"}
CHANGES = ", _change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP"
RUNS = "last_order_id BIGINT, versions MAP<STRING, STRING>, run BIGINT"
#: Facts also know their landing file, which the table by that name does not show.
STORED_FACTS = SCHEMAS["gold/fact_order"] + ", source_file STRING"


# ---- runs and their folders ----------------------------------------------------------------

def _runs_path(root: str) -> str:
    return f"{root.rstrip('/')}/_runs"


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """The completed runs of a warehouse: number, last order id, and which folder holds each table since then."""
    spark.createDataFrame([], RUNS).write.mode("ignore").partitionBy("run").parquet(_runs_path(root))
    return spark.read.schema(RUNS).parquet(_runs_path(root))


def latest_run(spark: SparkSession, root: str, before: int | None = None) -> Row | None:
    """The latest completed run, or the latest before a given one."""
    runs = read_runs(spark, root)
    return (runs if before is None else runs.where(F.col("run") < before)).orderBy(F.col("run").desc()).first()


@dataclass
class Run:
    """One attempt at a run: reads what the previous run left, writes to folders of its own."""

    spark: SparkSession
    root: str
    number: int
    previous: Row | None
    version: str
    written: dict[str, str] = field(default_factory=dict)

    @classmethod
    def begin(cls, spark: SparkSession, root: str, number: int) -> Run:
        latest = latest_run(spark, root)
        if latest and latest.run > number:
            raise ValueError(f"run {number} cannot be repeated after run {latest.run}")
        return cls(spark, root.rstrip("/"), number, latest_run(spark, root, number), f"run-{number}-{uuid.uuid4().hex[:8]}")

    def before(self, table: str) -> DataFrame:
        """A table as the previous run left it; empty in the first run."""
        if self.previous is None:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(f"{self.root}/{table}/{self.previous.versions[table]}")

    def facts(self) -> DataFrame:
        """All facts, with the run that added them and their landing file."""
        return self.spark.read.schema(STORED_FACTS).parquet(f"{self.root}/gold/fact_order")

    def write(self, rows: DataFrame, table: str) -> DataFrame:
        path = f"{self.root}/{table}/{self.version}"
        rows.write.parquet(path)
        self.written[table] = self.version
        return self.spark.read.schema(rows.schema).parquet(path)

    def write_part(self, rows: DataFrame, table: str, *days: str) -> None:
        """Add this run's rows to a table that keeps those of every run; a repeat replaces them."""
        (rows.withColumn("run_id", F.lit(self.number).cast("bigint")).hint("rebalance", *days).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*days, "run_id").parquet(f"{self.root}/{table}"))

    def complete(self, last_order_id: int) -> None:
        """Make this attempt's tables the current ones; those that it did not write stay as they were."""
        versions = (self.previous.versions if self.previous else {}) | self.written
        (self.spark.createDataFrame([(last_order_id, versions, self.number)], RUNS).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(_runs_path(self.root)))


# ---- the stages of a refresh, in order -------------------------------------------------------

def merge_members(run: Run, dim: Dimension, batch: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """Stage a batch's members with their keys and merge them into the audited table; returns the staged members."""
    previous = run.before(MERGED[dim])
    staged = run.write(assign_keys(batch, previous.select(*dim.columns), dim.attributes, dim.key), f"bronze/{dim.name}_raw")
    merged, changes = upsert_audited(previous, staged, dim.key, dim.attributes, F.lit(batch_ts), run.number)
    run.write(merged, MERGED[dim])
    if dim is not GEO:
        run.write_part(changes, f"{MERGED[dim]}_changes")
    return staged


def append_facts(run: Run, batch: DataFrame, members: dict[Dimension, DataFrame]) -> tuple[DataFrame, int]:
    """Add a batch's facts to their order days; returns them and the last order id given so far."""
    last = run.previous.last_order_id if run.previous else 0
    run.write_part(build_facts(batch, members, first_id=last, also=["source_file"]), "gold/fact_order", "order_date")
    facts = run.facts().where(F.col("run_id") == run.number)
    return facts, facts.agg(F.max("order_id")).first()[0]


def _silver_changes(run: Run, dim: Dimension, gold: DataFrame) -> DataFrame:
    table = MERGED[dim]
    feed = run.spark.read.schema(SCHEMAS[table] + CHANGES + ", run_id BIGINT").parquet(f"{run.root}/{table}_changes")
    return changes_since(feed, high_water_mark(gold), dim.key).drop(*CHANGE_COLUMNS, "run_id")


def refresh_customers(run: Run, as_of: dt.date) -> None:
    """Apply the silver customer changes since the gold table's last update to it."""
    gold = run.before("gold/dim_customers")
    changed = enrich_customers(_silver_changes(run, CUSTOMER, gold), as_of)
    run.write(upsert(gold, changed, "customer_id", gold.columns), "gold/dim_customers")


def refresh_products(run: Run, facts: DataFrame) -> None:
    """Apply the silver product changes to the gold table, priced from running sums instead of all facts."""
    sums = add_product_sums(run.before("gold/product_sums").unionByName(product_sums(facts)))
    gold = run.before("gold/dim_products")
    changed = enrich_products(_silver_changes(run, PRODUCT, gold), run.write(sums, "gold/product_sums"))
    run.write(upsert(gold, changed, "product_id", gold.columns), "gold/dim_products")


def refresh(spark: SparkSession, root: str, landing: str, run: int, as_of: dt.date | None = None) -> int:
    """One full refresh for the files landed since the previous run; returns the number of rows it took.

    Ages are as of today by default. Afterwards the ten tables and both report views show the result by name.
    """
    this = Run.begin(spark, root, run)
    bronze = f"{this.root}/bronze/transactions_raw"
    drain_landing(spark, landing, bronze, f"{this.root}/_checkpoints/bronze", run)
    batch = spark.read.schema(SCHEMAS["bronze/transactions_raw"]).parquet(bronze).where(F.col("run_id") == run).drop("run_id")
    taken, micros = batch.agg(F.count(F.lit(1)), F.unix_micros(F.max("landed_at"))).first()
    if taken:
        batch_ts = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
        with ThreadPoolExecutor(len(MERGED)) as pool:  # the dimensions do not depend on each other
            members = dict(zip(MERGED, pool.map(lambda dim: merge_members(this, dim, batch, batch_ts), MERGED)))
        facts, last_order_id = append_facts(this, batch, members)
        refresh_customers(this, as_of or dt.datetime.now(dt.timezone.utc).date())
        refresh_products(this, facts)
        this.complete(last_order_id)
    show_tables(spark, root)
    return taken


# ---- names ---------------------------------------------------------------------------------

def _place(root: str, table: str, part: str | None, latest: Row | None) -> str:
    """The folder with a table's current rows: one for all runs if it is partitioned, else that of the latest run."""
    folder = f"{root}/{table.replace('.', '/')}"
    return folder if part else f"{folder}/{latest.versions[table.replace('.', '/')] if latest else 'empty'}"


def _create_table(spark: SparkSession, table: str, ddl: str, part: str | None, location: str, latest: Row | None) -> None:
    by = f" PARTITIONED BY ({part})" if part else ""
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet{by} LOCATION '{location}'")
    _find_new_rows(spark, table, latest)


def _find_new_rows(spark: SparkSession, table: str, latest: Row | None) -> None:
    if latest and table == "gold.fact_order":  # the log of the stream that writes it lists the files of the other partitioned table
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def _location(spark: SparkSession, table: str) -> str:
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if described["Type"] != "EXTERNAL":
        raise ValueError(f"{table} is not a table of a warehouse folder")
    return described["Location"].removeprefix("file:")


def _create_missing(spark: SparkSession, root: str, latest: Row | None) -> None:
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root}/{layer}'")
    for layer, name, ddl, part in WAREHOUSE_TABLES:
        table = f"{layer}.{name}"
        if not spark.catalog.tableExists(table):
            _create_table(spark, table, ddl, part, _place(root, table, part, latest), latest)
    for name, query in STORED_VIEWS.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")


def show_tables(spark: SparkSession, root: str) -> None:
    """Make the ten table names and both report views show the current rows of the warehouse at ``root``.

    Only names move; no data is written or deleted.
    """
    root = root.rstrip("/")
    latest = latest_run(spark, root)
    _create_missing(spark, root, latest)
    for layer, name, ddl, part in WAREHOUSE_TABLES:
        table = f"{layer}.{name}"
        location = _place(root, table, part, latest)
        if _location(spark, table) != location.removeprefix("file:"):
            spark.sql(f"DROP TABLE {table}")  # an external table: its files stay
            _create_table(spark, table, ddl, part, location, latest)
        else:
            _find_new_rows(spark, table, latest)


def create_layers(spark: SparkSession, root: str) -> DataFrame:
    """Create the bronze, silver and gold namespaces, the ten typed tables and the report views if absent.

    Existing ones are left as they are. Tables of an existing warehouse show its current rows, so a
    session with an empty catalog finds them again. Returns the catalog listing.
    """
    root = root.rstrip("/")
    _create_missing(spark, root, latest_run(spark, root))
    rows = []
    for layer, name, _, _ in WAREHOUSE_TABLES:
        columns = spark.catalog.listColumns(f"{layer}.{name}")
        rows.append((layer, name, len(columns), ", ".join(f"{c.name} {c.dataType}" for c in columns)))
    return spark.createDataFrame(rows, "layer STRING, table_name STRING, column_count INT, columns STRING")
