"""Declared schemas of the warehouse tables and the three dimension specs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 16 columns of a flat transaction, in bronze order.
BRONZE_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.IntegerType()),
    ("order_datetime", T.TimestampType()),
    ("product_code", T.StringType()),
    ("name", T.StringType()),
    ("brand", T.StringType()),
    ("category", T.StringType()),
    ("total_quantity", T.IntegerType()),
    ("total_amount", T.FloatType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("country", T.StringType()),
    ("full_name", T.StringType()),
    ("marital_status", T.StringType()),
    ("gender", T.StringType()),
    ("birthdate", T.DateType()),
]
BRONZE_COLUMNS = [n for n, _ in BRONZE_FIELDS]
BRONZE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BRONZE_FIELDS])

# Bronze rows as landed: the 16 columns plus the file they came from and its arrival time.
FILE_COLUMNS = ["source_file", "landed_at"]
LANDED_COLUMNS = BRONZE_COLUMNS + FILE_COLUMNS
LANDED_SCHEMA = T.StructType(
    list(BRONZE_SCHEMA.fields)
    + [T.StructField("source_file", T.StringType(), True), T.StructField("landed_at", T.TimestampType(), True)]
)


@dataclass(frozen=True)
class Dimension:
    """A dimension: its natural key (the whole attribute tuple) and its surrogate key."""

    name: str
    key: str
    attributes: tuple[str, ...]
    types: tuple[T.DataType, ...]

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes]


CUSTOMER = Dimension(
    "customer", "customer_key", ("full_name", "marital_status", "gender", "birthdate"),
    (T.StringType(), T.StringType(), T.StringType(), T.DateType()),
)
PRODUCT = Dimension(
    "product", "product_key", ("product_code", "name", "brand", "category"),
    (T.StringType(),) * 4,
)
GEO = Dimension(
    "geo", "geo_key", ("address", "city", "state", "country"),
    (T.StringType(),) * 4,
)
DIMENSIONS = (CUSTOMER, PRODUCT, GEO)

AUDIT_COLUMNS = ["created_at", "updated_at"]
CHANGE_COLUMNS = ["_change_type", "_commit_version", "_commit_timestamp"]

FACT_COLUMNS = [
    "order_id", "order_datetime", "order_date", "product_key", "customer_key", "geo_key",
    "total_quantity", "total_amount",
]


def _ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"{n} {t}" for n, t in fields)


# The ten warehouse tables: layer, name, column DDL and partition columns.
WAREHOUSE_TABLES: list[tuple[str, str, str, str | None]] = [
    ("bronze", "transactions_raw", _ddl([(n, t.simpleString().upper()) for n, t in BRONZE_FIELDS]
                                        + [("source_file", "STRING"), ("landed_at", "TIMESTAMP"), ("run_id", "BIGINT")]), "run_id"),
    ("bronze", "customer_raw", "customer_key BIGINT, full_name STRING, marital_status STRING, gender STRING, birthdate DATE", None),
    ("bronze", "product_raw", "product_key BIGINT, product_code STRING, name STRING, brand STRING, category STRING", None),
    ("bronze", "geo_raw", "geo_key BIGINT, address STRING, city STRING, state STRING, country STRING", None),
    ("silver", "dim_customer_raw", "customer_key BIGINT, full_name STRING, marital_status STRING, gender STRING, "
                                   "birthdate DATE, created_at TIMESTAMP, updated_at TIMESTAMP", None),
    ("silver", "dim_products_raw", "product_key BIGINT, product_code STRING, name STRING, brand STRING, category STRING, "
                                   "created_at TIMESTAMP, updated_at TIMESTAMP", None),
    ("gold", "dim_geo", "geo_key BIGINT, address STRING, city STRING, state STRING, country STRING, "
                        "created_at TIMESTAMP, updated_at TIMESTAMP", None),
    ("gold", "dim_customers", "customer_id BIGINT, first_name STRING, last_name STRING, marital_status STRING, "
                              "gender STRING, birthdate DATE, age INT, age_group STRING, updated_at TIMESTAMP", None),
    ("gold", "dim_products", "product_id BIGINT, product_code STRING, name STRING, brand STRING, category STRING, "
                             "product_cost FLOAT, updated_at TIMESTAMP", None),
    ("gold", "fact_order", "order_id BIGINT, order_datetime TIMESTAMP, product_key BIGINT, customer_key BIGINT, "
                           "geo_key BIGINT, total_quantity INT, total_amount FLOAT, order_date DATE, run_id BIGINT", "order_date, run_id"),
]
