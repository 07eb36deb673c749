"""A seeded, distributed generator of flat retail transactions.

Every value is a hash of (seed, row id, field), so the same seed gives the same rows under
any partitioning, and each table is a ``spark.range`` split across all tasks. Attribute
values are drawn from the short word lists below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Word lists for generated attributes.
FIRST_NAMES = ["Ada", "Bruno", "Chiara", "Dmitri", "Elena", "Farid", "Greta", "Hiro", "Ines", "Jonas",
               "Kemal", "Lucia", "Mateo", "Nadia", "Oskar", "Priya", "Quentin", "Rosa", "Sven", "Tamar"]
LAST_NAMES = ["Alvarez", "Becker", "Costa", "Dubois", "Eriksen", "Fischer", "Garcia", "Horvat", "Ivanova",
              "Jansen", "Kowalski", "Larsen", "Moreau", "Novak", "Okafor", "Petrov", "Rossi", "Silva", "Tanaka", "Weber"]
MARITAL_STATUSES = ["Single", "Married", "Divorced"]
GENDERS = ["Male", "Female", "Other"]
PRODUCT_WORDS = ["lamp", "kettle", "jacket", "novel", "drill", "puzzle", "serum", "racket", "wiper", "skillet",
                 "blender", "scarf", "sofa", "atlas", "kite", "helmet", "mixer", "boots", "shelf", "tent"]
COMPANY_WORDS = ["Acme", "Borealis", "Cobalt", "Dynamo", "Evergreen", "Fjord", "Granite", "Halcyon", "Ionic", "Juniper"]
COMPANY_SUFFIXES = ["Ltd", "Inc", "Group", "and Sons", "PLC"]
CATEGORIES = ["Electronics", "Clothing", "Furniture", "Books", "Home Appliances", "Toys",
              "Health & Beauty", "Sports Equipment", "Automotive", "Kitchenware"]
STREET_WORDS = ["Main St", "Oak Ave", "Harbor Rd", "Mill Lane", "Station Sq", "Park Blvd", "River Way", "Hill St"]
CITIES = ["Lyon", "Porto", "Graz", "Tampere", "Bergen", "Utrecht", "Ghent", "Brno", "Cork", "Trieste",
          "Malmo", "Kaunas", "Split", "Lodz", "Aarhus", "Bilbao"]
STATES = ["North", "South", "East", "West", "Central", "Coastal", "Highland", "Lakeside"]
COUNTRIES = ["France", "Portugal", "Austria", "Finland", "Norway", "Netherlands", "Belgium", "Czechia",
             "Ireland", "Italy", "Sweden", "Lithuania", "Croatia", "Poland", "Denmark", "Spain"]

_TWO_53 = float(1 << 53)


def uniform(seed: int, field: str, id_col: str = "id") -> Column:
    """A uniform draw in [0, 1) from (seed, field, row id)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), F.col(id_col))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def pick(words: list[str], seed: int, field: str, id_col: str = "id") -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (F.floor(uniform(seed, field, id_col) * len(words)) + 1).cast("int"))


def draw_int(lo: int, hi: int, seed: int, field: str, id_col: str = "id") -> Column:
    """An integer drawn uniformly from lo..hi inclusive."""
    return (F.floor(uniform(seed, field, id_col) * (hi - lo + 1)) + lo).cast("int")


def generate_customers(spark: SparkSession, n: int, seed: int, as_of: dt.date) -> DataFrame:
    """customer_id 1..n with name, marital status, gender and an ISO birthdate (age 18-80)."""
    return spark.range(1, n + 1).select(
        F.col("id").alias("customer_id"),
        F.concat_ws(" ", pick(FIRST_NAMES, seed, "first"), pick(LAST_NAMES, seed, "last")).alias("full_name"),
        pick(MARITAL_STATUSES, seed, "status").alias("marital_status"), pick(GENDERS, seed, "gender").alias("gender"),
        F.date_format(F.date_sub(F.add_months(F.lit(as_of), -18 * 12), draw_int(0, 62 * 365, seed, "age")), "yyyy-MM-dd").alias("birthdate"))


def generate_products(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """product_id 1..n with a code of three letters and five digits, a word, a company and a category."""
    letters = F.concat(*[F.char(draw_int(97, 122, seed, f"code{i}")) for i in range(3)])
    code = F.concat(letters, F.lit("-"), F.lpad(draw_int(0, 99_999, seed, "digits").cast("string"), 5, "0"))
    return spark.range(1, n + 1).select(
        F.col("id").alias("product_id"), code.alias("product_code"), pick(PRODUCT_WORDS, seed, "word").alias("name"),
        F.concat_ws(" ", pick(COMPANY_WORDS, seed, "company"), pick(COMPANY_SUFFIXES, seed, "suffix")).alias("brand"),
        pick(CATEGORIES, seed, "category").alias("category"))


def generate_locations(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """location_id 1..n with a one-line address and independently drawn city, state and country."""
    address = F.concat_ws(", ", F.concat_ws(" ", draw_int(1, 999, seed, "number").cast("string"),
                                            pick(STREET_WORDS, seed, "street")),
                          F.concat(F.lit("Unit "), draw_int(1, 50, seed, "unit").cast("string")))
    return spark.range(1, n + 1).select(
        F.col("id").alias("location_id"), address.alias("address"), pick(CITIES, seed, "city").alias("city"),
        pick(STATES, seed, "state").alias("state"), pick(COUNTRIES, seed, "country").alias("country"))


def generate_orders(spark: SparkSession, n: int, n_dim: int, start: dt.date, seed: int, days: int = 30) -> DataFrame:
    """order_id 1..n with uniform foreign ids, quantity 1-10, amount 20-520 and an unpadded time text."""
    day = F.date_add(F.lit(start), draw_int(0, days - 1, seed, "day"))
    time_text = F.concat_ws(":", draw_int(0, 23, seed, "h").cast("string"), draw_int(0, 59, seed, "m").cast("string"),
                            draw_int(0, 59, seed, "s").cast("string"))
    return spark.range(1, n + 1).select(
        F.col("id").alias("order_id"),
        draw_int(1, n_dim, seed, "product").alias("product_id"), draw_int(1, n_dim, seed, "location").alias("location_id"),
        draw_int(1, n_dim, seed, "customer").alias("customer_id"), draw_int(1, 10, seed, "qty").alias("total_quantity"),
        F.round(uniform(seed, "amount") * 500 + 20, 2).cast("float").alias("total_amount"),
        F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), time_text).alias("order_datetime"))


def generate_transactions(spark: SparkSession, n_orders: int, n_dim: int, start: dt.date, seed: int,
                          as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """The four generator tables, keyed by their source names."""
    return {
        "src_orders": generate_orders(spark, n_orders, n_dim, start, seed),
        "src_customers": generate_customers(spark, n_dim, seed, as_of or start),
        "src_products": generate_products(spark, n_dim, seed),
        "src_locations": generate_locations(spark, n_dim, seed),
    }

