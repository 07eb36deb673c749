"""Customer identity resolution: link members that are likely one person.

Two members are linked when their normalized names and birthdates are equal, or their
normalized names and genders are equal and they bought at a common location. Identities are
the connected components of these links, found by iterative label propagation over
DataFrames: each member starts with itself as label and repeatedly takes the smallest label
among its neighbours until no label changes. Members are numbered in their own order, so rounds
move short numbers and the smallest number names the smallest member. Links only join members of
a shared (name, birthdate) or (name, gender, location) block; the links and each round's labels
are written out once.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import normalized_name
from starmart.operators.keys import number_rows
from starmart.plans.feed import CUSTOMER_COLS, GEO_COLS, facts
from starmart.session import new_run_dir


def number_members(f: DataFrame) -> DataFrame:
    """The distinct complete customers, numbered in ascending order of their columns as ``member``."""
    return number_rows(f.where("has_customer").select(*CUSTOMER_COLS).distinct(), "member", CUSTOMER_COLS)


def link_edges(f: DataFrame, members: DataFrame) -> DataFrame:
    """Undirected links (src, dst) between numbers of distinct members."""
    named = members.withColumn("norm", normalized_name("full_name"))
    # Block 1: same normalized name and birthdate. Each member links to the block's smallest,
    # which connects the block without forming every pair.
    by_birth = Window.partitionBy("norm", "birthdate").orderBy("member")
    e1 = named.select(F.col("member").alias("src"), F.first("member").over(by_birth).alias("dst"))
    # Block 2: same normalized name and gender, and a common complete location. Only the orders of
    # members who share name and gender with another one can link anything.
    by_name = Window.partitionBy("norm", "gender")
    namesakes = named.select("member", *CUSTOMER_COLS, F.min("member").over(by_name).alias("_low"),
                             F.max("member").over(by_name).alias("_high")).where("_low < _high").drop("_high")
    visits = f.where("has_customer AND has_location").select(*CUSTOMER_COLS, *GEO_COLS).join(namesakes, CUSTOMER_COLS)
    by_place = Window.partitionBy("_low", *GEO_COLS).orderBy("member")
    e2 = visits.select(F.col("member").alias("src"), F.first("member").over(by_place).alias("dst"))
    edges = e1.unionByName(e2).where(F.col("src") != F.col("dst")).distinct()
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, work: str) -> DataFrame:
    """Smallest-label propagation: returns (node, label) with label the component's minimum node."""
    labels = nodes.select(F.col("node"), F.col("node").alias("label"))
    labels.write.mode("overwrite").parquet(f"{work}/0")
    labels = spark.read.parquet(f"{work}/0")
    for i in itertools.count(1):
        offered = edges.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
        new = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"))
        new.write.mode("overwrite").parquet(f"{work}/{i}")
        new = spark.read.parquet(f"{work}/{i}")
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if not changed:
            return labels


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete customer member with its identity's representative and size."""
    f, work = facts(spark, data_dir), new_run_dir(spark, "identity")
    members = number_members(f)
    link_edges(f, members).write.parquet(f"{work}/links")
    edges = spark.read.parquet(f"{work}/links")
    linked = connected_components(spark, edges.select(F.col("src").alias("node")).distinct(), edges, work)
    labels = members.join(linked.withColumnRenamed("node", "member"), "member", "left").withColumn("label", F.coalesce("label", "member"))
    groups = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    heads = members.select(F.col("member").alias("label"), *[F.col(c).alias(f"rep_{c}") for c in CUSTOMER_COLS])
    return labels.join(groups.join(heads, "label"), "label").select(
        *CUSTOMER_COLS, *[f"rep_{c}" for c in CUSTOMER_COLS], "component_size")
