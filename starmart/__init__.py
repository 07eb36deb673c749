"""starmart: an incrementally maintained retail star schema on Apache Spark.

Flat order lines land as files, are ingested into a bronze table, split into
customer, product and location dimensions with stable surrogate keys, merged
into audited silver and gold tables with a change feed, and loaded into a
day-partitioned order fact table that feeds the sales reports.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
