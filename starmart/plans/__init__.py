"""Jobs over the landed feed: warehouse loads, reports, analytics, data-quality checks.

Every job is a function of (spark, data_dir) reading the given tables from ``data_dir``.
"""
