"""Preparing text corpora for language-model training: filtering, deduplication, scoring and mixing.

Each module holds one operator with a general interface (any DataFrame with an id and a text
column) and one query function ``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
