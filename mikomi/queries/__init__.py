"""Predefined queries with default settings, each a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables (see :mod:`mikomi.sources.tables`). A query that publishes
files writes to a new directory under ``spark.checkpoint.dir``; call its job in :mod:`mikomi.plans`
or :mod:`mikomi.streaming` to set the output path. Where a query can be expressed in SQL, the sibling
module ``<area>_sql`` provides a DuckDB reference query, and the tests compare the two.
"""
