"""Predefined queries over a folder containing the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist data write to
a new folder in the shared workspace. Each ``<name>_sql`` module holds DuckDB reference SQL for the
queries in ``<name>`` that can be expressed in SQL; the tests compare the results of both.
"""
