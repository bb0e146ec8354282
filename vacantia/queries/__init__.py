"""Predefined queries over a data directory (see ``sources.tables``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The directory is never modified:
jobs that write run on a copy in scratch space, so these queries are a safe way to try them out.

Queries that can be expressed in SQL have a matching ``<NAME>_SQL`` constant in the DuckDB dialect.
The tests use it as an independent reference implementation.
"""
