"""Predefined queries. Each takes ``(spark, data_dir)``, reads Parquet tables from ``data_dir`` and returns a DataFrame.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query provides a straightforward DuckDB
reference implementation. The tests compare the two.
"""
