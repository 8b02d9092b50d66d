"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)``. Queries that run a job write to a new scratch warehouse and
read the result back. Each module has a matching ``*_sql.py`` with the equivalent DuckDB SQL, used by the tests.
"""
