"""Predefined queries. Each takes a session and a directory of raw tables and returns a DataFrame.

Queries that wrap a job or a stream run it to completion in a new directory under
``spark.checkpoint.dir`` and return its output. To keep the output, call the job directly.

Each ``*_sql`` module reimplements its sibling module's queries in plain DuckDB SQL for the tests.
"""
