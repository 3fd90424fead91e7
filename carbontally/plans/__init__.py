"""Predefined queries that take ``(spark, data_dir)`` and connect a data directory's tables to operators and jobs.

Queries that write also take ``out``, which defaults to a new directory under ``spark.checkpoint.dir``.
Given the same ``out`` again, they resume or rerun safely. Each ``*_sql`` module holds reference DuckDB SQL
for the queries in the corresponding module, and the tests compare the results.
"""
