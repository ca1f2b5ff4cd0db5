"""Batch jobs.

A function whose first arguments are ``(spark, data_dir)`` is a job: it reads its input tables,
writes any outputs and returns its result. The other functions are composable DataFrame
transformations. Each ``*_sql`` module is a DuckDB SQL reference implementation of the
corresponding PySpark module, which the tests use as an independent check.
"""
