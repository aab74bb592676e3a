"""Spark jobs for the delivery study.

A job is a function ``job(spark, data_dir, **options)`` that reads the Parquet tables in `data_dir`
and returns a DataFrame; the few that read raw JSON files take an `input_dir`. Jobs that write
output accept an optional output directory and default to a new scratch directory.

Each ``<name>_sql`` module contains DuckDB SQL reference queries for the jobs in ``<name>``. The
tests compare the results of the two implementations.
"""
