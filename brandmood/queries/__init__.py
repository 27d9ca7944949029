"""Predefined queries over a directory of input tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. ``data_dir`` contains one Parquet file or directory per
table, named ``<table>.parquet``. Queries that run a job write its tables to a new directory under
``spark.checkpoint.dir`` and read the result back. Each ``*_sql`` module defines the equivalent DuckDB SQL for the
matching query module, which the tests use as a reference.
"""
