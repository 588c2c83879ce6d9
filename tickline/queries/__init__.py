"""Predefined queries over a directory of Parquet tables, each a function of `(spark, data_dir)`.

Queries that write tables, models or reports also take `out_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. The `*_sql` modules contain equivalent DuckDB SQL,
which the tests use as the reference implementation.
"""
