"""Predefined queries over a directory of Parquet tables, which are described in the README.

Each query takes `(spark, tables_dir)` and returns a DataFrame. Queries that write a table or listing
also take an output `path`, which must not exist and defaults to a new directory under
`spark.checkpoint.dir`.

Most queries have a matching `*_SQL` constant: a reference implementation in DuckDB SQL that is not
optimized for scale. It defines the expected result, and the tests validate the query against it.
"""
