"""Batch jobs.

Every job is a function `job(spark, data_dir, out_dir=None, **settings)`. It reads its input tables from the store at
`data_dir`, writes any output tables to the store at `out_dir` (by default a new directory under the cluster's shared
directory) and returns its main result. Jobs that write nothing have no `out_dir` parameter.

Each `*_sql` module holds DuckDB reference queries that the tests use to verify the corresponding jobs.
"""
