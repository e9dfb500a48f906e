"""Predefined reports and jobs that run on a directory of the standard tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write data also take `output`, the
directory to publish to, which defaults to a new directory under `spark.checkpoint.dir`. Where a result can be
expressed in SQL, the equivalent DuckDB query follows the function, and the tests compare the two.
"""
