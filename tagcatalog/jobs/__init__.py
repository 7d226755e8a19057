"""Runnable jobs: each reads the tables under a folder and runs one operator with its standard parameters.

Every job has the signature ``job(spark, base_dir) -> DataFrame``. Where the result can be
stated in SQL, a reference query sits beside the job as a ``*_SQL`` constant; the tests run it in
DuckDB over the same Parquet tables and compare.
"""
