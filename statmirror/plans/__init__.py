"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each module has a companion `*_sql.py` with DuckDB reference queries that
the tests compare the job results against.
"""
