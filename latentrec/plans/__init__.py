"""End-to-end batch jobs.

Each job takes a SparkSession and an input directory, and returns its result as a DataFrame.
Jobs that write tables accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB reference queries that the tests
use to verify the corresponding job module.
"""
