"""Batch jobs.

Every job takes a SparkSession and a data directory and returns its result as a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each job module has a matching ``*_sql`` module with equivalent DuckDB
queries, and the tests compare their results.
"""
