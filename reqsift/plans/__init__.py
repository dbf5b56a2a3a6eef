"""Batch jobs: each takes a SparkSession and a data directory, and returns its main result.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module is the DuckDB SQL equivalent of its sibling module.
"""
