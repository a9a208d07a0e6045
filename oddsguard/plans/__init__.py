"""Predefined queries, grouped by subject.

Each takes a SparkSession and a directory of captured data and returns a DataFrame. Queries that run a job write
to a new directory under spark.checkpoint.dir and return the output read back from it. Where possible, an
equivalent plain SQL definition is stored alongside the query; see `definitions`.
"""
