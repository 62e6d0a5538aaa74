"""Batch jobs. Each takes a SparkSession and the location of the source tables, and returns a DataFrame.

Jobs that write tables also take a ``target`` directory, which defaults to a new scratch directory.
Interval ends are timestamps in stored tables and strings in returned DataFrames.
"""
