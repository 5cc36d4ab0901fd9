"""Batch jobs.

Every job takes a SparkSession and the location of the raw tables, and returns a DataFrame. Jobs
that write data also take an ``output`` directory, which defaults to a scratch directory.
"""
