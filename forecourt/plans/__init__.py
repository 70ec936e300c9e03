"""Batch jobs.

Every job takes a SparkSession and the directory of the input tables, and returns its result. A job that
writes tables also takes ``out_dir``, which defaults to a scratch directory.
"""
