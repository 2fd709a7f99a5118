"""Batch jobs.

Every job takes a SparkSession and a directory of ``<table>.parquet`` inputs, and returns a DataFrame.
Jobs that write output also take an ``output_dir``, which defaults to a new directory in the shared
scratch space.
"""
