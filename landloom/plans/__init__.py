"""Batch jobs over the region and city tables.

Every job takes a SparkSession and the directory of the input tables, and returns a DataFrame.
Jobs that write output also take ``out_dir``, which defaults to a new directory inside the shared
checkpoint directory.
"""
