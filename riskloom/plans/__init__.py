"""Batch jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
