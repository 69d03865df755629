"""Predefined batch jobs.

Each job takes a SparkSession and the input data directory, and returns its result. Jobs that write
tables also take ``output_dir``, which defaults to a new subdirectory of the shared directory.
"""
