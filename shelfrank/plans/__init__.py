"""Batch jobs. Each takes a SparkSession and the source data directory and returns its result."""
