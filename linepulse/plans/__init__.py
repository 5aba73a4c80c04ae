"""Batch jobs, grouped by domain. Each takes a SparkSession and the directory containing the input tables."""
