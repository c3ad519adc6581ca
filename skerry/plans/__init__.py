"""Batch jobs, grouped by domain.

A job takes a SparkSession and the data directory and returns a DataFrame. Jobs that maintain tables also take an output
directory and return the data they wrote. Jobs are composed of transformations that take and return DataFrames.
"""
