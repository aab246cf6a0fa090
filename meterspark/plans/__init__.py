"""Batch jobs. Each takes a SparkSession and the directory of the fleet's tables, and returns a DataFrame.

Jobs that write output also take a ``target`` directory to publish to.
"""
