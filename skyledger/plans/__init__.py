"""Batch jobs.

Each job takes a SparkSession and the input data directory and returns a DataFrame. Jobs that write tables also
take an output directory, ``out``: rerun with the same directory to resume or update the existing output.

Jobs that can be expressed in SQL have an equivalent DuckDB query in ``<job>.sql`` next to their module.
"""
