"""Predefined batch jobs.

Each job takes a SparkSession and the location of its input tables, and returns a DataFrame. Jobs
that write data also take `output`, which defaults to a temporary directory that lasts for the
lifetime of the application. Jobs listed in a module's `__all__` are exposed through the CLI.
The matching `*_sql` module has DuckDB reference queries that the tests compare results against.
"""
