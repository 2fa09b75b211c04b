"""Ready-to-run queries that take a SparkSession and a data folder and return a DataFrame.

Queries that can be expressed in SQL have a DuckDB reference query named ``<NAME>_SQL``. The
reference SQL is written independently of the Spark code, and the tests compare their results.
"""
