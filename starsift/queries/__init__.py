"""Built-in analyses. Each takes a SparkSession and a folder of the standard tables, and returns a DataFrame.

The input folder is never modified; any output is written to a new scratch folder under ``spark.checkpoint.dir``.
Each module has a ``*_sql`` counterpart with equivalent DuckDB queries, which the tests use as a reference.
"""
