"""App-store review analytics on Apache Spark.

* ``functions``: column expressions for text, dates, numbers and JSON payloads.
* ``operators``: ``DataFrame -> DataFrame`` transformations that clean, score, tag and aggregate reviews.
* ``plans``: skew-tolerant joins, rankings and lookups used by the operators.
* ``sources``: Parquet, CSV, JSON and JDBC readers and writers.
* ``jobs``: batch entry points that read from and write to paths.
* ``streaming``: Structured Streaming equivalents of the batch jobs.
* ``queries``: predefined analyses over a directory of the standard tables.
"""

__version__ = "0.1.0"
