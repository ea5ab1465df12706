"""Credit-risk analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` work on DataFrames,
``sources`` reads and writes tables, and ``plans``, ``workflow`` and ``streaming`` compose them
into jobs.
"""

__version__ = "0.1.0"
