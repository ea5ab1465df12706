"""Batch jobs that read from a data directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that save tables or models also
take ``out_dir``, which defaults to a new directory under the session's shared directory. Each
module has a companion ``_sql`` module with the DuckDB reference queries it is tested against.
"""
