"""Streaming jobs that incrementally update stored tables as files arrive in a data folder.

Each job takes ``(spark, data_dir)``, processes all available input and returns its output table.
A rerun with the same ``out_dir`` resumes from the checkpoint. Pass a ``TriggerConfig`` with an
interval to keep the job running.

There are no watermarks, because corrections must be applied however late they arrive. State has a
fixed size per account and is stored in RocksDB. Events are not kept in state: they are deduplicated
against stored tables, and each micro-batch reads only the partitions for its own dates.
"""
