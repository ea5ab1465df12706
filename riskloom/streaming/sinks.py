"""Idempotent streaming sinks that tolerate micro-batch replay after a restart."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskloom.operators.lookups import local_table, collect_parameter_rows
from riskloom.session import checkpoint
from riskloom.sources.folders import Folder
from riskloom.sources.stored import IS_DELETED, VersionedTable

POLL_SECONDS = 1

# State holds a row per account, so use RocksDB to keep it on disk rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_CALLBACK_SETUP_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one, it
    processes the files available at startup and terminates. ``files_per_batch`` splits a backlog
    into micro-batches, so that a restart reprocesses at most one of them.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = TriggerConfig()


def writer(
    stream: DataFrame, out: Folder, name: str, pace: TriggerConfig
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to ``<out>/checkpoints/<name>``.

    Also applies any ``STATE_STORE_DEFAULTS`` that are not already set on the session.
    """
    conf = stream.sparkSession.conf
    for conf_key, default in STATE_STORE_DEFAULTS.items():
        conf.set(conf_key, conf.get(conf_key, default))
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    checkpoint_path = (out / "checkpoints" / name).path
    return stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def for_each_batch(
    stream_writer: DataStreamWriter, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``foreachBatch`` under a lock, since its first call in a process is not thread-safe."""
    with _CALLBACK_SETUP_LOCK:
        return stream_writer.foreachBatch(process_batch)


class AppendSink:
    """Append-only Parquet sink. Spark's file sink metadata log guarantees exactly-once output."""

    def __init__(self, stream: DataFrame, out: Folder, name: str, pace: TriggerConfig):
        self._schema = stream.schema
        self._folder = out / name
        self.writer = (
            writer(stream, out, name, pace)
            .format("parquet")
            .option("path", self._folder.path)
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches."""
        return self._folder.spark.read.schema(self._schema).parquet(self._folder.path)


class PartitionedEventLog:
    """A Parquet event table, partitioned by date and deduplicated on ``key``.

    Duplicates of an event share its date, so adding a batch reads only that batch's partitions.
    Replaying a batch, even after a partial write, appends only the missing events.
    """

    def __init__(self, folder: Folder, schema: StructType, key: str, date_column: str):
        self._folder = folder
        self._schema = schema
        self._key = key
        self._date_column = date_column

    def add(self, batch_df: DataFrame) -> DataFrame:
        """Append the batch's new events and return all events in its date partitions."""
        events = checkpoint(batch_df.distinct())
        date_rows = collect_parameter_rows(
            events.select(self._date_column).distinct(), "dates"
        )
        dates = [day for (day,) in date_rows]
        new_events = events.join(self._of_dates(dates), self._key, "left_anti")
        event_writer = new_events.hint(
            "rebalance", self._date_column
        ).write.partitionBy(self._date_column)
        event_writer.parquet(self._folder.path, "append")
        return self._of_dates(dates)

    def read(self) -> DataFrame:
        """Return all events."""
        return self._scan([self._folder])

    def _of_dates(self, dates: Sequence[date]) -> DataFrame:
        return self._scan(
            [self._folder / f"{self._date_column}={day}" for day in dates]
        )

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        spark = self._folder.spark
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return local_table(spark, [], self._schema)
        return (
            spark.read.schema(self._schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )


class MergeSink:
    """Merges the changed rows of a streaming aggregate into a ``VersionedTable``.

    Each micro-batch holds the new values for its keys rather than deltas, so merges are idempotent.
    """

    def __init__(
        self,
        stream: DataFrame,
        out: Folder,
        name: str,
        keys: list[str],
        pace: TriggerConfig,
    ):
        self._schema = stream.drop(IS_DELETED).schema
        self._table = VersionedTable(out / name, keys)
        self.writer = for_each_batch(
            writer(stream, out, name, pace).outputMode("update"),
            lambda batch_df, _batch_id: self._table.merge(batch_df),
        )

    def read(self) -> DataFrame:
        """Return the current table, which is empty until the first micro-batch."""
        if self._table.exists():
            return self._table.read()
        return local_table(self._table.folder.spark, [], self._schema)


def run_streams(*writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all terminate. If one fails, stop the others."""
    queries: list[StreamingQuery] = []
    try:
        for stream_writer in writers:
            queries.append(stream_writer.start())
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
