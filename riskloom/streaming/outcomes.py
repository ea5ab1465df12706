"""Confusion matrix counts, updated incrementally from predictions, outcomes and their corrections.

A stream-stream join cannot retract rows it has emitted, so each account's latest signals (its
outcome and one prediction per model) are stored as keyed state. Each micro-batch subtracts its
accounts' previous contributions and adds their new ones, leaving other accounts unchanged.

Spark does no partial aggregation before a stateful operator. An upstream query therefore
deduplicates each micro-batch to the latest signals, so that a hot account cannot overload a task.
"""

import sys
from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.functions.aggregates import f1_score
from riskloom.functions.risk import predicted_class
from riskloom.operators.calls import filter_successful_account_calls
from riskloom.operators.changes import filter_valid_reports
from riskloom.operators.classification import CONFUSION_CELLS
from riskloom.operators.latest import get_latest_records
from riskloom.operators.lookups import local_table
from riskloom.session import checkpoint
from riskloom.sources.folders import Folder
from riskloom.sources.stored import VersionedTable

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGNAL_KEYS = ["id", "is_outcome", "model_name"]
SIGNAL_ORDER = ["given_at", "event_id"]
SIGNAL_SCHEMA = "id bigint, is_outcome boolean, model_name string, given_at bigint, event_id bigint, is_bad int"
COUNT_COLUMNS = [*CONFUSION_CELLS, "n_pending"]
COUNTS_SCHEMA = ", ".join(
    ["model_name string", *(f"{name} bigint" for name in COUNT_COLUMNS)]
)

# Accounts whose ids differ only in this many low-order bits share one state row and Python call.
STATE_BLOCK_BITS = 7

_CELL_BY_CLASSES = {classes: name for name, classes in CONFUSION_CELLS.items()}


def signals(calls: DataFrame, reports: DataFrame) -> DataFrame:
    """Union predictions and outcomes into a common schema of timestamped ``is_bad`` signals."""
    predictions = filter_successful_account_calls(calls).select(
        "id",
        F.lit(False).alias("is_outcome"),
        "model_name",
        _to_microseconds("scored_at").alias("given_at"),
        F.col("score_id").alias("event_id"),
        predicted_class(F.col("prob")).alias("is_bad"),
    )
    outcomes = filter_valid_reports(reports).select(
        "id",
        F.lit(True),
        F.lit(""),
        _to_microseconds("reported_at"),
        "report_id",
        "defaulted",
    )
    return predictions.union(outcomes)


class SignalLog:
    """Append-only log of each micro-batch's latest signals. Duplicates do not affect the counts."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def append(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Append the latest record per key from a micro-batch of ``signals``."""
        get_latest_records(batch_df, SIGNAL_KEYS, SIGNAL_ORDER).write.parquet(
            self._folder.path, "append"
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        """Read the log as a stream of existing and future signals."""
        spark = self._folder.spark
        local_table(spark, [], SIGNAL_SCHEMA).write.parquet(self._folder.path, "ignore")
        reader = spark.readStream.schema(SIGNAL_SCHEMA)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            self._folder.path
        )


def compute_count_deltas(signal_stream: DataFrame) -> DataFrame:
    """Return a stream of each micro-batch's count deltas (``change``) by model and ``cell``."""
    keyed_stream = signal_stream.withColumn(
        "block", F.shiftright("id", STATE_BLOCK_BITS)
    )
    return keyed_stream.groupBy("block").applyInPandasWithState(
        _update_count_state,
        "model_name string, cell string, change bigint",
        f"signals array<struct<{SIGNAL_SCHEMA}>>",
        "append",
        GroupStateTimeout.NoTimeout,
    )


class ConfusionCounts:
    """Persisted running totals of the deltas from ``compute_count_deltas``."""

    def __init__(self, folder: Folder):
        self._table = VersionedTable(folder)

    def apply(self, deltas: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's deltas, unless they were already applied before a restart."""
        # Evaluate the batch even on replay, because that is what commits its state.
        pivoted = (
            deltas.groupBy("model_name")
            .pivot("cell", COUNT_COLUMNS)
            .sum("change")
            .fillna(0)
        )
        model_deltas = checkpoint(pivoted)
        stored_counts = self._stored()
        if stored_counts.where(F.col("batch_id") == batch_id).isEmpty():
            totals = (
                stored_counts.select("model_name", *COUNT_COLUMNS)
                .unionByName(model_deltas)
                .groupBy("model_name")
                .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
            )
            f1 = f1_score(F.col("n_true_pos"), F.expr("n_false_pos + n_false_neg"))
            self._table.replace(
                totals.withColumns({"f1": f1, "batch_id": F.lit(batch_id)})
            )

    def read(self) -> DataFrame:
        """Return each model's confusion counts, pending outcome count and F1 score."""
        return self._stored().drop("batch_id")

    def _stored(self) -> DataFrame:
        if self._table.exists():
            return self._table.read()
        schema = f"{COUNTS_SCHEMA}, f1 double, batch_id int"
        return local_table(self._table.folder.spark, [], schema)


def _to_microseconds(column: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch microseconds, regardless of session time zone."""
    seconds = f"CAST({column} - TIMESTAMP_NTZ '1970-01-01' AS decimal(20, 6))"
    return F.expr(f"bigint({seconds} * 1000000)")


def _update_count_state(
    _block: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    n_keys = len(SIGNAL_KEYS)
    latest_signals = (
        {row[:n_keys]: row[n_keys:] for row in state.get[0]} if state.exists else {}
    )
    previous_counts = _count_confusion_cells(latest_signals)
    for batch in batches:
        for row in zip(
            *[batch[name].tolist() for name in (*SIGNAL_KEYS, *SIGNAL_ORDER, "is_bad")]
        ):
            latest_signals[row[:n_keys]] = max(
                row[n_keys:], latest_signals.get(row[:n_keys], ())
            )
    state.update(([(*key, *signal) for key, signal in latest_signals.items()],))
    deltas = _count_confusion_cells(latest_signals)
    deltas.subtract(previous_counts)
    rows = [(*cell_key, delta) for cell_key, delta in deltas.items() if delta]
    if rows:
        yield pd.DataFrame(rows, columns=["model_name", "cell", "change"])


def _count_confusion_cells(latest: Mapping[tuple, tuple]) -> Counter:
    """Count accounts by model and confusion matrix cell, given their latest signals."""
    labels = {
        account_id: signal[-1]
        for (account_id, is_outcome, _), signal in latest.items()
        if is_outcome
    }
    return Counter(
        (
            model_name,
            _CELL_BY_CLASSES.get((labels.get(account_id), signal[-1]), "n_pending"),
        )
        for (account_id, is_outcome, model_name), signal in latest.items()
        if not is_outcome
    )
