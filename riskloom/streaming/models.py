"""Streaming jobs that update production model metrics as scoring calls and outcomes arrive."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.calls import compute_daily_metrics
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.stored import VersionedTable
from riskloom.sources.tables import stream_input
from riskloom.streaming.outcomes import (
    ConfusionCounts,
    SignalLog,
    compute_count_deltas,
    signals,
)
from riskloom.streaming.sinks import (
    AVAILABLE_NOW,
    PartitionedEventLog,
    TriggerConfig,
    for_each_batch,
    run_streams,
    writer,
)


def stream_daily_score_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each model's daily calls, failures and mean prediction in ``daily_scores``.

    Calls are deduplicated into ``distinct_calls``, and each micro-batch recomputes the metrics for
    the dates it contains.
    """
    calls = stream_input(spark, data_dir, "score_log", pace.files_per_batch).selectExpr(
        "score_id", "model_name", "prob", "date(scored_at) AS score_date"
    )
    output_folder = resolve_output_folder(spark, out_dir)
    call_log = PartitionedEventLog(
        output_folder / "distinct_calls", calls.schema, "score_id", "score_date"
    )
    metrics_table = VersionedTable(
        output_folder / "daily_scores", ["model_name", "score_date"]
    )

    def upsert_daily_metrics(batch: DataFrame, _batch_id: int) -> None:
        metrics_table.merge(compute_daily_metrics(call_log.add(batch)))

    run_streams(
        for_each_batch(
            writer(calls, output_folder, "daily_scores", pace), upsert_daily_metrics
        )
    )
    return (
        metrics_table.read()
        if metrics_table.exists()
        else compute_daily_metrics(call_log.read())
    )


def stream_confusion_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match predictions to outcomes that arrive weeks later and update ``confusion_counts``."""
    output_folder = resolve_output_folder(spark, out_dir)
    events = signals(
        stream_input(spark, data_dir, "score_log", pace.files_per_batch),
        stream_input(spark, data_dir, "outcome_reports", pace.files_per_batch),
    )
    signal_log = SignalLog(output_folder / "signals")
    counts = ConfusionCounts(output_folder / "confusion_counts")
    deltas = compute_count_deltas(signal_log.stream(pace.files_per_batch))
    signals_writer = for_each_batch(
        writer(events, output_folder, "signals", pace), signal_log.append
    )
    counts_writer = for_each_batch(
        writer(deltas, output_folder, "confusion_counts", pace), counts.apply
    )
    if pace.interval:
        run_streams(signals_writer, counts_writer)
    else:
        run_streams(signals_writer)
        run_streams(counts_writer)
    return counts.read()
