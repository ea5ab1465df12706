"""Streaming jobs that update features, decisions and the watchlist as account data arrives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import BEHAVIOUR_FEATURES
from riskloom.functions.risk import STANDARD_SCALE, is_approved, probability
from riskloom.operators.changes import watchlist_changes
from riskloom.operators.features import build_account_features, rename_columns
from riskloom.operators.history import SNAPSHOT_MONTH, build_rolling_history
from riskloom.operators.latest import get_latest_records
from riskloom.plans.inputs import PRODUCTION_SCORECARD, create_empty_df, load_scorecard
from riskloom.sources.exports import (
    LINE_ORDER,
    parse_lines,
    get_rejected_lines,
    get_valid_lines,
)
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.tables import stream_input
from riskloom.streaming.sinks import (
    AVAILABLE_NOW,
    AppendSink,
    PartitionedEventLog,
    MergeSink,
    TriggerConfig,
    for_each_batch,
    run_streams,
    writer,
)


def stream_exports_to_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Compute features from incoming export files and upsert them into ``export_features``.

    A late-arriving file never overwrites an account's row from a newer file. Invalid lines are
    appended to ``export_quarantine`` with their rejection reason.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    parsed = parse_lines(
        stream_input(spark, data_dir, "account_lines", pace.files_per_batch)
    )
    features = build_account_features(get_valid_lines(parsed)).selectExpr(
        "id", *LINE_ORDER, "label", *BEHAVIOUR_FEATURES
    )
    features_sink = MergeSink(
        get_latest_records(features, ["id"], LINE_ORDER),
        output_folder,
        "export_features",
        ["id"],
        pace,
    )
    quarantine_sink = AppendSink(
        get_rejected_lines(parsed), output_folder, "export_quarantine", pace
    )
    run_streams(features_sink.writer, quarantine_sink.writer)
    return features_sink.read()


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    scorecard: str = PRODUCTION_SCORECARD,
) -> DataFrame:
    """Score each non-closure update and append its decision to ``update_decisions`` once."""
    model = load_scorecard(spark, data_dir, scorecard)
    if model is None:
        return create_empty_df(
            spark,
            "update_id bigint, id bigint, prob double, score double, is_approved boolean",
        )
    updates = stream_input(spark, data_dir, "account_updates", pace.files_per_batch)
    features = build_account_features(updates.where("NOT is_closed"))
    predictions = features.select(
        "update_id", "id", "changed_at", model.log_odds().alias("log_odds")
    )
    score = STANDARD_SCALE.score(F.col("log_odds"))
    decisions = predictions.select(
        "update_id",
        "id",
        probability(F.col("log_odds")).alias("prob"),
        score.alias("score"),
        is_approved(score).alias("is_approved"),
        F.col("changed_at").cast("date").alias("change_date"),
    )
    output_folder = resolve_output_folder(spark, out_dir)
    decision_log = PartitionedEventLog(
        output_folder / "update_decisions", decisions.schema, "update_id", "change_date"
    )
    decisions_writer = writer(decisions, output_folder, "update_decisions", pace)
    run_streams(
        for_each_batch(
            decisions_writer, lambda batch, _batch_id: decision_log.add(batch)
        )
    )
    return decision_log.read().drop("change_date")


def stream_watchlist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the ``watchlist`` table as accounts change, open and close."""
    changes = watchlist_changes(
        stream_input(spark, data_dir, "accounts"),
        stream_input(spark, data_dir, "account_updates", pace.files_per_batch),
    )
    sink = MergeSink(
        changes, resolve_output_folder(spark, out_dir), "watchlist", ["id"], pace
    )
    run_streams(sink.writer)
    return sink.read()


def stream_statement_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    snapshot_month: date = SNAPSHOT_MONTH,
) -> DataFrame:
    """Update the ``rolling_features`` table as statements and restatements arrive.

    The first micro-batch loads the accounts into streaming state, so later ones do not reread them.
    """
    history = build_rolling_history(
        rename_columns(stream_input(spark, data_dir, "accounts")),
        stream_input(spark, data_dir, "monthly_statements", pace.files_per_batch),
        snapshot_month,
    )
    features = history.selectExpr("id", "latest_month", *BEHAVIOUR_FEATURES)
    sink = MergeSink(
        features,
        resolve_output_folder(spark, out_dir),
        "rolling_features",
        ["id"],
        pace,
    )
    run_streams(sink.writer)
    return sink.read()
