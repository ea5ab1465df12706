"""Monitoring jobs for portfolio drift and production models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import NUMERIC_FEATURES
from riskloom.operators import calls, drift
from riskloom.operators.features import rename_columns
from riskloom.operators.history import (
    CLOSING_MONTH,
    SNAPSHOT_MONTH,
    roll_forward_with_baseline,
    find_delinquency_episodes,
)
from riskloom.operators.scorecards import Scorecards
from riskloom.plans.inputs import load_scorecard_bins, load_scorecards
from riskloom.sources.tables import read_input


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    snapshot_month: date = SNAPSHOT_MONTH,
    to_month: date = CLOSING_MONTH,
    cards_dir: str = "",
) -> DataFrame:
    """Compute each scorecard feature's population stability index (PSI) between two month ends."""
    bins = load_scorecard_bins(spark, data_dir, cards_dir)
    snapshots = _load_snapshots(spark, data_dir, snapshot_month, to_month)
    stability = drift.feature_stability(
        snapshots, Scorecards.of_bins(bins, NUMERIC_FEATURES)
    )
    join_keys = ["scorecard", "feature"]
    return (
        bins.select(join_keys).distinct().join(stability, join_keys, "left").fillna(0)
    )


def score_band_migration(
    spark: SparkSession,
    data_dir: str,
    snapshot_month: date = SNAPSHOT_MONTH,
    to_month: date = CLOSING_MONTH,
    cards_dir: str = "",
) -> DataFrame:
    """Compute the score band migration matrix between two month ends."""
    snapshots = _load_snapshots(spark, data_dir, snapshot_month, to_month)
    return drift.compute_band_migration(
        snapshots, load_scorecards(spark, data_dir, cards_dir)
    )


def score_stability(
    spark: SparkSession,
    data_dir: str,
    snapshot_month: date = SNAPSHOT_MONTH,
    to_month: date = CLOSING_MONTH,
    cards_dir: str = "",
) -> DataFrame:
    """Aggregate score band migration into one population stability index per scorecard."""
    migration = score_band_migration(
        spark, data_dir, snapshot_month, to_month, cards_dir
    )
    return drift.stability_index(migration, ["scorecard"], "from_band", "to_band").drop(
        "n_unmatched"
    )


def delinquency_episodes(
    spark: SparkSession,
    data_dir: str,
    snapshot_month: date = SNAPSHOT_MONTH,
    to_month: date = CLOSING_MONTH,
) -> DataFrame:
    """List each account's delinquency episodes with their peak severity and cure status."""
    accounts = rename_columns(read_input(spark, data_dir, "accounts"))
    statements = read_input(spark, data_dir, "monthly_statements")
    return find_delinquency_episodes(accounts, statements, snapshot_month, to_month)


def prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose predicted class changes between successive calls to the same model."""
    return calls.find_class_flips(read_input(spark, data_dir, "score_log"))


def approx_scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct accounts scored by each model."""
    return calls.approx_account_coverage(read_input(spark, data_dir, "score_log"))


def _load_snapshots(
    spark: SparkSession, data_dir: str, first: date, last: date
) -> DataFrame:
    accounts = rename_columns(read_input(spark, data_dir, "accounts"))
    statements = read_input(spark, data_dir, "monthly_statements")
    return roll_forward_with_baseline(accounts, statements, first, last)
