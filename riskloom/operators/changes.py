"""Account updates and outcome reports, which may be late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.risk import APPROVAL_LINE, is_approved, is_high_risk
from riskloom.operators.features import build_account_features
from riskloom.operators.latest import get_latest_records
from riskloom.operators.lookups import LookupTable

UPDATE_ORDER = ("changed_at", "update_id")
REPORT_ORDER = ("reported_at", "report_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each account's latest update, which either replaces or closes the account."""
    return get_latest_records(updates, ["id"], UPDATE_ORDER)


def apply_updates(raw_accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates with their ``last_update_id`` and drop closed accounts."""
    latest = get_latest_updates(updates).withColumnRenamed(
        "update_id", "last_update_id"
    )
    upserts = latest.where("NOT is_closed").select(
        *raw_accounts.columns, "last_update_id"
    )
    unchanged = raw_accounts.join(latest, "id", "left_anti")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def with_null_update_order(snapshot: DataFrame) -> DataFrame:
    """Add null ``UPDATE_ORDER`` columns so that snapshot rows sort before every update."""
    return snapshot.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS update_id",
    )


def score_updates(updates: DataFrame, score: Column) -> DataFrame:
    """Score each account's latest update. The ``score`` is not meaningful for closed accounts."""
    updated_accounts = build_account_features(get_latest_updates(updates))
    return updated_accounts.select(
        "id", score.alias("score"), *UPDATE_ORDER, "is_closed"
    )


def score_changes(
    accounts: DataFrame,
    rescored: DataFrame,
    score: Column,
    cutoff: float = APPROVAL_LINE,
) -> DataFrame:
    """Compare the output of ``score_updates`` with those accounts' previous scores.

    ``accounts`` must include features. It is scored in the scan, so only id and score are shuffled.
    """
    old_scores = accounts.select("id", score.alias("old_score"))
    new_scores = rescored.selectExpr("id", "if(is_closed, NULL, score) AS new_score")
    old, new = F.col("old_score"), F.col("new_score")
    change_kind = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    crossed_cutoff = F.coalesce(
        is_approved(old, cutoff) != is_approved(new, cutoff), F.lit(False)
    )
    return (
        new_scores.join(old_scores, "id", "left")
        .where(old.isNotNull() | new.isNotNull())
        .select(
            "id",
            change_kind.alias("change_kind"),
            old,
            new,
            crossed_cutoff.alias("crossed_line"),
        )
    )


def watchlist_changes(raw_accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the watchlist state of each account that was initially listed or later updated.

    ``is_deleted`` flags accounts that do not currently qualify, and ``is_new`` those that were not
    initially listed. This uses a single aggregation by account, so both inputs may be streams.
    """
    ratio_cols = ["utilization", "repay_ratio"]
    high_risk = build_account_features(raw_accounts).where(is_high_risk())
    initial_entries = high_risk.selectExpr(
        "id", "true AS was_listed", "true AS is_listed", *ratio_cols
    )
    updated_entries = build_account_features(updates).select(
        "id",
        *UPDATE_ORDER,
        (is_high_risk() & ~F.col("is_closed")).alias("is_listed"),
        *ratio_cols
    )
    # Initial entries have a null timestamp, so they sort before every update.
    return (
        updated_entries.unionByName(initial_entries, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max(F.struct(*UPDATE_ORDER, "is_listed", *ratio_cols)).alias("now"),
            F.bool_or("was_listed").isNull().alias("is_new"),
        )
        .selectExpr(
            "id",
            "now.utilization",
            "now.repay_ratio",
            "is_new",
            "NOT now.is_listed AS is_deleted",
        )
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return reports with a valid outcome: good (0) or bad (1)."""
    return reports.where(F.col("defaulted").isin(0, 1))


def reported_labels(reports: DataFrame) -> DataFrame:
    """Return the latest valid report for each id, which supersedes earlier reports."""
    return get_latest_records(filter_valid_reports(reports), ["id"], REPORT_ORDER)


def unusable_reports(reports: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return distinct reports with an invalid outcome or unknown account, plus the ``reason``."""
    unmatched_ids = reports.select("id").distinct().join(accounts, "id", "left_anti")
    flagged = LookupTable(
        unmatched_ids.withColumn("is_unknown", F.lit(True)), ["id"]
    ).attach(reports, "left")
    reason = F.expr(
        """CASE WHEN defaulted IS NULL OR defaulted NOT IN (0, 1) THEN 'invalid_outcome'
                WHEN is_unknown THEN 'unknown_account' END"""
    )
    reports_with_reason = flagged.select(*reports.columns, reason.alias("reason"))
    return reports_with_reason.dropna(subset="reason").distinct()


def attach_labels(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each account's label and its source, preferring the report over the snapshot."""
    reported_label = F.col("defaulted")
    snapshot_label = F.when(F.col("label").isin(0, 1), F.col("label"))
    source = F.when(reported_label.isNotNull(), "report").when(
        snapshot_label.isNotNull(), "snapshot"
    )
    return accounts.join(labels, "id", "left").select(
        "id",
        F.coalesce(reported_label, snapshot_label).alias("label"),
        source.otherwise("none").alias("label_source"),
        F.coalesce(reported_label != snapshot_label, F.lit(False)).alias("is_revised"),
    )
