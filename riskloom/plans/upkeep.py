"""Batch jobs that apply incoming changes to the stored accounts, labels, snapshots and scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import BEHAVIOUR_FEATURES, HISTORY_COLUMNS
from riskloom.functions.risk import STANDARD_SCALE
from riskloom.operators import changes
from riskloom.operators.changes import REPORT_ORDER, UPDATE_ORDER
from riskloom.operators.features import rename_columns
from riskloom.operators.history import CLOSING_MONTH, SNAPSHOT_MONTH, roll_forward
from riskloom.plans.inputs import (
    PRODUCTION_SCORECARD,
    book,
    create_empty_df,
    load_scorecard,
)
from riskloom.session import checkpoint, run_concurrently
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.schemas import ACCOUNT_COLUMNS
from riskloom.sources.stored import IS_DELETED, VersionedTable
from riskloom.sources.tables import read_input
from riskloom.workflow.month_end import build_month_end_stages
from riskloom.workflow.runner import Workflow


def merge_account_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge account corrections, openings and closures into the ``current_accounts`` table.

    The first run does a full load of the accounts. Later runs write only the changed accounts.
    The result does not depend on how the updates are batched or the order in which they arrive.
    """
    table = VersionedTable(
        resolve_output_folder(spark, out_dir) / "current_accounts", ["id"], UPDATE_ORDER
    )
    if not table.exists():
        table.replace(
            changes.with_null_update_order(read_input(spark, data_dir, "accounts"))
        )
    updates = changes.get_latest_updates(read_input(spark, data_dir, "account_updates"))
    table.merge(updates.withColumnRenamed("is_closed", IS_DELETED))
    return table.read().selectExpr(*ACCOUNT_COLUMNS, "update_id AS last_update_id")


def attach_outcome_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join separately reported outcomes to the accounts, with corrections applied.

    Usable reports are upserted into ``reported_labels`` and the rest into ``unusable_reports``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    accounts = rename_columns(read_input(spark, data_dir, "accounts")).select(
        "id", "label"
    )
    reports = read_input(spark, data_dir, "outcome_reports")
    labels_table = VersionedTable(
        output_folder / "reported_labels", ["id"], REPORT_ORDER
    )
    matched_labels = changes.reported_labels(reports).join(accounts, "id", "left_semi")
    quarantine_table = VersionedTable(output_folder / "unusable_reports", ["report_id"])
    run_concurrently(
        spark,
        lambda: labels_table.merge(matched_labels),
        lambda: quarantine_table.merge(changes.unusable_reports(reports, accounts)),
    )
    return changes.attach_labels(accounts, labels_table.read())


def roll_history_forward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_month: date = SNAPSHOT_MONTH,
    to_month: date = CLOSING_MONTH,
) -> DataFrame:
    """Roll each account's history forward to a later month end and recompute its features.

    The result is saved as ``snapshots/<month>``. A rerun replaces only that month.
    """
    accounts = rename_columns(read_input(spark, data_dir, "accounts"))
    statements = read_input(spark, data_dir, "monthly_statements")
    rolled_accounts = roll_forward(accounts, statements, snapshot_month, to_month)
    snapshot_table = VersionedTable(
        resolve_output_folder(spark, out_dir) / "snapshots" / f"{to_month:%Y-%m}"
    )
    return snapshot_table.replace(
        rolled_accounts.selectExpr("id", *HISTORY_COLUMNS, *BEHAVIOUR_FEATURES)
    )


def rescore_changed_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scorecard: str = PRODUCTION_SCORECARD,
) -> DataFrame:
    """Incrementally update the ``current_scores`` table by rescoring only the changed accounts.

    The table stores the scorecard digest and is fully rebuilt on the first run or when the digest
    changes. Each account's latest update is kept in ``scored_updates`` to support these rebuilds.
    Returns the score changes relative to the snapshot.
    """
    model = load_scorecard(spark, data_dir, scorecard)
    if model is None:
        return create_empty_df(
            spark,
            "id bigint, change_kind string, old_score double, new_score double, "
            "crossed_line boolean",
        )
    accounts = book(spark, data_dir)
    score = STANDARD_SCALE.score(model.log_odds())
    output_folder = resolve_output_folder(spark, out_dir)
    scores_table = VersionedTable(
        output_folder / "current_scores", ["id"], UPDATE_ORDER
    )
    updates_table = VersionedTable(
        output_folder / "scored_updates", ["id"], UPDATE_ORDER
    )
    updates = checkpoint(
        changes.get_latest_updates(read_input(spark, data_dir, "account_updates"))
    )
    updates_table.merge(updates)

    def to_table_schema(scores: DataFrame) -> DataFrame:
        scores_with_digest = scores.withColumn("scorecard_digest", F.lit(model.digest))
        return scores_with_digest.withColumnRenamed("is_closed", IS_DELETED)

    rescored = changes.score_updates(updates, score)
    if scores_table.exists() and scores_table.read().select(
        "scorecard_digest"
    ).first() == (model.digest,):
        scores_table.merge(to_table_schema(rescored))
    else:
        updated = changes.score_updates(updates_table.read(), score)
        snapshot = accounts.select(
            "id", score.alias("score"), F.lit(False).alias("is_closed")
        )
        unchanged = changes.with_null_update_order(
            snapshot.join(updated, "id", "left_anti")
        )
        scores_table.replace(to_table_schema(updated.unionByName(unchanged)))
    return changes.score_changes(accounts, rescored, score)


def month_end_book_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scorecard: str = PRODUCTION_SCORECARD,
    snapshot_month: date = SNAPSHOT_MONTH,
    to_month: date = CLOSING_MONTH,
) -> DataFrame:
    """Run month end: merge updates, apply statements, then compute scores, decisions and flags.

    A rerun with the same ``out_dir`` executes only the stages that are incomplete or whose inputs
    have changed.
    """
    model = load_scorecard(spark, data_dir, scorecard)
    last_stage = build_month_end_stages(model, snapshot_month, to_month)[-1]
    return Workflow(spark, data_dir, out_dir).resume(last_stage).read_table("decisions")
