"""Month-end stages: merge account updates, roll the history forward and make credit decisions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.risk import STANDARD_SCALE, is_high_risk
from riskloom.operators.changes import apply_updates
from riskloom.operators.features import build_account_features, rename_columns
from riskloom.operators.history import roll_forward
from riskloom.operators.scorecards import Scorecard
from riskloom.operators.strategy import decide
from riskloom.sources.folders import Folder
from riskloom.workflow.runner import Stage, Workflow

_REPORTED = (
    "last_update_id",
    "n_statement_months",
    "utilization",
    "repay_ratio",
    "max_delay",
)


def build_month_end_stages(
    scorecard: Scorecard | None, snapshot_month: date, to_month: date
) -> list[Stage]:
    """Return the stages in execution order. Without a ``scorecard``, no decisions are produced."""

    def merge_updates(flow: Workflow, out: Folder) -> None:
        updates = flow.read("account_updates")
        out.write_table("accounts", apply_updates(flow.raw_accounts(), updates))

    def build_snapshot(flow: Workflow, out: Folder) -> None:
        accounts = rename_columns(flow.output(merge_stage).read_table("accounts"))
        statements = flow.read("monthly_statements")
        out.write_table(
            "snapshot", roll_forward(accounts, statements, snapshot_month, to_month)
        )

    def score_accounts(flow: Workflow, out: Folder) -> None:
        snapshot = flow.output(snapshot_stage).read_table("snapshot")
        out.write_table(
            "decisions", _build_decisions(snapshot, flow.raw_accounts(), scorecard)
        )
        out.write_table("watchlist", out.read_table("decisions").where("on_watchlist"))

    merge_stage = Stage(
        "month_end_merge", merge_updates, reads=("accounts", "account_updates")
    )
    snapshot_stage = Stage(
        "month_end_snapshot",
        build_snapshot,
        needs=(merge_stage,),
        reads=("monthly_statements",),
        variant=f"{snapshot_month} to {to_month}",
    )
    decision_stage = Stage(
        "month_end_decisions",
        score_accounts,
        (snapshot_stage,),
        variant=scorecard.digest if scorecard else "",
    )
    return [merge_stage, snapshot_stage, decision_stage]


def _build_decisions(
    snapshot: DataFrame, raw_accounts: DataFrame, scorecard: Scorecard | None
) -> DataFrame:
    score = (
        STANDARD_SCALE.score(scorecard.log_odds())
        if scorecard
        else F.lit(None).cast("double")
    )
    previous_scores = build_account_features(raw_accounts).select(
        "id", score.alias("previous_score")
    )
    scored = snapshot.withColumn("score", score).where(F.lit(scorecard is not None))
    joined = scored.join(previous_scores, "id", "left").select(
        "id", *_REPORTED, "previous_score", "score"
    )
    return decide(joined).withColumn(
        "on_watchlist", F.coalesce(is_high_risk(), F.lit(False))
    )
