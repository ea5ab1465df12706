"""Approval policy analysis: threshold sweeps, target approval rates and score cutoffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.aggregates import outcome_rates, share_of_group
from riskloom.functions.categories import literal_at
from riskloom.functions.risk import APPROVAL_LINE, exposure, is_approved, score_band
from riskloom.functions.sqltext import number
from riskloom.operators.discrimination import MODEL_KEYS, score_curve
from riskloom.operators.reshape import unpivot_demographics

# 0.05 to 0.90, unrounded: floating-point error puts some slightly above their nominal value.
THRESHOLDS = tuple(0.05 + step * 0.05 for step in range(18))
APPROVAL_TARGETS = (50, 60, 70, 80, 90, 95)


def sweep_thresholds(
    scored_df: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute policy metrics for rejecting accounts with ``prob`` at or above each threshold.

    ``false_reject_rate`` is the share of good accounts among the rejected ones. The middle third
    of the thresholds is marked as the recommended band; that is a convention, not an optimum.
    """
    third = len(thresholds) // 3
    return (
        _sum_rejected_weights(
            scored_df.withColumn("weight", F.lit(1)), keys, thresholds
        )
        .withColumn("n_rejected", F.expr("bad_rejected + good_rejected"))
        .selectExpr(
            *keys,
            "step_no",
            "threshold",
            "n_rejected",
            "n_rejected / (bad + good) AS reject_rate",
            "bad_rejected / greatest(bad, 1) AS capture_rate",
            "good_rejected / greatest(n_rejected, 1) AS false_reject_rate",
            "1 - n_rejected / (bad + good) AS approval_rate",
            f"step_no BETWEEN {third} AND {2 * third} AS is_recommended",
        )
    )


def sweep_exposure(
    scored_df: DataFrame,
    balance_col: str,
    keys: Sequence[str] = MODEL_KEYS,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Sum rejected and approved exposure from ``balance_col`` per class at each threshold."""
    weighted_df = scored_df.withColumn("weight", exposure(balance_col))
    return _sum_rejected_weights(weighted_df, keys, thresholds).selectExpr(
        *keys,
        "step_no",
        "threshold",
        "bad_rejected",
        "bad - bad_rejected AS bad_approved",
        "good_rejected",
        "good - good_rejected AS good_approved",
        "bad_rejected / greatest(bad, 1) AS exposure_capture_rate",
    )


def find_approval_cutoffs(
    scored_df: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    targets: Sequence[int] = APPROVAL_TARGETS,
) -> DataFrame:
    """Find the lowest ``prob`` cutoff that meets each target approval percentage."""
    approval_curve = score_curve(scored_df, keys).selectExpr(
        *keys,
        "threshold",
        "total_n_bad",
        "n_bad + n_good AS n_tied",
        "total_n_bad + total_n_good AS n_accounts",
        "total_n_bad - cum_n_bad + n_bad AS n_bad_approved",
        "total_n_bad - cum_n_bad + n_bad + total_n_good - cum_n_good + n_good AS n_approved",
    )
    return (
        approval_curve.withColumn("target_pct", F.explode(F.lit(list(targets))))
        .where("100 * n_approved >= target_pct * n_accounts")
        .where("100 * (n_approved - n_tied) < target_pct * n_accounts")
        .selectExpr(
            *keys,
            "target_pct",
            "threshold AS max_prob",
            "n_approved",
            "n_approved / n_accounts AS approval_rate",
            "n_bad_approved / n_approved AS approved_default_rate",
            "(total_n_bad - n_bad_approved) / greatest(total_n_bad, 1) AS capture_rate",
        )
    )


def decision_at_cutoff(score: Column, cutoff: float = APPROVAL_LINE) -> Column:
    """Return ``approve`` for scores at or above ``cutoff``, otherwise ``decline``."""
    return F.when(is_approved(score, cutoff), "approve").otherwise("decline")


def decide(scores: DataFrame, cutoff: float = APPROVAL_LINE) -> DataFrame:
    """Add a ``decision`` column by comparing each ``score`` with ``cutoff``."""
    return scores.withColumn("decision", decision_at_cutoff(F.col("score"), cutoff))


def summarise_decisions(decisions: DataFrame) -> DataFrame:
    """Per scorecard and decision: how many accounts, how they did, and the credit at stake."""
    counts = decisions.groupBy("scorecard", "decision").agg(
        F.count("*").alias("n_accounts"),
        F.expr("count_if(label IN (0, 1))").alias("n_labelled"),
        F.expr("count_if(label = 1)").alias("n_bad"),
        F.zeroifnull(F.sum("limit_bal")).alias("total_limit"),
    )
    return counts.select(
        "scorecard",
        "decision",
        "n_accounts",
        share_of_group(["scorecard"]).alias("share"),
        "n_labelled",
        "n_bad",
        F.try_divide("n_bad", "n_labelled").alias("default_rate"),
        "total_limit",
    )


def compute_approval_by_group(
    scores: DataFrame, cutoff: float = APPROVAL_LINE
) -> DataFrame:
    """Compute the approval rate of each demographic group.

    Also report its ratio to the overall rate and the approval rate among the group's good accounts.
    """
    decisions = scores.withColumn(
        "approved", is_approved(F.col("score"), cutoff).cast("int")
    )
    group_stats = (
        unpivot_demographics(decisions, ["scorecard", "approved", "label"])
        .groupBy("scorecard", "dimension", "level")
        .agg(
            F.count("*").alias("n_accounts"),
            F.sum("approved").alias("n_approved"),
            F.avg("approved").alias("approval_rate"),
            F.expr("avg(approved) FILTER (WHERE label = 0)").alias(
                "good_approval_rate"
            ),
        )
    )
    window = Window.partitionBy("scorecard", "dimension")
    overall_rate = F.sum("n_approved").over(window) / F.sum("n_accounts").over(window)
    return group_stats.select(
        "scorecard",
        "dimension",
        "level",
        "n_accounts",
        "n_approved",
        "approval_rate",
        F.try_divide("approval_rate", overall_rate).alias("ratio_to_overall"),
        "good_approval_rate",
    )


def compute_exposure_by_band(scores: DataFrame, balance_col: str) -> DataFrame:
    """Aggregate total and defaulted exposure of labelled accounts per scorecard and score band.

    ``expected_bad_exposure`` weights each balance by its default probability; ``bad_exposure`` is
    the exposure that actually defaulted.
    """
    exposure_expr = exposure(balance_col)
    return scores.groupBy(
        "scorecard", score_band(F.col("score")).alias("score_band")
    ).agg(
        *outcome_rates(),
        F.avg("prob").alias("mean_prob"),
        F.sum(exposure_expr).alias("exposure"),
        F.sum(exposure_expr * F.col("prob")).alias("expected_bad_exposure"),
        F.sum(exposure_expr * F.col("label")).alias("bad_exposure"),
    )


def _sum_rejected_weights(
    scored_df: DataFrame, keys: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Sum each class's total and rejected ``weight`` at every threshold in a single pass."""
    agg_exprs = []
    for name, label in (("bad", 1), ("good", 0)):
        weight = f"if(label = {label}, weight, 0)"
        rejected_sums = [
            f"sum(if(prob >= {number(threshold)}, {weight}, 0))"
            for threshold in thresholds
        ]
        agg_exprs.append(F.expr(f"sum({weight}) AS {name}"))
        agg_exprs.append(F.expr(f"array({', '.join(rejected_sums)}) AS {name}_by_step"))
    return (
        scored_df.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr("*", "posexplode(bad_by_step) AS (step_no, bad_rejected)")
        .withColumn("good_rejected", F.expr("good_by_step[step_no]"))
        .withColumn("threshold", literal_at(thresholds, "step_no"))
    )
