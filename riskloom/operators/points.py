"""Scorecard points per feature and bin, and decline reasons based on points lost."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import risk
from riskloom.functions.aggregates import outcome_counts
from riskloom.functions.categories import literal_at
from riskloom.functions.risk import APPROVAL_LINE, STANDARD_SCALE, ScoreScale
from riskloom.functions.sqltext import typed_array_sql, number
from riskloom.operators.binning import compute_woe
from riskloom.operators.scorecards import INTERCEPT, Scorecard

N_TOP_WEIGHTS = 5
N_REASONS = 3
POINTS_DECIMALS = 6

TERM_KEYS = ["scorecard", "feature"]


def compute_point_weights(
    terms_df: DataFrame, scale: ScoreScale = STANDARD_SCALE
) -> DataFrame:
    """Convert each coefficient to points per unit of WoE, ranked by magnitude within its scorecard."""
    scorecard_window = Window.partitionBy("scorecard")
    is_intercept = F.col("feature") == INTERCEPT
    weight = -scale.factor * F.col("coef")
    rank = F.row_number().over(
        scorecard_window.orderBy(F.abs(weight).desc(), "feature")
    )
    intercept = F.zeroifnull(
        F.max(F.when(is_intercept, F.col("coef"))).over(scorecard_window)
    )
    return (
        terms_df.withColumn("intercept", intercept)
        .where(~is_intercept)
        .select(
            "scorecard",
            "feature",
            "coef",
            weight.alias("weight"),
            risk.risk_direction(F.col("coef")).alias("direction"),
            rank.alias("weight_rank"),
            (rank <= N_TOP_WEIGHTS).alias(f"in_top_{N_TOP_WEIGHTS}"),
            F.lit(scale.factor).alias("factor"),
            F.lit(scale.offset).alias("score_offset"),
            "intercept",
        )
    )


def compute_bin_points(
    terms_df: DataFrame, bins_df: DataFrame, scale: ScoreScale = STANDARD_SCALE
) -> DataFrame:
    """Build the scorecard points table, with the ``points`` for each bin of each term.

    Before clipping, a score is ``base_points`` plus the points of the account's bins.
    """
    return bins_df.join(compute_point_weights(terms_df, scale), TERM_KEYS).selectExpr(
        *bins_df.columns,
        "weight * woe AS points",
        "score_offset - factor * intercept AS base_points",
    )


def compute_bin_performance(
    points_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Join each bin's observed counts, default rate and WoE to the ``compute_bin_points`` output."""
    counts_df = assignments_df.groupBy(*TERM_KEYS, "bin_idx").agg(
        *outcome_counts("n_samples")
    )
    observed_df = compute_woe(
        counts_df, TERM_KEYS, F.col("bin_idx").isNotNull()
    ).selectExpr(
        *TERM_KEYS,
        "bin_idx",
        "n_samples AS n_accounts",
        "n_bad",
        "bad_rate AS default_rate",
        "woe AS observed_woe",
    )
    return points_df.join(observed_df, [*TERM_KEYS, "bin_idx"], "left").fillna(
        0, ["n_accounts", "n_bad"]
    )


def compute_decline_reasons(
    accounts_df: DataFrame,
    scorecard: Scorecard,
    cutoff: float = APPROVAL_LINE,
    n_reasons: int = N_REASONS,
    scale: ScoreScale = STANDARD_SCALE,
) -> DataFrame:
    """For each account below ``cutoff``, return the features that score furthest below their best bin.

    Reasons are ranked in a per-row array to avoid a shuffle.
    """
    features, gaps = _build_point_gaps(scorecard, scale)
    score = scale.score(scorecard.log_odds())
    top_gaps = F.slice(F.sort_array("gaps"), 1, n_reasons)
    ranked_df = accounts_df.select(
        "id", score.alias("score"), gaps.alias("gaps")
    ).select(
        "id",
        "score",
        F.posexplode(F.when(~risk.is_approved(F.col("score"), cutoff), top_gaps)),
    )
    reasons_df = ranked_df.toDF("id", "score", "place", "reason")
    return reasons_df.where("reason.gap < 0").select(
        "id",
        F.expr("place + 1").alias("reason_no"),
        literal_at(features, "reason.feature_idx").cast("string").alias("feature"),
        F.expr("-reason.gap").alias("points_lost"),
        "score",
    )


def with_decline_reasons(
    scored_df: DataFrame,
    scorecard: Scorecard,
    cutoff: float = APPROVAL_LINE,
    n_reasons: int = N_REASONS,
    scale: ScoreScale = STANDARD_SCALE,
) -> DataFrame:
    """Add decline reasons in wide format to accounts that already have a ``score``.

    ``reason_<n>`` and ``points_lost_<n>`` are null for an approved account or a missing reason.
    """
    features, gaps = _build_point_gaps(scorecard, scale)
    sorted_gaps = F.when(~risk.is_approved(F.col("score"), cutoff), F.sort_array(gaps))
    reason_cols = {}
    for reason_no in range(1, n_reasons + 1):
        gap = F.get("gaps", reason_no - 1)
        reason = F.when(gap["gap"] < 0, gap)
        reason_cols[f"reason_{reason_no}"] = literal_at(
            features, reason["feature_idx"]
        ).cast("string")
        reason_cols[f"points_lost_{reason_no}"] = -reason["gap"]
    return (
        scored_df.withColumn("gaps", sorted_gaps).withColumns(reason_cols).drop("gaps")
    )


def _build_point_gaps(
    scorecard: Scorecard, scale: ScoreScale
) -> tuple[list[str], Column]:
    """Return the binned features and an array of each one's index and ``gap`` to its best bin.

    Gaps are negated losses, so an ascending sort puts large losses first and breaks ties by name.
    """
    features = [name for name in scorecard.features if name in scorecard.encoding.bins]

    def points_lost_sql(feature: str) -> str:
        weight = -scale.factor * scorecard.terms[feature]
        max_points = max(
            weight * interval.woe for interval in scorecard.encoding.bins[feature]
        )
        loss_sql = f"{number(max_points)} - {number(weight)} * {scorecard.encoding.woe_sql(feature)}"
        return f"rint(({loss_sql}) * 1e{POINTS_DECIMALS}) / 1e{POINTS_DECIMALS}"

    gap_exprs = [
        f"struct(-{points_lost_sql(name)}, {i})" for i, name in enumerate(features)
    ]
    return features, F.expr(
        typed_array_sql(gap_exprs, "struct<gap: double, feature_idx: int>")
    )
