"""Confidence intervals for AUC and for AUC differences between models.

Standard errors use each account's placement value: the fraction of the other class that it is
ranked correctly against (DeLong et al., 1988). There is no resampling, so they are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import clip
from riskloom.operators.discrimination import MODEL_KEYS, auc_aggregate, score_curve
from riskloom.operators.lookups import LookupTable
from riskloom.session import checkpoint

Z_95 = 1.96

# If either class has fewer accounts than this, the standard error is unreliable and is left null.
MIN_CLASS_SIZE = 30


def compute_auc_interval(
    scored_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute each group's AUC with its standard error and 95% confidence interval."""

    def compute_placement_variance(class_col: str, other_col: str) -> Column:
        """Return the sample variance of a class's placement values, divided by the class size."""
        placement = F.expr(
            f"try_divide(cum_{other_col} - {other_col} / 2, total_{other_col})"
        )
        class_size = F.sum(class_col)
        mean = F.try_divide(F.sum(F.col(class_col) * placement), class_size)
        mean_square = F.try_divide(
            F.sum(F.col(class_col) * placement * placement), class_size
        )
        return F.try_divide(
            F.greatest(mean_square - mean * mean, F.lit(0.0)), class_size - 1
        )

    variance = compute_placement_variance(
        "n_bad", "n_good"
    ) + compute_placement_variance("n_good", "n_bad")
    is_reliable = F.least(F.sum("n_bad"), F.sum("n_good")) >= MIN_CLASS_SIZE
    metrics = (
        score_curve(scored_df, keys)
        .groupBy(*keys)
        .agg(
            F.expr("sum(n_bad + n_good) AS n_accounts"),
            auc_aggregate(),
            F.when(is_reliable, F.sqrt(variance)).alias("std_error"),
        )
    )
    auc = F.col("auc")
    margin = Z_95 * F.col("std_error")
    return metrics.withColumns(
        {
            "ci_low": clip(auc - margin, 0.0, 1.0),
            "ci_high": clip(auc + margin, 0.0, 1.0),
        }
    )


def compute_auc_differences(scored_df: DataFrame, incumbent: str) -> DataFrame:
    """Compute each challenger's AUC gain over ``incumbent`` on the accounts scored by both.

    This is DeLong's paired test. Model errors are correlated, so it detects gains that separate
    confidence intervals would miss. A model is omitted if the shared accounts have only one class.
    """
    gains = _compute_placement_gains(scored_df, incumbent)
    class_stats = gains.groupBy("model_name", "label").agg(
        F.count("*").alias("n"),
        F.avg("gain").alias("gain"),
        F.var_samp("gain").alias("variance"),
    )
    std_error = F.expr(f"if(min(n) >= {MIN_CLASS_SIZE}, sqrt(sum(variance / n)), NULL)")
    gain = F.col("auc_gain")
    margin = Z_95 * F.col("std_error")
    return (
        class_stats.groupBy("model_name")
        .agg(
            F.sum("n").alias("n_accounts"),
            F.avg("gain").alias("auc_gain"),
            std_error.alias("std_error"),
        )
        .withColumns({"ci_low": gain - margin, "ci_high": gain + margin})
    )


def _compute_placement_gains(scored_df: DataFrame, incumbent: str) -> DataFrame:
    """Compute the ``gain`` in placement value over ``incumbent`` per model and shared account."""
    scored_df = checkpoint(scored_df.select("model_name", "id", "label", "prob"))
    is_incumbent = F.col("model_name") == incumbent
    incumbent_df = scored_df.where(is_incumbent).selectExpr("id", "prob AS rival_prob")
    paired_df = checkpoint(
        scored_df.where(~is_incumbent).join(incumbent_df, "id").drop("id")
    )
    placements = paired_df
    for score_col in ("prob", "rival_prob"):
        placements = _placements(paired_df, score_col).attach(placements)
    gain_sql = "prob_placements[label] - rival_prob_placements[label] AS gain"
    return placements.selectExpr("model_name", "label", gain_sql)


def _placements(scored_df: DataFrame, score_col: str) -> LookupTable:
    """Build a lookup of placement values for good and bad accounts by model and distinct score.

    Models with only one class are excluded, and ties count as 0.5. Only distinct scores are sorted,
    so tied accounts are never shuffled into a single partition.
    """
    good_sql = "try_divide(cum_n_bad - n_bad / 2, total_n_bad)"
    bad_sql = "1 - try_divide(cum_n_good - n_good / 2, total_n_good)"
    curve = score_curve(scored_df, MODEL_KEYS, score_col).where(
        "total_n_bad > 0 AND total_n_good > 0"
    )
    placements = curve.selectExpr(
        *MODEL_KEYS,
        f"threshold AS {score_col}",
        f"array({good_sql}, {bad_sql}) AS {score_col}_placements",
    )
    return LookupTable(placements, [*MODEL_KEYS, score_col])
