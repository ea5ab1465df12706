"""Discrimination metrics (ROC, AUC, KS, gains): how well scores rank bad accounts above good ones.

Each input row has a ``label`` and a score. Rows are first aggregated by distinct score, so any
number of ties reduces to one row, and cumulative sums are then computed over range partitions.
Ranking statistics stay exact integers until the final division, so results do not depend on
partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import f1_score, outcome_counts
from riskloom.functions.numeric import exact_product
from riskloom.functions.risk import CLASS_THRESHOLD
from riskloom.functions.sqltext import number
from riskloom.operators.lookups import LookupTable, materialize
from riskloom.operators.ordering import (
    SortedGroups,
    add_small_group_totals,
    sort_by_score,
    sort_groups,
)

MODEL_KEYS = ("model_name",)
CLASS_COUNT_COLUMNS = ("n_bad", "n_good")
SUMMARY_METRICS = ("auc", "ks", "accuracy", "f1", "ks_threshold")

# Number of approximate quantiles per class, which bounds each class's CDF error by
# 1/4000 + 2/10000. The combined error of both classes is below 0.001 for AUC and KS.
SKETCH_POINTS = 2_000
SKETCH_ACCURACY = 10_000


def sorted_threshold_counts(
    scored_df: DataFrame, keys: Sequence[str], score: str = "prob"
) -> SortedGroups:
    """Count ``n_bad`` and ``n_good`` per group and distinct score (``threshold``), descending."""
    counts_df = scored_df.groupBy(*keys, F.col(score).alias("threshold")).agg(
        F.expr("count_if(label = 1) AS n_bad"), F.expr("count_if(label = 0) AS n_good")
    )
    return sort_by_score(counts_df, keys, "threshold")


def score_curve(
    scored_df: DataFrame, keys: Sequence[str], score: str = "prob"
) -> DataFrame:
    """Return class counts at each threshold, at or above it (``cum_``) and overall (``total_``)."""
    return (
        sorted_threshold_counts(scored_df, keys, score)
        .scan(totals=CLASS_COUNT_COLUMNS)
        .rows()
    )


def auc_aggregate() -> Column:
    """Return an aggregate expression that computes a group's ``auc`` from its ``score_curve``."""
    twice_concordant = exact_product(F.col("n_good"), F.expr("2 * cum_n_bad - n_bad"))
    return (_divide_by_pair_count(F.sum(twice_concordant)) / 2).alias("auc")


def ranking_metrics(
    scored_df: DataFrame, keys: Sequence[str] = MODEL_KEYS, score: str = "prob"
) -> DataFrame:
    """Compute each group's size, exact ``auc`` and ``ks``, and highest threshold reaching ``ks``.

    Tied pairs count as 0.5. All three metrics are null if the group is missing a class.
    """
    count_exprs = [
        F.expr("sum(n_bad + n_good) AS n_accounts"),
        F.expr("sum(n_bad) AS n_bad"),
    ]
    return (
        score_curve(scored_df, keys, score)
        .groupBy(*keys)
        .agg(*count_exprs, *_ranking_aggregates())
    )


def compare_models(scored_df: DataFrame, preferred: str) -> DataFrame:
    """Compute AUC, KS, accuracy, F1 and the gap to the best AUC for each model.

    Ties for the best model go to ``preferred``, then to the first name in ascending order.
    """
    is_predicted_bad = F.col("threshold") > CLASS_THRESHOLD
    true_pos = F.sum(F.when(is_predicted_bad, F.col("n_bad")).otherwise(0))
    n_errors = F.sum(
        F.when(is_predicted_bad, F.col("n_good")).otherwise(F.col("n_bad"))
    )
    n_accounts = F.expr("sum(n_bad + n_good)")
    metrics_df = materialize(
        score_curve(scored_df, MODEL_KEYS)
        .groupBy(*MODEL_KEYS)
        .agg(
            n_accounts.alias("n_accounts"),
            *_ranking_aggregates(),
            ((n_accounts - n_errors) / n_accounts).alias("accuracy"),
            f1_score(true_pos, n_errors).alias("f1"),
        )
    )
    name = F.col("model_name")
    best = (
        metrics_df.dropna(subset="auc")
        .orderBy(F.desc("auc"), name != preferred, name)
        .first()
    )
    best_name, best_auc = (best.model_name, best.auc) if best else (None, None)
    return metrics_df.withColumns(
        {
            "is_best": name.eqNullSafe(best_name),
            "auc_gap": F.lit(best_auc) - F.col("auc"),
        }
    )


def roc_curve(
    scored_df: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    drop_intermediate: bool = True,
) -> DataFrame:
    """Compute the ROC and KS curves, from the origin to (1, 1), for each group with both classes.

    ``drop_intermediate`` drops interior points whose incoming and outgoing steps are equal, since
    they do not affect the curve's shape. ``is_peak`` marks the first point with the largest gap.
    """
    keep_condition = F.expr("total_n_bad > 0 AND total_n_good > 0")
    if drop_intermediate:
        is_first = F.expr("cum_n_bad + cum_n_good = n_bad + n_good")
        keep_condition &= is_first | ~F.expr(
            "n_bad <=> next_n_bad AND n_good <=> next_n_good"
        )
    threshold_scan = sorted_threshold_counts(scored_df, keys).scan(
        totals=CLASS_COUNT_COLUMNS, following=CLASS_COUNT_COLUMNS
    )
    vertices_df = (
        threshold_scan.where(keep_condition)
        .numbered()
        .withColumn("point_no", F.col("place") + 1)
    )
    zeros = dict.fromkeys(("point_no", "cum_n_bad", "cum_n_good"), F.lit(0))
    origins_df = vertices_df.where(F.col("place") == 0).withColumns(
        {**zeros, "threshold": F.lit(None)}
    )
    points_df = vertices_df.unionByName(origins_df)

    peak = F.min(F.struct(-_scaled_ks_gap(), "point_no"))["point_no"].alias("peak_no")
    tpr = F.expr("cum_n_bad / total_n_bad")
    fpr = F.expr("cum_n_good / total_n_good")
    return (
        LookupTable(points_df.groupBy(*keys).agg(peak), keys)
        .attach(points_df)
        .select(
            *keys,
            "point_no",
            "threshold",
            F.col("cum_n_bad").alias("n_true_pos"),
            F.col("cum_n_good").alias("n_false_pos"),
            tpr.alias("tpr"),
            fpr.alias("fpr"),
            (tpr - fpr).alias("gap"),
            F.expr("point_no = peak_no").alias("is_peak"),
        )
    )


def approx_ranking_metrics(
    scored_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Estimate AUC and KS within 0.001 from one quantile sketch per class, without a full sort."""
    midpoints = [number((i + 0.5) / SKETCH_POINTS) for i in range(SKETCH_POINTS)]
    quantile_levels = F.expr(f"array({', '.join(midpoints)})")
    sketches_df = scored_df.groupBy(*keys, "label").agg(
        F.count("*").alias("class_size"),
        F.percentile_approx("prob", quantile_levels, SKETCH_ACCURACY).alias("points"),
    )
    counts_df = (
        sketches_df.withColumn("threshold", F.explode("points"))
        .groupBy(*keys, "threshold")
        .agg(
            F.sum("label").alias("n_bad"),
            F.expr("sum(1 - label)").alias("n_good"),
            F.expr("max(label * class_size)").alias("bad_size"),
            F.expr("max((1 - label) * class_size)").alias("good_size"),
        )
    )
    auc, ks, _ = _ranking_aggregates()
    return (
        add_small_group_totals(
            counts_df, keys, [F.desc("threshold")], CLASS_COUNT_COLUMNS
        )
        .groupBy(*keys)
        .agg(
            F.expr("max(bad_size) + max(good_size)").alias("n_accounts"),
            F.max("bad_size").alias("n_bad"),
            auc.alias("approx_auc"),
            ks.alias("approx_ks"),
        )
    )


def gains_table(
    scored_df: DataFrame, keys: Sequence[str] = MODEL_KEYS, n_tiles: int = 10
) -> DataFrame:
    """Compute defaults, lift and cumulative capture rate in equal-sized tiles, riskiest first.

    Ties are broken by id, so accounts with the same score may fall into different tiles.
    """
    scores_df = scored_df.select(*keys, "prob", "id", "label")
    tile = F.expr(f"int({n_tiles} * place DIV group_size) + 1").alias("decile")
    tiles_df = (
        sort_groups(scores_df, keys, [F.desc("prob"), "id"])
        .numbered()
        .groupBy(*keys, tile)
        .agg(
            *outcome_counts(),
            F.min("prob").alias("min_prob"),
            F.max("prob").alias("max_prob"),
        )
    )
    return add_small_group_totals(
        tiles_df, keys, ["decile"], ["n_accounts", "n_bad"]
    ).selectExpr(
        *tiles_df.columns,
        "n_bad / n_accounts AS default_rate",
        "try_divide(n_bad / n_accounts, total_n_bad / total_n_accounts) AS lift",
        "try_divide(cum_n_bad, total_n_bad) AS cum_capture_rate",
    )


def _divide_by_pair_count(count: Column) -> Column:
    """Divide ``count`` by the number of (bad, good) pairs; return null if there are none."""
    n_pairs = exact_product(F.sum("n_bad"), F.sum("n_good"))
    return F.try_divide(count.cast("double"), n_pairs.cast("double"))


def _scaled_ks_gap() -> Column:
    """Return (TPR - FPR) multiplied by the number of (bad, good) pairs."""
    return exact_product(F.col("cum_n_bad"), F.col("total_n_good")) - exact_product(
        F.col("cum_n_good"), F.col("total_n_bad")
    )


def _ranking_aggregates() -> list[Column]:
    peak = F.max(F.struct(_scaled_ks_gap().alias("gap"), "threshold"))
    return [
        auc_aggregate(),
        _divide_by_pair_count(peak["gap"]).alias("ks"),
        F.when(peak["gap"] > 0, peak["threshold"]).alias("ks_threshold"),
    ]
