"""Classification and calibration metrics. Inputs must have ``label`` and ``prob`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.aggregates import f1_score, outcome_counts, share_of_group
from riskloom.functions.numeric import divide_or_zero
from riskloom.functions.risk import predicted_class
from riskloom.operators.discrimination import MODEL_KEYS, score_curve

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {
    "n_true_pos": (1, 1),
    "n_false_pos": (0, 1),
    "n_false_neg": (1, 0),
    "n_true_neg": (0, 0),
}
CALIBRATION_BINS = 20


def confusion_counts(
    scored_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return one row per group with the four confusion matrix counts."""
    prediction = predicted_class(F.col("prob"))
    cells = [
        F.count_if((F.col("label") == label) & (prediction == predicted)).alias(name)
        for name, (label, predicted) in CONFUSION_CELLS.items()
    ]
    return scored_df.groupBy(*keys).agg(*cells)


def confusion_cells(
    scored_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the confusion matrix in long format: four rows per group, with 0 for empty cells."""
    cells_sql = ", ".join(
        f"struct({label} AS label, {predicted} AS prediction, {name} AS n_accounts)"
        for name, (label, predicted) in CONFUSION_CELLS.items()
    )
    return confusion_counts(scored_df, keys).selectExpr(
        *keys, f"inline(array({cells_sql}))"
    )


def class_report(scored_df: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages."""
    true_pos, false_pos, false_neg, true_neg = map(F.col, CONFUSION_CELLS)
    n_good = true_neg + false_pos
    n_bad = true_pos + false_neg
    total = n_good + n_bad

    def build_class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
        return {
            "precision_rate": divide_or_zero(tp, tp + fp),
            "recall_rate": divide_or_zero(tp, tp + fn),
            "f1": f1_score(tp, fp + fn),
        }

    def build_row(name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_columns = [value.alias(metric) for metric, value in metrics.items()]
        return F.struct(
            F.lit(name).alias("row_name"), *metric_columns, support.alias("support")
        )

    good = build_class_metrics(true_neg, false_neg, false_pos)
    bad = build_class_metrics(true_pos, false_pos, false_neg)
    report_rows = F.array(
        build_row("good", good, n_good),
        build_row("bad", bad, n_bad),
        build_row(
            "macro", {name: (good[name] + bad[name]) / 2 for name in good}, total
        ),
        build_row(
            "weighted",
            {n: (good[n] * n_good + bad[n] * n_bad) / total for n in good},
            total,
        ),
    )
    accuracy = ((true_pos + true_neg) / total).alias("accuracy")
    return confusion_counts(scored_df, keys).select(
        *keys, F.inline(report_rows), accuracy
    )


def precision_recall(
    scored_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute average precision and the metrics at the threshold that maximizes F1.

    Accounts at or above the threshold are classified as bad. Defaults are rare, so the best
    threshold is usually well below 0.5. Ties go to the highest threshold. Groups with no bad
    accounts are omitted.
    """
    curve_df = (
        score_curve(scored_df, keys)
        .where("total_n_bad > 0")
        .selectExpr(
            *keys,
            "n_bad",
            "2 * cum_n_bad / (cum_n_bad + cum_n_good + total_n_bad) AS best_f1",
            "threshold",
            "cum_n_bad / (cum_n_bad + cum_n_good) AS precision_rate",
            "cum_n_bad / total_n_bad AS recall_rate",
        )
    )
    metrics_df = curve_df.groupBy(*keys).agg(
        F.expr("sum(n_bad * precision_rate) / sum(n_bad) AS average_precision"),
        F.expr("max(struct(best_f1, threshold, precision_rate, recall_rate)) AS best"),
    )
    return metrics_df.select(*keys, "average_precision", "best.*")


def calibration(
    scored_df: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    n_bands: int = CALIBRATION_BINS,
) -> DataFrame:
    """Compute predicted and observed default rates in equal-width bands, plus the Brier score."""
    band = F.expr(f"int(least(floor({n_bands} * prob), {n_bands - 1}))").alias(
        "band_idx"
    )
    bands_df = scored_df.groupBy(*keys, band).agg(
        *outcome_counts(),
        F.avg("prob").alias("mean_prob"),
        F.avg("label").alias("default_rate"),
        F.expr("sum((prob - label) * (prob - label))").alias("squared_error"),
    )
    group_window = Window.partitionBy(*keys)
    brier = F.sum("squared_error").over(group_window) / F.sum("n_accounts").over(
        group_window
    )
    return bands_df.withColumn("model_brier", brier).drop("squared_error")


def swap_sets(scored_df: DataFrame) -> DataFrame:
    """Compute account counts and default rates where each pair of models agrees or disagrees.

    Accounts are pre-aggregated by prediction pattern (one entry per model), so model pairs are
    generated for a few distinct patterns rather than for every account.
    """
    decision = F.struct(
        "model_name", predicted_class(F.col("prob")).alias("prediction")
    )
    patterns_df = (
        scored_df.groupBy("id", "label")
        .agg(F.sort_array(F.collect_list(decision)).alias("pattern"))
        .groupBy("pattern")
        .agg(*outcome_counts())
    )
    pairs_df = patterns_df.selectExpr("*", "posexplode(pattern) AS (i, a)").selectExpr(
        "*", "explode(slice(pattern, i + 2, size(pattern))) AS b"
    )
    swap_sets_df = pairs_df.groupBy(
        F.col("a.model_name").alias("model_a"),
        F.col("b.model_name").alias("model_b"),
        F.col("a.prediction").alias("prediction_a"),
        F.col("b.prediction").alias("prediction_b"),
    ).agg(F.sum("n_accounts").alias("n_accounts"), F.sum("n_bad").alias("n_bad"))
    share = share_of_group(["model_a", "model_b"])
    return swap_sets_df.withColumns(
        {"default_rate": F.expr("n_bad / n_accounts"), "share": share}
    )
