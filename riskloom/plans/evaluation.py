"""Jobs that evaluate production models from their prediction logs and select approval cutoffs.

Jobs that are given the same ``out_dir`` share one saved evaluation set.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import DEMOGRAPHICS, LATEST_BILL
from riskloom.models.recalibration import recalibrate
from riskloom.operators import classification, discrimination, strategy, uncertainty
from riskloom.operators.discrimination import SUMMARY_METRICS
from riskloom.operators.reshape import unpivot_demographics
from riskloom.plans.inputs import load_scored_accounts
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.stored import VersionedTable

# The current champion model, which wins ties against challengers.
INCUMBENT_MODEL = "lr_v1"


def latest_scored_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the evaluation set: each model's latest valid probability per labelled account."""
    return load_scored_accounts(spark, data_dir, out_dir)


def model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the models by exact AUC, KS, accuracy and F1, and identify the best.

    The metrics are also saved as the JSON table ``model_metrics``, one object per model.
    """
    scored_df = load_scored_accounts(spark, data_dir, out_dir)
    comparison = discrimination.compare_models(scored_df, INCUMBENT_MODEL)
    metrics_table = VersionedTable(
        resolve_output_folder(spark, out_dir) / "model_metrics"
    )
    metrics_table.replace(comparison.select("model_name", *SUMMARY_METRICS), "json")
    return comparison


def roc_ks_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each model's exact ROC and KS curve without redundant points and flag the KS peak."""
    return discrimination.roc_curve(load_scored_accounts(spark, data_dir, out_dir))


def approx_auc_ks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each model's AUC and KS within 0.001 without a sort, for routine monitoring."""
    return discrimination.approx_ranking_metrics(
        load_scored_accounts(spark, data_dir, out_dir)
    )


def auc_confidence_interval(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a 95% confidence interval for each model's AUC to quantify sampling uncertainty."""
    return uncertainty.compute_auc_interval(
        load_scored_accounts(spark, data_dir, out_dir)
    )


def auc_difference_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    incumbent: str = INCUMBENT_MODEL,
) -> DataFrame:
    """Run DeLong's paired test of each model's AUC against the incumbent's on shared accounts."""
    return uncertainty.compute_auc_differences(
        load_scored_accounts(spark, data_dir, out_dir), incumbent
    )


def discrimination_by_segment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each model's AUC and KS per demographic group to find underperforming segments."""
    scored_df = load_scored_accounts(spark, data_dir, out_dir, keep=DEMOGRAPHICS)
    unpivoted_df = unpivot_demographics(scored_df, ["model_name", "prob", "label"])
    metrics = discrimination.ranking_metrics(
        unpivoted_df, ["model_name", "dimension", "level"]
    )
    return metrics.drop("ks_threshold")


def decile_gains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a gains table of the defaults that each model captures per decile."""
    return discrimination.gains_table(load_scored_accounts(spark, data_dir, out_dir))


def confusion_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count accounts by actual and predicted class for each model."""
    return classification.confusion_cells(
        load_scored_accounts(spark, data_dir, out_dir)
    )


def classification_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each model's precision, recall and F1 per class, with macro and weighted averages."""
    return classification.class_report(load_scored_accounts(spark, data_dir, out_dir))


def precision_recall_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each model's average precision and the threshold that maximises its F1."""
    return classification.precision_recall(
        load_scored_accounts(spark, data_dir, out_dir)
    )


def calibration_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check whether the predicted default probabilities match the observed default rates."""
    return classification.calibration(load_scored_accounts(spark, data_dir, out_dir))


def model_recalibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an intercept and slope that recalibrate each model's log-odds to observed outcomes."""
    return recalibrate(load_scored_accounts(spark, data_dir, out_dir))


def model_swap_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the decisions that change when one model replaces another, and their observed risk."""
    return classification.swap_sets(load_scored_accounts(spark, data_dir, out_dir))


def risk_strategy_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the rejection, default capture and false rejection rates at 18 thresholds."""
    return strategy.sweep_thresholds(load_scored_accounts(spark, data_dir, out_dir))


def exposure_strategy_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute rejected and approved exposure per class and threshold from the latest balances."""
    scored_df = load_scored_accounts(spark, data_dir, out_dir, keep=[LATEST_BILL])
    return strategy.sweep_exposure(scored_df, LATEST_BILL)


def cutoff_for_approval_target(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the cutoff that meets each target approval rate, and the resulting default rate."""
    return strategy.find_approval_cutoffs(
        load_scored_accounts(spark, data_dir, out_dir)
    )
