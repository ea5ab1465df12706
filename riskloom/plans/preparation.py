"""Standalone jobs for each preprocessing step from raw accounts to model input."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import BEHAVIOUR_FEATURES, MODEL_FEATURES, NUMERIC_FEATURES
from riskloom.operators.features import clean, model_view
from riskloom.operators.sampling import draw_sample, filter_split
from riskloom.operators.scaling import compute_scaling_statistics
from riskloom.plans.inputs import book, split_book, load_train_split
from riskloom.session import run_concurrently
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.stored import VersionedTable
from riskloom.sources.tables import read_input
from riskloom.workflow.settings import DEFAULT_SETTINGS, Settings


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw columns to their canonical names and map demographic codes to labels."""
    return clean(read_input(spark, data_dir, "accounts"))


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive seven behaviour features from each account's six months of history."""
    return book(spark, data_dir).selectExpr("id", *BEHAVIOUR_FEATURES)


def encoded_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the 33 unscaled model features as CSV, then read back and return the table.

    ``features`` and ``labels`` are written as one version of ``model_view``, so they stay in sync.
    """
    view = model_view(read_input(spark, data_dir, "accounts"))
    with (
        resolve_output_folder(spark, out_dir) / "model_view"
    ).new_version() as version:
        run_concurrently(
            spark,
            lambda: version.write_table(
                "features", view.selectExpr("id", *MODEL_FEATURES), "csv"
            ),
            lambda: version.write_table("labels", view.select("id", "label"), "csv"),
        )
    return version.read_table("features")


def stratified_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign labelled accounts to a deterministic, stratified 70/30 split with exact sizes."""
    return split_book(spark, data_dir, settings).select("id", "label", "split")


def scaler_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save the means and standard deviations used to standardise the numeric features."""
    statistics = compute_scaling_statistics(
        load_train_split(spark, data_dir, settings), NUMERIC_FEATURES
    )
    return VersionedTable(
        resolve_output_folder(spark, out_dir) / "scaler_statistics"
    ).replace(statistics)


def labelled_test_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Draw the deterministic sample of test accounts used for model explanations."""
    test_df = filter_split(split_book(spark, data_dir, settings), "test")
    return draw_sample(
        test_df.select("id", "label"), settings.explanation_sample, settings.seed
    )
