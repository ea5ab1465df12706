"""Jobs for the five modelling stages, the end-to-end run, and scoring with the saved models.

Each stage job first runs any upstream stages that are incomplete in ``out_dir``, then overwrites
its own outputs. Use ``Workflow.run`` to run a stage without its upstream stages.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import MODEL_FEATURES, RAW_LABEL
from riskloom.models.bundle import ModelBundle
from riskloom.operators.quality import compute_control_totals
from riskloom.operators.reshape import feature_name_from_index, melt
from riskloom.operators.sampling import SplitBoundaries, filter_split
from riskloom.plans.inputs import empty_if_untrainable
from riskloom.session import ensure_parallelism
from riskloom.sources.stored import VersionedTable
from riskloom.sources.tables import read_input
from riskloom.workflow.modelling import (
    EXPLAIN,
    STAGES,
    SUMMARY_SCHEMA,
    TRAIN,
    saved_models,
)
from riskloom.workflow.preparation import (
    WOE_STAGE,
    PREPROCESS_STAGE,
    PROFILE_STAGE,
    load_feature_table,
    load_model_view,
    load_with_labels,
)
from riskloom.workflow.runner import Workflow
from riskloom.workflow.settings import DEFAULT_SETTINGS, Settings


def preprocess_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stage 1: clean accounts, derive and encode features, split, standardise and save."""
    workflow = Workflow(spark, data_dir, out_dir, settings)
    workflow.redo(PREPROCESS_STAGE)
    return load_model_view(workflow, "standardised").selectExpr(
        "id", "split", "label", *MODEL_FEATURES
    )


def profile_portfolio(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stage 2: profile the saved tables, with default rates by class, split and category."""
    return (
        Workflow(spark, data_dir, out_dir, settings)
        .redo(PROFILE_STAGE)
        .read_table("default_rates")
    )


def engineer_woe_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stage 3: fit bins on train, select features by information value and encode both splits."""
    workflow = Workflow(spark, data_dir, out_dir, settings)
    woe_output = workflow.redo(WOE_STAGE)
    selection = woe_output.read_manifest("selection")
    woe_df = load_with_labels(workflow, woe_output, "woe")
    return melt(woe_df, selection["woe_features"], ["id", "split", "label"]).select(
        "id",
        feature_name_from_index(selection["selected_features"]),
        "split",
        "label",
        F.col("value").alias("woe"),
    )


@empty_if_untrainable(
    "model_name string, n_train bigint, n_test bigint, n_features int, auc double, ks double, "
    "ks_threshold double, accuracy double, f1 double, is_best boolean, auc_gap double"
)
def train_and_evaluate_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stage 4: train and save the logistic and GBDT models, and compare them on the test split."""
    return (
        Workflow(spark, data_dir, out_dir, settings)
        .redo(TRAIN)
        .read_table("comparison")
    )


@empty_if_untrainable(SUMMARY_SCHEMA)
def model_insights_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stage 5: explain the saved models, build the scorecard and strategy, and return a summary."""
    return (
        Workflow(spark, data_dir, out_dir, settings).redo(EXPLAIN).read_table("summary")
    )


@empty_if_untrainable(
    "id bigint, label int, lr_prob double, lr_prediction int, gbdt_prob double, "
    "gbdt_prediction int, score double"
)
def credit_risk_full_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run all five stages, resuming from the first incomplete one, and return the test scores."""
    workflow = Workflow(spark, data_dir, out_dir, settings)
    for stage in STAGES:
        workflow.refresh(stage)
    return workflow.output(EXPLAIN).read_table("test_scores")


@empty_if_untrainable(
    "id bigint, split string, lr_prob double, gbdt_prob double, score double"
)
def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score all raw accounts with the saved models and write ``model_scores``.

    Models are trained only if ``out_dir`` has none, so a newer portfolio snapshot can be scored
    with models trained on an earlier one. In that case the label column is optional. Labelled
    accounts are split using the boundaries saved with the models, so no account moves between
    train and test.
    """
    workflow = Workflow(spark, data_dir, out_dir, settings)
    model_artifacts = saved_models(workflow)
    raw_df = read_input(spark, data_dir, "accounts", optional=[RAW_LABEL])
    accounts = ensure_parallelism(raw_df.withColumnRenamed(RAW_LABEL, "label"))
    split_col = SplitBoundaries(**model_artifacts.read_manifest("split")).column(
        accounts
    )
    scores = ModelBundle.load(model_artifacts).score(
        accounts.withColumn("split", split_col), ["id", "split"], settings.scale
    )
    return VersionedTable(workflow.folder / "model_scores").replace(scores)


def export_stage_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the train and test tables as CSV with headers and return per-column control totals.

    Totals are computed by reading the files back. The exports are the outputs of stages 1 and 3,
    including manifests, so downstream stages reuse them when their ``table_format`` is ``csv``.
    """
    workflow = Workflow(spark, data_dir, out_dir, replace(settings, table_format="csv"))
    preprocess_output = workflow.run(PREPROCESS_STAGE)
    woe_output = workflow.run(WOE_STAGE)
    tables = {
        "x_{}": load_feature_table(workflow, preprocess_output, "encoded"),
        "x_{}_scaled": preprocess_output.read_table("standardised"),
        "y_{}": preprocess_output.read_table("labels"),
        "x_{}_woe": woe_output.read_table("woe"),
    }
    control_totals = [
        compute_control_totals(
            filter_split(df, split).drop("split"), name_template.format(split)
        )
        for name_template, df in tables.items()
        for split in ("train", "test")
    ]
    return reduce(DataFrame.union, control_totals)
