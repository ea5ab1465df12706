"""Binning, weight of evidence (WoE) and information value (IV) jobs for candidate features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import DEMOGRAPHICS, STATUS_COLUMNS, WOE_CANDIDATES
from riskloom.functions.categories import level_or_unknown
from riskloom.operators import binning
from riskloom.operators.binning import Binning
from riskloom.operators.features import labelled
from riskloom.operators.pooling import pool_monotonic_bins
from riskloom.operators.reshape import feature_name_from_index
from riskloom.operators.sampling import filter_split
from riskloom.plans.inputs import (
    materialize_candidates,
    load_labelled_book,
    split_book,
    load_repartitioned_book,
    load_train_split,
)
from riskloom.workflow.settings import DEFAULT_SETTINGS, Settings

FINE_BINS = 20


def quantile_bins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit exact equal-frequency bins for each candidate feature on the train split."""
    return _fit_train_bins(spark, data_dir, settings).select(
        "feature", "bin_idx", "lower_edge", "upper_edge", "n_samples"
    )


def rounded_bin_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rounded bin bounds used to encode accounts, with their display labels."""
    train = materialize_candidates(load_train_split(spark, data_dir, settings))
    bins = Binning.exact(train, WOE_CANDIDATES, settings.n_bins).bins()
    return bins.select("feature", "bin_idx", "lower_bound", "upper_bound", "bin_label")


def woe_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute counts, bad rate, WoE and IV for each non-empty bin."""
    return (
        _fit_train_bins(spark, data_dir, settings)
        .where(F.col("n_samples") > 0)
        .select("feature", "bin_idx", "n_samples", "n_bad", "bad_rate", "woe", "iv_bin")
    )


def iv_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank candidate features by IV and mark those above ``settings.min_iv`` as selected."""
    train = materialize_candidates(load_train_split(spark, data_dir, settings))
    bins = Binning.exact(train, WOE_CANDIDATES, settings.n_bins)
    feature_ivs = binning.information_values(bins.weigh(train), bins.keys)
    return binning.rank_features(feature_ivs, WOE_CANDIDATES, settings.min_iv)


def categorical_woe_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute WoE per level of the demographic and monthly status columns, which are not binned."""
    return binning.compute_categorical_woe(
        load_train_split(spark, data_dir, settings), [*DEMOGRAPHICS, *STATUS_COLUMNS]
    )


def iv_by_segment(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    segment: str = "education",
) -> DataFrame:
    """Refit bins and compute IV per segment to identify segments that need their own scorecard."""
    accounts = load_labelled_book(spark, data_dir).withColumn(
        segment, level_or_unknown(segment)
    )
    bins = Binning.exact(accounts, WOE_CANDIDATES, settings.n_bins, by=[segment])
    return binning.information_values(bins.weigh(accounts), bins.keys).select(
        segment,
        feature_name_from_index(WOE_CANDIDATES),
        "n_accounts",
        "n_bins",
        "iv",
        (F.col("iv") > settings.min_iv).alias("is_selected"),
    )


def woe_holdout_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each feature's WoE and IV stability on the test split, using the train bins."""
    accounts = split_book(spark, data_dir, settings)
    bins = Binning.exact(
        filter_split(accounts, "train"), WOE_CANDIDATES, settings.n_bins
    )
    return binning.compare_splits(bins, accounts)


def monotonic_woe_bins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge adjacent fine bins until each feature's bad rate is monotonic."""
    train = materialize_candidates(load_train_split(spark, data_dir, settings))
    return pool_monotonic_bins(
        Binning.exact(train, WOE_CANDIDATES, FINE_BINS).table(train)
    )


def approx_woe_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute WoE over all labelled accounts using approximate quantile bins. Counts are exact."""
    bins = Binning.sketched(
        labelled(load_repartitioned_book(spark, data_dir)),
        WOE_CANDIDATES,
        settings.n_bins,
    )
    return bins.table(load_labelled_book(spark, data_dir)).select(
        "feature",
        "bin_idx",
        "lower_edge",
        "upper_edge",
        "n_samples",
        "n_bad",
        "woe",
        "iv_bin",
    )


def _fit_train_bins(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    train = materialize_candidates(load_train_split(spark, data_dir, settings))
    return Binning.exact(train, WOE_CANDIDATES, settings.n_bins).table(train)
