"""Equal-frequency binning with weight of evidence (WOE) and information value (IV).

A bin's WOE is log(share of all bad accounts / share of all good accounts), so a positive WOE means
higher risk. A feature's IV measures the divergence between those shares across its bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.aggregates import outcome_counts
from riskloom.functions.categories import level_or_unknown
from riskloom.functions.intervals import bin_index, rounded_bounds
from riskloom.operators.lookups import LookupTable
from riskloom.operators.quantiles import (
    compute_exact_quantiles,
    compute_approx_quantiles,
)
from riskloom.operators.reshape import (
    unpivot_dimensions,
    feature_name_from_index,
    reindex_by_feature,
    melt,
)

N_BINS = 5
MIN_IV = 0.02

# A feature is assigned the first grade whose threshold its IV exceeds.
IV_STRENGTH_THRESHOLDS = {"strong": 0.3, "medium": 0.1, "weak": 0.02}

# Lower bound on a bin's class counts, which keeps WOE finite when a class is absent.
MIN_CLASS_COUNT = 0.5

# Information values that agree to this many decimals are tied.
IV_TIE_DECIMALS = 12


class Binning:
    """Bin edges per feature, optionally segmented by the ``by`` columns.

    All features and segments share the same passes over the data.
    """

    def __init__(
        self,
        quantiles: DataFrame,
        features: Sequence[str],
        n_bins: int,
        by: Sequence[str],
    ):
        self.features = tuple(features)
        self.keys = [*by, "feature_idx"]
        self._by = list(by)
        self._n_bins = n_bins
        edges = quantiles.select(*self.keys, F.array_distinct("points").alias("edges"))
        self._edges = LookupTable(edges, self.keys)

    @classmethod
    def exact(
        cls,
        train: DataFrame,
        features: Sequence[str],
        n_bins: int = N_BINS,
        by: Sequence[str] = (),
    ) -> Binning:
        """Fit bins on exact quantiles. Edges are deduplicated, so ties always share a bin."""
        quantiles = compute_exact_quantiles(
            melt(train, features, by), [*by, "feature_idx"], n_bins
        )
        return cls(quantiles, features, n_bins, by)

    @classmethod
    def sketched(
        cls,
        train: DataFrame,
        features: Sequence[str],
        n_bins: int = N_BINS,
        by: Sequence[str] = (),
    ) -> Binning:
        """Fit bins on approximate quantiles, which saves one pass over the data."""
        quantiles = compute_approx_quantiles(
            melt(train, features, by), [*by, "feature_idx"], n_bins
        )
        return cls(quantiles, features, n_bins, by)

    def bins(self) -> DataFrame:
        """Return each bin with exact edges for assigning rows and rounded bounds for display."""
        bins = self._edges.table.select(
            *self.keys,
            feature_name_from_index(self.features),
            "edges",
            rounded_bounds("edges").alias("bounds"),
        ).selectExpr(
            "*", "posexplode(slice(edges, 2, size(edges))) AS (bin_idx, upper_edge)"
        )
        return bins.selectExpr(
            *self.keys,
            "feature",
            "bin_idx",
            "edges[bin_idx] AS lower_edge",
            "upper_edge",
            "bounds[bin_idx] AS lower_bound",
            "bounds[bin_idx + 1] AS upper_bound",
            "format_string('(%s, %s]', bounds[bin_idx], bounds[bin_idx + 1]) AS bin_label",
        )

    def weigh(self, df: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
        """Compute counts and WOE for non-empty bins, also grouping by the ``apart`` columns.

        Rows outside all bins are counted under a null ``bin_idx``, which has a null WOE.
        """
        values = self._edges.attach(
            melt(df, self.features, [*self._by, *apart, "label"]), "left"
        )
        bin_idx = bin_index("value", "edges", self._n_bins).alias("bin_idx")
        counts = values.groupBy(*self.keys, *apart, bin_idx).agg(
            *outcome_counts("n_samples")
        )
        group_keys = [*self.keys, *apart]
        return compute_woe(
            counts.repartition(*self.keys), group_keys, F.col("bin_idx").isNotNull()
        )

    def table(self, df: DataFrame) -> DataFrame:
        """Return all bins with counts and WOE computed from ``df``. Empty bins have a null WOE."""
        bin_stats = self.bins().join(self.weigh(df), [*self.keys, "bin_idx"], "left")
        return bin_stats.fillna(0, ["n_samples", "n_bad"])


def information_values(bin_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate bin statistics per feature into ``n_accounts``, non-empty ``n_bins`` and ``iv``."""
    return bin_stats.groupBy(*keys).agg(
        F.max(F.col("total_bad") + F.col("total_good")).alias("n_accounts"),
        F.count("woe").cast("int").alias("n_bins"),
        F.max("iv").alias("iv"),
    )


def iv_strength(iv: Column) -> Column:
    """Map an information value to its conventional strength grade."""
    return F.coalesce(
        *[
            F.when(iv > threshold, grade)
            for grade, threshold in IV_STRENGTH_THRESHOLDS.items()
        ],
        F.lit("none"),
    )


def rank_features(
    ivs: DataFrame, features: Sequence[str], min_iv: float = MIN_IV
) -> DataFrame:
    """Grade and rank features from ``information_values``, flagging those above ``min_iv``."""
    feature_ivs = reindex_by_feature(ivs, features)
    iv = F.col("iv")
    rank_window = Window.orderBy(F.round(iv, IV_TIE_DECIMALS).desc(), "feature_idx")
    return feature_ivs.fillna(0, ["n_bins", "iv"]).select(
        "feature",
        (F.col("feature_idx") + 1).alias("candidate_no"),
        "n_bins",
        "iv",
        iv_strength(iv).alias("strength"),
        (iv > min_iv).alias("is_selected"),
        F.row_number().over(rank_window).alias("iv_rank"),
    )


def compute_categorical_woe(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute WOE for each categorical level, treating missing values as their own level."""
    levels = unpivot_dimensions(
        train, {name: level_or_unknown(name) for name in features}, ["label"]
    )
    counts = levels.groupBy(F.col("dimension").alias("feature"), "level").agg(
        *outcome_counts("n_samples")
    )
    return compute_woe(counts, ["feature"], F.lit(True)).select(
        "feature", "level", "n_samples", "n_bad", "woe", F.col("iv").alias("feature_iv")
    )


def compare_splits(binning: Binning, accounts: DataFrame) -> DataFrame:
    """Compare each feature's WOE and IV between train and test, using bins fitted on train."""

    def split_metric(split: str, name: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col(name))).alias(
            f"{name}_{split}"
        )

    aggs = [
        split_metric(split, name)
        for split in ("train", "test")
        for name in ("woe", "iv", "n_samples")
    ]
    pivoted = (
        binning.weigh(accounts, apart=["split"])
        .groupBy("feature_idx", "bin_idx")
        .agg(*aggs)
    )
    metrics = pivoted.groupBy("feature_idx").agg(
        F.max("iv_train").alias("iv_train"),
        F.max("iv_test").alias("iv_test"),
        F.expr("max(n_samples_test) FILTER (WHERE bin_idx IS NULL)").alias(
            "n_unbinned"
        ),
        F.expr("int(count_if(signum(woe_train) * signum(woe_test) < 0))").alias(
            "n_sign_flips"
        ),
    )
    return reindex_by_feature(metrics, binning.features).drop("feature_idx").fillna(0)


def compute_woe(counts: DataFrame, keys: Sequence[str], is_bin: Column) -> DataFrame:
    """Add WOE per bin and ``iv`` per group. The class totals include unbinned rows."""
    group_window = Window.partitionBy(*keys)
    totals = {
        "bad_rate": F.col("n_bad") / F.col("n_samples"),
        "total_bad": F.sum("n_bad").over(group_window),
        "total_good": F.sum(F.expr("n_samples - n_bad")).over(group_window),
    }
    return (
        counts.withColumns(totals)
        .withColumns(
            {name: F.when(is_bin, value) for name, value in woe_iv_columns().items()}
        )
        .withColumn("iv", F.zeroifnull(F.sum("iv_bin").over(group_window)))
    )


def woe_iv_columns() -> dict[str, Column]:
    """Build ``woe`` and ``iv_bin`` columns from bin counts, ``total_bad`` and ``total_good``."""

    def class_share(count: Column, total_col: str) -> Column:
        return F.greatest(count, F.lit(MIN_CLASS_COUNT)) / F.greatest(
            total_col, F.lit(1)
        )

    bad_share = class_share(F.col("n_bad"), "total_bad")
    good_share = class_share(F.expr("n_samples - n_bad"), "total_good")
    woe = F.log(bad_share / good_share)
    return {"woe": woe, "iv_bin": (bad_share - good_share) * woe}
