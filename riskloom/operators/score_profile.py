"""Summary statistics and distributions of credit scores."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.histograms import HISTOGRAM_BINS, compute_density_histogram
from riskloom.operators.lookups import LookupTable
from riskloom.operators.quantiles import medians
from riskloom.session import checkpoint


class ScoreProfile:
    """The ``score`` distribution of labelled accounts per ``scorecard``.

    A scorecard has a limited number of bin combinations, so many accounts share a score. Counts
    per score are aggregated once and checkpointed so later passes do not rescore the portfolio.
    """

    def __init__(self, scores: DataFrame):
        counts = scores.groupBy(
            "scorecard", "label", F.col("score").alias("value")
        ).count()
        self._counts = checkpoint(counts)

    @cached_property
    def _medians(self) -> LookupTable:
        medians_df = medians(self._counts, ["scorecard"], weight="count")
        return LookupTable(
            medians_df.withColumnRenamed("median", "median_score"), ["scorecard"]
        )

    def summary(self) -> DataFrame:
        """Return summary statistics per scorecard, including the difference between class means."""
        # Compute moments around the median for numerical stability.
        offset = F.col("value") - F.col("median_score")
        n = F.sum("count")
        total = F.sum(F.col("count") * offset)
        sum_squares = F.sum(F.col("count") * offset * offset)
        variance = F.try_divide(
            F.greatest(sum_squares - total * total / n, F.lit(0.0)), n - 1
        )

        def compute_class_mean(label: int) -> Column:
            count = F.when(F.col("label") == label, F.col("count"))
            return F.col("median_score") + F.sum(count * offset) / F.sum(count)

        return (
            self._medians.attach(self._counts)
            .groupBy("scorecard", "median_score")
            .agg(
                n.alias("n_accounts"),
                (F.col("median_score") + total / n).alias("mean_score"),
                F.sqrt(variance).alias("std_score"),
                F.min("value").alias("min_score"),
                F.max("value").alias("max_score"),
                compute_class_mean(0).alias("mean_good"),
                compute_class_mean(1).alias("mean_bad"),
            )
            .selectExpr(
                "scorecard",
                "n_accounts",
                "mean_score",
                "median_score",
                "std_score",
                "min_score",
                "max_score",
                "mean_good",
                "mean_bad",
                "mean_good - mean_bad AS score_gap",
            )
        )

    def distribution(self, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Return a density histogram of scores per class, with the scorecard's overall median."""
        histograms = compute_density_histogram(
            self._counts, ["scorecard", "label"], n_bins, weight="count"
        )
        return self._medians.attach(histograms)
