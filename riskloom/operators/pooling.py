"""Pooling of adjacent bins to make the bad rate strictly monotonic.

The pool adjacent violators algorithm (PAVA) has a closed form: a boundary is kept if and only if
the rate moves in the required direction from every run of bins that ends at it to every run that
starts at it. No iteration is needed, and each feature's few bins fit in one window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import exact_product
from riskloom.operators.binning import woe_iv_columns
from riskloom.operators.ordering import add_small_group_totals


def pool_monotonic_bins(
    bins_df: DataFrame, keys: Sequence[str] = ("feature",)
) -> DataFrame:
    """Pool the non-empty bins of ``Binning.table``. The first and last bins set the ``direction``."""
    pooled_df = (
        _assign_pools(bins_df.where(F.col("n_samples") > 0), keys)
        .groupBy(*keys, "pool", "sign", "total_bad", "total_good")
        .agg(
            F.min("lower_edge").alias("lower_edge"),
            F.max("upper_edge").alias("upper_edge"),
            F.sum("n_samples").alias("n_samples"),
            F.sum("n_bad").alias("n_bad"),
        )
    )
    return pooled_df.select(
        *keys,
        F.col("pool").cast("int").alias("bin_idx"),
        F.when(F.col("sign") > 0, "rising").otherwise("falling").alias("direction"),
        "lower_edge",
        "upper_edge",
        "n_samples",
        "n_bad",
        woe_iv_columns()["woe"].alias("woe"),
    )


def _assign_pools(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each bin's zero-based ``pool``, and a ``sign`` of 1 for a rising trend, otherwise -1."""
    window = Window.partitionBy(*keys).orderBy("bin_idx")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_window = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    bin_counts = F.expr("struct(n_samples AS n, n_bad AS bad)")
    end = F.expr("struct(cum_n_samples AS n, cum_n_bad AS bad)")
    start = _counts_between(bin_counts, end)
    is_rising = (
        _compare_bad_rates(
            F.first(bin_counts).over(full_window), F.last(bin_counts).over(full_window)
        )
        >= 0
    )
    window_cols = {
        "sign": F.when(is_rising, 1).otherwise(-1),
        "earlier_starts": F.collect_list(start).over(preceding_window),
        "later_ends": F.collect_list(end).over(remaining_window),
    }

    def is_monotonic(left_start: Column, right_end: Column) -> Column:
        return (
            F.col("sign")
            * F.signum(
                _compare_bad_rates(
                    _counts_between(left_start, start),
                    _counts_between(start, right_end),
                )
            )
            > 0
        )

    is_pool_start = F.forall(
        "earlier_starts",
        lambda left_start: F.forall(
            "later_ends", lambda right_end: is_monotonic(left_start, right_end)
        ),
    )
    return (
        add_small_group_totals(bins_df, keys, ["bin_idx"], ["n_samples", "n_bad"])
        .withColumns(window_cols)
        .withColumn("pool", F.count_if(is_pool_start).over(window) - 1)
    )


def _counts_between(start: Column, end: Column) -> Column:
    """Return the total and bad row counts between two cumulative counts."""
    return F.struct((end.n - start.n).alias("n"), (end.bad - start.bad).alias("bad"))


def _compare_bad_rates(left: Column, right: Column) -> Column:
    """Return an exact number with the sign of the ``right`` bad rate minus the ``left`` bad rate."""
    return exact_product(right.bad, left.n) - exact_product(left.bad, right.n)
