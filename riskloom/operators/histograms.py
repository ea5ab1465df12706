"""Density histograms with per-group bin ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.lookups import LookupTable

HISTOGRAM_BINS = 40


def compute_density_histogram(
    df: DataFrame,
    keys: Sequence[str],
    n_bins: int = HISTOGRAM_BINS,
    weight: str | None = None,
) -> DataFrame:
    """Compute equal-width histograms from each group's minimum to maximum non-null ``value``.

    Empty bins are included, the last bin includes the maximum, and each histogram has area 1.
    Constant groups use a unit range centred on their value. ``weight`` names a row count column.
    """
    df = df.where(F.col("value").isNotNull())
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = df.groupBy(*keys).agg(
        (F.min("value") - margin).alias("lo"), (F.max("value") + margin).alias("hi")
    )
    bin_idx_sql = (
        f"least(floor(try_divide({n_bins} * (value - lo), hi - lo)), {n_bins - 1})"
    )
    counts_df = (
        LookupTable(ranges_df, keys)
        .attach(df)
        .groupBy(*keys, "lo", "hi", F.expr(f"int({bin_idx_sql})").alias("bin_idx"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("n"))
    )
    histograms_df = counts_df.groupBy(
        *keys, "lo", F.expr(f"(hi - lo) / {n_bins}").alias("width")
    ).agg(
        F.map_from_entries(F.collect_list(F.struct("bin_idx", "n"))).alias("counts"),
        F.sum("n").alias("n_values"),
    )
    return histograms_df.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS bin_idx"
    ).selectExpr(
        *keys,
        "bin_idx",
        "lo + bin_idx * width AS lower_edge",
        "lo + (bin_idx + 1) * width AS upper_edge",
        "zeroifnull(counts[bin_idx]) AS n_accounts",
        "try_divide(zeroifnull(counts[bin_idx]), n_values * width) AS density",
    )
