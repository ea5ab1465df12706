"""Data quality checks for the raw data and summary statistics for the derived features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import (
    CATEGORY_LABELS,
    RAW_LABEL,
    RAW_STATUS_COLUMNS,
    STATUS_CODES,
    UNDOCUMENTED_CODES,
)
from riskloom.functions.aggregates import distinct_sketch
from riskloom.operators.lookups import collect_parameter_rows
from riskloom.operators.quantiles import SKETCH_ACCURACY, medians
from riskloom.operators.reshape import (
    unpivot_dimensions,
    feature_name_from_index,
    reindex_by_feature,
    melt,
)

KNOWN_CODES = {
    **{category: tuple(labels) for category, labels in CATEGORY_LABELS.items()},
    **dict.fromkeys(RAW_STATUS_COLUMNS, STATUS_CODES),
    RAW_LABEL: (0, 1),
}
PROFILE_PERCENTILES = (1, 25, 50, 75, 99)


def profile_column_quality(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile raw integer columns: nulls, distinct values, range, and undocumented or unknown codes."""

    def has_code(codes: Mapping[str, Sequence[int]]) -> Column:
        """Check whether the value is in its column's ``codes``. Return null for unlisted columns."""
        conditions = [
            F.when(F.col("feature") == name, F.col("value").isin(*codes[name]))
            for name in codes
        ]
        return F.coalesce(*conditions)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    counts_df = (
        melt(raw_df, columns, value_type="bigint")
        .groupBy("feature_idx", "value")
        .count()
    )
    stats_df = (
        counts_df.select("*", feature_name_from_index(columns))
        .groupBy("feature_idx")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(F.col("value").isNull()).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count_rows_where(has_code(UNDOCUMENTED_CODES)).alias("n_folded"),
            count_rows_where(~has_code(KNOWN_CODES)).alias("n_invalid"),
        )
    )
    return (
        reindex_by_feature(stats_df, columns)
        .fillna(0, ["n_rows", "n_null", "n_distinct", "n_folded", "n_invalid"])
        .withColumnRenamed("feature", "column_name")
        .drop("feature_idx")
    )


def value_counts(
    accounts_df: DataFrame, ordinal_cols: Sequence[str], nominal_cols: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each non-null level.

    ``level_no`` numbers the levels of ``ordinal_cols`` by integer value, and those of
    ``nominal_cols`` by descending frequency.
    """
    levels_df = unpivot_dimensions(
        accounts_df,
        {name: F.col(name) for name in (*ordinal_cols, *nominal_cols)},
        keep=(),
    )
    counts_df = (
        levels_df.where(F.col("level").isNotNull())
        .groupBy(F.col("dimension").alias("feature"), "level")
        .agg(F.count("*").alias("n_accounts"))
    )
    ordinal_value = F.when(
        F.col("feature").isin(*ordinal_cols), F.col("level").try_cast("bigint")
    )
    window = Window.partitionBy("feature").orderBy(
        ordinal_value, F.desc("n_accounts"), "level"
    )
    return counts_df.withColumn("level_no", F.row_number().over(window))


def summarise_behaviour(accounts_df: DataFrame) -> DataFrame:
    """Return one row: each ratio's mean and exact median, ``max_delay`` mode and severe delay share."""
    ratio_cols = ("utilization", "repay_ratio")
    medians_by_idx = dict(
        collect_parameter_rows(
            medians(melt(accounts_df, ratio_cols), ["feature_idx"]), "medians"
        )
    )
    delay_stats_df = accounts_df.groupBy("max_delay").agg(
        F.count("*").alias("n"),
        *[F.count(name).alias(f"n_{name}") for name in ratio_cols],
        *[F.sum(name).alias(name) for name in (*ratio_cols, "severe_delay")],
    )
    ratio_stats = []
    for i, name in enumerate(ratio_cols):
        ratio_stats.append(
            F.try_divide(F.sum(name), F.sum(f"n_{name}")).alias(f"{name}_mean")
        )
        ratio_stats.append(
            F.lit(medians_by_idx.get(i)).cast("double").alias(f"{name}_median")
        )
    most_frequent = F.expr(
        "min(struct(-n, max_delay)) FILTER (WHERE max_delay IS NOT NULL)"
    )
    return delay_stats_df.agg(
        F.zeroifnull(F.sum("n")).alias("n_accounts"),
        *ratio_stats,
        most_frequent["max_delay"].alias("max_delay_mode"),
        F.try_divide(F.sum("severe_delay"), F.sum("n")).alias("severe_delay_share"),
    )


def compute_approx_profile(
    accounts_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Profile features in one pass: exact count and range, approximate cardinality and percentiles."""
    probabilities = [percent / 100 for percent in PROFILE_PERCENTILES]
    stats_df = (
        melt(accounts_df, features)
        .where(F.col("value").isNotNull())
        .groupBy("feature_idx")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.hll_sketch_estimate(distinct_sketch(F.xxhash64("value"))).alias(
                "approx_distinct"
            ),
            F.percentile_approx("value", probabilities, SKETCH_ACCURACY).alias(
                "points"
            ),
        )
    )
    return reindex_by_feature(stats_df, features).select(
        "feature",
        F.zeroifnull("n_values").alias("n_values"),
        "min_value",
        "max_value",
        F.zeroifnull("approx_distinct").alias("approx_distinct"),
        *[
            F.col("points")[i].alias(f"p{pct:02d}")
            for i, pct in enumerate(PROFILE_PERCENTILES)
        ],
    )


def compute_control_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Compute control totals per numeric column, for reconciling an exported table with its source."""
    totals_df = (
        melt(df, df.columns)
        .groupBy("feature_idx")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("value").isNull()).alias("n_null"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum(F.abs("value")).alias("abs_sum"),
        )
    )
    return (
        reindex_by_feature(totals_df, df.columns)
        .fillna(0, ["n_rows", "n_null"])
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("feature").alias("column_name"),
            (F.col("feature_idx") + 1).alias("column_no"),
            *totals_df.columns[1:],
        )
    )
