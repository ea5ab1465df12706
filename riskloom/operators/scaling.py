"""Feature standardisation using the training set's mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sqltext import number, quoted
from riskloom.operators.lookups import local_table, collect_parameter_rows
from riskloom.operators.reshape import reindex_by_feature, melt

STATISTICS_SCHEMA = (
    "feature string, feature_no int, n_values bigint, "
    "mean_value double, std_value double, divisor double"
)


def compute_scaling_statistics(
    train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the count, mean, standard deviation and scaling divisor of each feature.

    Constant features are detected by comparing min and max, since floating-point error can leave
    the standard deviation just above zero. Their divisor is 1.
    """
    is_constant = F.min("value") == F.max("value")
    moments = (
        melt(train_df, features)
        .groupBy("feature_idx")
        .agg(
            F.count("value").alias("n_values"),
            F.when(is_constant, F.min("value"))
            .otherwise(F.avg("value"))
            .alias("mean_value"),
            F.when(is_constant, 0.0)
            .otherwise(F.stddev_pop("value"))
            .alias("std_value"),
        )
    )
    return reindex_by_feature(moments, features).select(
        "feature",
        (F.col("feature_idx") + 1).alias("feature_no"),
        F.zeroifnull("n_values").alias("n_values"),
        "mean_value",
        "std_value",
        F.when(F.col("std_value") == 0, 1.0)
        .otherwise(F.col("std_value"))
        .alias("divisor"),
    )


@dataclass(frozen=True)
class Scaler:
    """A standard scaler backed by the collected output of ``compute_scaling_statistics``."""

    statistics: tuple[Row, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit a scaler for ``features`` in a single pass over ``train_df``."""
        return cls.from_table(compute_scaling_statistics(train_df, features))

    @classmethod
    def from_table(cls, statistics: DataFrame) -> Scaler:
        """Build a scaler from a table of scaling statistics."""
        rows = collect_parameter_rows(statistics, "scaled features")
        return cls(tuple(sorted(rows, key=lambda row: row.feature_no)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame that can be saved."""
        return local_table(spark, self.statistics, STATISTICS_SCHEMA)

    def expressions(self) -> dict[str, str]:
        """Return SQL to standardise each feature. Features with no training values become null."""

        def build_scaling_sql(row: Row) -> str:
            centred = f"double({quoted(row.feature)}) - {number(row.mean_value)}"
            return f"({centred}) / {number(row.divisor)}"

        return {row.feature: build_scaling_sql(row) for row in self.statistics}

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their standardised values, preserving nulls."""
        return df.withColumns(
            {name: F.expr(sql) for name, sql in self.expressions().items()}
        )
