"""Wide-to-long reshaping, so that a single aggregation can handle any number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import DEMOGRAPHICS
from riskloom.functions.categories import level_or_unknown, literal_at
from riskloom.functions.sqltext import typed_array_sql, quoted
from riskloom.operators.lookups import local_table
from riskloom.validation import require_numeric


def explode_with_position(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with its zero-based position.

    A plain explode makes Spark filter out empty arrays first, which evaluates each array twice.
    """
    other_cols = [quoted(name) for name in df.columns if name != array_col]
    exploded_df = df.selectExpr(
        *other_cols, f"posexplode_outer({array_col}) AS ({position_col}, {element_col})"
    )
    return exploded_df.where(f"{position_col} IS NOT NULL")


def melt(
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and feature, with a zero-based ``feature_idx`` and ``value``.

    The index is cheaper to hash and to shuffle than a name, which can be added once the rows are
    aggregated. NaN is treated as missing and converted to null.
    """
    require_numeric(df, features)
    values_sql = typed_array_sql(map(quoted, features), value_type)
    melted_df = df.selectExpr(
        *map(quoted, keep), f"posexplode({values_sql}) AS (feature_idx, value)"
    )
    return melted_df.withColumn("value", F.expr("if(isnan(value), NULL, value)"))


def feature_name_from_index(features: Sequence[str]) -> Column:
    """Map ``feature_idx`` to its ``feature`` name."""
    return literal_at(features, "feature_idx").cast("string").alias("feature")


def reindex_by_feature(stats_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Left-join all ``feature`` names to ``stats_df`` on ``feature_idx``. Missing features get nulls."""
    spark = stats_df.sparkSession
    names_df = local_table(
        spark, enumerate(features), "feature_idx int, feature string"
    )
    return names_df.join(stats_df, "feature_idx", "left")


def unpivot_dimensions(
    df: DataFrame, dimensions: Mapping[str, Column], keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and ``dimension``, with its ``level`` cast to string."""
    structs = [
        F.struct(F.lit(name).alias("dimension"), level.cast("string").alias("level"))
        for name, level in dimensions.items()
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def unpivot_demographics(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot sex, education and marriage, treating missing values as a separate level."""
    return unpivot_dimensions(
        df, {name: level_or_unknown(name) for name in DEMOGRAPHICS}, keep
    )
