"""Feature engineering for raw account data. The transforms are projections and need no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import (
    BASELINE_LEVELS,
    BEHAVIOUR_FEATURES,
    BILL_COLUMNS,
    CATEGORY_LABELS,
    INDICATOR_LEVELS,
    PAYMENT_COLUMNS,
    STATUS_COLUMNS,
    RAW_COLUMN_MAPPING,
)
from riskloom.functions import behaviour
from riskloom.functions.categories import indicator, level_of_indicators, recode
from riskloom.functions.sqltext import quoted
from riskloom.operators.lookups import collect_parameter_rows
from riskloom.operators.reshape import unpivot_dimensions

CategoryLevels = Mapping[str, Sequence[str]]


def rename_columns(
    raw_df: DataFrame, column_mapping: Mapping[str, str] = RAW_COLUMN_MAPPING
) -> DataFrame:
    """Rename the issuer's source columns to their internal names."""
    return raw_df.toDF(*[column_mapping.get(name, name) for name in raw_df.columns])


def label_categories(accounts_df: DataFrame) -> DataFrame:
    """Map demographic codes to labels. Unknown codes become null."""
    return accounts_df.withColumns(
        {name: recode(name, labels) for name, labels in CATEGORY_LABELS.items()}
    )


def clean(raw_df: DataFrame) -> DataFrame:
    """Rename raw columns and map category codes to labels. Missing values are not imputed."""
    return label_categories(rename_columns(raw_df))


def add_behaviour_features(accounts_df: DataFrame) -> DataFrame:
    """Append the seven behaviour features, recomputed from the credit limit and history."""
    passthrough_columns = [
        quoted(name) for name in accounts_df.columns if name not in BEHAVIOUR_FEATURES
    ]
    history_features = {
        "avg_pay": behaviour.monthly_mean(PAYMENT_COLUMNS),
        "avg_bill": behaviour.monthly_mean(BILL_COLUMNS),
        "max_delay": behaviour.max_delay(STATUS_COLUMNS),
        "delay_count": behaviour.delay_count(STATUS_COLUMNS),
    }
    dependent_features = {
        "utilization": behaviour.utilization(),
        "repay_ratio": behaviour.repay_ratio(),
        "severe_delay": behaviour.severe_delay(),
    }
    features_df = accounts_df.withColumns(history_features).withColumns(
        dependent_features
    )
    return features_df.selectExpr(*passthrough_columns, *BEHAVIOUR_FEATURES)


def build_account_features(raw_df: DataFrame) -> DataFrame:
    """Clean raw accounts and add behaviour features. Extra columns pass through."""
    return add_behaviour_features(clean(raw_df))


def labelled(accounts_df: DataFrame, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Return accounts whose label is in ``classes``: good (0) or bad (1) by default."""
    return accounts_df.where(F.col("label").isin(*classes))


def unlabelled(accounts_df: DataFrame) -> DataFrame:
    """Return accounts whose label is null or is neither 0 nor 1."""
    return accounts_df.where(F.col("label").isNull() | ~F.col("label").isin(0, 1))


def collect_category_levels(
    df: DataFrame, categories: Sequence[str], drop_first: bool = True
) -> CategoryLevels:
    """Collect category levels in code-point order, optionally dropping the first as baseline."""
    unpivoted_df = unpivot_dimensions(
        df, {name: F.col(name) for name in categories}, keep=()
    )
    level_rows = sorted(
        collect_parameter_rows(unpivoted_df.dropna().distinct(), "category levels")
    )
    start = 1 if drop_first else 0
    return {
        category: [level for dimension, level in level_rows if dimension == category][
            start:
        ]
        for category in categories
    }


def one_hot_encode(
    df: DataFrame, levels: CategoryLevels = INDICATOR_LEVELS
) -> DataFrame:
    """Replace each categorical column with one 0/1 indicator per given level, appended last."""
    indicators = {
        f"{category}_{level}": indicator(category, level)
        for category in levels
        for level in levels[category]
    }
    return df.withColumns(indicators).drop(*levels)


def decode_one_hot(
    df: DataFrame,
    levels: CategoryLevels = INDICATOR_LEVELS,
    baselines: Mapping[str, str] = BASELINE_LEVELS,
) -> DataFrame:
    """Restore categorical columns from their indicators. All zeros decode to the baseline level."""
    return df.withColumns(
        {
            name: level_of_indicators(name, levels[name], baselines[name])
            for name in levels
        }
    )


def get_numeric_columns(
    columns: Sequence[str], levels: CategoryLevels = INDICATOR_LEVELS
) -> list[str]:
    """Return the ``columns`` to scale, which excludes one-hot indicators."""
    prefixes = tuple(f"{category}_" for category in levels)
    return [name for name in columns if not name.startswith(prefixes)]


def model_view(raw_df: DataFrame) -> DataFrame:
    """Build all 33 unscaled model features from raw accounts."""
    return one_hot_encode(build_account_features(raw_df))
