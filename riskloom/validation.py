"""Schema validation for job inputs, run before any data is read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ``SchemaError`` listing any ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"The input lacks the columns: {', '.join(missing)}")


def require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ``SchemaError`` unless all ``columns`` are present and numeric."""
    require_columns(df, columns)
    non_numeric = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    if non_numeric:
        raise SchemaError(f"These columns must be numeric: {', '.join(non_numeric)}")
