"""Conversions between codes, labels and 0/1 indicators for categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.columns import UNKNOWN_LEVEL


def literal_at(values: Sequence, index: Column | str) -> Column:
    """Return the literal at a zero-based index, or null if the index is null or out of range."""
    return F.get(F.lit(list(values)), index)


def recode(column: str, labels: Mapping[int, str]) -> Column:
    """Map an integer code to its label. Unmapped codes become null."""
    entries = [F.lit(part) for entry in labels.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), F.col(column))


def indicator(column: str, level: str) -> Column:
    """Return 1 if the column equals ``level``, otherwise 0 (including for nulls)."""
    return F.col(column).eqNullSafe(level).cast("int")


def level_of_indicators(category: str, levels: Sequence[str], baseline: str) -> Column:
    """Return the first level whose ``<category>_<level>`` column is 1, otherwise ``baseline``."""
    cases = [F.when(F.col(f"{category}_{level}") == 1, level) for level in levels]
    return F.coalesce(*cases, F.lit(baseline))


def level_or_unknown(column: str) -> Column:
    """Cast the column to string and replace nulls with ``UNKNOWN_LEVEL``."""
    return F.coalesce(F.col(column).cast("string"), F.lit(UNKNOWN_LEVEL))
