"""Aggregate expressions shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import divide_or_zero

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def outcome_counts(count_col: str = "n_accounts") -> list[Column]:
    """Return aggregates for the labelled row count, aliased as ``count_col``, and ``n_bad``."""
    return [F.count("*").alias(count_col), F.sum("label").alias("n_bad")]


def outcome_rates() -> list[Column]:
    """Return aggregates for ``n_accounts``, ``n_bad`` and ``default_rate`` (as a fraction)."""
    return [*outcome_counts(), F.avg("label").alias("default_rate")]


def share_of_group(keys: Sequence[str], count_col: str = "n_accounts") -> Column:
    """Return an aggregated row's share of its group total. Intended for small report groups."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))


def f1_score(true_pos: Column, errors: Column) -> Column:
    """Compute the F1 score, where ``errors`` is false positives plus false negatives."""
    return divide_or_zero(2 * true_pos, 2 * true_pos + errors)


def distinct_sketch(value: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of an integer column."""
    return F.hll_sketch_agg(value, HLL_LG_CONFIG_K)
