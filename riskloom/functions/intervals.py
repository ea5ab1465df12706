"""Binning and interval lookups for numeric columns."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.categories import literal_at
from riskloom.functions.sqltext import isolate_codegen, number, quoted

# Displayed bin bounds use the lowest precision in this range that keeps them distinct.
MIN_PRECISION = 3
MAX_PRECISION = 19


def cut(
    column: str, edges: Sequence[float], right: bool = False, labels: Sequence[str] = ()
) -> Column:
    """Bin a column by fixed ascending edges and return the zero-based bin index or its label.

    Bins are left-closed, or right-closed if ``right`` is true. Out-of-range values become null.
    """
    if labels and len(labels) != len(edges) - 1:
        raise ValueError("There must be one label for each band.")
    comparison = f"{quoted(column)} {'<=' if right else '<'}"
    bands = [None, *range(len(edges) - 1)]
    cases = " ".join(
        f"WHEN {comparison} {number(edge)} THEN {number(band)}"
        for edge, band in zip(edges, bands)
    )
    band = F.expr(f"CASE {cases} END")
    return literal_at(labels, band) if labels else band


def bin_index(column: str, edges_col: str, max_bins: int) -> Column:
    """Return the zero-based bin index, given an array column of ascending edges.

    Bins are right-closed, and the first bin also includes its lower edge. Out-of-range values
    become null.
    """
    value, edges_col = quoted(column), quoted(edges_col)
    cases = " ".join(
        f"WHEN {value} <= get({edges_col}, {i + 1}) THEN {i}" for i in range(max_bins)
    )
    return F.expr(f"CASE WHEN {value} < get({edges_col}, 0) THEN NULL {cases} END")


def rounded_bounds(edges_col: str) -> Column:
    """Round an array column of ascending bin edges for display.

    At precision p an edge keeps p decimals, or p significant digits if its magnitude is below 1.
    The first bound is lowered by 10^-p because lower bounds are exclusive.
    """
    edges_col = quoted(edges_col)
    scale = (
        "pow(10D, p + if(edge = 0 OR abs(edge) >= 1, 0, -floor(log10(abs(edge))) - 1))"
    )
    rounded = f"transform({edges_col}, edge -> rint(edge * {scale}) / {scale})"
    precisions = f"""filter(sequence({MIN_PRECISION}, {MAX_PRECISION}),
                            p -> size(array_distinct({rounded})) = size({edges_col}))"""
    return F.expr(f"""transform(
                array(coalesce(get({precisions}, 0), {MIN_PRECISION})),
                p -> transform({rounded}, (bound, i) -> if(i = 0, bound - 1 / pow(10D, p), bound))
            )[0]""")


def interval_lookup_sql(
    column: str, intervals: Sequence[tuple[float, float, float]], default: float | None
) -> str:
    """Build SQL for the result of the last ``(lower, upper, result)`` with lower < value <= upper.

    Gaps and overlaps are resolved up front, so each row needs only one comparison per bound. Nulls
    and values outside every interval map to ``default``.
    """
    bounds = sorted(
        {bound for lower, upper, _ in intervals for bound in (lower, upper)}
    )
    if not bounds:
        return number(default)
    results = [default]
    for start, end in pairwise(bounds):
        matches = [
            result
            for lower, upper, result in intervals
            if lower <= start and end <= upper
        ]
        results.append(matches[-1] if matches else default)
    cases = " ".join(
        f"WHEN {quoted(column)} <= {number(bound)} THEN {number(result)}"
        for bound, result in zip(bounds, results)
    )
    return isolate_codegen(f"CASE {cases} ELSE {number(default)} END")
