"""Exact and bounded-error approximate quantiles for very large groups.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Here a first pass
counts the values in narrow histogram cells to find the few that contain the required ranks. A second
pass ranks the distinct values of just those cells, usually a few percent of the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.lookups import LookupTable
from riskloom.operators.ordering import add_small_group_totals, sort_groups

# Number of cells per power of two. Doubles span fewer than 2,200 powers of two on either side of
# zero, which bounds the number of cells per group regardless of the data.
CELLS_PER_DOUBLING = 32
MAX_DOUBLINGS = 1100

MAX_TASK_ROWS = 500_000
SKETCH_ACCURACY = 5_000


def compute_exact_quantiles(
    values: DataFrame, keys: Sequence[str], n_bins: int, weight: str | None = None
) -> DataFrame:
    """Per group, compute the exact ``points`` that split non-null ``value`` into equal-frequency bins.

    The points run from the minimum to the maximum and are interpolated linearly between ranks. A
    group with fewer than ``n_bins`` distinct values gets as many bins as distinct values, but at
    least two. ``weight`` names a column of frequency weights.
    """
    if n_bins < 2:
        raise ValueError("Values must be cut into at least two parts.")
    count_exprs = [
        (F.sum(weight) if weight else F.count("*")).alias("n"),
        F.lit(1).alias("one"),
    ]
    values = values.where(F.col("value").isNotNull()).withColumn("cell", _cell_index())
    cell_lookup = _find_quantile_cells(
        values.groupBy(*keys, "cell").agg(*count_exprs), keys, n_bins
    )
    return (
        _rank_values(values, cell_lookup, count_exprs)
        .where(_covers_required_rank(n_bins))
        .groupBy(*keys, "n_values")
        .agg(F.collect_list(F.struct("rank", "n", "value")).alias("known"))
        .withColumn("n_parts", F.expr(f"least({n_bins}, greatest(2, size(known)))"))
        .select(*keys, _interpolate_quantiles().alias("points"))
    )


def medians(
    values: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null ``value``."""
    quantiles_df = compute_exact_quantiles(values, keys, 2, weight)
    return quantiles_df.select(*keys, F.col("points")[1].alias("median"))


def compute_approx_quantiles(
    values: DataFrame, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Approximate ``compute_exact_quantiles`` in one pass, using a mergeable sketch.

    The minimum and maximum are exact. The inner points are observed values with a rank error of at
    most ``1 / SKETCH_ACCURACY`` of the group size.
    """
    inner_points = F.percentile_approx(
        "value", [k / n_bins for k in range(1, n_bins)], SKETCH_ACCURACY
    )
    points = F.concat(F.array(F.min("value")), inner_points, F.array(F.max("value")))
    return (
        values.where(F.col("value").isNotNull())
        .groupBy(*keys)
        .agg(points.alias("points"))
    )


def _cell_index() -> Column:
    """Return a log-scale cell index that is non-decreasing in ``value``."""
    shifted_log2 = f"least(log2(abs(value)), {MAX_DOUBLINGS}) + {MAX_DOUBLINGS}"
    # Keep the join key non-nullable, or Spark would evaluate it a second time for the null check.
    return F.expr(
        f"zeroifnull(int(signum(value) * ({shifted_log2}) * {CELLS_PER_DOUBLING}))"
    )


def _find_quantile_cells(
    cell_counts_df: DataFrame, keys: Sequence[str], n_bins: int
) -> LookupTable:
    """Return the candidate cells for the quantiles, with their size and zero-based starting rank."""
    ranked_df = add_small_group_totals(
        cell_counts_df, keys, ["cell"], ["n", "one"]
    ).selectExpr("*", "cum_n - n AS rank", "total_n AS n_values")
    candidates_df = ranked_df.where(_covers_required_rank(n_bins)).selectExpr(
        *keys, "cell", "n_values", "rank AS cell_rank", "n AS cell_size"
    )
    return LookupTable(candidates_df, [*keys, "cell"])


def _rank_values(
    values: DataFrame, cell_lookup: LookupTable, count_exprs: Sequence[Column]
) -> DataFrame:
    """Return each distinct value in the candidate cells with its count ``n`` and first ``rank``."""
    if cell_lookup.rows is None:
        # There are too many groups to broadcast their cells, so pre-aggregate to shrink the join.
        distinct_df = cell_lookup.attach(
            values.groupBy(*cell_lookup.keys, "value").agg(*count_exprs)
        )
    else:
        filtered_df = cell_lookup.attach(values)
        distinct_df = filtered_df.groupBy(
            *cell_lookup.keys, "n_values", "cell_rank", "value"
        ).agg(*count_exprs)

    if cell_lookup.rows is not None and all(
        row.cell_size <= MAX_TASK_ROWS for row in cell_lookup.rows
    ):
        totals_df = add_small_group_totals(
            distinct_df, cell_lookup.keys, ["value"], ["n", "one"]
        )
    else:
        totals_df = (
            sort_groups(distinct_df, cell_lookup.keys, ["value"])
            .scan(["n", "one"])
            .rows()
        )
    return totals_df.withColumn("rank", F.expr("cell_rank + cum_n - n"))


def _covers_required_rank(n_bins: int) -> Column:
    """Check whether the run of ``n`` ranks from ``rank`` covers a cut point or is among the first runs.

    A cut point needs its own rank and the next, so only the last one up to the run's end is tested.
    The first ``n_bins`` runs are kept to detect groups with fewer than ``n_bins`` distinct values.
    The number of rows kept per group is therefore bounded by a function of ``n_bins`` alone.
    """
    last_cut = (
        f"least(((rank + n) * {n_bins} - 1) DIV greatest(n_values - 1, 1), {n_bins})"
    )
    last_cut_rank = f"{last_cut} * (n_values - 1) DIV {n_bins}"
    return F.expr(f"cum_one <= {n_bins} OR {last_cut_rank} + 1 >= rank")


def _interpolate_quantiles() -> Column:
    """Interpolate quantile k at position k * (n_values - 1) / n_parts, taken as an exact fraction."""

    def value_at_rank_sql(rank: str) -> str:
        matching_runs = (
            f"filter(known, run -> {rank} BETWEEN run.rank AND run.rank + run.n - 1)"
        )
        return f"get({matching_runs}, 0).value"

    lower_rank = "k * (n_values - 1) DIV n_parts"
    remainder = "(k * (n_values - 1) % n_parts)"
    lower = value_at_rank_sql(lower_rank)
    upper = value_at_rank_sql(f"{lower_rank} + 1")
    return F.expr(
        f"""transform(
                sequence(0, n_parts),
                k -> if({remainder} = 0, {lower}, {lower} + ({upper} - {lower}) * {remainder} / n_parts))"""
    )
