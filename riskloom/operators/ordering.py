"""Ranks, running totals and lead values within groups that are too large for one task.

A window partitioned by model or by class would send a large part of the portfolio to a single task.
To avoid this skew, rows are range-partitioned into ranges of about equal size, regardless of their
groups and values. Window functions run within each range, and a summary with one row per group and
range propagates totals and lead values across range boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.sqltext import typed_array_sql, number
from riskloom.operators.lookups import LookupTable
from riskloom.session import checkpoint, get_parallelism

SortOrder = Sequence[Column | str]


def add_small_group_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``cum_<column>`` and ``total_<column>`` for groups that are known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[
            F.sum(name).over(_cumulative_window(window)).alias(f"cum_{name}")
            for name in columns
        ],
        *[F.sum(name).over(full_window).alias(f"total_{name}") for name in columns],
    )


def sort_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    approx_percent_rank: Column | None = None,
) -> SortedGroups:
    """Sort groups of any size by ``order_by``, which must have no ties within a group.

    ``approx_percent_rank`` estimates the fraction of all rows that precede a row, in [0, 1). It
    must be non-decreasing in each group's sort order. When given, ranges are assigned without a
    shuffle and only ``scan`` shuffles the rows, so call ``scan`` or ``where`` before ``numbered``.
    """
    if approx_percent_rank is not None:
        n_ranges = get_parallelism(df.sparkSession)
        ranged_df = df.withColumn(
            "_range", (approx_percent_rank * n_ranges).cast("int")
        )
        return SortedGroups(ranged_df, keys, n_tasks=n_ranges, pending_order=order_by)
    ranged_df = (
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    # Range boundaries are sampled. Checkpoint so that every downstream job sees the same ones.
    checkpointed_df = checkpoint(ranged_df)
    return SortedGroups(
        checkpointed_df, keys, n_tasks=max(checkpointed_df.rdd.getNumPartitions(), 2)
    )


def sort_by_score(df: DataFrame, keys: Sequence[str], score_col: str) -> SortedGroups:
    """Sort groups by ``score_col`` descending, so that a ``scan`` needs only one shuffle.

    The range boundaries are literals, so ranges are assigned without a shuffle. Call ``where`` on
    the result before ``numbered``.
    """
    sort_key = F.coalesce(
        F.nanvl(-F.col(score_col).cast("double"), F.lit(-math.inf)), F.lit(math.inf)
    )
    checkpointed_df = checkpoint(df.withColumn("_row", sort_key))
    n_ranges = checkpointed_df.rdd.getNumPartitions()
    probabilities = [range_idx / n_ranges for range_idx in range(1, n_ranges)]
    bounds = (
        checkpointed_df.approxQuantile("_row", probabilities, 0.1 / n_ranges)
        if probabilities
        else []
    )
    ranged_df = checkpointed_df.withColumn(
        "_range", _count_bounds_below(F.col("_row"), bounds)
    )
    return SortedGroups(ranged_df, keys, n_tasks=max(n_ranges, 2))


class SortedGroups:
    """The result of ``sort_groups``: rows tagged with a range ID and a position within the range.

    If ``pending_order`` is set, positions are not assigned until the first shuffle.
    """

    def __init__(
        self,
        ranged_df: DataFrame,
        keys: Sequence[str],
        n_tasks: int,
        pending_order: SortOrder = (),
    ):
        self._ranged = ranged_df
        self._keys = list(keys)
        self._piece = [*keys, "_range"]
        self._n_tasks = n_tasks
        self._pending_order = list(pending_order)

    def rows(self) -> DataFrame:
        """Return the rows as a DataFrame without the internal ordering columns."""
        return self._ranged.drop("_range", "_row")

    def numbered(self) -> DataFrame:
        """Return the rows with their zero-based index in the group (``place``) and ``group_size``."""
        range_stats_df = self._ranged.groupBy(self._piece).agg(
            F.count("*").alias("n"), F.min("_row").alias("first_row")
        )
        offsets_df = add_small_group_totals(
            range_stats_df, self._keys, ["_range"], ["n"]
        ).select(
            *self._piece,
            F.expr("cum_n - n - first_row").alias("_shift"),
            F.col("total_n").alias("group_size"),
        )
        joined_df = LookupTable(offsets_df, self._piece).attach(self._ranged)
        return joined_df.select(
            *self.rows().columns, F.expr("_row + _shift AS place"), "group_size"
        )

    def where(self, condition: Column) -> SortedGroups:
        """Filter the rows by ``condition``, preserving the sort order."""
        filtered_df = self._ranged.where(condition).withColumn(
            "_row", F.row_number().over(self._inside())
        )
        return SortedGroups(checkpoint(filtered_df), self._keys, self._n_tasks)

    def scan(
        self,
        totals: Sequence[str] = (),
        following: Sequence[str] = (),
        cyclic: bool = False,
    ) -> SortedGroups:
        """Add running totals and lead (next-row) values.

        Each column in ``totals`` gets ``cum_<column>``, its sum up to and including the row, and
        ``total_<column>``. Each column in ``following`` gets ``next_<column>``. For the last row of
        a group that is null, or the value from the group's first row if ``cyclic`` is set.
        """
        window = self._inside()
        window_cols = {
            "_ends_range": F.lead("_range").over(window).isNull(),
            **{
                f"_sum_{name}": F.sum(name).over(_cumulative_window(window))
                for name in totals
            },
            **{f"_next_{name}": F.lead(name).over(window) for name in following},
        }
        # Use one partition per range. Hash partitioning would assign several ranges to some tasks.
        partitioned_df = self._ranged.repartitionById(self._n_tasks, F.col("_range"))
        if self._pending_order:
            position = F.row_number().over(window)
            partitioned_df = checkpoint(
                partitioned_df.withColumns({**window_cols, "_row": position})
            )
            summary_input_df = (
                partitioned_df if totals else partitioned_df.where("_row = 1")
            )
        else:
            partitioned_df, summary_input_df = (
                partitioned_df.withColumns(window_cols),
                self._ranged,
            )
        boundary_lookup = LookupTable(
            self._borders(summary_input_df, totals, following, cyclic), self._piece
        )
        cumulative_cols = [
            (F.col(f"_before_{name}") + F.col(f"_sum_{name}")).alias(f"cum_{name}")
            for name in totals
        ]
        lead_cols = [
            F.when(F.col("_ends_range"), F.col(f"_after_{name}"))
            .otherwise(F.col(f"_next_{name}"))
            .alias(f"next_{name}")
            for name in following
        ]
        base_cols = [name for name in partitioned_df.columns if name not in window_cols]
        scanned_df = boundary_lookup.attach(partitioned_df).select(
            *base_cols,
            *cumulative_cols,
            *[f"total_{name}" for name in totals],
            *lead_cols,
        )
        return SortedGroups(scanned_df, self._keys, self._n_tasks)

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(self._piece).orderBy(self._pending_order or "_row")

    def _borders(
        self,
        ranged_df: DataFrame,
        totals: Sequence[str],
        following: Sequence[str],
        cyclic: bool,
    ) -> DataFrame:
        """Per group and range, compute the preceding ranges' sums and the next range's first values."""
        range_stats_df = ranged_df.groupBy(self._piece).agg(
            *[F.sum(name).alias(name) for name in totals],
            *[F.min_by(name, "_row").alias(f"_first_{name}") for name in following],
        )
        group_window = Window.partitionBy(self._keys).orderBy("_range")
        has_next = F.lead("_range").over(group_window).isNotNull()

        def get_next_range_value(first_value_col: str) -> Column:
            wraparound = F.first(first_value_col).over(group_window) if cyclic else None
            return F.when(
                has_next, F.lead(first_value_col).over(group_window)
            ).otherwise(wraparound)

        return add_small_group_totals(
            range_stats_df, self._keys, ["_range"], totals
        ).select(
            *self._piece,
            *[
                (F.col(f"cum_{name}") - F.col(name)).alias(f"_before_{name}")
                for name in totals
            ],
            *[f"total_{name}" for name in totals],
            *[
                get_next_range_value(f"_first_{name}").alias(f"_after_{name}")
                for name in following
            ],
        )


def _count_bounds_below(value: Column, sorted_bounds: Sequence[float]) -> Column:
    """Count the bounds below ``value`` by binary search. ``sorted_bounds`` must be ascending."""
    bounds_array = F.expr(typed_array_sql(map(number, sorted_bounds), "double"))
    steps = [2**power for power in range(len(sorted_bounds).bit_length(), -1, -1)]

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.zeroifnull(F.aggregate(F.lit(steps), F.lit(0), advance))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
