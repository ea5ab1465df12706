"""Weight of evidence (WoE) encoding of binned features."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.columns import WOE_CANDIDATES
from riskloom.functions.intervals import interval_lookup_sql
from riskloom.operators.binning import MIN_IV, N_BINS, Binning
from riskloom.operators.features import labelled
from riskloom.operators.lookups import collect_parameter_rows


class BinInterval(NamedTuple):
    """An encoding bin that covers the interval ``(lower_bound, upper_bound]``."""

    bin_idx: int
    lower_bound: float
    upper_bound: float
    woe: float


def woe_column(feature: str) -> str:
    """Return the name of a feature's WoE-encoded column."""
    return f"{feature}_WOE"


def get_candidate_features(available_columns: Collection[str]) -> list[str]:
    """Return the default binning candidates that are present in ``available_columns``."""
    return [name for name in WOE_CANDIDATES if name in available_columns]


@dataclass(frozen=True)
class WoeEncoding:
    """A WoE encoder that stores each feature's intervals in ascending ``bin_idx`` order.

    If intervals overlap, the last one takes precedence. Unmatched values, nulls and features
    missing from ``inputs`` get a neutral WoE of 0.
    """

    bins: Mapping[str, Sequence[BinInterval]]
    inputs: Collection[str]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        n_bins: int = N_BINS,
        min_iv: float = MIN_IV,
        exact_edges: bool = False,
    ) -> WoeEncoding:
        """Bin ``features`` and keep those whose information value exceeds ``min_iv``."""
        train_df = labelled(train_df)
        bins_df = Binning.exact(train_df, features, n_bins).table(train_df)
        return cls.select(collect_parameter_rows(bins_df, "bins"), min_iv, exact_edges)

    @classmethod
    def select(
        cls, bin_rows: Iterable[Row], min_iv: float = MIN_IV, exact_edges: bool = False
    ) -> WoeEncoding:
        """Select features with IV above ``min_iv`` from ``Binning.table`` rows, in candidate order.

        Encoding uses the display bounds by default, so that scoring matches the printed
        scorecard. A value near an edge may therefore get the WoE of the adjacent bin. With
        ``exact_edges``, each value is encoded using the bin it was assigned to during fitting.
        """
        selected_rows = [
            row for row in bin_rows if row.n_samples > 0 and row.iv > min_iv
        ]
        selected_rows.sort(key=lambda row: row.feature_idx)
        inputs = {row.feature for row in selected_rows}
        return cls.from_rows(
            map(_with_exact_bounds, selected_rows) if exact_edges else selected_rows,
            inputs,
        )

    @classmethod
    def from_rows(cls, rows: Iterable[Row], inputs: Collection[str]) -> WoeEncoding:
        """Build an encoding from rows with a ``feature`` and the fields of ``BinInterval``."""
        bins: dict[str, list[BinInterval]] = {}
        for row in rows:
            bins.setdefault(row.feature, []).append(
                BinInterval(*(row[f] for f in BinInterval._fields))
            )
        return cls(
            {name: sorted(intervals) for name, intervals in bins.items()},
            frozenset(inputs),
        )

    @property
    def features(self) -> list[str]:
        """The features that have bins."""
        return list(self.bins)

    @property
    def columns(self) -> list[str]:
        """The columns that ``transform`` adds."""
        return [woe_column(feature) for feature in self.bins]

    def woe_sql(self, feature: str, prefix: str = "") -> str:
        """Return SQL that looks up the WoE for the column ``<prefix><feature>``."""
        return self._lookup_sql(feature, prefix, "woe", 0.0)

    def bin_sql(self, feature: str, prefix: str = "") -> str:
        """Return SQL that looks up the ``bin_idx`` for ``<prefix><feature>``; null if unmatched."""
        return f"int({self._lookup_sql(feature, prefix, 'bin_idx', None)})"

    def expressions(self) -> dict[str, str]:
        """Map each encoded column name to its SQL expression."""
        return {woe_column(feature): self.woe_sql(feature) for feature in self.bins}

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the encoded columns. This is a projection; no join is needed."""
        return df.withColumns(
            {name: F.expr(sql) for name, sql in self.expressions().items()}
        )

    def _lookup_sql(
        self, feature: str, prefix: str, field: str, default: float | None
    ) -> str:
        intervals = self.bins.get(feature, ()) if feature in self.inputs else ()
        lookup_entries = [
            (interval.lower_bound, interval.upper_bound, getattr(interval, field))
            for interval in intervals
        ]
        return interval_lookup_sql(prefix + feature, lookup_entries, default)


def _with_exact_bounds(row: Row) -> Row:
    """Use a bin's exact edges as bounds, widening the first bin slightly to include its minimum."""
    lower = row.lower_edge if row.bin_idx else math.nextafter(row.lower_edge, -math.inf)
    return Row(**{**row.asDict(), "lower_bound": lower, "upper_bound": row.upper_edge})
