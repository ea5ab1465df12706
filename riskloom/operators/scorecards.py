"""Apply scorecards: logistic models on weight of evidence (WoE) features, stored as two tables.

``terms`` has a ``coef`` per scorecard and feature, with the feature ``intercept`` for the constant.
``bins`` has the intervals and WoE values per scorecard and feature.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import risk
from riskloom.functions.categories import literal_at
from riskloom.functions.risk import STANDARD_SCALE, ScoreScale
from riskloom.functions.sqltext import typed_array_sql, number, quoted
from riskloom.operators.encoding import WoeEncoding, woe_column
from riskloom.operators.lookups import local_table, collect_parameter_rows
from riskloom.operators.reshape import explode_with_position

INTERCEPT = "intercept"
TERMS_SCHEMA = "scorecard string, feature string, coef double"
BINS_SCHEMA = (
    "scorecard string, feature string, bin_idx int, "
    "lower_bound double, upper_bound double, woe double"
)


@dataclass(frozen=True)
class Scorecard:
    """A scorecard that models the log-odds of default as intercept + sum(coef * woe)."""

    terms: Mapping[str, float]
    encoding: WoeEncoding

    @classmethod
    def load(
        cls,
        terms: DataFrame,
        bins: DataFrame,
        name: str,
        inputs: Collection[str] | None = None,
    ) -> Scorecard | None:
        """Load the scorecard called ``name``, or return None if it has no terms.

        All binned features are used by default. If ``inputs`` is given, other features get WoE 0.
        """
        params_df = _union_terms_and_bins(terms, bins).where(F.col("scorecard") == name)
        card = _build_scorecards(
            collect_parameter_rows(params_df, "terms and bins"), inputs
        ).get(name)
        return card if card and card.terms else None

    def to_tables(self, spark: SparkSession, name: str) -> tuple[DataFrame, DataFrame]:
        """Return the terms and bins DataFrames in the format expected by ``load``."""
        terms = [(name, feature, coef) for feature, coef in self.terms.items()]
        bins = [
            (name, feature, *interval)
            for feature, intervals in self.encoding.bins.items()
            for interval in intervals
        ]
        return local_table(spark, terms, TERMS_SCHEMA), local_table(
            spark, bins, BINS_SCHEMA
        )

    @property
    def intercept(self) -> float:
        """The baseline log-odds when every WoE value is 0."""
        return self.terms.get(INTERCEPT, 0.0)

    @property
    def features(self) -> list[str]:
        """The features with a coefficient, sorted so floating-point sums are exactly reproducible."""
        return sorted(set(self.terms) - {INTERCEPT})

    @property
    def digest(self) -> str:
        """A hash of the log-odds SQL, covering every scorecard parameter that affects a score."""
        return hashlib.sha256(self.log_odds_sql().encode()).hexdigest()[:16]

    def contribution_sql(self, feature: str, prefix: str = "") -> str:
        """Return SQL for a feature's contribution to the log-odds."""
        return (
            f"{number(self.terms[feature])} * {self.encoding.woe_sql(feature, prefix)}"
        )

    def log_odds_sql(self, prefix: str = "") -> str:
        """Return SQL for the log-odds, using the feature columns prefixed with ``prefix``."""
        active_features = [
            feature for feature in self.features if feature in self.encoding.inputs
        ]
        contributions = [
            self.contribution_sql(feature, prefix) for feature in active_features
        ]
        return " + ".join([number(self.intercept), *contributions])

    def log_odds(self) -> Column:
        """Return the log-odds of default as a column that is never null."""
        return F.expr(self.log_odds_sql())

    def log_odds_of_encoded(self) -> Column:
        """Return the log-odds of default for rows whose features are already WoE-encoded."""
        contributions = [
            f"{number(self.terms[name])} * {quoted(woe_column(name))}"
            for name in self.features
        ]
        return F.expr(" + ".join([number(self.intercept), *contributions]))


class Scorecards:
    """A collection of scorecards, applied to every account in a single scan without a shuffle.

    ``keep`` lists the passthrough columns, including the account key. Each entry in ``prefixes``
    identifies a set of feature columns, such as a snapshot, and its output columns. This allows
    several snapshots to be scored side by side without a join.
    """

    def __init__(self, cards: Mapping[str, Scorecard]):
        self._cards = cards

    @classmethod
    def load(
        cls, terms: DataFrame, bins: DataFrame, inputs: Collection[str] | None = None
    ) -> Scorecards:
        """Load all scorecards from the two tables. See ``Scorecard.load`` for ``inputs``."""
        return cls(
            _build_scorecards(
                collect_parameter_rows(
                    _union_terms_and_bins(terms, bins), "terms and bins"
                ),
                inputs,
            )
        )

    @classmethod
    def of_bins(
        cls, bins: DataFrame, inputs: Collection[str] | None = None
    ) -> Scorecards:
        """Load scorecards with bins but no terms, which is sufficient for ``matches``."""
        return cls.load(local_table(bins.sparkSession, [], TERMS_SCHEMA), bins, inputs)

    def matches(
        self, accounts: DataFrame, keep: Sequence[str], prefixes: Sequence[str] = ("",)
    ) -> DataFrame:
        """Return the ``bin_idx`` and ``woe`` per account, ``scorecard`` and binned ``feature``."""
        encodings = {name: card.encoding for name, card in self._cards.items()}
        pairs = [
            (name, feature)
            for name in encodings
            for feature in encodings[name].features
        ]
        array_exprs = {}
        for prefix in prefixes:
            bin_exprs = [
                encodings[name].bin_sql(feature, prefix) for name, feature in pairs
            ]
            woe_exprs = [
                encodings[name].woe_sql(feature, prefix) for name, feature in pairs
            ]
            array_exprs[f"{prefix}bin_idx"] = typed_array_sql(bin_exprs, "int")
            array_exprs[f"{prefix}woe"] = typed_array_sql(woe_exprs, "double")
        literals = {
            "scorecard": [name for name, _ in pairs],
            "feature": [name for _, name in pairs],
        }
        return _explode_arrays(accounts, keep, literals, array_exprs)

    def log_odds(
        self, accounts: DataFrame, keep: Sequence[str], prefixes: Sequence[str] = ("",)
    ) -> DataFrame:
        """Return the ``log_odds`` of default per account and ``scorecard`` that has terms."""
        cards = {name: card for name, card in self._cards.items() if card.terms}
        array_exprs = {}
        for prefix in prefixes:
            log_odds_exprs = [card.log_odds_sql(prefix) for card in cards.values()]
            array_exprs[f"{prefix}log_odds"] = typed_array_sql(log_odds_exprs, "double")
        return _explode_arrays(accounts, keep, {"scorecard": list(cards)}, array_exprs)

    def scores(
        self,
        accounts: DataFrame,
        keep: Sequence[str],
        scale: ScoreScale = STANDARD_SCALE,
    ) -> DataFrame:
        """Return the ``prob`` of default, ``prediction`` and ``score`` per account and scorecard."""
        prob = risk.probability(F.col("log_odds"))
        return self.log_odds(accounts, keep).select(
            "scorecard",
            *keep,
            prob.alias("prob"),
            risk.predicted_class(prob).alias("prediction"),
            scale.score(F.col("log_odds")).alias("score"),
        )


def _union_terms_and_bins(terms: DataFrame, bins: DataFrame) -> DataFrame:
    """Union both tables so a single job can collect them. Only term rows have a ``coef``."""
    return terms.unionByName(bins, allowMissingColumns=True)


def _build_scorecards(
    param_rows: Sequence[Row], inputs: Collection[str] | None
) -> dict[str, Scorecard]:
    cards, group_key = {}, attrgetter("scorecard")
    for name, rows in groupby(sorted(param_rows, key=group_key), group_key):
        card_rows = list(rows)
        terms = {row.feature: row.coef for row in card_rows if row.coef is not None}
        bins = [row for row in card_rows if row.coef is None]
        input_features = {row.feature for row in bins} if inputs is None else inputs
        cards[name] = Scorecard(terms, WoeEncoding.from_rows(bins, input_features))
    return cards


def _explode_arrays(
    accounts: DataFrame,
    keep: Sequence[str],
    literals: Mapping[str, Sequence],
    array_exprs: Mapping[str, str],
) -> DataFrame:
    """Evaluate equal-length SQL arrays per account and explode them into one row per position."""
    first_col, *other_cols = array_exprs
    wide_df = accounts.selectExpr(
        *keep, *[f"{sql} AS {name}" for name, sql in array_exprs.items()]
    )
    long_df = explode_with_position(wide_df, first_col, "position", first_col)
    return long_df.select(
        *keep,
        *[
            literal_at(values or [""], "position").alias(name)
            for name, values in literals.items()
        ],
        first_col,
        *[F.get(name, "position").alias(name) for name in other_cols],
    )
