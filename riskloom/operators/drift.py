"""Portfolio drift between two snapshots, as produced by ``history.roll_forward_with_baseline``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import share_of_group
from riskloom.functions.risk import BAND_POINTS, STANDARD_SCALE, ScoreScale, score_band
from riskloom.operators.history import BEFORE_PREFIX
from riskloom.operators.scorecards import Scorecards

# Floor for bin counts, which keeps the PSI finite when a bin is empty in one snapshot.
MIN_BIN_COUNT = 0.5


def stability_index(
    transitions_df: DataFrame, keys: Sequence[str], from_col: str, to_col: str
) -> DataFrame:
    """Compute the population stability index (``psi``) from ``n_accounts`` per bin transition.

    Unmatched accounts have a null bin. ``n_moved`` counts the accounts that changed
    bins, and ``n_unmatched`` counts those that ended in the null bin.
    """
    unpivoted_df = transitions_df.repartition(*keys).selectExpr(
        *keys,
        f"""stack(2,
                  {from_col}, n_accounts, 0L, 0L,
                  {to_col}, 0L, n_accounts, if({from_col} <=> {to_col}, 0L, n_accounts)
            ) AS (bin, n_before, n_after, n_moved)""",
    )
    bins_df = unpivoted_df.groupBy(*keys, "bin").agg(
        *[F.sum(name).alias(name) for name in ("n_before", "n_after", "n_moved")]
    )
    before, after = (
        F.greatest(name, F.lit(MIN_BIN_COUNT)) for name in ("n_before", "n_after")
    )
    return bins_df.groupBy(*keys).agg(
        (F.sum((after - before) * F.log(after / before)) / F.sum("n_before")).alias(
            "psi"
        ),
        F.sum("n_moved").alias("n_moved"),
        F.expr("sum(if(bin IS NULL, n_after, 0))").alias("n_unmatched"),
    )


def feature_stability(snapshots_df: DataFrame, scorecards: Scorecards) -> DataFrame:
    """Compute the PSI of each binned feature in each scorecard."""
    keys = ["scorecard", "feature"]
    from_col = f"{BEFORE_PREFIX}bin_idx"
    transitions_df = (
        scorecards.matches(snapshots_df, ["id"], prefixes=(BEFORE_PREFIX, ""))
        .groupBy(*keys, from_col, "bin_idx")
        .agg(F.count("*").alias("n_accounts"))
    )
    return stability_index(transitions_df, keys, from_col, "bin_idx")


def compute_band_migration(
    snapshots_df: DataFrame,
    scorecards: Scorecards,
    band_points: int = BAND_POINTS,
    scale: ScoreScale = STANDARD_SCALE,
) -> DataFrame:
    """Compute the score band transition matrix, with shares relative to each starting band."""

    def to_band(log_odds_col: str) -> Column:
        return score_band(scale.score(F.col(log_odds_col)), band_points)

    return (
        scorecards.log_odds(snapshots_df, ["id"], prefixes=(BEFORE_PREFIX, ""))
        .groupBy(
            "scorecard",
            to_band(f"{BEFORE_PREFIX}log_odds").alias("from_band"),
            to_band("log_odds").alias("to_band"),
        )
        .agg(F.count("*").alias("n_accounts"))
        .withColumn("share", share_of_group(["scorecard", "from_band"]))
    )
