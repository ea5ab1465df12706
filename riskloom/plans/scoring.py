"""Jobs that score the portfolio with stored scorecards and make credit decisions.

Scorecards are loaded from ``data_dir`` unless ``cards_dir`` points to published scorecards.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import DEMOGRAPHICS, LATEST_BILL, NUMERIC_FEATURES
from riskloom.functions.risk import APPROVAL_LINE, is_high_risk
from riskloom.models.importance import term_permutation_importance
from riskloom.operators import strategy
from riskloom.operators.points import (
    compute_bin_performance,
    compute_bin_points,
    compute_decline_reasons,
    compute_point_weights,
)
from riskloom.operators.score_profile import ScoreProfile
from riskloom.operators.scorecards import Scorecards
from riskloom.plans.inputs import (
    PRODUCTION_SCORECARD,
    book,
    load_labelled_book,
    create_empty_df,
    load_scorecard_tables,
    load_scorecard_bins,
    load_scorecard,
    load_scorecards,
)
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.stored import VersionedTable
from riskloom.sources.tables import read_input


def scorecard_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each scorecard's coefficients to points and rank its features by weight."""
    return compute_point_weights(read_input(spark, data_dir, "scorecard_terms"))


def scorecard_woe_lookup(
    spark: SparkSession, data_dir: str, cards_dir: str = ""
) -> DataFrame:
    """Look up every account's bin and WoE for each binned feature of each scorecard."""
    scorecards = Scorecards.of_bins(
        load_scorecard_bins(spark, data_dir, cards_dir), NUMERIC_FEATURES
    )
    return scorecards.matches(book(spark, data_dir), ["id"])


def scorecard_bin_report(
    spark: SparkSession, data_dir: str, cards_dir: str = ""
) -> DataFrame:
    """Report each bin's points and observed defaults to identify stale WoE values."""
    terms, bins = load_scorecard_tables(spark, data_dir, cards_dir)
    scorecards = Scorecards.of_bins(bins, NUMERIC_FEATURES)
    bin_matches = scorecards.matches(
        load_labelled_book(spark, data_dir), ["id", "label"]
    )
    return compute_bin_performance(compute_bin_points(terms, bins), bin_matches)


def credit_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cards_dir: str = ""
) -> DataFrame:
    """Score every account with each scorecard and save the ``credit_scores`` table."""
    scores = load_scorecards(spark, data_dir, cards_dir).scores(
        book(spark, data_dir), ["id"]
    )
    return VersionedTable(
        resolve_output_folder(spark, out_dir) / "credit_scores"
    ).replace(scores)


def score_summary(spark: SparkSession, data_dir: str, cards_dir: str = "") -> DataFrame:
    """Summarise each scorecard's scores and the separation between good and bad accounts."""
    return _build_score_profile(spark, data_dir, cards_dir).summary()


def score_distribution(
    spark: SparkSession, data_dir: str, cards_dir: str = ""
) -> DataFrame:
    """Compute the score densities of good and bad accounts, with each scorecard's median."""
    return _build_score_profile(spark, data_dir, cards_dir).distribution()


def exposure_by_score_band(
    spark: SparkSession, data_dir: str, cards_dir: str = ""
) -> DataFrame:
    """Compare expected and actual defaulted exposure in each score band."""
    scorecards = load_scorecards(spark, data_dir, cards_dir)
    scores = scorecards.scores(
        load_labelled_book(spark, data_dir), ["id", "label", LATEST_BILL]
    )
    return strategy.compute_exposure_by_band(scores, LATEST_BILL)


def approval_line_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    line: float = APPROVAL_LINE,
    cards_dir: str = "",
) -> DataFrame:
    """Apply the approval cutoff, save per-account ``decisions``, and summarise by decision."""
    scorecards = load_scorecards(spark, data_dir, cards_dir)
    scores = scorecards.scores(book(spark, data_dir), ["id", "limit_bal", "label"])
    decisions = strategy.decide(scores.drop("prob", "prediction"), line)
    table = VersionedTable(resolve_output_folder(spark, out_dir) / "decisions")
    return strategy.summarise_decisions(table.replace(decisions))


def approval_rate_by_group(
    spark: SparkSession, data_dir: str, line: float = APPROVAL_LINE, cards_dir: str = ""
) -> DataFrame:
    """Compare approval rates across demographic groups."""
    scorecards = load_scorecards(spark, data_dir, cards_dir)
    scores = scorecards.scores(book(spark, data_dir), ["id", "label", *DEMOGRAPHICS])
    return strategy.compute_approval_by_group(scores, line)


def decline_reason_codes(
    spark: SparkSession,
    data_dir: str,
    scorecard: str = PRODUCTION_SCORECARD,
    line: float = APPROVAL_LINE,
    cards_dir: str = "",
) -> DataFrame:
    """Return the top three features by points lost for each declined account."""
    model = load_scorecard(spark, data_dir, scorecard, cards_dir)
    if model is None:
        return create_empty_df(
            spark,
            "id bigint, reason_no int, feature string, points_lost double, score double",
        )
    return compute_decline_reasons(book(spark, data_dir), model, line)


def scorecard_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    scorecard: str = PRODUCTION_SCORECARD,
    cards_dir: str = "",
) -> DataFrame:
    """Compute each feature's permutation importance (drop in AUC) over all labelled accounts."""
    model = load_scorecard(spark, data_dir, scorecard, cards_dir)
    if model is None:
        return create_empty_df(
            spark,
            "feature string, baseline_auc double, importance double, importance_std double",
        )
    return term_permutation_importance(model, load_labelled_book(spark, data_dir))


def high_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts with high utilization and a low repayment ratio."""
    watchlist = book(spark, data_dir).where(is_high_risk())
    return watchlist.select(
        "id", "limit_bal", "avg_bill", "utilization", "repay_ratio", "max_delay"
    )


def _build_score_profile(
    spark: SparkSession, data_dir: str, cards_dir: str
) -> ScoreProfile:
    scorecards = load_scorecards(spark, data_dir, cards_dir)
    return ScoreProfile(
        scorecards.scores(load_labelled_book(spark, data_dir), ["id", "label"])
    )
