"""Tests for score scaling and applying scorecards."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.columns import NUMERIC_FEATURES, WOE_CANDIDATES
from riskloom.functions.risk import STANDARD_SCALE, ScoreScale
from riskloom.operators.encoding import BinInterval, WoeEncoding
from riskloom.operators.scorecards import Scorecard
from riskloom.plans import scoring, scoring_sql, upkeep
from riskloom.plans.inputs import book, load_scorecard, load_scorecards
from riskloom.streaming.accounts import stream_score_updates
from tests import books
from tests.comparing import assert_tables_equal, physical_plan, run_sql


def test_standard_scale_converts_log_odds_to_scores(table):
    assert (STANDARD_SCALE.factor, STANDARD_SCALE.offset) == pytest.approx(
        (72.134752, 387.603624)
    )
    probs = [0.05, 1 / 39, 0.5, 0.9, 0.0001]
    log_odds = table([(math.log(p / (1 - p)),) for p in probs], "z double")
    scores = [
        score
        for (score,) in log_odds.select(STANDARD_SCALE.score(F.col("z"))).collect()
    ]
    assert scores == pytest.approx([600, 650, 387.603624, 300, 900])


def test_custom_scale_converts_log_odds_to_scores(spark):
    scale = ScoreScale(base_score=500, base_odds=1, points_to_double_odds=20)
    assert spark.range(1).select(scale.score(F.log(F.lit(4.0)))).first()[
        0
    ] == pytest.approx(460)


def test_large_scorecard_adds_no_shuffle_and_preserves_other_scores(
    spark, awkward_book, tmp_path
):
    tables = books.awkward()
    for feature in WOE_CANDIDATES:
        term = {"scorecard": "fine", "feature": feature}
        tables["scorecard_terms"].append({**term, "coef": 0.1})
        tables["scorecard_bins"] += [
            dict(
                term,
                bin_idx=n,
                lower_bound=n**3,
                upper_bound=(n + 1) ** 3,
                woe=n % 3 - 1,
            )
            for n in range(100)
        ]
    data_dir = books.write(tmp_path, tables)
    scores = load_scorecards(spark, data_dir).scores(book(spark, data_dir), ["id"])
    assert "Exchange" not in physical_plan(scores)
    assert_tables_equal(scores, run_sql(data_dir, scoring_sql.CREDIT_SCORES))
    other_scores = scores.where("scorecard <> 'fine'")
    assert_tables_equal(
        other_scores, scoring.credit_scores(spark, awkward_book), tolerance=0
    )


def test_reloaded_scorecard_supports_custom_features(spark, table):
    bins = {
        "income": [BinInterval(0, 0.0, 10.0, 0.8), BinInterval(1, 10.0, 99.0, -0.8)]
    }
    card = Scorecard({"intercept": -1.0, "income": 1.0}, WoeEncoding(bins, {"income"}))
    reloaded = Scorecard.load(*card.to_tables(spark, "loans"), "loans")
    log_odds = table([(5,), (50,)], "income int").select(reloaded.log_odds()).collect()
    assert [value for (value,) in log_odds] == pytest.approx([-0.2, -1.8])


def test_scorecard_round_trips_through_tables(spark, awkward_book):
    card = load_scorecard(spark, awkward_book, "champion")
    assert (
        Scorecard.load(*card.to_tables(spark, "copy"), "copy", NUMERIC_FEATURES) == card
    )


@pytest.mark.parametrize(
    "job",
    [
        scoring.decline_reason_codes,
        scoring.scorecard_permutation_importance,
        upkeep.rescore_changed_accounts,
        stream_score_updates,
    ],
)
def test_scorecard_without_terms_returns_no_rows(spark, empty_book, awkward_book, job):
    result = job(spark, awkward_book, scorecard="bins only")
    assert result.isEmpty()
    assert result.dtypes == job(spark, empty_book).dtypes


def test_permutation_importance_is_zero_for_terms_with_no_effect(spark, awkward_book):
    rows = scoring.scorecard_permutation_importance(spark, awkward_book).collect()
    inactive = {
        row.feature
        for row in rows
        if (row.importance, row.importance_std) == (0.0, 0.0)
    }
    assert inactive == {"limit_bal", "avg_pay", "Age"}
