"""Tests for fitted scorecard decisions, promotion, saved model backtests and month-end runs."""

import numpy as np
import pandas as pd
import pytest
from riskloom.models.boosting import BoostingParams
from riskloom.models.card_store import CardStore
from riskloom.plans import lifecycle, regression, scoring, upkeep
from riskloom.sources.folders import Folder
from riskloom.workflow import month_end
from riskloom.workflow.settings import Settings
from tests import books, frames
from tests.comparing import assert_tables_equal, pair_auc

FAST_SETTINGS = Settings(boosting=BoostingParams(n_trees=3))


def read_published_tables(spark, path) -> list[pd.DataFrame]:
    return [table.toPandas() for table in CardStore(Folder(spark, path)).tables()]


def lose_the_cluster(*_):
    raise ConnectionError


def test_scoring_jobs_run_on_published_scorecard(spark, small_book, tmp_path):
    regression.publish_fitted_scorecard(spark, small_book, str(tmp_path))
    cards_dir = str(tmp_path / "scorecards" / "fitted")
    cards = read_published_tables(spark, cards_dir)
    scores = frames.scores(frames.book(frames.read(small_book, "accounts")), *cards)

    report = scoring.approval_line_report(
        spark, small_book, line=520.0, cards_dir=cards_dir
    )
    assert dict(report.select("decision", "n_accounts").collect()) == {
        "approve": (scores.score >= 520).sum(),
        "decline": (scores.score < 520).sum(),
    }
    reasons = scoring.decline_reason_codes(
        spark, small_book, "fitted", cards_dir=cards_dir
    )
    frames.assert_rows_equal(
        reasons.collect(), frames.compute_reason_codes(scores, *cards, "fitted")
    )


def test_decisions_match_stored_scorecard(
    spark, awkward_book, one_class_book, tmp_path
):
    decisions = lifecycle.fitted_scorecard_decisions(spark, awkward_book, str(tmp_path))
    cards = read_published_tables(spark, tmp_path / "trial_scorecards")
    scores = frames.scores(frames.book(frames.read(awkward_book, "accounts")), *cards)
    scores["decision"] = np.where(scores.score >= 580, "approve", "decline")
    reasons = frames.compute_reason_codes(scores, *cards, "fitted")

    expected = []
    fitted, champion = (
        scores[scores.scorecard == name] for name in ("fitted", "champion")
    )
    for row, champion_decision in zip(fitted.itertuples(), champion.decision):
        codes = (
            reasons.loc[reasons.id == row.id, ["feature", "points_lost"]]
            .to_numpy()
            .ravel()
        )
        expected.append(
            (
                row.id,
                row.prob,
                row.score,
                row.decision,
                *[*codes, *[None] * 6][:6],
                champion_decision,
            )
        )
    frames.assert_rows_equal(decisions.collect(), expected)

    reports = (Folder(spark, tmp_path) / "trial_reports").current_version()
    frames.assert_rows_equal(
        reports.read_table("decline_reason_codes").collect(), reasons
    )
    for name in ("approval_line_report", "feature_drift"):
        assert {row.scorecard for row in reports.read_table(name).collect()} == {
            "fitted"
        }
    assert (
        lifecycle.fitted_scorecard_decisions(spark, one_class_book).dtypes
        == decisions.dtypes
    )


def test_better_scorecard_is_promoted_and_stays_active_after_failed_run(
    monkeypatch, spark, small_book, empty_book, tmp_path
):
    comparison = lifecycle.refit_and_promote_scorecard(spark, small_book, str(tmp_path))
    valid_outcomes = frames.read(small_book, "outcome_reports").query(
        "defaulted in (0, 1)"
    )
    latest_outcomes = frames.get_latest_records(
        valid_outcomes, ["id"], ["reported_at", "report_id"]
    )
    corrected = frames.book(frames.merged(small_book)).merge(
        latest_outcomes, "left", "id"
    )
    accounts = frames.with_split(
        corrected.assign(label=corrected.defaulted.fillna(corrected.label))
    )
    terms, bins = read_published_tables(spark, tmp_path / "service_scorecards")

    metrics = {}
    scores = frames.scores(accounts.query("split == 'test'"), terms, bins)
    for card, test in scores.groupby("scorecard"):
        n_features = ((terms.scorecard == card) & (terms.feature != "intercept")).sum()
        auc_ks = [
            metric(test.label, test.log_odds.round(9))
            for metric in (pair_auc, frames.ks)
        ]
        sizes = len(accounts) - len(test), len(test), n_features
        metrics[card] = *sizes, *auc_ks, (test.score >= 580).mean()
    best_card = "refit" if metrics["refit"][3] > metrics["champion"][3] else "champion"
    frames.assert_rows_equal(
        comparison.collect(),
        [(card, *row, card == best_card) for card, row in metrics.items()],
    )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "write_manifest", lose_the_cluster)
        lifecycle.refit_and_promote_scorecard(
            spark, small_book, str(tmp_path), incumbent="legacy"
        )
    assert (
        CardStore(Folder(spark, tmp_path / "service_scorecards")).in_service()
        == best_card
    )
    assert (
        lifecycle.refit_and_promote_scorecard(spark, empty_book).dtypes
        == comparison.dtypes
    )


def test_month_end_reruns_only_incomplete_or_stale_stages(monkeypatch, spark, tmp_path):
    def count_completed_runs() -> list[int]:
        stages = ("month_end_merge", "month_end_snapshot", "month_end_decisions")
        return [
            len(list((tmp_path / "out" / stage).glob("*/_FINISHED")))
            for stage in stages
        ]

    tables = books.awkward()
    out_dir = str(tmp_path / "out")
    data_dir = books.write(tmp_path / "data", tables)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(month_end, "decide", lose_the_cluster)
        upkeep.month_end_book_run(spark, data_dir, out_dir)
    upkeep.month_end_book_run(spark, data_dir, out_dir)
    assert count_completed_runs() == [1, 1, 1]

    for name, expected in (
        ("scorecard_terms", [1, 1, 2]),
        ("monthly_statements", [1, 2, 3]),
    ):
        books.write(tmp_path / "data", {name: tables[name][::2]})
        assert_tables_equal(
            upkeep.month_end_book_run(spark, data_dir, out_dir),
            upkeep.month_end_book_run(spark, data_dir),
        )
        assert count_completed_runs() == expected
    assert upkeep.month_end_book_run(
        spark, data_dir, out_dir, scorecard="bins only"
    ).isEmpty()
