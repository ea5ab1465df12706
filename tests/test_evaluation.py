"""Test metrics and threshold strategies against hand-computed values and reference definitions."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from riskloom.operators import classification, discrimination, strategy
from riskloom.operators.calls import find_class_flips
from riskloom.plans.monitoring_sql import PREDICTION_FLIPS
from riskloom.sources.tables import read_input
from tests.comparing import assert_tables_equal, pair_auc, run_sql

EXAMPLE = [
    (0.9, 1),
    (0.8, 1),
    (0.8, 0),
    (0.5, 1),
    (0.4, 0),
    (0.3, 0),
    (0.3, 1),
    (0.1, 0),
]


@pytest.fixture
def scored(table):
    def create_predictions(**models):
        rows = [
            (name, i, *pair) for name in models for i, pair in enumerate(models[name])
        ]
        return table(rows, "model_name string, id bigint, prob double, label int")

    return create_predictions


def test_metrics_match_hand_computed_values(scored):
    row = discrimination.compare_models(scored(m=EXAMPLE), preferred="m").first()
    assert tuple(row) == pytest.approx(
        ("m", 8, 0.75, 0.5, 0.5, 0.625, 4 / 7, True, 0.0)
    )
    assert classification.confusion_counts(scored(m=EXAMPLE)).first() == (
        "m",
        2,
        1,
        2,
        3,
    )


def test_preferred_model_wins_ties_and_single_class_model_is_not_best(scored):
    predictions_df = scored(
        a=EXAMPLE, b=EXAMPLE * 3, backwards=[(0.2, 1), (0.7, 0)], lone=[(0.1, 0)]
    )
    rows = {
        row.model_name: row
        for row in discrimination.compare_models(predictions_df, "b").collect()
    }
    assert [name for name in rows if rows[name].is_best] == ["b"]
    assert rows["backwards"][2:5] == (0.0, 0.0, None)
    assert rows["lone"][2:] == (None, None, None, 1.0, 0.0, False, None)


@pytest.mark.usefixtures("many_ranges")
def test_auc_matches_pairwise_reference_and_mllib(scored):
    rng = np.random.default_rng(2)
    probs = np.where(rng.random(900) < 0.4, 0.25, rng.random(900).round(2))
    labels = (rng.random(900) < probs).astype(int)
    predictions_df = scored(m=zip(probs.tolist(), labels.tolist()))
    auc = discrimination.ranking_metrics(predictions_df).first().auc
    assert auc == pytest.approx(pair_auc(labels, probs), abs=1e-12)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prob", numBins=0)
    assert auc == pytest.approx(evaluator.evaluate(predictions_df), abs=1e-12)


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize(
    ("thin", "thresholds"),
    [(True, [None, 0.9, 0.6, 0.3]), (False, [None, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3])],
)
def test_roc_curve_optionally_drops_collinear_points(scored, thin, thresholds):
    predictions_df = scored(
        m=[(0.9, 1), (0.8, 1), (0.7, 1), (0.6, 1), (0.5, 0), (0.4, 0), (0.3, 0)]
    )
    curve = (
        discrimination.roc_curve(predictions_df, drop_intermediate=thin)
        .orderBy("point_no")
        .collect()
    )
    assert [point.threshold for point in curve] == thresholds
    assert [point.threshold for point in curve if point.is_peak] == [0.6]


def test_roc_curve_below_diagonal_peaks_at_origin(scored):
    curve_df = discrimination.roc_curve(scored(m=[(0.2, 1), (0.7, 0)]))
    assert [point.point_no for point in curve_df.where("is_peak").collect()] == [0]


def test_sweep_rejects_probabilities_at_or_above_threshold(scored):
    steps = strategy.sweep_thresholds(scored(m=EXAMPLE)).orderBy("step_no").collect()
    assert steps[9][2:8] == (0.5, 4, 0.5, 0.75, 0.25, 0.5)
    assert steps[17].threshold > 0.9 and steps[17][3:8] == (0, 0.0, 0.0, 0.0, 1.0)
    assert [step.step_no for step in steps if step.is_recommended] == list(range(6, 13))
    assert [step.threshold for step in steps] == np.arange(0.05, 0.95, 0.05).tolist()


@pytest.mark.usefixtures("many_ranges")
def test_class_flips_are_unchanged_when_skewed_accounts_are_range_partitioned(
    spark, awkward_book
):
    flips_df = find_class_flips(
        read_input(spark, awkward_book, "score_log"), max_calls_per_task=3
    )
    assert_tables_equal(flips_df, run_sql(awkward_book, PREDICTION_FLIPS))
