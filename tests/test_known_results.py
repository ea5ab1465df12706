"""Check against known results for a public dataset of 30,000 credit card accounts."""

from collections import Counter

import pytest

from riskloom.columns import PAYMENT_COLUMNS, WOE_CANDIDATES
from riskloom.operators.binning import rank_features
from riskloom.operators.discrimination import compare_models

# Information value of each candidate feature on that dataset, in WOE_CANDIDATES order.
INFORMATION_VALUES = (
    *(0.1673, 0.0107, 0.113, 0.0852, 0.7648, 0.6444, 0.175, 0.0157),
    *(0.0127, 0.0144, 0.0119, 0.012, 0.0132, 0.0157),
    *(0.1557, 0.1372, 0.118, 0.0791, 0.0693, 0.0828),
)


def test_twelve_features_are_selected(table):
    rows = [(feature_idx, 5, iv) for feature_idx, iv in enumerate(INFORMATION_VALUES)]
    ranked = rank_features(
        table(rows, "feature_idx int, n_bins int, iv double"), WOE_CANDIDATES
    )
    selected = ranked.where("is_selected").orderBy("candidate_no").collect()
    assert [row.feature for row in selected] == [
        *(
            "limit_bal",
            "utilization",
            "repay_ratio",
            "max_delay",
            "delay_count",
            "avg_pay",
        ),
        *PAYMENT_COLUMNS,
    ]
    assert Counter(row.strength for row in selected) == {
        "strong": 2,
        "medium": 6,
        "weak": 4,
    }


@pytest.mark.parametrize(
    ("counts", "accuracy", "f1"),
    [
        ((572, 470, 1419, 6539), 0.7901, 0.3772),
        ((719, 383, 1272, 6626), 0.8161, 0.4649),
    ],
)
def test_confusion_counts_reproduce_known_accuracy_and_f1(table, counts, accuracy, f1):
    cells = [("m", 0.9, 1), ("m", 0.9, 0), ("m", 0.1, 1), ("m", 0.1, 0)]
    rows = [cell for cell, count in zip(cells, counts) for _ in range(count)]
    metrics = compare_models(
        table(rows, "model_name string, prob double, label int"), "m"
    ).first()
    assert (round(metrics.accuracy, 4), round(metrics.f1, 4)) == (accuracy, f1)
