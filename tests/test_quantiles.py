"""Compare exact quantiles and histograms with NumPy on every size-dependent code path."""

import numpy as np
import pytest

from riskloom.operators import lookups, quantiles
from riskloom.operators.histograms import compute_density_histogram
from riskloom.operators.quantiles import compute_exact_quantiles, medians

RNG = np.random.default_rng(3)
SERIES = {
    "spread": RNG.lognormal(8, 3, 700),
    "signed": RNG.normal(0, 1e-3, 501),
    "within one cell": 1000 + RNG.random(300) * 1e-6,
    "mostly zero": np.where(RNG.random(400) < 0.7, 0.0, RNG.integers(1, 50, 400)),
    "both zeros": np.array([-0.0, 0.0, 0.0, -0.0, 1.0, -1.0]),
    "three values": RNG.choice([-2.0, 5.0, 5.001], 91),
    "extreme": np.array([-1e300, -1.0, -5e-324, 5e-324, 1e-200, 1.0, 2.0**62, 1e300]),
    "constant": np.full(9, 4.2),
    "single": np.array([7.0]),
    **{
        f"random {i}": RNG.integers(-4, 9, RNG.integers(2, 30)).astype(float)
        for i in range(40)
    },
}


@pytest.fixture
def values(table):
    rows = [
        (name, value) for name, series in SERIES.items() for value in series.tolist()
    ]
    return table(
        [*rows, ("spread", None), ("only null", None)], "name string, value double"
    )


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize(
    ("n_parts", "module", "limit"),
    [
        (5, None, None),
        (20, None, None),
        (5, quantiles, "MAX_TASK_ROWS"),
        (5, lookups, "MAX_SMALL_ROWS"),
    ],
    ids=["fifths", "twentieths", "huge cells", "very many groups"],
)
def test_exact_quantiles_match_linear_interpolation(
    monkeypatch, values, n_parts, module, limit
):
    if module:
        monkeypatch.setattr(module, limit, 3)
    actual = dict(compute_exact_quantiles(values, ["name"], n_parts).collect())
    assert set(actual) == set(SERIES)
    for name, series in SERIES.items():
        n_bins = min(n_parts, max(2, len(set(series))))
        positions = np.arange(n_bins + 1) * (len(series) - 1) / n_bins
        expected = np.interp(positions, np.arange(len(series)), np.sort(series))
        assert actual[name] == pytest.approx(expected, rel=1e-12, abs=1e-13), name


def test_weighted_median_treats_weights_as_row_counts(table):
    rows = [
        ("even", 1.0, 3),
        ("even", 4.0, 2),
        ("even", 9.0, 1),
        ("odd", 2.0, 10**12),
        ("odd", 3.0, 1),
    ]
    df = table(rows, "name string, value double, times bigint")
    assert dict(medians(df, ["name"], weight="times").collect()) == {
        "even": 2.5,
        "odd": 2.0,
    }


def test_histograms_match_numpy(values):
    actual = (
        compute_density_histogram(values, ["name"]).toPandas().sort_values("bin_idx")
    )
    for name in ("spread", "signed", "constant", "single"):
        densities, edges = np.histogram(SERIES[name], bins=40, density=True)
        histogram = actual[actual["name"] == name]
        assert histogram["density"].tolist() == pytest.approx(densities)
        assert histogram["lower_edge"].tolist() == pytest.approx(edges[:-1])
