"""Compare reports with pandas reference implementations that produce each job's expected rows."""

import math
from functools import partial
from itertools import combinations, groupby, product
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from riskloom.catalog import jobs
from riskloom.columns import (
    DEMOGRAPHICS,
    RAW_LABEL,
    RAW_STATUS_COLUMNS,
    STATUS_COLUMNS,
    WOE_CANDIDATES,
)
from tests import frames
from tests.comparing import pair_auc, run_concurrently

EXPECTED = {}


def expected_rows(function):
    EXPECTED[function.__name__] = function
    return function


def summarize_outcomes(df: pd.DataFrame) -> tuple:
    return len(df), df.label.sum(), df.label.mean()


def evidence(labels: pd.Series, bins) -> pd.DataFrame:
    counts = labels.groupby(bins).agg(n="size", bad="sum")
    bad = counts.bad.clip(lower=0.5) / max(labels.sum(), 1)
    good = (counts.n - counts.bad).clip(lower=0.5) / max((1 - labels).sum(), 1)
    return counts.assign(woe=np.log(bad / good), iv=(bad - good) * np.log(bad / good))


def assign_bins(train_values: pd.Series, values: pd.Series) -> pd.Series:
    if train_values.nunique() < 2:
        return values * np.nan
    n_bins = min(5, train_values.nunique())
    sorted_values = np.sort(train_values.dropna())
    ranks = np.arange(n_bins + 1) * (len(sorted_values) - 1) / n_bins
    edges = np.unique(np.interp(ranks, np.arange(len(sorted_values)), sorted_values))
    return pd.cut(values, edges, labels=False, include_lowest=True)


def compute_stability_metrics(before: pd.Series, after: pd.Series) -> tuple:
    counts = pd.concat([before.value_counts(), after.value_counts()], axis=1)
    baseline, current = counts.fillna(0.5).to_numpy().T / len(before)
    return ((current - baseline) * np.log(current / baseline)).sum(), (
        before != after
    ).sum()


def compute_delong_placements(labels: pd.Series, scores: pd.Series) -> list[np.ndarray]:
    bad, good = (scores[labels == label].to_numpy() for label in (1, 0))
    concordance = (np.sign(bad[:, None] - good) + 1) / 2
    return [concordance.mean(axis=0), concordance.mean(axis=1)]


def compute_standard_error(placements: list[np.ndarray]) -> float:
    if min(map(len, placements)) < 30:
        return math.nan
    return math.sqrt(sum(values.var(ddof=1) / len(values) for values in placements))


@expected_rows
def profile_portfolio(data):
    decoded = data.known.assign(
        overall="all", outcome=np.where(data.known.label, "bad", "good")
    )
    decoded = decoded.replace({"sex": {"unknown": "female"}}).replace(
        "unknown", "other"
    )
    for dimension in ("overall", "outcome", "split", *DEMOGRAPHICS):
        groups = sorted(
            decoded.groupby(dimension), key=lambda group: -group[1].label.mean()
        )
        for rank, (level, rows) in enumerate(groups, start=1):
            n, n_bad, rate = summarize_outcomes(rows)
            name = dimension.replace("outcome", "label")
            yield name, level, n, n_bad, n / len(decoded), rate, rank


@expected_rows
def account_quality_report(data):
    valid_ranges = {
        "sex": (1, 2),
        "education": (0, 6),
        "marriage": (0, 3),
        RAW_LABEL: (0, 1),
    }
    valid_ranges |= dict.fromkeys(RAW_STATUS_COLUMNS, (-2, 8))
    for name, column in data.raw.drop(columns="id").items():
        values = column.dropna()
        n_remapped = values.isin(
            {"education": [0, 5, 6], "marriage": [0]}.get(name, [])
        ).sum()
        n_invalid = (~values.between(*valid_ranges.get(name, (-np.inf, np.inf)))).sum()
        stats = values.nunique(), values.min(), values.max()
        yield name, len(column), column.isna().sum(), *stats, n_remapped, n_invalid


@expected_rows
def category_value_counts(data):
    status_counts = data.book.pay_status_1.value_counts().sort_index()
    for rank, (status, n) in enumerate(status_counts.items(), start=1):
        yield "pay_status_1", str(int(status)), n, rank
    for name in DEMOGRAPHICS:
        counts = data.book[name].value_counts().drop("unknown").items()
        for rank, (level, n) in enumerate(
            sorted(counts, key=lambda c: (-c[1], c[0])), start=1
        ):
            yield name, level, n, rank


@expected_rows
def derived_feature_summary(data):
    ratios = (
        data.book[["utilization", "repay_ratio"]]
        .agg(["mean", "median"])
        .T.to_numpy()
        .ravel()
    )
    yield len(data.book), *ratios, data.book.max_delay.mode()[
        0
    ], data.book.severe_delay.mean()


@expected_rows
def default_rate_by_status_month(data):
    for month, name in zip(range(9, 3, -1), STATUS_COLUMNS):
        for status, rows in data.known[data.known[name].between(-2, 3)].groupby(name):
            yield month, status, *summarize_outcomes(rows)


@expected_rows
def default_rate_by_segment(data):
    for rollup_cols in (
        names for size in range(4) for names in combinations(DEMOGRAPHICS, size)
    ):
        rollup_df = data.known.assign(**dict.fromkeys(rollup_cols, "all"))
        for levels, rows in rollup_df.groupby(list(DEMOGRAPHICS)):
            lift = rows.label.mean() / rollup_df.label.mean()
            yield *levels, *summarize_outcomes(rows), lift, rows.limit_bal.sum()


@expected_rows
def feature_correlation_matrix(data):
    names = [
        "limit_bal",
        "age",
        "utilization",
        "repay_ratio",
        "max_delay",
        "delay_count",
        "label",
    ]
    matrix = data.known[names].corr()
    for a, b in product(names, names):
        yield a, b, len(data.known[[a, b]].dropna()), matrix.loc[a, b]


@expected_rows
def risk_boundary_grid(data):
    cells = [
        np.floor(10 * data.known.utilization).clip(-1, 15),
        np.floor(10 * data.known.repay_ratio),
    ]
    for cell, rows in data.known.groupby(cells):
        yield *cell, *summarize_outcomes(rows)


@expected_rows
def status_roll_rates(data):
    for month in range(4, 9):
        counts = data.book.value_counts(
            [f"pay_status_{10 - month}", f"pay_status_{9 - month}"]
        )
        for (from_status, to_status), n in counts.items():
            yield month, from_status, to_status, n, n / counts[from_status].sum()


@expected_rows
def categorical_woe_table(data):
    for name in (*DEMOGRAPHICS, *STATUS_COLUMNS):
        levels = (
            data.train[name]
            .astype(str)
            .str.removesuffix(".0")
            .replace("nan", "unknown")
        )
        woe_df = evidence(data.train.label, levels)
        for level in woe_df.itertuples():
            yield name, level.Index, level.n, level.bad, level.woe, woe_df.iv.sum()


@expected_rows
def iv_by_segment(data):
    for (segment, rows), name in product(
        data.known.groupby("education"), WOE_CANDIDATES
    ):
        bin_ivs = evidence(rows.label, assign_bins(rows[name], rows[name])).iv
        yield segment, name, len(rows), len(
            bin_ivs
        ), bin_ivs.sum(), bin_ivs.sum() > 0.02


@expected_rows
def woe_holdout_check(data):
    train = data.train
    test = data.known.query("split == 'test'")
    for name in WOE_CANDIDATES:
        test_bins = assign_bins(train[name], test[name])
        train_woe = evidence(train.label, assign_bins(train[name], train[name]))
        test_woe = evidence(test.label, test_bins)
        n_sign_flips = (train_woe.woe * test_woe.woe < 0).sum()
        yield name, train_woe.iv.sum(), test_woe.iv.sum(), test_bins.isna().sum(), n_sign_flips


@expected_rows
def classification_report(data):
    for model, rows in data.models:
        predicted = (rows.prob > 0.5).astype(int)
        metrics = []
        for label in (0, 1):
            n_correct = ((predicted == label) & (rows.label == label)).sum()
            n_pred, support = (predicted == label).sum(), (rows.label == label).sum()
            scores = [
                n_correct / max(n, 0.5)
                for n in (n_pred, support, (n_pred + support) / 2)
            ]
            metrics.append([*scores, support])
        rates, supports = np.array(metrics)[:, :3], np.array(metrics)[:, 3]
        metrics += [
            [*np.average(rates, 0, weights), len(rows)] for weights in (None, supports)
        ]
        for name, row in zip(("good", "bad", "macro", "weighted"), metrics):
            yield model, name, *row, (predicted == rows.label).mean()


@expected_rows
def decile_gains(data):
    for model, rows in data.models:
        ranked = rows.sort_values(["prob", "id"], ascending=[False, True])
        cum_bad = 0
        total_bad = rows.label.sum() or math.nan
        for decile, group in ranked.groupby(10 * np.arange(len(rows)) // len(rows) + 1):
            n, n_bad, rate = summarize_outcomes(group)
            cum_bad += n_bad
            gains = rate * len(rows) / total_bad, cum_bad / total_bad
            yield model, decile, n, n_bad, group.prob.min(), group.prob.max(), rate, *gains


@expected_rows
def calibration_table(data):
    for model, rows in data.models:
        brier = ((rows.prob - rows.label) ** 2).mean()
        for band, group in rows.groupby(np.floor(20 * rows.prob).clip(upper=19)):
            n, n_bad, rate = summarize_outcomes(group)
            yield model, band, n, n_bad, group.prob.mean(), rate, brier


@expected_rows
def model_swap_sets(data):
    for (a, left), (b, right) in combinations(data.models, 2):
        joined = left.merge(right, on=["id", "label"])
        for predictions, rows in joined.groupby(
            [joined.prob_x > 0.5, joined.prob_y > 0.5]
        ):
            yield a, b, *map(int, predictions), *summarize_outcomes(rows), len(
                rows
            ) / len(joined)


@expected_rows
def auc_confidence_interval(data):
    for model, rows in data.models:
        auc = pair_auc(rows.label, rows.prob)
        se = compute_standard_error(compute_delong_placements(rows.label, rows.prob))
        yield model, len(rows), auc, se, *np.clip(
            [auc - 1.96 * se, auc + 1.96 * se], 0, 1
        )


@expected_rows
def auc_difference_test(data):
    challengers = dict(data.models)
    incumbent = challengers.pop("lr_v1")
    for model, rows in challengers.items():
        joined = rows.merge(incumbent, on=["id", "label"])
        placements, incumbent_placements = (
            compute_delong_placements(joined.label, joined[name])
            for name in ("prob_x", "prob_y")
        )
        auc_diff = pair_auc(joined.label, joined.prob_x) - pair_auc(
            joined.label, joined.prob_y
        )
        se = compute_standard_error(
            [x - y for x, y in zip(placements, incumbent_placements)]
        )
        yield model, len(
            joined
        ), auc_diff, se, auc_diff - 1.96 * se, auc_diff + 1.96 * se


@expected_rows
def precision_recall_summary(data):
    for model, rows in data.models:
        pr_curve = {}
        for threshold in set(rows.prob):
            n, n_bad, precision = summarize_outcomes(rows[rows.prob >= threshold])
            f1 = 2 * n_bad / (n + rows.label.sum())
            pr_curve[threshold] = f1, threshold, precision, n_bad / rows.label.sum()
        avg_precision = np.mean(
            [pr_curve[prob][2] for prob in rows.prob[rows.label == 1]]
        )
        yield model, avg_precision, *max(pr_curve.values())


@expected_rows
def cutoff_for_approval_target(data):
    for (model, rows), target in product(data.models, (50, 60, 70, 80, 90, 95)):
        cutoff = min(
            p for p in rows.prob if 100 * (rows.prob <= p).sum() >= target * len(rows)
        )
        n, n_bad, rate = summarize_outcomes(rows[rows.prob <= cutoff])
        capture_rate = (rows.label.sum() - n_bad) / max(rows.label.sum(), 1)
        yield model, target, cutoff, n, n / len(rows), rate, capture_rate


@expected_rows
def exposure_strategy_sweep(data):
    for (model, rows), step in product(data.models, range(18)):
        cutoff, exposure = 0.05 + step * 0.05, rows.bill_amt_1.clip(lower=0)
        totals = [
            exposure[
                (rows.label == label) & ((rows.prob >= cutoff) == is_rejected)
            ].sum()
            for label, is_rejected in product((1, 0), (True, False))
        ]
        yield model, step, cutoff, *totals, totals[0] / max(totals[0] + totals[1], 1)


@expected_rows
def decline_reason_codes(data):
    return frames.compute_reason_codes(data.scores, data.terms, data.bins, "champion")


@expected_rows
def approval_rate_by_group(data):
    decisions = data.scores.assign(approved=data.scores.score >= 580)
    for (card, rows), dimension in product(
        decisions.groupby("scorecard"), DEMOGRAPHICS
    ):
        for level, group in rows.groupby(dimension):
            rate = group.approved.mean()
            good_rate = group.approved[group.label == 0].mean()
            ratio = rate / (rows.approved.mean() or math.nan)
            yield card, dimension, level, len(
                group
            ), group.approved.sum(), rate, ratio, good_rate


@expected_rows
def high_risk_watchlist(data):
    high_risk = data.book.query("utilization > 0.8 and repay_ratio < 0.3")
    return high_risk[
        ["id", "limit_bal", "avg_bill", "utilization", "repay_ratio", "max_delay"]
    ]


@expected_rows
def scorecard_bin_report(data):
    intercepts = data.terms.query("feature == 'intercept'").set_index("scorecard").coef
    bins_with_coefs = data.bins.merge(data.terms).query("feature != 'intercept'")
    for (card, _), bins in bins_with_coefs.groupby(["scorecard", "feature"]):
        woe_df = evidence(data.known.label, frames.matches(data.known, bins).bin_idx)
        observed = woe_df.reindex(bins.bin_idx).fillna({"n": 0, "bad": 0})
        base_points = 600 - frames.POINTS_PER_LOG_ODDS * (
            intercepts.get(card, 0) + math.log(19)
        )
        for bin_row, (n, n_bad, woe, _) in zip(
            bins.itertuples(index=False), observed.to_numpy()
        ):
            points = -frames.POINTS_PER_LOG_ODDS * bin_row.coef * bin_row.woe
            yield *bin_row[:6], points, base_points, n, n_bad, n_bad / (
                n or math.nan
            ), woe


@expected_rows
def exposure_by_score_band(data):
    labelled = data.scores[data.scores.label.isin([0, 1])].reset_index()
    for key, rows in labelled.groupby(["scorecard", labelled.score // 50 * 50]):
        exposure = rows.bill_amt_1.clip(lower=0)
        amounts = [(exposure * weight).sum() for weight in (1, rows.prob, rows.label)]
        yield *key, *summarize_outcomes(rows), rows.prob.mean(), *amounts


@expected_rows
def feature_drift(data):
    for key, bins in data.bins.groupby(["scorecard", "feature"]):
        before, after = (
            frames.matches(data.months[month], bins).bin_idx for month in (9, 12)
        )
        yield *key, *compute_stability_metrics(before, after), (after < 0).sum()


@expected_rows
def score_band_migration(data):
    for (card, from_band), rows in data.bands.groupby(["scorecard", "origin"]):
        for to_band, n in rows.target.value_counts().items():
            yield card, from_band, to_band, n, n / len(rows)


@expected_rows
def score_stability(data):
    for card, rows in data.bands.groupby("scorecard"):
        yield card, *compute_stability_metrics(rows.origin, rows.target)


@expected_rows
def delinquency_episodes(data):
    def get_history(field: str) -> np.ndarray:
        past = [data.book[f"{field}_{lag}"] for lag in range(6, 0, -1)]
        return np.column_stack(
            past + [data.months[month][f"{field}_1"] for month in (10, 11, 12)]
        )

    for key, statuses, bills in zip(
        data.book.id, get_history("pay_status"), get_history("bill_amt")
    ):
        runs = [
            list(run)
            for is_late, run in groupby(range(9), (statuses > 0).item)
            if is_late
        ]
        for i, run in enumerate(runs):
            after = statuses[run[-1] + 1 :]
            outcome = (
                "open"
                if not len(after)
                else "unknown" if np.isnan(after[0]) else "cured"
            )
            peaks = statuses[run].max(), pd.Series(bills[run]).max()
            gap_months = run[0] - runs[i - 1][-1] if i else None
            yield key, i + 1, run[0] + 4, run[-1] + 4, *peaks, outcome, gap_months


@expected_rows
def month_end_book_run(data):
    december = frames.build_month_end_snapshots(
        frames.book(frames.merged(data.folder)), data.folder
    )[12]
    prior = data.scores.query("scorecard == 'champion'").set_index("id").score.to_dict()
    scored = frames.scores(december, data.terms, data.bins).query(
        "scorecard == 'champion'"
    )
    for row in scored.itertuples():
        features = (
            row.n_statement_months,
            row.utilization,
            row.repay_ratio,
            row.max_delay,
        )
        decision = "approve" if row.score >= 580 else "decline"
        is_flagged = row.utilization > 0.8 and row.repay_ratio < 0.3
        yield row.id, row.update_id, *features, prior.get(
            row.id
        ), row.score, decision, is_flagged


@pytest.fixture(scope="module")
def data(awkward_book):
    raw, terms, bins = (
        frames.read(awkward_book, name)
        for name in ("accounts", "scorecard_terms", "scorecard_bins")
    )
    book = frames.book(raw)
    labelled = frames.with_split(book)
    snapshots = frames.build_month_end_snapshots(book, awkward_book)
    scores, dec_scores = (
        frames.scores(snapshots[month], terms, bins) for month in (9, 12)
    )
    return SimpleNamespace(
        folder=awkward_book,
        raw=raw,
        terms=terms,
        bins=bins,
        book=book,
        known=labelled,
        train=labelled.query("split == 'train'"),
        months=snapshots,
        models=list(frames.evaluation_set(book, awkward_book).groupby("model_name")),
        scores=scores,
        bands=scores.assign(
            origin=scores.score // 50 * 50, target=dec_scores.score // 50 * 50
        ),
    )


@pytest.fixture(scope="module")
def results(spark, awkward_book):
    def run_job(name: str) -> list:
        return jobs()[name](spark, awkward_book).collect()

    return run_concurrently({name: partial(run_job, name) for name in EXPECTED})


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_pandas_reference(results, data, name):
    frames.assert_rows_equal(results[name].result(), EXPECTED[name](data))
