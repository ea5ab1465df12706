"""Pandas reference implementations of shared job inputs, independent of the library and its SQL."""

import math
from fractions import Fraction
from hashlib import md5

import numpy as np
import pandas as pd

from riskloom.columns import (
    BILL_COLUMNS,
    CATEGORY_LABELS,
    HISTORY_FIELDS,
    NUMERIC_FEATURES,
    PAYMENT_COLUMNS,
    STATUS_COLUMNS,
    RAW_COLUMN_MAPPING,
)

POINTS_PER_LOG_ODDS = 50 / math.log(2)


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table with exact, nullable ids and NaN for other missing numeric values."""
    df = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    if "id" in df:
        df["id"] = pd.read_parquet(
            f"{data_dir}/{table_name}.parquet", dtype_backend="numpy_nullable"
        ).id
    return df


def get_latest_records(
    df: pd.DataFrame, keys: list[str], order_by: list[str]
) -> pd.DataFrame:
    return df.sort_values(order_by).drop_duplicates(keys, keep="last")


def with_features(accounts: pd.DataFrame) -> pd.DataFrame:
    statuses = accounts[list(STATUS_COLUMNS)]
    avg_pay, avg_bill = (
        accounts[list(columns)].mean(axis=1)
        for columns in (PAYMENT_COLUMNS, BILL_COLUMNS)
    )
    return accounts.assign(
        avg_pay=avg_pay,
        avg_bill=avg_bill,
        utilization=avg_bill / accounts.limit_bal.clip(lower=1),
        repay_ratio=(avg_pay / avg_bill).where(avg_bill > 100, 1).clip(0, 2),
        max_delay=statuses.max(axis=1),
        delay_count=(statuses > 0).sum(axis=1),
        severe_delay=(statuses >= 3).any(axis=1).astype(int),
    )


def book(raw: pd.DataFrame) -> pd.DataFrame:
    labels = {
        column: raw[column].map(mapping).fillna("unknown")
        for column, mapping in CATEGORY_LABELS.items()
    }
    return with_features(raw.rename(columns=RAW_COLUMN_MAPPING).assign(**labels))


def merged(data_dir: str) -> pd.DataFrame:
    versions = pd.concat(
        [read(data_dir, "accounts"), read(data_dir, "account_updates")]
    )
    sorted_versions = versions.sort_values(
        ["changed_at", "update_id"], na_position="first"
    )
    latest = sorted_versions.groupby("id").tail(1)
    return latest[latest.is_closed.ne(True)].reset_index(drop=True)


def with_split(accounts: pd.DataFrame) -> pd.DataFrame:
    labeled = accounts[accounts.label.isin([0, 1])]
    n_test = math.ceil(Fraction(3 * len(labeled), 10))
    n_good = int(
        Fraction(n_test * int((labeled.label == 0).sum()), len(labeled))
        + Fraction(1, 2)
    )
    digests = pd.Series(
        [md5(f"42:{key}".encode()).hexdigest() for key in labeled.id], labeled.index
    )
    quota = np.where(labeled.label == 0, n_good, n_test - n_good)
    return labeled.assign(
        split=np.where(digests.groupby(labeled.label).rank() <= quota, "test", "train")
    )


def build_month_end_snapshots(
    accounts: pd.DataFrame, data_dir: str
) -> dict[int, pd.DataFrame]:
    """Build September to December portfolio snapshots, rolling forward one month at a time."""
    statements = read(data_dir, "monthly_statements")
    snapshots = {9: accounts.assign(n_statement_months=0)}
    for month in (10, 11, 12):
        month_statements = statements[
            statements.statement_month.astype(str) == f"2024-{month}-01"
        ]
        latest = accounts[["id"]].merge(
            get_latest_records(month_statements, ["id"], ["posted_at", "statement_id"]),
            how="left",
        )
        previous = snapshots[month - 1]
        updates = {
            f"{name}_{n + 1}": previous[f"{name}_{n}"]
            for name in HISTORY_FIELDS
            for n in range(1, 6)
        }
        updates |= {f"{name}_1": latest[name] for name in HISTORY_FIELDS}
        updates["n_statement_months"] = (
            previous.n_statement_months + latest.statement_id.notna()
        )
        snapshots[month] = with_features(previous.assign(**updates))
    return snapshots


def evaluation_set(accounts: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    valid_scores = read(data_dir, "score_log").query("0 <= prob <= 1")
    latest = get_latest_records(
        valid_scores, ["model_name", "id"], ["scored_at", "score_id"]
    )
    return latest.merge(accounts[accounts.label.isin([0, 1])], on="id")


def matches(accounts: pd.DataFrame, bins: pd.DataFrame) -> pd.DataFrame:
    """Look up each account's ``bin_idx`` (-1 if unmatched) and ``woe`` in one feature's bins."""
    assignments = pd.DataFrame({"bin_idx": -1, "woe": 0.0}, accounts.index)
    for bin_row in (
        bins[bins.feature.isin(NUMERIC_FEATURES)].sort_values("bin_idx").itertuples()
    ):
        in_bin = accounts[bin_row.feature].between(
            bin_row.lower_bound, bin_row.upper_bound, "right"
        )
        assignments.loc[in_bin] = bin_row.bin_idx, bin_row.woe
    return assignments


def scores(
    accounts: pd.DataFrame, terms: pd.DataFrame, bins: pd.DataFrame
) -> pd.DataFrame:
    results = []
    for scorecard, scorecard_terms in terms.groupby("scorecard"):
        log_odds = pd.Series(
            scorecard_terms.coef[scorecard_terms.feature == "intercept"].sum(),
            accounts.index,
        )
        for term in (
            scorecard_terms[scorecard_terms.feature != "intercept"]
            .sort_values("feature")
            .itertuples()
        ):
            feature_bins = bins[
                (bins.scorecard == scorecard) & (bins.feature == term.feature)
            ]
            log_odds += term.coef * matches(accounts, feature_bins).woe
        score = (600 - POINTS_PER_LOG_ODDS * (log_odds + math.log(19))).clip(300, 900)
        prob = 1 / (1 + np.exp(-log_odds))
        results.append(
            accounts.assign(
                scorecard=scorecard, log_odds=log_odds, prob=prob, score=score
            )
        )
    return pd.concat(results)


def compute_reason_codes(
    scored: pd.DataFrame, terms: pd.DataFrame, bins: pd.DataFrame, scorecard: str
) -> pd.DataFrame:
    declined = scored[(scored.scorecard == scorecard) & (scored.score < 580)]
    losses = []
    bins_with_coef = bins[
        (bins.scorecard == scorecard) & (bins.feature != "intercept")
    ].merge(terms)
    for feature, feature_bins in bins_with_coef.groupby("feature"):
        weight = -POINTS_PER_LOG_ODDS * feature_bins.coef.iloc[0]
        points_lost = (
            (weight * feature_bins.woe).max()
            - weight * matches(declined, feature_bins).woe
        ).round(6)
        losses.append(
            declined.assign(feature=feature, points_lost=points_lost)[points_lost > 0]
        )
    ranked = pd.concat(losses).sort_values(
        ["points_lost", "feature"], ascending=[False, True]
    )
    ranked["reason_no"] = ranked.groupby("id").cumcount().to_numpy() + 1
    return ranked.query("reason_no <= 3")[
        ["id", "reason_no", "feature", "points_lost", "score"]
    ]


def ks(labels: pd.Series, risks: pd.Series) -> float:
    bad, good = risks[labels == 1], risks[labels == 0]
    return max(
        (bad >= threshold).mean() - (good >= threshold).mean()
        for threshold in set(risks)
    )


def assert_rows_equal(actual, expected) -> None:
    """Assert rows match in any order, treating NaN as null and comparing floats approximately."""

    def normalize_rows(rows) -> list[list]:
        normalized = [
            [None if pd.isna(value) else value for value in row] for row in rows
        ]
        return sorted(normalized, key=lambda row: [_sort_key(value) for value in row])

    if isinstance(expected, pd.DataFrame):
        expected = expected.itertuples(index=False)
    actual_rows = normalize_rows(actual)
    expected_rows = normalize_rows(expected)
    assert len(actual_rows) == len(expected_rows) > 0
    for left, right in zip(actual_rows, expected_rows):
        assert all(_values_match(*pair) for pair in zip(left, right, strict=True)), (
            left,
            right,
        )


def _sort_key(value) -> tuple:
    return value is None, round(value, 6) if isinstance(value, float) else value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9)
    return left == right
