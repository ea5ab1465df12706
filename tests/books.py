"""Small test datasets that cover edge cases. All rows are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.columns import (
    RAW_BILL_COLUMNS,
    RAW_LABEL,
    RAW_PAYMENT_COLUMNS,
    RAW_STATUS_COLUMNS,
)
from riskloom.sources.schemas import ACCOUNT_COLUMNS, SCHEMAS

Tables = dict[str, list[dict]]

SKEWED_ACCOUNT_ID = 7
MODELS = ("lr_v1", "gbt_v1", "LR_V1", "lr_v1 ", "é'${x}")


def write(folder: Path, tables: Tables) -> str:
    """Write each table as a single Parquet file."""
    for name, rows in tables.items():
        write_table_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_table_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows with the declared schema of ``table``, filling missing fields with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def awkward() -> Tables:
    """Build a dataset with nulls, ties, unknown codes, 64-bit values, duplicates and a hot key."""
    rng = random.Random(5)
    ids = [SKEWED_ACCOUNT_ID, -3, 0, 2**62, *rng.sample(range(10, 5000), 396)]
    accounts = [_generate_account(rng, account_id) for account_id in ids]
    accounts += [{"id": 6001}, {"id": 6002, RAW_LABEL: 1}, {"id": 6003, RAW_LABEL: 0}]
    return {
        "accounts": accounts,
        **_generate_feeds(rng, ids, size=900),
        **_build_scorecard_tables(),
    }


def one_class() -> Tables:
    """Build a dataset with identical non-defaulted accounts and an intercept-only scorecard."""
    rng = random.Random(6)
    ids = [SKEWED_ACCOUNT_ID, 11, 12, 13, 14]
    base_account = {**_generate_account(rng, 0), RAW_LABEL: 0}
    return {
        "accounts": [{**base_account, "id": account_id} for account_id in ids],
        **_generate_feeds(rng, ids, size=30),
        "scorecard_terms": [
            {"scorecard": "champion", "feature": "intercept", "coef": 0.25}
        ],
        "scorecard_bins": [],
    }


def empty() -> Tables:
    """Build a dataset with scorecards but empty account and feed tables."""
    return {**{name: [] for name in SCHEMAS}, **_build_scorecard_tables()}


def _generate_account(rng: random.Random, account_id: int) -> dict:
    risk = rng.random()
    limit = rng.choice(
        [0, -5, 20_000, 60_000, 60_000, 60_000, 300_000, rng.randrange(10**6)]
    )
    values = {
        "limit_bal": limit,
        "sex": rng.choice([1, 2, 2, 0]),
        "education": rng.choice([0, 1, 2, 2, 3, 4, 5, 6, 7]),
        "marriage": rng.choice([0, 1, 2, 3, 9]),
        "age": 40,
        RAW_LABEL: (
            rng.choice([2, -1])
            if rng.random() < 0.03
            else int(rng.random() < risk * risk)
        ),
    }
    for status, bill, payment in zip(
        RAW_STATUS_COLUMNS, RAW_BILL_COLUMNS, RAW_PAYMENT_COLUMNS
    ):
        is_delinquent = rng.random() < risk / 2
        values[status] = rng.choice(
            [1, 2, 2, 3, 8, 9] if is_delinquent else [-4, -2, -1, 0, 0]
        )
        values[bill] = rng.choice(
            [0, 100, -900, int(abs(limit) * risk * 2), int(90_000 * risk)]
        )
        values[payment] = rng.choice(
            [0, 0, -40, 1500, rng.randrange(int(9000 * (1.1 - risk)))]
        )
    values.update(
        bill_amt6=None,
        pay_amt6=rng.choice([0, 0, 0, 0, 1]),
        pay_amt5=rng.choice([1, 2, 5]),
    )
    if rng.random() < 0.02:
        values["bill_amt1"] = 3 * 10**12
    return {
        "id": account_id,
        **{k: v for k, v in values.items() if rng.random() > 0.05},
    }


def _generate_feeds(rng: random.Random, ids: list[int], size: int) -> Tables:
    def random_id() -> int:
        return rng.choice(
            [SKEWED_ACCOUNT_ID] * 7
            + rng.choices(ids, k=12)
            + [9_000_000_000 + rng.randrange(9)]
        )

    def random_timestamp() -> datetime:
        return datetime(2024, 10, 1) + timedelta(
            days=rng.randrange(12), minutes=rng.choice([0, 1439])
        )

    def random_prob() -> float | None:
        edge_cases = [None, float("nan"), -1.0, 99.0, 0.0, 0.15, 0.5, 0.9, 1.0]
        return rng.choice(
            [rng.choice(edge_cases), round(rng.random(), 1), rng.random()]
        )

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        """Duplicate some rows and shuffle to simulate out-of-order, at-least-once delivery."""
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    months = [date(2024, month, 1) for month in (9, 10, 10, 11, 11, 12, 12)]
    months += [date(2023, 12, 1), date(2025, 1, 1), date(2025, 4, 1), date(2026, 10, 1)]
    updates = [
        {
            **_generate_account(rng, random_id()),
            "update_id": update_id,
            "changed_at": random_timestamp(),
            "is_closed": rng.random() < 0.2,
        }
        for update_id in range(size // 3)
    ]
    statements = [
        {
            "statement_id": statement_id,
            "id": random_id(),
            "statement_month": rng.choice(months),
            "pay_status": rng.choice([None, -2, 0, 1, 3]),
            "bill_amt": rng.choice([None, -50, 5 * 10**10, rng.randrange(80_000)]),
            "pay_amt": rng.choice([None, 0, rng.randrange(9000)]),
            "posted_at": random_timestamp(),
        }
        for statement_id in range(2 * size)
    ]
    calls = [
        {
            "score_id": score_id,
            "id": None if rng.random() < 0.02 else random_id(),
            "model_name": rng.choices(MODELS, weights=(20, 20, 4, 1, 1))[0],
            "prob": random_prob(),
            "scored_at": random_timestamp(),
        }
        for score_id in range(3 * size)
    ]
    reports = [
        {
            "report_id": report_id,
            "id": random_id(),
            "defaulted": rng.choice([0, 0, 0, 1, 1, None, -1]),
            "reported_at": random_timestamp(),
        }
        for report_id in range(size)
    ]
    return {
        "account_lines": _generate_export_lines(
            rng, [random_id() for _ in range(size // 3)]
        ),
        "account_updates": shuffle_with_duplicates(updates),
        "monthly_statements": shuffle_with_duplicates(statements),
        "score_log": shuffle_with_duplicates(calls),
        "outcome_reports": shuffle_with_duplicates(reports),
    }


def _generate_export_lines(rng: random.Random, ids: list[int]) -> list[dict]:
    # These fields and lines are intentionally malformed.
    dirty_fields = [
        "",
        "N/A",
        "1.0",
        "+5",
        "-",
        "1 2",
        "１２",
        "\ufeff1",
        "5\n",
        "\t5",
        '"1,000"',
    ]
    dirty_fields += ["007", "-0", ' " 4"\r', "0" * 40 + "1"]
    dirty_fields += [str(2**31), str(-(2**31)), str(2**63), "9" * 30]
    dirty_lines = [
        None,
        "",
        " \r",
        '""',
        "," * 24,
        "1;2;3",
        "7" * 50_000,
        ",".join(ACCOUNT_COLUMNS),
    ]
    lines_by_file: dict[int, list] = {}
    for account_id in ids:
        account = _generate_account(rng, account_id)
        fields = [
            "" if account.get(name) is None else str(account[name])
            for name in ACCOUNT_COLUMNS
        ]
        if rng.random() < 0.5:
            fields[rng.choice([0, 1, 2, 12, 24])] = rng.choice(dirty_fields)
        text = rng.choice(dirty_lines) if rng.random() < 0.15 else ",".join(fields)
        lines_by_file.setdefault(rng.choice([1, 2, 2, 2, 2**40]), []).append(text)
    lines_by_file[3] = ["banner", "header"]
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _build_scorecard_tables() -> Tables:
    terms = {
        "champion": {
            "intercept": -2.4,
            "max_delay": 0.575,
            "utilization": 0.5,
            "repay_ratio": -0.5,
            "limit_bal": 0.0,
            "age": 0.3,
            "avg_pay": 0.7,
            "Age": 0.2,
        },
        "no 'intercept' ${here}": {
            "max_delay": 9.0,
            "label": 1.0,
            "years_at_address": -0.4,
        },
        "constant": {"intercept": 0.0},
    }
    bins = {
        ("champion", "max_delay"): [
            (-2.001, 0, -0.7223),
            (0, 2, 0.499),
            (1, 8, 1.8274),
        ],
        ("champion", "utilization"): [
            (-0.2, 0.03, -0.3),
            (0.18, 0.5, 0.1),
            (0.5, 1.6, 0.6719),
        ],
        ("champion", "repay_ratio"): [(-0.001, 2, 0.3), (0.08, 0.3, -0.1), (5, 1, 3.0)],
        ("champion", "limit_bal"): [(0, 60_000, 0.68)],
        ("champion", "age"): [(39, 40, 0.25), (40, 41, -0.25)],
        ("champion", "Age"): [(0, 100, -1.0)],
        ("champion", "intercept"): [(-9, 9, 2.0)],
        ("champion", "pay_status_1"): [(-3, 0, -0.5), (0, 8, 1.0)],
        ("no 'intercept' ${here}", "max_delay"): [(-3, 0, -1.0), (0, 8, 1.0)],
        ("no 'intercept' ${here}", "label"): [(0, 1, 5.0)],
        ("bins only", "bill_amt_1"): [(-1e300, 1e300, 0.5)],
    }
    return {
        "scorecard_terms": [
            {"scorecard": scorecard, "feature": feature, "coef": coef}
            for scorecard, coefs in terms.items()
            for feature, coef in coefs.items()
        ],
        "scorecard_bins": [
            dict(
                zip(
                    SCHEMAS["scorecard_bins"].names,
                    (*key, 2 * i, *map(float, interval)),
                )
            )
            for key, intervals in bins.items()
            for i, interval in enumerate(intervals)
        ],
    }
