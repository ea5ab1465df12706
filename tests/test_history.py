"""Tests for month-end snapshots."""

import re
from datetime import date, datetime

import pytest

from riskloom.columns import BILL_COLUMNS, RAW_BILL_COLUMNS
from riskloom.models.boosting import BoostingParams
from riskloom.operators.features import clean
from riskloom.operators.history import build_month_end_snapshots
from riskloom.plans.lifecycle import out_of_time_backtest
from riskloom.plans.upkeep import roll_history_forward
from riskloom.sources.folders import Folder
from riskloom.sources.stored import VersionedTable
from riskloom.sources.tables import read_input
from riskloom.workflow.settings import Settings
from tests import books
from tests.comparing import physical_plan

JVM_COMPILE_LIMIT = 8000


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write one account whose bill amounts equal their month numbers, with November restated."""
    bills = [
        (date(2024, 11, 1), 0),
        (date(2024, 11, 1), 11),
        (date(2024, 12, 1), 12),
        (date(2025, 5, 1), 5),
    ]
    statements = [
        {
            "statement_id": i,
            "id": 1,
            "statement_month": month,
            "bill_amt": bill,
            "posted_at": datetime(2025, 6, 1),
        }
        for i, (month, bill) in enumerate(bills)
    ]
    account = {"id": 1, **dict(zip(RAW_BILL_COLUMNS, range(9, 3, -1)))}
    return books.write(
        tmp_path, {"accounts": [account], "monthly_statements": statements}
    )


def test_writes_separate_snapshot_per_month_end(spark, data_dir, tmp_path):
    expected = {
        date(2024, 10, 1): (None, 9, 8, 7, 6, 5),
        date(2024, 12, 1): (12, 11, None, 9, 8, 7),
        date(2025, 5, 1): (5, None, None, None, None, 12),
    }
    for month in (*expected, date(2024, 12, 1)):
        roll_history_forward(spark, data_dir, str(tmp_path / "out"), to_month=month)
    for month, bills in expected.items():
        snapshot = VersionedTable(
            Folder(spark, tmp_path / "out" / "snapshots" / f"{month:%Y-%m}")
        )
        assert snapshot.read().select(*BILL_COLUMNS).collect() == [bills]


def test_roll_forward_requires_target_month_after_snapshot(spark, data_dir):
    with pytest.raises(ValueError, match="after the snapshot"):
        roll_history_forward(spark, data_dir, to_month=date(2024, 9, 1))


def test_month_end_snapshots_extend_beyond_history_window(spark, data_dir):
    accounts_df = clean(read_input(spark, data_dir, "accounts"))
    statements_df = read_input(spark, data_dir, "monthly_statements")
    snapshots_df = build_month_end_snapshots(
        accounts_df, statements_df, to_month=date(2025, 6, 1)
    )
    bills = {
        row[0]: row[1:]
        for row in snapshots_df.select("month_no", *BILL_COLUMNS).collect()
    }
    assert sorted(bills) == list(range(9, 18))
    assert bills[9] == (9, 8, 7, 6, 5, 4)
    assert bills[12] == (12, 11, None, 9, 8, 7)
    assert bills[17] == (5, None, None, None, None, 12)


def test_backtest_scoring_codegen_stays_within_jit_method_size_limit(
    monkeypatch, spark, awkward_book, tmp_path
):
    method_sizes, write_table = [], Folder.write_table

    def spy_write_table(folder, name, df, *args, **options):
        if name == "predictions" and "month_no" in df.columns:
            df.collect()
            method_sizes.extend(
                re.findall(r"maxMethodCodeSize:(-?\d+)", physical_plan(df, "codegen"))
            )
        write_table(folder, name, df, *args, **options)

    monkeypatch.setattr(Folder, "write_table", spy_write_table)
    all_features_settings = Settings(min_iv=-1, boosting=BoostingParams(n_trees=1))
    out_of_time_backtest(spark, awkward_book, str(tmp_path), all_features_settings)
    assert method_sizes and all(
        0 < int(size) <= JVM_COMPILE_LIMIT for size in method_sizes
    ), method_sizes
