"""Tests for stopping, resuming and rerunning workflow stages. These only need a few trees."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskloom.columns import MODEL_FEATURES, NUMERIC_FEATURES, RAW_LABEL, WOE_CANDIDATES
from riskloom.models.boosting import BoostingParams
from riskloom.plans import evidence_sql, profiling_sql, stages
from riskloom.sources.folders import MissingOutputError
from riskloom.validation import SchemaError
from riskloom.workflow.preparation import (
    WOE_STAGE,
    PREPROCESS_STAGE,
    PROFILE_STAGE,
    load_model_view,
)
from riskloom.workflow.runner import Stage, Workflow
from riskloom.workflow.settings import Settings
from tests import books
from tests.comparing import assert_tables_equal, run_sql

FAST_SETTINGS = Settings(boosting=BoostingParams(n_trees=3))

UPSTREAM_STAGE = Stage(
    "first", lambda flow, out: None, reads=("accounts",), uses=("seed",)
)
DOWNSTREAM_STAGE = Stage(
    "second", lambda flow, out: None, needs=(UPSTREAM_STAGE,), uses=("n_bins",)
)


def get_stage_versions(
    flow: Workflow, target_stages=(UPSTREAM_STAGE, DOWNSTREAM_STAGE)
) -> list[int]:
    return [int(flow.output(stage).name[1:]) for stage in target_stages]


@pytest.fixture(scope="module")
def untidy_book(tmp_path_factory) -> str:
    """Write synthetic accounts with duplicate rows and one null id, and return the directory."""
    accounts = books.awkward()["accounts"]
    accounts += [*accounts[:40], {**accounts[50], "id": None, RAW_LABEL: 1}]
    return books.write(tmp_path_factory.mktemp("untidy"), {"accounts": accounts})


def test_resume_reruns_only_stale_stages(spark, small_book, sample_book, tmp_path):
    def resume(data_dir: str, **settings) -> list[int]:
        flow = Workflow(spark, data_dir, str(tmp_path), Settings(**settings))
        flow.resume(DOWNSTREAM_STAGE)
        return get_stage_versions(flow)

    assert resume(small_book) == [1, 1]
    assert resume(small_book, min_iv=0.5) == [1, 1]
    assert resume(small_book, n_bins=7) == [1, 2]
    assert resume(small_book, n_bins=7, seed=1) == [2, 3]
    assert resume(sample_book, n_bins=7, seed=1) == [3, 4]


def test_stale_dependency_fails_run_and_is_rebuilt_on_resume(
    spark, small_book, tmp_path
):
    final_stage = Stage(
        "third", lambda flow, out: None, needs=(UPSTREAM_STAGE, DOWNSTREAM_STAGE)
    )
    flow = Workflow(spark, small_book, str(tmp_path))
    flow.resume(DOWNSTREAM_STAGE)
    flow.run(UPSTREAM_STAGE)
    with pytest.raises(MissingOutputError, match="'second' is older than its inputs"):
        flow.run(final_stage)
    flow.resume(final_stage)
    assert get_stage_versions(
        flow, (UPSTREAM_STAGE, DOWNSTREAM_STAGE, final_stage)
    ) == [2, 2, 1]


def test_downstream_stages_run_from_saved_outputs(spark, awkward_book, tmp_path):
    preprocess_output = Workflow(spark, awkward_book, str(tmp_path)).run(
        PREPROCESS_STAGE
    )
    assert preprocess_output.read_manifest("features") == {
        "numeric_cols": list(NUMERIC_FEATURES),
        "all_cols": list(MODEL_FEATURES),
    }
    flow = Workflow(spark, None, str(tmp_path))
    profile = flow.run(PROFILE_STAGE)
    woe_output = flow.run(WOE_STAGE)
    for name in (
        "feature_density_histograms",
        "default_rate_by_status_month",
        "default_rate_by_delay_band",
        "feature_correlation_matrix",
        "risk_scatter_sample",
    ):
        assert_tables_equal(
            profile.read_table(name),
            run_sql(awkward_book, getattr(profiling_sql, name.upper())),
        )

    ranking = run_sql(awkward_book, evidence_sql.IV_RANKING)
    assert_tables_equal(woe_output.read_table("iv_ranking"), ranking)
    ivs = {row["feature"]: row["iv"] for row in ranking.to_pylist()}
    selected = [name for name in WOE_CANDIDATES if ivs[name] > 0.02]
    assert woe_output.read_manifest("selection") == {
        "selected_features": selected,
        "woe_features": [f"{name}_WOE" for name in selected],
        "iv_results": {name: round(iv, 4) for name, iv in ivs.items()},
    }


def test_holdout_data_does_not_leak_into_training_features(spark, small_book, tmp_path):
    original = stages.engineer_woe_features(spark, small_book, str(tmp_path / "a"))
    test_ids = {row.id for row in original.where("split = 'test'").collect()}
    accounts = pq.read_table(f"{small_book}/accounts.parquet").to_pylist()
    changed = [
        {**a, "limit_bal": 1, "pay_0": 8} if a["id"] in test_ids else a
        for a in accounts
    ]
    modified_dir = books.write(tmp_path, {"accounts": changed})
    modified = stages.engineer_woe_features(spark, modified_dir, str(tmp_path / "b"))
    assert_tables_equal(
        modified.where("split = 'train'"), original.where("split = 'train'")
    )
    original_output, modified_output = (
        Workflow(spark, None, str(tmp_path / name)).output(PREPROCESS_STAGE)
        for name in "ab"
    )
    assert_tables_equal(
        original_output.read_table("scaler"), modified_output.read_table("scaler")
    )


def test_saved_models_score_new_data_consistently(
    spark, small_book, sample_book, tmp_path
):
    def score(data_dir: str):
        scores = stages.score_with_saved_models(
            spark, data_dir, str(tmp_path / "out"), FAST_SETTINGS
        )
        return scores.toPandas().set_index("id").sort_index()

    original = score(small_book)
    accounts = pq.read_table(f"{small_book}/accounts.parquet")
    pq.write_table(accounts.drop_columns(RAW_LABEL), tmp_path / "accounts.parquet")
    assert score(str(tmp_path)).equals(original.assign(split="unlabelled"))

    held_out = original.query("split == 'test'")
    test_accounts = [
        account for account in accounts.to_pylist() if account["id"] in held_out.index
    ]
    assert score(books.write(tmp_path / "later", {"accounts": test_accounts})).equals(
        held_out
    )


def test_csv_and_parquet_outputs_match_with_duplicate_and_null_ids(spark, untidy_book):
    flows = [
        Workflow(spark, untidy_book, None, Settings(table_format=name))
        for name in ("csv", "parquet")
    ]
    for flow in flows:
        flow.resume(WOE_STAGE)
    for stage, table in (
        (PREPROCESS_STAGE, "standardised"),
        (WOE_STAGE, "bins"),
        (WOE_STAGE, "woe"),
    ):
        assert_tables_equal(*(flow.output(stage).read_table(table) for flow in flows))
    assert_tables_equal(
        *(load_model_view(flow, "encoded") for flow in flows), tolerance=0
    )


def test_export_report_lists_all_columns_for_empty_input(spark, empty_book):
    report = stages.export_stage_tables(spark, empty_book).collect()
    assert len(report) == 2 * (2 * (len(MODEL_FEATURES) + 1) + 2 + 1)
    assert {row[3:] for row in report} == {(0, 0, None, None, None)}


def test_rerun_does_not_return_stale_csv_data(spark, tmp_path):
    flow = Workflow(spark, str(tmp_path), None, Settings(table_format="csv"))
    for age in (30, 50):
        accounts = [{"id": i, "age": age, RAW_LABEL: i % 2} for i in range(10)]
        books.write(tmp_path, {"accounts": accounts})
        flow.run(PREPROCESS_STAGE)
        assert [row.age for row in load_model_view(flow, "encoded").collect()] == [
            age
        ] * 10


def test_missing_file_or_column_raises_descriptive_error(spark, small_book, tmp_path):
    with pytest.raises(FileNotFoundError, match="no raw accounts at"):
        stages.preprocess_accounts(spark, str(tmp_path))
    accounts = pq.read_table(f"{small_book}/accounts.parquet")
    pq.write_table(accounts.drop_columns("bill_amt3"), tmp_path / "accounts.parquet")
    with pytest.raises(SchemaError, match="bill_amt3"):
        stages.preprocess_accounts(spark, str(tmp_path))


def test_settings_from_dict_uses_defaults_for_missing_keys():
    settings = Settings.from_dict({"n_bins": 8, "boosting": {"n_trees": 3}})
    assert settings == replace(FAST_SETTINGS, n_bins=8)
