"""Tests for the query plan properties that determine how the jobs scale."""

import re
from collections import Counter

import pytest

from riskloom.catalog import jobs
from riskloom.operators.features import rename_columns
from riskloom.operators.history import roll_forward
from riskloom.plans.inputs import book, load_scorecards
from riskloom.sources.folders import Folder
from riskloom.sources.stored import VersionedTable
from riskloom.sources.tables import read_input
from tests.comparing import assert_tables_equal, physical_plan

JOBS = jobs()
JVM_COMPILE_LIMIT = 8000


@pytest.fixture
def plan_of(spark):
    """Yield `physical_plan` with AQE and automatic broadcasts disabled to simulate large tables."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield physical_plan
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def all_plans_of(spark, small_book, plan_of, monkeypatch):
    """Return a function that captures a job's checkpoint plans and final plan.

    Checkpoints truncate lineage, so their plans do not appear in the final plan.
    """
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(plan_of(df))
        return checkpoint(df)

    def capture_plans(name: str) -> str:
        final_plan = plan_of(JOBS[name](spark, small_book))
        return "\n".join([*plans, final_plan])

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return capture_plans


@pytest.fixture
def scans_of(spark, small_book, plan_of, monkeypatch):
    """Return a function that runs a job end to end and counts the file scans per table."""
    df_class, plans = type(spark.range(0)), []

    def spy_on(action):
        return lambda df: plans.append(plan_of(df)) or action(df)

    def count_scans(name: str) -> Counter:
        JOBS[name](spark, small_book).collect()
        return Counter(re.findall(r"Location: [^\]]*/([^/\]]+)\]", "\n".join(plans)))

    for action in ("checkpoint", "collect"):
        monkeypatch.setattr(df_class, action, spy_on(getattr(df_class, action)))
    monkeypatch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
    return count_scans


def shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "name",
    [
        "clean_accounts",
        "derived_features",
        "stratified_split",
        "scorecard_woe_lookup",
        "decline_reason_codes",
        "high_risk_watchlist",
    ],
)
def test_row_level_jobs_avoid_shuffles_python_udfs_and_joins(
    spark, small_book, plan_of, name
):
    plan = plan_of(JOBS[name](spark, small_book))
    assert shuffles(plan) == 0 and "Python" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "latest_scored_accounts",
        "roc_ks_curve",
        "decile_gains",
        "cutoff_for_approval_target",
        "auc_difference_test",
        "auc_confidence_interval",
        "model_swap_sets",
        "prediction_flips",
        "woe_table",
        "feature_drift",
    ],
)
def test_jobs_avoid_single_partition_exchanges_and_cross_joins(all_plans_of, name):
    plans = all_plans_of(name)
    assert "FileScan parquet" in plans
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plans)


def test_merge_scans_base_table_once_and_shuffles_only_updates(
    spark, tmp_path, plan_of, monkeypatch
):
    def assert_base_not_shuffled(plan: str) -> None:
        (scan,) = [line for line in plan.splitlines() if "v000001/rows" in line]
        assert "Bucketed: true" in scan and shuffles(plan) == 1

    table = VersionedTable(
        Folder(spark, tmp_path / "it's a table"), ["id"], ["version"]
    )
    table.replace(spark.range(1000).selectExpr("id", "0 AS version"))
    plans, write_table = [], Folder.write_table

    def write_table_spy(folder, name, df):
        plans.append(plan_of(df))
        write_table(folder, name, df)

    monkeypatch.setattr(Folder, "write_table", write_table_spy)
    table.merge(spark.range(990, 1010).selectExpr("id", "1 AS version"))
    assert_base_not_shuffled(plans[0])
    assert_base_not_shuffled(plan_of(table.read()))
    assert dict(table.read().groupBy("version").count().collect()) == {0: 990, 1: 20}


def test_running_totals_shuffle_each_range_only_once(
    spark, small_book, plan_of, all_plans_of
):
    assert "rangepartitioning" not in all_plans_of("cutoff_for_approval_target")
    assert shuffles(plan_of(JOBS["cutoff_for_approval_target"](spark, small_book))) == 1


@pytest.mark.parametrize("name", ["preprocess_accounts", "engineer_woe_features"])
def test_saved_features_join_labels_without_shuffle(spark, small_book, plan_of, name):
    labelled_df = JOBS[name](spark, small_book)
    plan = plan_of(labelled_df)
    assert plan.count("Bucketed: true") == 4 and shuffles(plan) == 0
    splits = JOBS["stratified_split"](spark, small_book)
    assert_tables_equal(labelled_df.select(splits.columns).distinct(), splits)


def test_exported_features_are_scanned_once_per_split(scans_of):
    scans = scans_of("export_stage_tables")
    assert [scans[name] for name in ("encoded", "standardised", "woe")] == [2, 2, 2]


def test_split_search_and_labels_share_one_accounts_scan(scans_of):
    assert scans_of("engineer_woe_features")["accounts.parquet"] == 3


def test_bin_counts_do_not_rescan_accounts_or_recompute_split(
    spark, small_book, plan_of
):
    assert not re.search("FileScan|md5", plan_of(JOBS["iv_ranking"](spark, small_book)))


def test_evaluation_jobs_reuse_saved_evaluation_set(
    spark, small_book, tmp_path, plan_of
):
    for name in ("latest_scored_accounts", "exposure_strategy_sweep"):
        result_df = JOBS[name](spark, small_book, str(tmp_path))
        assert "score_log" not in plan_of(result_df)
        assert_tables_equal(result_df, JOBS[name](spark, small_book))
    assert len(list(tmp_path.glob("evaluation_set/v*"))) == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_book, plan_of):
    plan = plan_of(JOBS["confusion_matrix"](spark, small_book))
    assert "struct<id:bigint,default_payment_next_month:int>" in plan
    assert "LessThanOrEqual(prob,1.0)" in plan


def test_roll_forward_prunes_months_and_shuffles_each_table_once(
    spark, small_book, plan_of
):
    accounts = rename_columns(read_input(spark, small_book, "accounts"))
    plan = plan_of(
        roll_forward(accounts, read_input(spark, small_book, "monthly_statements"))
    )
    assert "GreaterThanOrEqual(statement_month,2024-10-01)" in plan
    assert shuffles(plan) == 2


def test_codegen_methods_stay_within_jit_size_limit(spark, small_book, plan_of):
    codegen_heavy_jobs = (
        "export_line_audit",
        "scorecard_woe_lookup",
        "decline_reason_codes",
        "high_risk_watchlist",
        "risk_boundary_grid",
        "score_band_migration",
        "feature_drift",
        "woe_table",
    )
    dfs = {name: JOBS[name](spark, small_book) for name in codegen_heavy_jobs}
    dfs["scores"] = load_scorecards(spark, small_book).scores(
        book(spark, small_book), ["id"]
    )
    for name, df in dfs.items():
        sizes = [
            int(size)
            for size in re.findall(r"maxMethodCodeSize:(-?\d+)", plan_of(df, "codegen"))
        ]
        assert 0 < min(sizes) and max(sizes) <= JVM_COMPILE_LIMIT, name


@pytest.mark.parametrize(("keys", "n_shuffles"), [(["id"], 0), (["amount"], 1)])
def test_bucketed_write_skips_shuffle_when_source_bucketing_matches(
    spark, tmp_path, plan_of, monkeypatch, keys, n_shuffles
):
    folder, plans = Folder(spark, tmp_path), []
    df = spark.range(500).selectExpr(
        "id", "id * 7 AS amount", "if(id < 99, 'a', 'b') AS part"
    )
    folder.write_bucketed("first", df, keys, "part")
    doubled = folder.read_table("first").selectExpr("id", "2 * amount AS twice", "part")
    get_writer = type(df).write.fget
    write_spy = property(
        lambda frame: plans.append(plan_of(frame)) or get_writer(frame)
    )
    monkeypatch.setattr(type(df), "write", write_spy)
    folder.write_bucketed("second", doubled, ["id"], "part", source=folder / "first")
    assert list(map(shuffles, plans)) == [n_shuffles]
    first, second = (
        folder.read_partition(name, "part", "b") for name in ("first", "second")
    )
    assert (
        first.hint("merge").join(second, "id").where("twice = 2 * amount").count()
        == 401
    )
