"""Test that streaming and merge jobs produce the same table regardless of batching or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.catalog import jobs
from riskloom.plans.inputs_sql import apply_scorecards_sql
from riskloom.plans.upkeep_sql import MERGED
from riskloom.sources.folders import Folder
from riskloom.sources.stored import VersionedTable
from riskloom.streaming.sinks import PartitionedEventLog, TriggerConfig
from tests import books
from tests.comparing import (
    assert_tables_equal,
    run_sql,
    run_concurrently,
    collect_job_sql,
)

JOBS = jobs()
SQL_BY_JOB = collect_job_sql()
STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
FEED_TABLES = (
    "account_lines",
    "account_updates",
    "monthly_statements",
    "score_log",
    "outcome_reports",
)
N_BATCHES = 3
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture(scope="module")
def tables():
    return books.awkward()


def write_feed_batches(folder: Path, tables: books.Tables, batch_ids) -> str:
    """Write the given batches of each feed to ``folder``, and any missing static tables in full."""
    for name, rows in tables.items():
        if name in FEED_TABLES:
            shuffled = random.Random(0).sample(rows, len(rows))
            for batch_id in batch_ids:
                path = folder / f"{name}.parquet" / f"part-{batch_id}.parquet"
                books.write_table_file(path, name, shuffled[batch_id::N_BATCHES])
        elif not (folder / f"{name}.parquet").exists():
            books.write(folder, {name: rows})
    return str(folder)


@pytest.fixture(scope="module")
def resumed_streams(spark, tables, tmp_path_factory):
    """Collect each stream's (actual, expected) tables after two batches and after a restart."""

    def run_with_restart(name: str, folder: Path):
        data_dir = write_feed_batches(folder / "data", tables, [2, 0])
        out_dir = folder / "out"
        initial_df = JOBS[name](
            spark, data_dir, str(out_dir), TriggerConfig(files_per_batch=1)
        )
        before_restart = initial_df.toArrow(), run_sql(data_dir, SQL_BY_JOB[name])

        # Simulate a crash by deleting the last batch's commit, so that the batch is replayed.
        commits = list(out_dir.glob("checkpoints/*/commits/*1*"))
        assert commits
        for commit in commits:
            commit.unlink()
        write_feed_batches(folder / "data", tables, [1])
        return before_restart, (
            JOBS[name](spark, data_dir, str(out_dir)).toArrow(),
            run_sql(data_dir, SQL_BY_JOB[name]),
        )

    return run_concurrently(
        {
            n: partial(run_with_restart, n, tmp_path_factory.mktemp(n))
            for n in STREAMING_JOBS
        }
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_resumes_without_data_loss_or_duplicates(resumed_streams, name):
    for actual, expected in resumed_streams[name].result():
        assert_tables_equal(actual, expected)


def test_running_stream_picks_up_new_files(spark, tables, tmp_path):
    data_dir = write_feed_batches(tmp_path / "data", tables, [0])
    out_dir = str(tmp_path / "out")
    staging_dir = Path(write_feed_batches(tmp_path / "staged", tables, [1]))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_watchlist"],
            spark,
            data_dir,
            out_dir,
            TriggerConfig(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            part_file = Path("account_updates.parquet", "part-1.parquet")
            (staging_dir / part_file).rename(data_dir / part_file)
            time.sleep(2)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_tables_equal(
        future.result(), run_sql(data_dir, SQL_BY_JOB["stream_watchlist"])
    )


def test_confusion_counts_recover_from_failure_between_writes(
    monkeypatch, spark, tables, tmp_path
):
    def raise_connection_error(*_):
        raise ConnectionError

    job = JOBS["stream_confusion_counts"]
    out_dir = tmp_path / "out"
    job(spark, write_feed_batches(tmp_path / "data", tables, [0]), str(out_dir))
    # Earlier signals are held in state, so later batches must not depend on their files.
    signal_files = list(out_dir.glob("signals/*.parquet"))
    assert signal_files
    for file in signal_files:
        file.unlink()
    data_dir = write_feed_batches(tmp_path / "data", tables, [1])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "replace", raise_connection_error)
        job(spark, data_dir, str(out_dir))
    write_feed_batches(tmp_path / "data", tables, [2])
    assert_tables_equal(
        job(spark, data_dir, str(out_dir)),
        run_sql(data_dir, SQL_BY_JOB["stream_confusion_counts"]),
    )
    assert not spark.streams.active


@pytest.mark.parametrize("chosen", [None, "HDFSBacked"])
def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, empty_book, tmp_path, chosen
):
    session = spark.newSession()
    assert session.conf.get(STATE_PROVIDER, None) is None
    if chosen:
        provider = (
            f"org.apache.spark.sql.execution.streaming.state.{chosen}StateStoreProvider"
        )
        session.conf.set(STATE_PROVIDER, provider)
    JOBS["stream_watchlist"](session, empty_book, str(tmp_path))
    offset_log = (tmp_path / "checkpoints" / "watchlist" / "offsets" / "0").read_text()
    assert f"{chosen or 'RocksDB'}StateStoreProvider" in offset_log


def test_event_log_reads_only_date_partitions_in_batch(spark, table, tmp_path):
    day1, day2 = date(2024, 10, 1), date(2024, 10, 2)
    create_events = partial(table, schema="event int, day date")
    log = PartitionedEventLog(
        Folder(spark, tmp_path), create_events([]).schema, "event", "day"
    )
    log.add(create_events([(1, day1), (2, day2), (2, day2)]))
    for file in tmp_path.glob(f"day={day1}/*.parquet"):
        file.write_text("corrupted on purpose")
    partition_df = log.add(create_events([(2, day2), (3, day2)]))
    assert sorted(partition_df.collect()) == [(2, day2), (3, day2)]


def run_in_batches(spark, tables, tmp_path, name: str):
    """Run a job on each feed batch separately, replay the first, and return the final result."""
    batch_dirs = [
        write_feed_batches(tmp_path / f"batch-{batch_id}", tables, [batch_id])
        for batch_id in range(N_BATCHES)
    ]
    return [
        JOBS[name](spark, batch_dir, str(tmp_path / "out"))
        for batch_dir in (*batch_dirs, batch_dirs[0])
    ][-1]


@pytest.mark.parametrize("name", ["merge_account_updates", "attach_outcome_labels"])
def test_incremental_merge_matches_full_merge(
    spark, tables, awkward_book, tmp_path, name
):
    assert_tables_equal(
        run_in_batches(spark, tables, tmp_path, name),
        run_sql(awkward_book, SQL_BY_JOB[name]),
    )


def test_incremental_rescore_matches_full_rescore_before_and_after_scorecard_change(
    spark, tables, awkward_book, tmp_path
):
    scores_table = VersionedTable(Folder(spark, tmp_path / "out" / "current_scores"))
    expected_sql = f"""WITH {MERGED} SELECT id, score FROM ({apply_scorecards_sql("merged_book")})
                 WHERE scorecard = 'champion'"""
    run_in_batches(spark, tables, tmp_path, "rescore_changed_accounts")
    assert len(scores_table.versions_in_use()) == N_BATCHES + 1
    assert_tables_equal(
        scores_table.read().select("id", "score"), run_sql(awkward_book, expected_sql)
    )

    updated_terms = [
        {**term, "coef": term["coef"] + 0.25} for term in tables["scorecard_terms"]
    ]
    updated_tables = {**tables, "scorecard_terms": updated_terms}
    batch_dir = write_feed_batches(tmp_path / "later", updated_tables, [1])
    JOBS["rescore_changed_accounts"](spark, batch_dir, str(tmp_path / "out"))
    full_data_dir = books.write(tmp_path / "whole", updated_tables)
    assert_tables_equal(
        scores_table.read().select("id", "score"), run_sql(full_data_dir, expected_sql)
    )


def test_unusable_reports_are_quarantined_across_batches(
    spark, tables, awkward_book, tmp_path
):
    run_in_batches(spark, tables, tmp_path, "attach_outcome_labels")
    expected_sql = """
        SELECT DISTINCT *, if(defaulted IN (0, 1), 'unknown_account', 'invalid_outcome') AS reason
        FROM outcome_reports
        WHERE (defaulted IN (0, 1) AND id IN (SELECT id FROM accounts)) IS NOT TRUE"""
    quarantined_df = VersionedTable(
        Folder(spark, tmp_path / "out" / "unusable_reports")
    ).read()
    assert_tables_equal(quarantined_df, run_sql(awkward_book, expected_sql))
