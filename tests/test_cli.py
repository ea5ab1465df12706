"""Tests for the CLI and the Spark session configuration it relies on."""

from types import SimpleNamespace

import pytest

from riskloom.catalog import jobs
from riskloom.cli import main
from riskloom.session import get_shared_folder
from riskloom.sources.folders import Folder
from riskloom.sources.schemas import ACCOUNT_COLUMNS
from riskloom.sources.stored import VersionedTable


def test_list_prints_all_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(jobs())
    assert all(line.endswith(".") for line in lines)


def test_report_runs_on_imported_csv(spark, tmp_path):
    lines = [
        ",".join(ACCOUNT_COLUMNS),
        *(",".join([str(i), *"1" * 24]) for i in range(3)),
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    assert main(["import", str(tmp_path / "export.csv"), "--data", data_dir]) == 0
    assert (
        main(
            ["run", "default_rate_by_delay_band", "--data", data_dir, "--save", out_dir]
        )
        == 0
    )
    report_df = VersionedTable(Folder(spark, out_dir)).read()
    assert report_df.collect() == [(3, 1, 2, 3, 3, 1.0)]


def test_job_specific_arguments_are_passed_as_options(
    spark, small_book, capsys, tmp_path
):
    command = [
        "run",
        "approval_line_report",
        "--data",
        small_book,
        "--save",
        str(tmp_path),
    ]
    assert main([*command, "--option", "line=300"]) == 0
    report_df = VersionedTable(Folder(spark, tmp_path)).read()
    assert {row.decision for row in report_df.collect()} == {"approve"}
    assert (
        main([*command, "--option", "line=high"])
        == main([*command, "--option", "x=1"])
        == 1
    )
    assert "This job has: line, cards_dir." in capsys.readouterr().err


def test_unsupported_job_argument_is_rejected(small_book, capsys):
    assert (
        main(["run", "clean_accounts", "--data", small_book, "--interval", "1 minute"])
        == 1
    )
    assert "clean_accounts takes no pace" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_stage_reports_error_when_upstream_output_is_missing(capsys, tmp_path):
    assert main(["stage", "evidence", "--out", str(tmp_path)]) == 1
    assert "The stage 'preprocess' has not finished" in capsys.readouterr().err


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
