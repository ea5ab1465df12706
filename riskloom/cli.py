"""Command-line interface to import accounts, list jobs, and run a job or a workflow stage."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from riskloom.catalog import jobs
from riskloom.models import MissingClassError
from riskloom.session import build_session
from riskloom.sources.exports import read_accounts
from riskloom.sources.folders import Folder
from riskloom.sources.stored import VersionedTable
from riskloom.sources.tables import get_table_path
from riskloom.streaming.sinks import AVAILABLE_NOW, TriggerConfig
from riskloom.validation import SchemaError
from riskloom.workflow.modelling import STAGES
from riskloom.workflow.runner import Workflow
from riskloom.workflow.settings import DEFAULT_SETTINGS, Settings

OPTION_PARSERS = {str: str, float: float, date: date.fromisoformat}

# Errors caused by invalid arguments or input, reported without a traceback.
USER_ERRORS = (
    AnalysisException,
    argparse.ArgumentTypeError,
    FileNotFoundError,
    MissingClassError,
    SchemaError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    owns_session = SparkSession.getActiveSession() is None
    try:
        args.command(args)
    except USER_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    finally:
        if owns_session and (spark := SparkSession.getActiveSession()):
            spark.stop()
    return 0


def _list_jobs(_args: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:<34}{inspect.getdoc(job).splitlines()[0]}")


def _import_accounts(args: argparse.Namespace) -> None:
    accounts_df = read_accounts(build_session(args.master), args.source, args.format)
    accounts_df.write.parquet(get_table_path(args.data, "accounts"))


def _run_job(args: argparse.Namespace) -> None:
    job = jobs()[args.job]
    job_params = inspect.signature(job).parameters
    trigger = TriggerConfig(args.interval, args.files_per_batch)
    overrides = {
        "out_dir": args.out,
        "settings": args.settings if args.settings != DEFAULT_SETTINGS else None,
        "pace": trigger if trigger != AVAILABLE_NOW else None,
    }
    job_kwargs = {name: value for name, value in overrides.items() if value is not None}
    if unsupported := [name for name in job_kwargs if name not in job_params]:
        raise argparse.ArgumentTypeError(
            f"{args.job} takes no {' and no '.join(unsupported)}."
        )
    job_kwargs.update(_parse_job_option(job_params, option) for option in args.option)

    spark = build_session(args.master)
    result_df = job(spark, args.data, **job_kwargs)
    if args.save:
        result_df = VersionedTable(Folder(spark, args.save)).replace(result_df)
    result_df.show(args.show, truncate=False)


def _parse_job_option(
    job_params: Mapping[str, inspect.Parameter], option: str
) -> tuple[str, Any]:
    """Parse ``name=value`` into a job argument, inferring the type from the parameter's default."""
    parsers = {
        name: OPTION_PARSERS.get(type(job_params[name].default)) for name in job_params
    }
    name, _, raw_value = option.partition("=")
    if not parsers.get(name):
        valid_options = ", ".join(filter(parsers.get, parsers)) or "none"
        raise argparse.ArgumentTypeError(
            f"Unknown option '{name}'. This job has: {valid_options}."
        )
    try:
        return name, parsers[name](raw_value)
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"Bad value for '{name}': {error}") from error


def _run_stage(args: argparse.Namespace) -> None:
    workflow = Workflow(build_session(args.master), args.data, args.out, args.settings)
    stage = next(stage for stage in STAGES if stage.name == args.stage)
    print(workflow.run(stage).path)


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_dict(json.loads(Path(path).read_text()))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument(
        "--settings",
        type=_read_settings,
        default=DEFAULT_SETTINGS,
        help="JSON file of settings",
    )

    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list all jobs").set_defaults(command=_list_jobs)

    import_parser = subparsers.add_parser(
        "import", parents=[common], help="start a data folder from files"
    )
    import_parser.add_argument("source", help="file, folder or pattern of raw accounts")
    import_parser.add_argument(
        "--format", default="csv", help="csv, parquet, orc or json"
    )
    import_parser.add_argument(
        "--data", required=True, help="folder that gets the table of accounts"
    )
    import_parser.set_defaults(command=_import_accounts)

    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run a job and show its first rows"
    )
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--out", help="folder for the tables and models that the job keeps"
    )
    run_parser.add_argument(
        "--save", help="table that gets the rows which the job returns"
    )
    run_parser.add_argument(
        "--option",
        action="append",
        default=[],
        help="a job's own argument, such as line=600",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="number of rows to print"
    )
    run_parser.add_argument(
        "--interval", help="keep a stream running at this pace, such as '5 minutes'"
    )
    run_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=TriggerConfig.files_per_batch,
        help="batch size of a stream",
    )
    run_parser.set_defaults(command=_run_job)

    stage_parser = subparsers.add_parser(
        "stage", parents=[common], help="run one workflow stage alone"
    )
    stage_parser.add_argument("stage", choices=[stage.name for stage in STAGES])
    stage_parser.add_argument(
        "--data", help="folder of the input tables; only the first stage needs it"
    )
    stage_parser.add_argument(
        "--out", required=True, help="folder with the outputs of earlier stages"
    )
    stage_parser.set_defaults(command=_run_stage)
    return parser
