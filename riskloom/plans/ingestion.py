"""Ingestion jobs for raw exports and data quality checks on raw data."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.quality import profile_column_quality
from riskloom.session import run_concurrently
from riskloom.sources.exports import (
    audit_lines,
    exported_accounts,
    parse_lines,
    get_rejected_lines,
)
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.schemas import ACCOUNT_COLUMNS
from riskloom.sources.stored import VersionedTable
from riskloom.sources.tables import read_input


def ingest_account_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the text exports into a typed account table and quarantine invalid lines.

    Writes ``exported_accounts`` and ``quarantined_lines``. A rerun replaces both.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    parsed = parse_lines(read_input(spark, data_dir, "account_lines"))
    accounts, _ = run_concurrently(
        spark,
        lambda: VersionedTable(output_folder / "exported_accounts").replace(
            exported_accounts(parsed)
        ),
        lambda: VersionedTable(output_folder / "quarantined_lines").replace(
            get_rejected_lines(parsed)
        ),
    )
    return accounts


def export_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, skipped and rejected lines per export file, broken down by reason."""
    return audit_lines(parse_lines(read_input(spark, data_dir, "account_lines")))


def account_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, undocumented codes and invalid codes in each raw account column except ``id``."""
    columns = [name for name in ACCOUNT_COLUMNS if name != "id"]
    return profile_column_quality(read_input(spark, data_dir, "accounts"), columns)
