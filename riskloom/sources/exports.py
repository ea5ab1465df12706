"""Parsing of account text exports: a banner, a header, then 25 integers per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.latest import get_latest_records
from riskloom.sources.schemas import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA
from riskloom.sources.tables import conform_to_schema

PREAMBLE_LINES = 2
LINE_STATUSES = (
    "preamble",
    "blank",
    "wrong_width",
    "bad_number",
    "missing_id",
    "valid",
)
LINE_ORDER = ("file_id", "line_no")

# The standard banner names the features X1..Xn and the label Y. Padding is removed before matching.
BANNER_PATTERN = "(?:,X[0-9]+)+(?:,Y)?"

# Spaces, carriage returns and double quotes may surround a field. Possessive quantifiers
# prevent backtracking, so a line of any length is checked in a single pass.
_PADDING_CHARS = ' \r"'
_FIELD_PATTERN = f"[{_PADDING_CHARS}]*+(?:-?[0-9]++)?+[{_PADDING_CHARS}]*+"
_INTEGER_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(ACCOUNT_COLUMNS) - 1}}}\z"
)


def parse_fields(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding the 25 typed account columns and a ``finding`` status column.

    The status is ``valid`` or the first validation error. Codes and ranges are not checked here.
    """
    text = F.col("line_text")
    cleaned_text = F.when(
        text.rlike(_INTEGER_LINE_PATTERN),
        F.regexp_replace(text, f"[{_PADDING_CHARS}]+", ""),
    )
    record = F.from_csv(
        cleaned_text,
        f"{ACCOUNT_SCHEMA.toDDL()}, out_of_range string",
        {"columnNameOfCorruptRecord": "out_of_range"},
    )
    is_unparsed = F.col("record").isNull()
    n_fields = F.length(text) - F.length(F.replace(text, F.lit(","))) + 1
    status = (
        F.when(text.isNull() | (F.btrim(text, F.lit(" \r")) == ""), "blank")
        .when(is_unparsed & (n_fields != len(ACCOUNT_COLUMNS)), "wrong_width")
        .when(is_unparsed | F.col("record.out_of_range").isNotNull(), "bad_number")
        .when(F.col("record.id").isNull(), "missing_id")
        .otherwise("valid")
    )
    # explode() blocks predicate pushdown, so filters on ``finding`` do not parse the line again.
    parsed = lines.withColumn("record", F.explode(F.array(record)))
    return parsed.select(*lines.columns, "record.*", status.alias("finding")).drop(
        "out_of_range"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines, marking the first two of each file (banner and header) as preamble."""
    is_preamble = F.col("line_no").between(1, PREAMBLE_LINES)
    return parse_fields(lines).withColumn(
        "finding", F.when(is_preamble, "preamble").otherwise(F.col("finding"))
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid data lines with their file ID, line number and rejection reason."""
    return parsed.where(~F.col("finding").isin("preamble", "valid")).select(
        *LINE_ORDER, F.col("finding").alias("reason"), "line_text"
    )


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid account records with their file ID and line number."""
    return parsed.where(F.col("finding") == "valid").select(
        *LINE_ORDER, *ACCOUNT_COLUMNS
    )


def exported_accounts(parsed: DataFrame) -> DataFrame:
    """Deduplicate accounts by ID, taking every column from each account's last valid line."""
    return get_latest_records(get_valid_lines(parsed), ["id"], LINE_ORDER).select(
        *ACCOUNT_COLUMNS
    )


def audit_lines(parsed: DataFrame) -> DataFrame:
    """Count the lines in each file, in total and by status."""
    return parsed.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        *[
            F.count_if(F.col("finding") == status).alias(f"n_{status}")
            for status in LINE_STATUSES
        ],
    )


def read_accounts(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    banner_pattern: str = BANNER_PATTERN,
) -> DataFrame:
    """Read raw accounts from CSV exports or any self-describing file format.

    In CSV files, blank lines, the header and lines that match ``banner_pattern`` are skipped.
    Any other invalid line fails the read; use ``parse_lines`` to flag such lines instead.
    """
    if file_format != "csv":
        return conform_to_schema(
            spark.read.format(file_format).load(path), ACCOUNT_SCHEMA
        )
    lines = spark.read.text(path).select(F.col("value").alias("line_text"))
    stripped_text = F.translate("line_text", f"{_PADDING_CHARS}_\ufeff", "")
    header = ",".join(ACCOUNT_COLUMNS).replace("_", "")
    data_lines = lines.where(
        ~stripped_text.rlike(rf"(?i)\A(?:|{header}|{banner_pattern})\z")
    )
    error_message = F.format_string(
        "Invalid export line (%s): %s", "finding", "line_text"
    )
    validity_check = F.when(F.col("finding") == "valid", True).otherwise(
        F.raise_error(error_message)
    )
    return parse_fields(data_lines).where(validity_check).select(*ACCOUNT_COLUMNS)
