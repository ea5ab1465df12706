"""DuckDB reference queries for the jobs in ``ingestion``."""

from riskloom.plans.inputs_sql import render_for_each
from riskloom.sources.schemas import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA

_TYPED_FIELDS = ", ".join(
    f"try_cast(if(regexp_full_match(fields[{position}], '-?[0-9]+'), fields[{position}], NULL)"
    f" AS {field.dataType.simpleString()}) AS {field.name}"
    for position, field in enumerate(ACCOUNT_SCHEMA, 1)
)
_HAS_BAD_NUMBER = render_for_each(
    "(fields[{no}] <> '' AND {name} IS NULL)", ACCOUNT_COLUMNS, " OR "
)

VALIDATED_LINES = f"""
split_lines AS (
    SELECT *, list_transform(string_split(line_text, ','),
                             lambda field: trim(field, ' "' || chr(13))) AS fields
    FROM account_lines),
checked AS (
    SELECT *, CASE WHEN line_no IN (1, 2) THEN 'preamble'
                   WHEN coalesce(trim(line_text, ' ' || chr(13)), '') = '' THEN 'blank'
                   WHEN len(fields) <> 25 THEN 'wrong_width'
                   WHEN {_HAS_BAD_NUMBER} THEN 'bad_number'
                   WHEN id IS NULL THEN 'missing_id'
                   ELSE 'valid' END AS finding
    FROM (SELECT *, {_TYPED_FIELDS} FROM split_lines)),
last_lines AS (
    SELECT * FROM checked WHERE finding = 'valid'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1)"""

INGEST_ACCOUNT_EXPORTS = f"""
WITH {VALIDATED_LINES}
SELECT {", ".join(ACCOUNT_COLUMNS)} FROM last_lines"""

EXPORT_LINE_AUDIT = f"""
WITH {VALIDATED_LINES}
SELECT file_id, count(*) AS n_lines,
    count(*) FILTER (finding = 'preamble') AS n_preamble,
    count(*) FILTER (finding = 'blank') AS n_blank,
    count(*) FILTER (finding = 'wrong_width') AS n_wrong_width,
    count(*) FILTER (finding = 'bad_number') AS n_bad_number,
    count(*) FILTER (finding = 'missing_id') AS n_missing_id,
    count(*) FILTER (finding = 'valid') AS n_valid
FROM checked GROUP BY file_id"""

_COLUMN_QUALITY = """
SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
    count(DISTINCT {name}) AS n_distinct,
    min({name})::BIGINT AS min_value, max({name})::BIGINT AS max_value,
    count(*) FILTER (CASE '{name}' WHEN 'education' THEN {name} IN (0, 5, 6)
                                   WHEN 'marriage' THEN {name} = 0 END) AS n_folded,
    count(*) FILTER (NOT CASE WHEN '{name}' = 'sex' THEN {name} BETWEEN 1 AND 2
                              WHEN '{name}' = 'education' THEN {name} BETWEEN 0 AND 6
                              WHEN '{name}' = 'marriage' THEN {name} BETWEEN 0 AND 3
                              WHEN '{name}' GLOB 'pay_[0-6]' THEN {name} BETWEEN -2 AND 8
                              WHEN '{name}' GLOB 'default*' THEN {name} BETWEEN 0 AND 1
                         END) AS n_invalid
FROM accounts"""

ACCOUNT_QUALITY_REPORT = render_for_each(
    _COLUMN_QUALITY, ACCOUNT_COLUMNS[1:], " UNION ALL "
)
