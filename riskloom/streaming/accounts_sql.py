"""DuckDB SQL reference queries for the ``accounts`` jobs' output once all input is processed."""

from riskloom.columns import BEHAVIOUR_FEATURES, HISTORY_FIELDS, MONTH_INDICES
from riskloom.plans.ingestion_sql import VALIDATED_LINES
from riskloom.plans.inputs_sql import (
    BOOK,
    cleaned,
    render_for_each,
    apply_scorecards_sql,
    with_features_sql,
)
from riskloom.plans.upkeep_sql import LATEST_STATEMENTS, MERGED

_FEATURE_SELECT_LIST = ", ".join(BEHAVIOUR_FEATURES)
_SNAPSHOT_SLOT = """
    SELECT id, (DATE '2024-10-01' - INTERVAL {no} MONTH)::DATE,
        pay_status_{no}, bill_amt_{no}, pay_amt_{no}
    FROM cleaned"""
_RECENT_SLOTS = ", ".join(
    f"max({field}) FILTER (slot = {slot}) AS {field}_{slot}"
    for field in HISTORY_FIELDS
    for slot in MONTH_INDICES
)

STREAM_EXPORTS_TO_FEATURES = f"""
WITH {VALIDATED_LINES}, exported AS ({cleaned("last_lines", extra="file_id, line_no,")})
SELECT id, file_id, line_no, label, {_FEATURE_SELECT_LIST} FROM ({with_features_sql("exported")})"""

STREAM_SCORE_UPDATES = f"""
WITH versions AS (SELECT DISTINCT * FROM account_updates WHERE NOT is_closed),
cleaned AS ({cleaned("versions", extra="update_id,")}),
book AS ({with_features_sql("cleaned")})
SELECT update_id, id, prob, score, score >= 580 AS is_approved
FROM ({apply_scorecards_sql("book", key="update_id")}) JOIN book USING (update_id)
WHERE scorecard = 'champion'"""

STREAM_WATCHLIST = f"""
WITH {BOOK}, {MERGED}
SELECT id, utilization, repay_ratio,
    id NOT IN (SELECT id FROM book WHERE utilization > 0.8 AND repay_ratio < 0.3) AS is_new
FROM merged_book WHERE utilization > 0.8 AND repay_ratio < 0.3"""

STREAM_STATEMENT_FEATURES = f"""
WITH {BOOK}, {LATEST_STATEMENTS},
known_months AS (
    SELECT id, month_start, pay_status, bill_amt, pay_amt FROM last_statements
    WHERE month_start >= '2024-10-01'
    UNION ALL {render_for_each(_SNAPSHOT_SLOT, MONTH_INDICES, " UNION ALL ")}),
slotted AS (
    SELECT *, date_diff('month', month_start, latest_month) + 1 AS slot
    FROM (SELECT *, max(month_start) OVER (PARTITION BY id) AS latest_month FROM known_months)),
recent AS (
    SELECT id, latest_month, limit_bal, {_RECENT_SLOTS}
    FROM slotted JOIN (SELECT id, limit_bal FROM cleaned) USING (id) GROUP BY ALL)
SELECT id, latest_month, {_FEATURE_SELECT_LIST} FROM ({with_features_sql("recent")})"""
