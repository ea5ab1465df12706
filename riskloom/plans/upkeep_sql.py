"""DuckDB SQL reference queries for the results of the ``upkeep`` jobs."""

from riskloom.columns import BEHAVIOUR_FEATURES, HISTORY_COLUMNS, HISTORY_FIELDS
from riskloom.plans.inputs_sql import (
    BOOK,
    cleaned,
    render_for_each,
    apply_scorecards_sql,
    with_features_sql,
)
from riskloom.sources.schemas import ACCOUNT_COLUMNS

_ACCOUNT_SELECT_LIST = ", ".join(ACCOUNT_COLUMNS)
_SHIFTED_SLOTS = """
        december.{name} AS {name}_1, november.{name} AS {name}_2, october.{name} AS {name}_3,
        a.{name}_1 AS {name}_4, a.{name}_2 AS {name}_5, a.{name}_3 AS {name}_6"""

MERGED = f"""
deciding AS (
    SELECT * FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1),
merged AS (
    SELECT {_ACCOUNT_SELECT_LIST}, update_id AS last_update_id FROM deciding WHERE NOT is_closed
    UNION ALL
    SELECT {_ACCOUNT_SELECT_LIST}, NULL FROM accounts WHERE id NOT IN (SELECT id FROM deciding)),
merged_book AS ({with_features_sql(f"({cleaned('merged')})")})"""

LATEST_REPORTS = """
last_reports AS (
    SELECT * FROM outcome_reports WHERE defaulted IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, report_id DESC) = 1)"""

LATEST_STATEMENTS = """
last_statements AS (
    SELECT *, date_trunc('month', statement_month)::DATE AS month_start FROM monthly_statements
    QUALIFY row_number() OVER (
        PARTITION BY id, month_start ORDER BY posted_at DESC, statement_id DESC) = 1)"""

DECEMBER_BOOK = f"""{BOOK}, {LATEST_STATEMENTS},
moved AS (
    SELECT a.id, limit_bal, age, {render_for_each(_SHIFTED_SLOTS, HISTORY_FIELDS)}
    FROM cleaned a
    LEFT JOIN last_statements october ON october.id = a.id AND october.month_start = '2024-10-01'
    LEFT JOIN last_statements november ON november.id = a.id AND november.month_start = '2024-11-01'
    LEFT JOIN last_statements december ON december.id = a.id AND december.month_start = '2024-12-01'
),
december_book AS ({with_features_sql("moved")})"""

MERGE_ACCOUNT_UPDATES = f"WITH {MERGED} SELECT * FROM merged"

ATTACH_OUTCOME_LABELS = f"""
WITH {BOOK}, {LATEST_REPORTS}
SELECT id, coalesce(defaulted, own) AS label,
    CASE WHEN defaulted IS NOT NULL THEN 'report' WHEN own IS NOT NULL THEN 'snapshot' ELSE 'none'
    END AS label_source,
    coalesce(defaulted <> own, false) AS is_revised
FROM (SELECT id, if(label IN (0, 1), label, NULL) AS own FROM cleaned)
LEFT JOIN last_reports USING (id)"""

ROLL_HISTORY_FORWARD = f"""
WITH {DECEMBER_BOOK}
SELECT id, {", ".join((*HISTORY_COLUMNS, *BEHAVIOUR_FEATURES))} FROM december_book"""

RESCORE_CHANGED_ACCOUNTS = f"""
WITH {BOOK}, {MERGED},
earlier AS (SELECT id, score FROM ({apply_scorecards_sql("book")}) WHERE scorecard = 'champion'),
later AS (SELECT id, score FROM ({apply_scorecards_sql("merged_book")}) WHERE scorecard = 'champion')
SELECT id,
    CASE WHEN earlier.score IS NULL THEN 'insert' WHEN later.score IS NULL THEN 'delete'
         ELSE 'update' END AS change_kind,
    earlier.score AS old_score, later.score AS new_score,
    coalesce((earlier.score >= 580) <> (later.score >= 580), false) AS crossed_line
FROM earlier FULL JOIN later USING (id) WHERE id IN (SELECT id FROM account_updates)"""
