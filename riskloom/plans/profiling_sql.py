"""DuckDB reference queries for the jobs in ``profiling``."""

from riskloom.columns import DEMOGRAPHICS, STATUS_COLUMNS
from riskloom.operators.portfolio import CORRELATED_FEATURES
from riskloom.plans.inputs_sql import (
    BOOK,
    OUTCOME_RATES,
    histograms,
    render_for_each,
    melt_sql,
)

_LEVELS = render_for_each(
    "SELECT '{name}' AS feature, {name}::VARCHAR AS level FROM book",
    ("pay_status_1", *DEMOGRAPHICS),
    " UNION ALL ",
)

CATEGORY_VALUE_COUNTS = f"""
WITH {BOOK}
SELECT feature, level, count(*) AS n_accounts,
    (row_number() OVER (PARTITION BY feature
                        ORDER BY try_cast(level AS INT), count(*) DESC, level))::INT AS level_no
FROM ({_LEVELS}) WHERE level IS NOT NULL GROUP BY feature, level"""

DERIVED_FEATURE_SUMMARY = f"""
WITH {BOOK}
SELECT count(*) AS n_accounts,
    avg(utilization) AS utilization_mean, median(utilization) AS utilization_median,
    avg(repay_ratio) AS repay_ratio_mean, median(repay_ratio) AS repay_ratio_median,
    (SELECT max_delay FROM book WHERE max_delay IS NOT NULL
     GROUP BY max_delay ORDER BY count(*) DESC, max_delay LIMIT 1) AS max_delay_mode,
    avg(severe_delay) AS severe_delay_share
FROM book"""

FEATURE_DENSITY_HISTOGRAMS = f"""
WITH {BOOK},
measured AS ({melt_sql("labelled", ("limit_bal", "age", "avg_pay", "utilization"), "label")})
SELECT * FROM ({histograms("measured", "feature, label")})"""

DEFAULT_RATE_BY_STATUS_MONTH = f"""
WITH {BOOK}
SELECT 10 - feature_no AS month_no, value::INT AS pay_status, {OUTCOME_RATES}
FROM ({melt_sql("labelled", STATUS_COLUMNS, "label")}) WHERE value BETWEEN -2 AND 3 GROUP BY ALL"""

DEFAULT_RATE_BY_DELAY_BAND = f"""
WITH {BOOK},
bands (band_idx, lower_edge, upper_edge) AS (
    VALUES (0, -3, -1), (1, -1, 0), (2, 0, 1), (3, 1, 2), (4, 2, 3), (5, 3, 9))
SELECT band_idx, lower_edge, upper_edge, {OUTCOME_RATES}
FROM labelled JOIN bands ON lower_edge <= max_delay AND max_delay < upper_edge GROUP BY ALL"""

DEFAULT_RATE_BY_SEGMENT = f"""
WITH {BOOK},
known AS (
    SELECT {render_for_each("coalesce({name}, 'unknown') AS {name}_level", DEMOGRAPHICS)}, label, limit_bal
    FROM labelled)
SELECT {render_for_each("coalesce({name}_level, 'all') AS {name}", DEMOGRAPHICS)}, {OUTCOME_RATES},
    avg(label) / nullif((SELECT avg(label) FROM labelled), 0) AS lift,
    coalesce(sum(limit_bal), 0)::BIGINT AS total_limit
FROM known GROUP BY CUBE (sex_level, education_level, marriage_level) HAVING count(*) > 0"""

FEATURE_CORRELATION_MATRIX = f"""
WITH {BOOK},
names AS (SELECT unnest([{render_for_each("'{name}'", CORRELATED_FEATURES)}]) AS feature),
known AS (SELECT * FROM ({melt_sql("labelled", CORRELATED_FEATURES, "id")}) WHERE value IS NOT NULL),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_pairs,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
           corr(a.value, b.value), NULL) AS correlation
    FROM known a JOIN known b USING (id) GROUP BY ALL)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM names a JOIN names b ON true
LEFT JOIN pairs ON pairs.feature_a = a.feature AND pairs.feature_b = b.feature"""

RISK_SCATTER_SAMPLE = f"""
WITH {BOOK}
SELECT id, utilization, repay_ratio, label FROM labelled
ORDER BY md5('sample:42:' || id), id LIMIT 5000"""

RISK_BOUNDARY_GRID = f"""
WITH {BOOK}
SELECT least(greatest(floor(10 * utilization), -1), 15)::INT AS utilization_cell,
    floor(10 * repay_ratio)::INT AS repay_cell, {OUTCOME_RATES}
FROM labelled WHERE utilization IS NOT NULL AND repay_ratio IS NOT NULL GROUP BY ALL"""

STATUS_ROLL_RATES = f"""
WITH {BOOK},
statuses AS (SELECT * FROM ({melt_sql("book", STATUS_COLUMNS, "id")}) WHERE value IS NOT NULL),
moves AS (
    SELECT 10 - a.feature_no AS from_month, a.value::INT AS from_status, b.value::INT AS to_status,
        count(*) AS n_accounts
    FROM statuses a JOIN statuses b ON a.id = b.id AND a.feature_no = b.feature_no + 1 GROUP BY ALL)
SELECT *, n_accounts / sum(n_accounts) OVER (PARTITION BY from_month, from_status) AS roll_rate
FROM moves"""

_STATUS_NAME = """
    CASE {name} WHEN -2 THEN 'no_spend' WHEN -1 THEN 'on_time' WHEN 0 THEN 'revolving'
        WHEN 1 THEN 'late_1' WHEN 2 THEN 'late_2' WHEN 3 THEN 'late_3_plus' ELSE {name}::VARCHAR
    END AS status_name_{no}"""

READABLE_REPAYMENT_HISTORY = f"""
WITH {BOOK}
SELECT id, {render_for_each(_STATUS_NAME, STATUS_COLUMNS)}, max_delay,
    CASE WHEN max_delay BETWEEN -3 AND 8 THEN least(greatest(max_delay + 2, 0), 5) END AS band_idx,
    ['no_spend_or_on_time', 'revolving', 'late_1', 'late_2', 'late_3_to_8', 'severe'][band_idx + 1]
        AS band_name
FROM book"""
