"""DuckDB reference queries for the first three jobs in ``stages``."""

from riskloom.columns import NUMERIC_FEATURES, WOE_CANDIDATES
from riskloom.plans.evidence_sql import ROUNDED_BOUNDS, TRAIN_BINS
from riskloom.plans.inputs_sql import OUTCOME_RATES, SPLIT, render_for_each, melt_sql
from riskloom.plans.preparation_sql import INDICATOR_COLUMNS, TRAIN_STATISTICS

_STANDARDISED = """
    ({name} - (SELECT mean_value FROM statistics WHERE feature = '{name}'))
        / (SELECT divisor FROM statistics WHERE feature = '{name}') AS {name}"""

PREPROCESS_ACCOUNTS = f"""
WITH {SPLIT}, statistics AS MATERIALIZED ({TRAIN_STATISTICS})
SELECT id, split, label, {render_for_each(_STANDARDISED, NUMERIC_FEATURES)}, {INDICATOR_COLUMNS}
FROM split_book"""

PROFILE_PORTFOLIO = f"""
WITH {SPLIT},
levels AS (
    SELECT label,
        unnest(['overall', 'label', 'split', 'sex', 'education', 'marriage']) AS dimension,
        unnest(['all', if(label = 1, 'bad', 'good'), split, coalesce(sex, 'female'),
                coalesce(education, 'other'), coalesce(marriage, 'other')]) AS level
    FROM split_book)
SELECT dimension, level, n_accounts, n_bad,
    n_accounts / (SELECT count(*) FROM split_book) AS share, default_rate,
    (row_number() OVER (PARTITION BY dimension ORDER BY default_rate DESC, level))::INT AS rate_rank
FROM (SELECT dimension, level, {OUTCOME_RATES} FROM levels GROUP BY ALL)"""

ENGINEER_WOE_FEATURES = f"""
WITH {TRAIN_BINS}, {ROUNDED_BOUNDS},
selected AS (SELECT feature FROM weighed GROUP BY feature HAVING sum(iv_bin) > 0.02),
encoding AS (SELECT * FROM bounds JOIN weighed USING (feature, bin_idx))
SELECT id, v.feature, split, label, coalesce(woe, 0) AS woe
FROM ({melt_sql("split_book", WOE_CANDIDATES, "id, split, label")}) v
JOIN selected USING (feature)
LEFT JOIN encoding e ON e.feature = v.feature AND lower_bound < value AND value <= upper_bound"""
