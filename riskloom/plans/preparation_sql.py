"""DuckDB reference queries for the jobs in ``preparation``."""

from riskloom.columns import BEHAVIOUR_FEATURES, NUMERIC_FEATURES
from riskloom.plans.inputs_sql import BOOK, SPLIT, cleaned, render_for_each

INDICATOR_COLUMNS = """
    (sex IS NOT DISTINCT FROM 'male')::INT AS sex_male,
    (education IS NOT DISTINCT FROM 'university')::INT AS education_university,
    (education IS NOT DISTINCT FROM 'graduate')::INT AS education_graduate,
    (education IS NOT DISTINCT FROM 'high_school')::INT AS education_high_school,
    (marriage IS NOT DISTINCT FROM 'single')::INT AS marriage_single,
    (marriage IS NOT DISTINCT FROM 'married')::INT AS marriage_married"""

_FEATURE_STATISTICS = """
    SELECT '{name}' AS feature, {no} AS feature_no, count({name}) AS n_values,
        if(min({name}) = max({name}), min({name}), avg({name})) AS mean_value,
        if(min({name}) = max({name}), 0, stddev_pop({name})) AS std_value,
        if(min({name}) = max({name}), 1, stddev_pop({name})) AS divisor
    FROM train"""

TRAIN_STATISTICS = render_for_each(_FEATURE_STATISTICS, NUMERIC_FEATURES, " UNION ALL ")

CLEAN_ACCOUNTS = cleaned("accounts")

DERIVED_FEATURES = f"WITH {BOOK} SELECT id, {', '.join(BEHAVIOUR_FEATURES)} FROM book"

ENCODED_FEATURES = f"""
WITH {BOOK}
SELECT id, {", ".join(NUMERIC_FEATURES)}, {INDICATOR_COLUMNS} FROM book"""

STRATIFIED_SPLIT = f"WITH {SPLIT} SELECT id, label, split FROM split_book"

SCALER_STATISTICS = f"WITH {SPLIT} {TRAIN_STATISTICS}"

LABELLED_TEST_SAMPLE = f"""
WITH {SPLIT}
SELECT id, label, (row_number() OVER (ORDER BY md5('sample:42:' || id), id))::INT AS draw_no
FROM split_book WHERE split = 'test' QUALIFY draw_no <= 3000"""
