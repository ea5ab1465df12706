"""Shared CTEs and SQL builders for the DuckDB reference queries.

The reference queries define each job's expected output and favour clarity over scalability.
"""

from riskloom.columns import (
    BILL_COLUMNS,
    NUMERIC_FEATURES,
    PAYMENT_COLUMNS,
    STATUS_COLUMNS,
    RAW_COLUMN_MAPPING,
)


def render_for_each(template: str, names, separator: str = ", ") -> str:
    """Render ``template`` for each ``{name}`` and its one-based ``{no}``, and join the results."""
    return separator.join(
        template.format(name=name, no=position)
        for position, name in enumerate(names, 1)
    )


def cleaned(source: str, extra: str = "") -> str:
    """Build SQL that renames raw account columns and maps category codes to labels."""
    renamed = ", ".join(
        f"{raw_name} AS {name}" for raw_name, name in RAW_COLUMN_MAPPING.items()
    )
    return f"""
    SELECT {extra} id, limit_bal,
        CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex,
        CASE WHEN education = 1 THEN 'graduate' WHEN education = 2 THEN 'university'
             WHEN education = 3 THEN 'high_school' WHEN education IN (0, 4, 5, 6) THEN 'other'
        END AS education,
        CASE WHEN marriage = 1 THEN 'married' WHEN marriage = 2 THEN 'single'
             WHEN marriage IN (0, 3) THEN 'other' END AS marriage,
        age, {renamed}
    FROM {source}"""


def with_features_sql(source: str) -> str:
    """Build SQL that adds the seven behavioural features to cleaned rows."""
    statuses, bills, payments = (
        f"[{', '.join(columns)}]"
        for columns in (STATUS_COLUMNS, BILL_COLUMNS, PAYMENT_COLUMNS)
    )
    return f"""
    SELECT *,
        list_sum({payments})::DOUBLE / list_count({payments}) AS avg_pay,
        list_sum({bills})::DOUBLE / list_count({bills}) AS avg_bill,
        CASE WHEN limit_bal IS NOT NULL THEN avg_bill / greatest(limit_bal, 1) END AS utilization,
        CASE WHEN avg_bill > 100 AND avg_pay IS NULL THEN NULL
             WHEN avg_bill > 100 THEN least(greatest(avg_pay / avg_bill, 0), 2)
             ELSE 1 END AS repay_ratio,
        list_max({statuses}) AS max_delay,
        len(list_filter({statuses}, lambda status: status > 0))::INT AS delay_count,
        coalesce(max_delay >= 3, false)::INT AS severe_delay
    FROM {source}"""


def melt_sql(source: str, features, id_columns: str) -> str:
    """Build SQL that unpivots ``features`` into ``feature_no``, ``feature`` and ``value``."""
    columns = "{no} AS feature_no, '{name}' AS feature, {name}::DOUBLE AS value"
    return render_for_each(
        f"SELECT {id_columns}, {columns} FROM {source}", features, " UNION ALL "
    )


def unpivot_demographics_sql(source: str) -> str:
    """Build SQL that unpivots the demographic columns into ``dimension`` and ``level``."""
    select = "SELECT *, '{name}' AS dimension, coalesce({name}, 'unknown') AS level"
    return render_for_each(
        f"{select} FROM {source}", ("sex", "education", "marriage"), " UNION ALL "
    )


def woe_lookup_sql(source: str, key: str = "id") -> str:
    """Build SQL that looks up each row's bin and WoE per scorecard and binned feature."""
    return f"""
    SELECT a.{key}, f.scorecard, f.feature, max(b.bin_idx) AS bin_idx,
        coalesce(arg_max(b.woe, b.bin_idx), 0) AS woe
    FROM {source} a
    JOIN (SELECT DISTINCT scorecard, feature FROM scorecard_bins) f ON true
    LEFT JOIN ({melt_sql(source, NUMERIC_FEATURES, key)}) v
        ON v.{key} = a.{key} AND v.feature = f.feature
    LEFT JOIN scorecard_bins b ON b.scorecard = f.scorecard AND b.feature = f.feature
        AND b.lower_bound < v.value AND v.value <= b.upper_bound
    GROUP BY ALL"""


def apply_scorecards_sql(source: str, key: str = "id") -> str:
    """Build SQL that computes each row's log-odds ``z``, ``prob`` and ``score`` per scorecard."""
    return f"""
    SELECT *, 1 / (1 + exp(-z)) AS prob,
        least(greatest(600 - (50 / ln(2)) * (z + ln(19)), 300), 900) AS score
    FROM (
        SELECT t.scorecard, a.{key},
            sum(t.coef * CASE WHEN t.feature = 'intercept' THEN 1 ELSE coalesce(m.woe, 0) END
                ORDER BY t.feature <> 'intercept', t.feature) AS z
        FROM {source} a
        JOIN scorecard_terms t ON true
        LEFT JOIN ({woe_lookup_sql(source, key)}) m
            ON m.{key} = a.{key} AND m.scorecard = t.scorecard AND m.feature = t.feature
        GROUP BY ALL)"""


def histograms(source: str, keys: str) -> str:
    """Build SQL for a 40-bin density histogram of ``value`` per group."""
    return f"""
    WITH ranges AS (
        SELECT {keys}, count(*) AS n,
            min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
            max(value) + if(min(value) = max(value), 0.5, 0) AS hi
        FROM {source} WHERE value IS NOT NULL GROUP BY ALL),
    counts AS (
        SELECT {keys}, least(floor((40 * (value - lo)) / (hi - lo)), 39)::INT AS bin_idx,
            count(*) AS n_in_bin
        FROM {source} JOIN ranges USING ({keys}) WHERE value IS NOT NULL GROUP BY ALL),
    grid AS (SELECT *, (hi - lo) / 40 AS width, unnest(range(40))::INT AS bin_idx FROM ranges)
    SELECT {keys}, bin_idx, lo + bin_idx * width AS lower_edge,
        lo + (bin_idx + 1) * width AS upper_edge, coalesce(n_in_bin, 0) AS n_accounts,
        coalesce(n_in_bin, 0) / (n * width) AS density
    FROM grid LEFT JOIN counts USING ({keys}, bin_idx)"""


def roc_counts_sql(source: str, keys: str, score_column: str = "prob") -> str:
    """Build SQL for class counts per group and distinct score, with cumulative TP/FP and totals."""
    return f"""
    SELECT *, sum(bad) OVER so_far AS tp, sum(good) OVER so_far AS fp,
        sum(bad) OVER whole AS bads, sum(good) OVER whole AS goods
    FROM (SELECT {keys}, {score_column} AS threshold, sum(label) AS bad, sum(1 - label) AS good
          FROM {source} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY {keys}), so_far AS (whole ORDER BY threshold DESC)"""


def ranking_metrics_sql(source: str, keys: str, score_column: str = "prob") -> str:
    """Build SQL for account counts, ``auc``, ``ks`` and ``ks_threshold`` per group."""
    return f"""
    SELECT {keys}, (bads + goods)::BIGINT AS n_accounts, bads::BIGINT AS n_bad,
        sum(good * (2 * tp - bad)) / nullif(2 * bads * goods, 0) AS auc,
        max(tp * goods - fp * bads) / nullif(bads * goods, 0) AS ks,
        first(threshold ORDER BY tp * goods - fp * bads DESC, threshold DESC)
            FILTER (tp * goods > fp * bads) AS ks_threshold
    FROM ({roc_counts_sql(source, keys, score_column)}) GROUP BY {keys}, bads, goods"""


OUTCOME_RATES = (
    "count(*) AS n_accounts, sum(label)::BIGINT AS n_bad, avg(label) AS default_rate"
)

BOOK = f"""
cleaned AS ({cleaned("accounts")}),
book AS ({with_features_sql("cleaned")}),
labelled AS (SELECT * FROM book WHERE label IN (0, 1))"""

SPLIT = f"""{BOOK},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || id), id) AS place,
        count(*) OVER () AS n, sum(1 - label) OVER () AS n_good
    FROM labelled),
quotas AS (
    SELECT *, (3 * n + 9) // 10 AS n_test, (2 * n_test * n_good + n) // (2 * n) AS n_test_good
    FROM placed),
split_book AS (
    SELECT * EXCLUDE (place, n, n_good, n_test, n_test_good),
        if(place <= if(label = 0, n_test_good, n_test - n_test_good), 'test', 'train') AS split
    FROM quotas),
train AS (SELECT * FROM split_book WHERE split = 'train')"""

SCORED = f"""{BOOK},
last_calls AS (
    SELECT * FROM score_log WHERE prob BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY model_name, id ORDER BY scored_at DESC, score_id DESC) = 1),
scored AS (SELECT *, (prob > 0.5)::INT AS prediction FROM last_calls JOIN labelled USING (id))"""

SCORES = f"""{BOOK},
scores AS (SELECT * FROM ({apply_scorecards_sql("book")}) JOIN book USING (id))"""
