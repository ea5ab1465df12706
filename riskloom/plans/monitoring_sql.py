"""DuckDB reference queries for the jobs in ``monitoring``."""

from riskloom.plans.inputs_sql import woe_lookup_sql, apply_scorecards_sql
from riskloom.plans.upkeep_sql import DECEMBER_BOOK

FEATURE_DRIFT = f"""
WITH {DECEMBER_BOOK},
moves AS (
    SELECT scorecard, feature, a.bin_idx AS origin, b.bin_idx AS target
    FROM ({woe_lookup_sql("book")}) a JOIN ({woe_lookup_sql("december_book")}) b
    USING (id, scorecard, feature)),
shares AS (
    SELECT scorecard, feature,
        greatest(count(*) FILTER (is_before), 0.5::DOUBLE) / (SELECT count(*) FROM book) AS e,
        greatest(count(*) FILTER (NOT is_before), 0.5::DOUBLE) / (SELECT count(*) FROM book) AS a
    FROM (SELECT *, unnest([origin, target]) AS bin, unnest([true, false]) AS is_before FROM moves)
    GROUP BY scorecard, feature, bin)
SELECT scorecard, feature, coalesce(psi, 0) AS psi, coalesce(n_moved, 0) AS n_moved,
    coalesce(n_unmatched, 0) AS n_unmatched
FROM (SELECT DISTINCT scorecard, feature FROM scorecard_bins)
LEFT JOIN (SELECT scorecard, feature, sum((a - e) * ln(a / e)) AS psi FROM shares GROUP BY ALL)
    USING (scorecard, feature)
LEFT JOIN (SELECT scorecard, feature, count(*) FILTER (origin IS DISTINCT FROM target) AS n_moved,
               count(*) FILTER (target IS NULL) AS n_unmatched
           FROM moves GROUP BY ALL)
    USING (scorecard, feature)"""

SCORE_BAND_MIGRATION = f"""
WITH {DECEMBER_BOOK}
SELECT *, n_accounts / sum(n_accounts) OVER (PARTITION BY scorecard, from_band) AS share
FROM (SELECT scorecard, (50 * floor(a.score / 50))::INT AS from_band,
          (50 * floor(b.score / 50))::INT AS to_band, count(*) AS n_accounts
      FROM ({apply_scorecards_sql("book")}) a JOIN ({apply_scorecards_sql("december_book")}) b
      USING (scorecard, id) GROUP BY ALL)"""

SCORE_STABILITY = f"""
WITH migration AS ({SCORE_BAND_MIGRATION}),
bands AS (
    SELECT scorecard, coalesce(sum(n_accounts) FILTER (is_before), 0.5) AS e,
        coalesce(sum(n_accounts) FILTER (NOT is_before), 0.5) AS a,
        sum(if(is_before AND from_band <> to_band, n_accounts, 0)) AS n_left
    FROM (SELECT *, unnest([from_band, to_band]) AS band, unnest([true, false]) AS is_before
          FROM migration)
    GROUP BY scorecard, band)
SELECT scorecard, sum((a - e) * ln(a / e)) / (SELECT count(*) FROM accounts) AS psi,
    sum(n_left)::BIGINT AS n_moved
FROM bands GROUP BY scorecard"""

PREDICTION_FLIPS = """
WITH calls AS (
    SELECT *, lag(prob) OVER (PARTITION BY model_name, id ORDER BY scored_at, score_id) AS earlier
    FROM (SELECT DISTINCT * FROM score_log WHERE id IS NOT NULL AND prob BETWEEN 0 AND 1))
SELECT model_name, id, count(*) AS n_calls,
    count(*) FILTER ((prob > 0.5) <> (earlier > 0.5)) AS n_flips,
    max(abs(prob - earlier)) AS max_jump, last(prob ORDER BY scored_at, score_id) AS last_prob
FROM calls GROUP BY model_name, id HAVING n_flips > 0"""

# The exact distinct counts that approx_scoring_coverage estimates.
EXACT_SCORING_COVERAGE = """
WITH calls AS (
    SELECT DISTINCT model_name, scored_at::DATE AS called_on, id FROM score_log
    WHERE id IS NOT NULL AND prob BETWEEN 0 AND 1)
SELECT model_name, score_date,
    count(DISTINCT id) FILTER (called_on = score_date) AS accounts_day,
    count(DISTINCT id) FILTER (called_on BETWEEN score_date - 6 AND score_date) AS accounts_week,
    count(DISTINCT id) FILTER (called_on <= score_date) AS accounts_to_date
FROM (SELECT DISTINCT model_name, called_on AS score_date FROM calls) JOIN calls USING (model_name)
GROUP BY model_name, score_date"""
