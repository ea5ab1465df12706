"""DuckDB reference SQL for the final results of the streaming jobs in ``models``."""

from riskloom.plans.upkeep_sql import LATEST_REPORTS

STREAM_DAILY_SCORE_MONITOR = """
SELECT model_name, scored_at::DATE AS score_date, count(*) AS n_calls,
    count(*) - count(usable) AS n_failed, avg(usable) AS mean_prob,
    avg((usable > 0.5)::INT) AS predicted_bad_rate
FROM (SELECT DISTINCT *, if(prob BETWEEN 0 AND 1, prob, NULL) AS usable FROM score_log)
GROUP BY ALL"""

STREAM_CONFUSION_COUNTS = f"""
WITH {LATEST_REPORTS},
last_calls AS (
    SELECT * FROM score_log WHERE id IS NOT NULL AND prob BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY model_name, id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT *, 2 * n_true_pos / greatest(2 * n_true_pos + n_false_pos + n_false_neg, 1) AS f1
FROM (SELECT model_name,
          count(*) FILTER (prob > 0.5 AND defaulted = 1) AS n_true_pos,
          count(*) FILTER (prob > 0.5 AND defaulted = 0) AS n_false_pos,
          count(*) FILTER (prob <= 0.5 AND defaulted = 1) AS n_false_neg,
          count(*) FILTER (prob <= 0.5 AND defaulted = 0) AS n_true_neg,
          count(*) FILTER (defaulted IS NULL) AS n_pending
      FROM last_calls LEFT JOIN last_reports USING (id) GROUP BY model_name)"""
