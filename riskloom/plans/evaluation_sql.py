"""DuckDB reference queries for the jobs in ``evaluation``."""

from riskloom.plans.inputs_sql import (
    OUTCOME_RATES,
    SCORED,
    unpivot_demographics_sql,
    roc_counts_sql,
    ranking_metrics_sql,
)

_THRESHOLD_SWEEP_CTE = """
swept AS (
    SELECT *, 0.05::DOUBLE + step_no * 0.05::DOUBLE AS threshold, prob >= threshold AS rejected
    FROM (SELECT *, unnest(range(18))::INT AS step_no FROM scored))"""

LATEST_SCORED_ACCOUNTS = f"""
WITH {SCORED}
SELECT model_name, id, score_id, prob, prediction, label FROM scored"""

MODEL_COMPARISON = f"""
WITH {SCORED},
classes AS (
    SELECT model_name, avg((prediction = label)::INT) AS accuracy,
        coalesce(2 * sum(prediction * label) / nullif(sum(prediction + label), 0), 0) AS f1
    FROM scored GROUP BY model_name)
SELECT model_name, n_accounts, auc, ks, ks_threshold, accuracy, f1,
    auc IS NOT NULL AND row_number() OVER (
        ORDER BY auc DESC NULLS LAST, model_name <> 'lr_v1', model_name) = 1 AS is_best,
    max(auc) OVER () - auc AS auc_gap
FROM ({ranking_metrics_sql("scored", "model_name")}) JOIN classes USING (model_name)"""

ROC_KS_CURVE = f"""
WITH {SCORED},
steps AS (SELECT * FROM ({roc_counts_sql("scored", "model_name")}) WHERE bads > 0 AND goods > 0),
points AS (
    SELECT model_name, threshold, tp, fp, bads, goods FROM steps
    WINDOW downwards AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY (2 * tp = lag(tp) OVER downwards + lead(tp) OVER downwards
             AND 2 * fp = lag(fp) OVER downwards + lead(fp) OVER downwards) IS NOT TRUE
    UNION ALL
    SELECT DISTINCT model_name, NULL, 0, 0, bads, goods FROM steps)
SELECT model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY tp + fp) - 1 AS point_no, threshold,
    tp::BIGINT AS n_true_pos, fp::BIGINT AS n_false_pos, tp / bads AS tpr, fp / goods AS fpr,
    tp / bads - fp / goods AS gap,
    row_number() OVER (PARTITION BY model_name
                       ORDER BY tp * goods - fp * bads DESC, tp + fp) = 1 AS is_peak
FROM points"""

AUC_CONFIDENCE_INTERVAL = f"""
WITH {SCORED},
placements AS (
    SELECT s.model_name, label,
        if(label = 1, (goods - fp + good / 2) / goods, (bads - tp + bad / 2) / bads) AS placement
    FROM scored s JOIN ({roc_counts_sql("scored", "model_name")}) c
        ON c.model_name = s.model_name AND c.threshold = s.prob
    WHERE bads >= 30 AND goods >= 30),
errors AS (
    SELECT model_name, sqrt(sum(variance)) AS std_error
    FROM (SELECT model_name, label, var_samp(placement) / count(*) AS variance
          FROM placements GROUP BY ALL)
    GROUP BY model_name)
SELECT model_name, n_accounts, auc, std_error,
    if(std_error IS NULL, NULL, greatest(auc - 1.96 * std_error, 0)) AS ci_low,
    if(std_error IS NULL, NULL, least(auc + 1.96 * std_error, 1)) AS ci_high
FROM ({ranking_metrics_sql("scored", "model_name")}) LEFT JOIN errors USING (model_name)"""

AUC_DIFFERENCE_TEST = f"""
WITH {SCORED},
shared AS (
    SELECT a.model_name, id, label, unnest([1, -1]) AS side, unnest([a.prob, b.prob]) AS risk
    FROM scored a JOIN scored b USING (id, label)
    WHERE a.model_name <> 'lr_v1' AND b.model_name = 'lr_v1'),
gains AS (
    SELECT s.model_name, id, label,
        sum(s.side * if(label = 1, (goods - fp + good / 2) / goods, (tp - bad / 2) / bads)) AS gain
    FROM shared s JOIN ({roc_counts_sql("shared", "model_name, side", "risk")}) c
        ON c.model_name = s.model_name AND c.side = s.side AND c.threshold = s.risk
    WHERE bads > 0 AND goods > 0 GROUP BY ALL)
SELECT model_name, count(*) AS n_accounts, avg(gain) FILTER (label = 1) AS auc_gain,
    CASE WHEN least(sum(label), sum(1 - label)) >= 30
         THEN sqrt(var_samp(gain) FILTER (label = 1) / sum(label)
                   + var_samp(gain) FILTER (label = 0) / sum(1 - label)) END AS std_error,
    auc_gain - 1.96 * std_error AS ci_low, auc_gain + 1.96 * std_error AS ci_high
FROM gains GROUP BY model_name"""

DISCRIMINATION_BY_SEGMENT = f"""
WITH {SCORED}, segmented AS ({unpivot_demographics_sql("scored")})
SELECT * EXCLUDE (ks_threshold) FROM ({ranking_metrics_sql("segmented", "model_name, dimension, level")})"""

DECILE_GAINS = f"""
WITH {SCORED},
tiled AS (
    SELECT *, (10 * (row_number() OVER (PARTITION BY model_name ORDER BY prob DESC, id) - 1)
               // count(*) OVER (PARTITION BY model_name) + 1)::INT AS decile
    FROM scored)
SELECT model_name, decile, n_accounts, n_bad, min_prob, max_prob, default_rate,
    default_rate / nullif(sum(n_bad) OVER whole / sum(n_accounts) OVER whole, 0) AS lift,
    sum(n_bad) OVER (whole ORDER BY decile) / nullif(sum(n_bad) OVER whole, 0) AS cum_capture_rate
FROM (SELECT model_name, decile, {OUTCOME_RATES}, min(prob) AS min_prob, max(prob) AS max_prob
      FROM tiled GROUP BY ALL)
WINDOW whole AS (PARTITION BY model_name)"""

CONFUSION_MATRIX = f"""
WITH {SCORED},
cells AS (
    SELECT model_name, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
    FROM (SELECT DISTINCT model_name FROM scored))
SELECT model_name, label, prediction, count(id) AS n_accounts
FROM cells LEFT JOIN scored USING (model_name, label, prediction) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH {SCORED},
counts AS (
    SELECT model_name, class, count(*) FILTER (label = class AND prediction = class) AS hits,
        count(*) FILTER (prediction = class) AS predicted,
        count(*) FILTER (label = class) AS support, avg((prediction = label)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM scored) GROUP BY model_name, class),
classes AS (
    SELECT model_name, if(class = 1, 'bad', 'good') AS row_name,
        hits / greatest(predicted, 1) AS precision_rate, hits / greatest(support, 1) AS recall_rate,
        if(hits = 0, 0, 2 / (1 / precision_rate + 1 / recall_rate)) AS f1, support, accuracy
    FROM counts)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', avg(precision_rate), avg(recall_rate), avg(f1), sum(support)::BIGINT,
    max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(precision_rate * support) / sum(support),
    sum(recall_rate * support) / sum(support), sum(f1 * support) / sum(support),
    sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name"""

PRECISION_RECALL_SUMMARY = f"""
WITH {SCORED}
SELECT model_name,
    sum(bad / bads * tp / (tp + fp)) OVER (PARTITION BY model_name) AS average_precision,
    2 * tp / (2 * tp + fp + (bads - tp)) AS best_f1, threshold, tp / (tp + fp) AS precision_rate,
    tp / bads AS recall_rate
FROM ({roc_counts_sql("scored", "model_name")}) WHERE bads > 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY best_f1 DESC, threshold DESC) = 1"""

CALIBRATION_TABLE = f"""
WITH {SCORED}
SELECT model_name, least(floor(20 * prob), 19)::INT AS band_idx, count(*) AS n_accounts,
    sum(label)::BIGINT AS n_bad, avg(prob) AS mean_prob, avg(label) AS default_rate,
    max(brier) AS model_brier
FROM (SELECT *, avg((prob - label) ** 2) OVER (PARTITION BY model_name) AS brier FROM scored)
GROUP BY ALL"""

MODEL_SWAP_SETS = f"""
WITH {SCORED}
SELECT *, n_accounts / sum(n_accounts) OVER (PARTITION BY model_a, model_b) AS share
FROM (SELECT a.model_name AS model_a, b.model_name AS model_b, a.prediction AS prediction_a,
          b.prediction AS prediction_b, {OUTCOME_RATES}
      FROM scored a JOIN scored b USING (id, label) WHERE a.model_name < b.model_name
      GROUP BY ALL)"""

RISK_STRATEGY_SWEEP = f"""
WITH {SCORED}, {_THRESHOLD_SWEEP_CTE}
SELECT model_name, step_no, threshold, count(*) FILTER (rejected) AS n_rejected,
    avg(rejected::INT) AS reject_rate,
    coalesce(avg(rejected::INT) FILTER (label = 1), 0) AS capture_rate,
    coalesce(avg(1 - label) FILTER (rejected), 0) AS false_reject_rate,
    1 - avg(rejected::INT) AS approval_rate, step_no BETWEEN 6 AND 12 AS is_recommended
FROM swept GROUP BY model_name, step_no, threshold"""

EXPOSURE_STRATEGY_SWEEP = f"""
WITH {SCORED}, {_THRESHOLD_SWEEP_CTE}
SELECT *, bad_rejected / greatest(bad_rejected + bad_approved, 1) AS exposure_capture_rate
FROM (SELECT model_name, step_no, threshold,
          sum(if(label = 1 AND rejected, exposure, 0))::BIGINT AS bad_rejected,
          sum(if(label = 1 AND NOT rejected, exposure, 0))::BIGINT AS bad_approved,
          sum(if(label = 0 AND rejected, exposure, 0))::BIGINT AS good_rejected,
          sum(if(label = 0 AND NOT rejected, exposure, 0))::BIGINT AS good_approved
      FROM (SELECT *, if(bill_amt_1 > 0, bill_amt_1, 0) AS exposure FROM swept) GROUP BY ALL)"""

CUTOFF_FOR_APPROVAL_TARGET = f"""
WITH {SCORED},
targeted AS (
    SELECT *, unnest([50, 60, 70, 80, 90, 95]) AS target_pct
    FROM (SELECT *, count(*) OVER (PARTITION BY model_name ORDER BY prob) AS n_up_to,
              count(*) OVER (PARTITION BY model_name) AS n
          FROM scored)),
cut AS (
    SELECT *, min(prob) FILTER (100 * n_up_to >= target_pct * n)
        OVER (PARTITION BY model_name, target_pct) AS max_prob
    FROM targeted)
SELECT model_name, target_pct, max_prob, count(*) FILTER (prob <= max_prob) AS n_approved,
    avg((prob <= max_prob)::INT) AS approval_rate,
    avg(label) FILTER (prob <= max_prob) AS approved_default_rate,
    coalesce(avg((prob > max_prob)::INT) FILTER (label = 1), 0) AS capture_rate
FROM cut GROUP BY model_name, target_pct, max_prob"""
