"""DuckDB reference queries for the jobs in ``scoring``."""

from riskloom.plans.inputs_sql import (
    BOOK,
    OUTCOME_RATES,
    SCORES,
    unpivot_demographics_sql,
    histograms,
    woe_lookup_sql,
    ranking_metrics_sql,
)

_CHAMPION_TERMS = """
terms AS (SELECT * FROM scorecard_terms WHERE scorecard = 'champion' AND feature <> 'intercept')"""

SCORECARD_WEIGHTS = """
SELECT t.scorecard, t.feature, t.coef, -(50 / ln(2)) * t.coef AS weight,
    if(t.coef > 0, 'higher_risk', 'lower_risk') AS direction,
    (row_number() OVER by_size)::INT AS weight_rank, row_number() OVER by_size <= 5 AS in_top_5,
    50 / ln(2) AS factor, 600 - 50 / ln(2) * ln(19) AS score_offset,
    coalesce(i.coef, 0) AS intercept
FROM scorecard_terms t
LEFT JOIN scorecard_terms i ON i.scorecard = t.scorecard AND i.feature = 'intercept'
WHERE t.feature <> 'intercept'
WINDOW by_size AS (PARTITION BY t.scorecard ORDER BY abs(t.coef) DESC, t.feature)"""

SCORECARD_WOE_LOOKUP = f"WITH {BOOK} {woe_lookup_sql('book')}"

SCORECARD_BIN_REPORT = f"""
WITH {BOOK},
observed AS (
    SELECT scorecard, feature, bin_idx, {OUTCOME_RATES},
        ln(greatest(sum(label), 0.5) / (SELECT greatest(sum(label), 1) FROM labelled))
        - ln(greatest(sum(1 - label), 0.5) / (SELECT greatest(sum(1 - label), 1) FROM labelled))
        AS observed_woe
    FROM ({woe_lookup_sql("labelled")}) JOIN labelled USING (id) GROUP BY scorecard, feature, bin_idx)
SELECT b.*, weight * woe AS points, score_offset - factor * intercept AS base_points,
    coalesce(n_accounts, 0) AS n_accounts, coalesce(n_bad, 0) AS n_bad, default_rate, observed_woe
FROM scorecard_bins b JOIN ({SCORECARD_WEIGHTS}) USING (scorecard, feature)
LEFT JOIN observed USING (scorecard, feature, bin_idx)"""

CREDIT_SCORES = f"""
WITH {SCORES}
SELECT scorecard, id, prob, (prob > 0.5)::INT AS prediction, score FROM scores"""

SCORE_SUMMARY = f"""
WITH {SCORES}
SELECT scorecard, count(*) AS n_accounts, avg(score) AS mean_score, median(score) AS median_score,
    stddev_samp(score) AS std_score, min(score) AS min_score, max(score) AS max_score,
    avg(score) FILTER (label = 0) AS mean_good, avg(score) FILTER (label = 1) AS mean_bad,
    mean_good - mean_bad AS score_gap
FROM scores WHERE label IN (0, 1) GROUP BY scorecard"""

SCORE_DISTRIBUTION = f"""
WITH {SCORES},
measured AS (SELECT scorecard, label, score AS value FROM scores WHERE label IN (0, 1))
SELECT * FROM ({histograms("measured", "scorecard, label")})
JOIN (SELECT scorecard, median(value) AS median_score FROM measured GROUP BY ALL)
USING (scorecard)"""

EXPOSURE_BY_SCORE_BAND = f"""
WITH {SCORES}
SELECT scorecard, (50 * floor(score / 50))::INT AS score_band, {OUTCOME_RATES},
    avg(prob) AS mean_prob, sum(at_risk)::BIGINT AS exposure,
    sum(at_risk * prob) AS expected_bad_exposure, sum(at_risk * label)::BIGINT AS bad_exposure
FROM (SELECT *, if(bill_amt_1 > 0, bill_amt_1, 0) AS at_risk FROM scores WHERE label IN (0, 1))
GROUP BY ALL"""

APPROVAL_LINE_REPORT = f"""
WITH {SCORES}
SELECT scorecard, if(score >= 580, 'approve', 'decline') AS decision, count(*) AS n_accounts,
    count(*) / (SELECT count(*) FROM book) AS share,
    count(*) FILTER (label IN (0, 1)) AS n_labelled, count(*) FILTER (label = 1) AS n_bad,
    avg(label) FILTER (label IN (0, 1)) AS default_rate,
    coalesce(sum(limit_bal), 0)::BIGINT AS total_limit
FROM scores GROUP BY scorecard, decision"""

APPROVAL_RATE_BY_GROUP = f"""
WITH {SCORES},
decided AS (
    SELECT *, (score >= 580)::INT AS approved,
        avg((score >= 580)::INT) OVER (PARTITION BY scorecard) AS overall
    FROM scores)
SELECT scorecard, dimension, level, count(*) AS n_accounts, sum(approved)::BIGINT AS n_approved,
    avg(approved) AS approval_rate, avg(approved) / nullif(max(overall), 0) AS ratio_to_overall,
    avg(approved) FILTER (label = 0) AS good_approval_rate
FROM ({unpivot_demographics_sql("decided")}) GROUP BY ALL"""

DECLINE_REASON_CODES = f"""
WITH {SCORES}, {_CHAMPION_TERMS},
best AS (
    SELECT scorecard, feature, coef, max(-(50 / ln(2)) * coef * woe) AS best_points
    FROM terms JOIN scorecard_bins USING (scorecard, feature) GROUP BY ALL),
losses AS (
    SELECT id, feature, round(best_points + (50 / ln(2)) * coef * woe, 6) AS points_lost, score
    FROM ({woe_lookup_sql("book")}) JOIN best USING (scorecard, feature)
    JOIN scores USING (scorecard, id) WHERE score < 580)
SELECT id,
    (row_number() OVER (PARTITION BY id ORDER BY points_lost DESC, feature))::INT AS reason_no,
    feature, points_lost, score
FROM losses WHERE points_lost > 0 QUALIFY reason_no <= 3"""

SCORECARD_PERMUTATION_IMPORTANCE = f"""
WITH {SCORES}, {_CHAMPION_TERMS},
weights AS ({woe_lookup_sql("labelled")}),
original AS (SELECT * FROM scores WHERE scorecard = 'champion' AND label IN (0, 1)),
rings AS (
    SELECT *, coalesce(lead(id) OVER ring, first(id) OVER ring) AS donor
    FROM (SELECT scorecard, id, label, z, unnest(range(1, 6)) AS r FROM original)
    WINDOW ring AS (PARTITION BY r ORDER BY md5('42:' || r || ':' || id), id)),
shuffled AS (
    SELECT t.feature, r, label,
        round(z + coef * (coalesce(given.woe, 0) - coalesce(own.woe, 0)), 9) AS risk
    FROM rings a JOIN terms t USING (scorecard)
    LEFT JOIN weights own
        ON own.scorecard = t.scorecard AND own.feature = t.feature AND own.id = a.id
    LEFT JOIN weights given
        ON given.scorecard = t.scorecard AND given.feature = t.feature AND given.id = a.donor),
baseline AS (SELECT auc AS baseline_auc FROM ({ranking_metrics_sql("original", "scorecard", "round(z, 9)")}))
SELECT feature, baseline_auc, avg(baseline_auc - auc) AS importance,
    stddev_pop(baseline_auc - auc) AS importance_std
FROM terms LEFT JOIN baseline ON true
LEFT JOIN ({ranking_metrics_sql("shuffled", "feature, r", "risk")}) USING (feature)
GROUP BY feature, baseline_auc"""

HIGH_RISK_WATCHLIST = f"""
WITH {BOOK}
SELECT id, limit_bal, avg_bill, utilization, repay_ratio, max_delay FROM book
WHERE utilization > 0.8 AND repay_ratio < 0.3"""
