"""What the jobs in ``evidence`` return, in DuckDB SQL."""

from riskloom.columns import DEMOGRAPHICS, STATUS_COLUMNS, WOE_CANDIDATES
from riskloom.plans.inputs_sql import BOOK, SPLIT, render_for_each, melt_sql

_WOE_COLUMNS = """
        greatest(n_bad, 0.5::DOUBLE) / greatest(bads, 1) AS pb,
        greatest(n_samples - n_bad, 0.5::DOUBLE) / greatest(goods, 1) AS pg,
        ln(pb / pg) AS woe, (pb - pg) * ln(pb / pg) AS iv_bin"""


def _build_binning_ctes(source: str, n_bins: int = 5, segment: str = "''") -> str:
    """The parts ``edges``, ``bins`` and ``weighed`` for the candidates, per ``segment``."""
    return f"""
candidates (candidate_no, feature) AS (VALUES {render_for_each("({no}, '{name}')", WOE_CANDIDATES)}),
totals AS (
    SELECT {segment} AS segment, sum(label) AS bads, sum(1 - label) AS goods
    FROM {source} GROUP BY 1),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY segment, feature ORDER BY value) - 1 AS place
    FROM ({melt_sql(source, WOE_CANDIDATES, f"{segment} AS segment, label")})
    WHERE value IS NOT NULL),
cuts AS (
    SELECT *, unnest(range(q + 1)) * (n - 1) AS position
    FROM (SELECT segment, feature, count(*) AS n,
              least({n_bins}, greatest(2, count(DISTINCT value))) AS q
          FROM ranked GROUP BY ALL)),
edges AS (
    SELECT *, (row_number() OVER (PARTITION BY segment, feature ORDER BY edge) - 1)::INT AS edge_idx
    FROM (SELECT DISTINCT c.segment, c.feature,
              a.value + (coalesce(b.value, a.value) - a.value) * (position % q) / q AS edge
          FROM cuts c
          JOIN ranked a
              ON a.segment = c.segment AND a.feature = c.feature AND a.place = position // q
          LEFT JOIN ranked b
              ON b.segment = c.segment AND b.feature = c.feature AND b.place = position // q + 1)),
spans AS (
    SELECT segment, feature, edge_idx AS bin_idx, edge AS lower_edge,
        lead(edge) OVER (PARTITION BY segment, feature ORDER BY edge) AS upper_edge
    FROM edges QUALIFY upper_edge IS NOT NULL),
bins AS (
    SELECT s.*, count(value) AS n_samples, coalesce(sum(label), 0)::BIGINT AS n_bad
    FROM spans s LEFT JOIN ranked r ON r.segment = s.segment AND r.feature = s.feature
        AND value <= upper_edge AND (value > lower_edge OR bin_idx = 0)
    GROUP BY ALL),
weighed AS (SELECT *, {_WOE_COLUMNS} FROM bins JOIN totals USING (segment) WHERE n_samples > 0)"""


TRAIN_BINS = f"{SPLIT}, {_build_binning_ctes('train')}"

ROUNDED_BOUNDS = """
rounded AS (
    SELECT feature, edge_idx, p,
        pow(10, CASE WHEN edge = 0 OR abs(edge) >= 1 THEN p
                     ELSE p - 1 - floor(log10(abs(edge))) END) AS scale,
        round_even(edge * scale, 0) / scale AS bound
    FROM (SELECT *, unnest(range(3, 20)) AS p FROM edges)),
precisions AS (
    SELECT feature, coalesce(min(p) FILTER (all_differ), 3) AS p
    FROM (SELECT feature, p, count(DISTINCT bound) = count(*) AS all_differ
          FROM rounded GROUP BY ALL)
    GROUP BY feature),
bounds AS (
    SELECT feature, edge_idx AS bin_idx, bound - if(edge_idx = 0, pow(10, -p), 0) AS lower_bound,
        lead(bound) OVER (PARTITION BY feature ORDER BY edge_idx) AS upper_bound
    FROM rounded JOIN precisions USING (feature, p) QUALIFY upper_bound IS NOT NULL)"""

QUANTILE_BINS = f"""
WITH {TRAIN_BINS}
SELECT feature, bin_idx, lower_edge, upper_edge, n_samples FROM bins"""

# The bounds without their label, whose number format differs between engines.
UNLABELLED_BIN_BOUNDS = f"WITH {TRAIN_BINS}, {ROUNDED_BOUNDS} SELECT * FROM bounds"

WOE_TABLE = f"""
WITH {TRAIN_BINS}
SELECT feature, bin_idx, n_samples, n_bad, n_bad / n_samples AS bad_rate, woe, iv_bin
FROM weighed"""

IV_RANKING = f"""
WITH {TRAIN_BINS}
SELECT *,
    CASE WHEN iv > 0.3 THEN 'strong' WHEN iv > 0.1 THEN 'medium' WHEN iv > 0.02 THEN 'weak'
         ELSE 'none' END AS strength,
    iv > 0.02 AS is_selected,
    (row_number() OVER (ORDER BY round(iv, 12) DESC, candidate_no))::INT AS iv_rank
FROM (SELECT feature, candidate_no, count(woe)::INT AS n_bins, coalesce(sum(iv_bin), 0) AS iv
      FROM candidates LEFT JOIN weighed USING (feature) GROUP BY ALL)"""

_CATEGORY_LEVELS = render_for_each(
    "SELECT '{name}' AS feature, coalesce({name}::VARCHAR, 'unknown') AS level, label FROM train",
    (*DEMOGRAPHICS, *STATUS_COLUMNS),
    " UNION ALL ",
)

CATEGORICAL_WOE_TABLE = f"""
WITH {SPLIT},
levels AS (
    SELECT feature, level, count(*) AS n_samples, sum(label)::BIGINT AS n_bad,
        (SELECT sum(label) FROM train) AS bads, (SELECT sum(1 - label) FROM train) AS goods
    FROM ({_CATEGORY_LEVELS}) GROUP BY feature, level)
SELECT feature, level, n_samples, n_bad, woe, sum(iv_bin) OVER (PARTITION BY feature) AS feature_iv
FROM (SELECT *, {_WOE_COLUMNS} FROM levels)"""

IV_BY_SEGMENT = f"""
WITH {BOOK}, {_build_binning_ctes("labelled", segment="coalesce(education, 'unknown')")}
SELECT t.segment AS education, c.feature, (t.bads + t.goods)::BIGINT AS n_accounts,
    count(woe)::INT AS n_bins, coalesce(sum(iv_bin), 0) AS iv,
    coalesce(sum(iv_bin), 0) > 0.02 AS is_selected
FROM totals t JOIN candidates c ON true
LEFT JOIN weighed w ON w.segment = t.segment AND w.feature = c.feature
GROUP BY ALL"""

WOE_HOLDOUT_CHECK = f"""
WITH {TRAIN_BINS},
test AS (SELECT * FROM split_book WHERE split = 'test'),
test_bins AS (
    SELECT s.feature, bin_idx, count(*) AS n_samples, sum(label) AS n_bad,
        (SELECT sum(label) FROM test) AS bads, (SELECT sum(1 - label) FROM test) AS goods
    FROM spans s JOIN ({melt_sql("test", WOE_CANDIDATES, "label")}) v ON v.feature = s.feature
        AND value <= upper_edge AND (value > lower_edge OR (bin_idx = 0 AND value = lower_edge))
    GROUP BY s.feature, bin_idx),
paired AS (
    SELECT feature, a.iv_bin AS iv_train, b.iv_bin AS iv_test, b.n_samples AS n_test,
        sign(a.woe) * sign(b.woe) < 0 AS flips
    FROM weighed a FULL JOIN (SELECT *, {_WOE_COLUMNS} FROM test_bins) b USING (feature, bin_idx))
SELECT feature, coalesce(sum(iv_train), 0) AS iv_train, coalesce(sum(iv_test), 0) AS iv_test,
    ((SELECT count(*) FROM test) - coalesce(sum(n_test), 0))::BIGINT AS n_unbinned,
    (count(*) FILTER (flips))::INT AS n_sign_flips
FROM candidates LEFT JOIN paired USING (feature) GROUP BY feature"""

# Pools the first violating pair of each feature, again and again, until none is left.
MONOTONIC_WOE_BINS = f"""
WITH RECURSIVE {SPLIT}, {_build_binning_ctes("train", n_bins=20)},
pooling AS (
    SELECT feature, bads, goods, if(p[-1].bad * p[1].n >= p[1].bad * p[-1].n, 1, -1) AS way, p
    FROM (SELECT feature, bads, goods,
              list({{'lo': lower_edge, 'hi': upper_edge, 'n': n_samples, 'bad': n_bad}}
                   ORDER BY bin_idx) AS p
          FROM weighed GROUP BY ALL)
    UNION ALL
    SELECT feature, bads, goods, way,
        p[1:i - 1]
        || [{{'lo': p[i].lo, 'hi': p[i + 1].hi, 'n': p[i].n + p[i + 1].n,
              'bad': p[i].bad + p[i + 1].bad}}]
        || p[i + 2:]
    FROM (SELECT *, list_filter(range(1, len(p)),
              lambda k: way * (p[k + 1].bad * p[k].n - p[k].bad * p[k + 1].n) <= 0)[1] AS i
          FROM pooling)
    WHERE i IS NOT NULL),
pools AS (
    SELECT *, unnest(p) AS pool, unnest(range(len(p)))::INT AS bin_idx
    FROM (SELECT * FROM pooling QUALIFY len(p) = min(len(p)) OVER (PARTITION BY feature)))
SELECT feature, bin_idx, if(way > 0, 'rising', 'falling') AS direction, pool.lo AS lower_edge,
    pool.hi AS upper_edge, n_samples, n_bad, woe
FROM (SELECT *, pool.n AS n_samples, pool.bad AS n_bad, {_WOE_COLUMNS} FROM pools)"""
