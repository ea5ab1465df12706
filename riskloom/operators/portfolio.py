"""Portfolio risk analysis: default rates by category, status and behaviour.

These operators take accounts with behaviour features. Default rates require labelled accounts.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import DEMOGRAPHICS, STATUS_COLUMNS
from riskloom.functions.aggregates import outcome_counts, outcome_rates, share_of_group
from riskloom.functions.categories import level_or_unknown, literal_at, recode
from riskloom.functions.intervals import cut
from riskloom.functions.numeric import clip
from riskloom.functions.sqltext import typed_array_sql, quoted
from riskloom.operators.histograms import compute_density_histogram
from riskloom.operators.history import SNAPSHOT_MONTH
from riskloom.operators.lookups import local_table
from riskloom.operators.reshape import unpivot_dimensions, feature_name_from_index, melt
from riskloom.operators.sampling import SEED, draw_sample

DENSITY_FEATURES = ("limit_bal", "age", "avg_pay", "utilization")
CORRELATED_FEATURES = (
    "limit_bal",
    "age",
    "utilization",
    "repay_ratio",
    "max_delay",
    "delay_count",
    "label",
)
REPORTED_STATUSES = (-2, -1, 0, 1, 2, 3)
DELAY_BAND_EDGES = (-3, -1, 0, 1, 2, 3, 9)
SCATTER_SAMPLE_SIZE = 5_000

# Display names for reports. Bands are named by position, one level more severe than their statuses.
STATUS_NAMES = ("no_spend", "on_time", "revolving", "late_1", "late_2", "late_3_plus")
DELAY_BAND_NAMES = (
    "no_spend_or_on_time",
    "revolving",
    "late_1",
    "late_2",
    "late_3_to_8",
    "severe",
)

# Risk grid cells are 0.1 wide. The edge cells hold all utilization < 0 and >= 1.5.
CELLS_PER_UNIT = 10
UTILIZATION_CELLS = (-1, 15)


def compute_rates_by_category(
    accounts_df: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Compute the count, share and default rate overall, per class and per level, ranked by rate."""
    dimensions = {
        "overall": F.lit("all"),
        "label": literal_at(("good", "bad"), "label"),
        **{name: F.col(name) for name in categories},
    }
    rates_df = (
        unpivot_dimensions(accounts_df, dimensions, ["label"])
        .where(F.col("level").isNotNull())
        .groupBy("dimension", "level")
        .agg(*outcome_rates())
    )
    rank_window = Window.partitionBy("dimension").orderBy(
        F.desc("default_rate"), "level"
    )
    return rates_df.select(
        "dimension",
        "level",
        "n_accounts",
        "n_bad",
        share_of_group(["dimension"]).alias("share"),
        "default_rate",
        F.row_number().over(rank_window).alias("rate_rank"),
    )


def compute_rates_by_segment(
    accounts_df: DataFrame, categories: Sequence[str] = DEMOGRAPHICS
) -> DataFrame:
    """Compute default rate, lift and total credit limit for every level combination and subtotal.

    Subtotals are rolled up from the finest-grained segments, so each account is aggregated only once.
    """
    segments_df = accounts_df.groupBy(
        *[level_or_unknown(name).alias(name) for name in categories]
    ).agg(*outcome_counts(), F.zeroifnull(F.sum("limit_bal")).alias("total_limit"))
    cube_df = segments_df.cube(*categories).agg(
        *[F.sum(name).alias(name) for name in ("n_accounts", "n_bad", "total_limit")]
    )
    rate = F.col("n_bad") / F.col("n_accounts")
    # Each grouping set covers the whole portfolio, so its totals give the overall rate.
    grouping_set_window = Window.partitionBy(
        *[F.col(name).isNull() for name in categories]
    )
    overall_rate = F.sum("n_bad").over(grouping_set_window) / F.sum("n_accounts").over(
        grouping_set_window
    )
    rates_df = cube_df.withColumns(
        {"default_rate": rate, "lift": F.try_divide(rate, overall_rate)}
    )
    return rates_df.fillna("all", list(categories)).select(
        *categories, "n_accounts", "n_bad", "default_rate", "lift", "total_limit"
    )


def compute_rates_by_status_month(
    accounts_df: DataFrame,
    statuses: Sequence[int] = REPORTED_STATUSES,
    latest_month: int = SNAPSHOT_MONTH.month,
) -> DataFrame:
    """Compute the default rate by calendar month and repayment status."""
    month = literal_at(_get_calendar_months(latest_month), "feature_idx")
    return (
        melt(accounts_df, STATUS_COLUMNS, ["label"], value_type="int")
        .where(F.col("value").isin(*statuses))
        .groupBy(month.alias("month_no"), F.col("value").alias("pay_status"))
        .agg(*outcome_rates())
    )


def compute_rates_by_band(
    accounts_df: DataFrame,
    feature: str = "max_delay",
    edges: Sequence[float] = DELAY_BAND_EDGES,
) -> DataFrame:
    """Compute the default rate in each non-empty band. A band includes its lower edge only."""
    banded_df = accounts_df.withColumn("band_idx", cut(feature, edges)).dropna(
        subset="band_idx"
    )
    return banded_df.groupBy("band_idx").agg(
        literal_at(edges[:-1], "band_idx").alias("lower_edge"),
        literal_at(edges[1:], "band_idx").alias("upper_edge"),
        *outcome_rates(),
    )


def compute_risk_grid(accounts_df: DataFrame) -> DataFrame:
    """Compute the default rate on a grid of utilization by repayment ratio."""
    utilization_cell = clip(
        F.floor(CELLS_PER_UNIT * F.col("utilization")), *UTILIZATION_CELLS
    )
    repay_cell = F.floor(CELLS_PER_UNIT * F.col("repay_ratio"))
    return (
        accounts_df.dropna(subset=["utilization", "repay_ratio"])
        .groupBy(
            utilization_cell.cast("int").alias("utilization_cell"),
            repay_cell.cast("int").alias("repay_cell"),
        )
        .agg(*outcome_rates())
    )


def sample_risk_scatter(
    accounts_df: DataFrame, size: int = SCATTER_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Draw a small, reproducible sample for a scatter plot of utilization and repayment ratio."""
    points_df = accounts_df.select("id", "utilization", "repay_ratio", "label")
    return draw_sample(points_df, size, seed).drop("draw_no")


def compute_class_densities(
    accounts_df: DataFrame, features: Sequence[str] = DENSITY_FEATURES
) -> DataFrame:
    """Compute a density histogram of each feature, separately for good and bad accounts."""
    histograms_df = compute_density_histogram(
        melt(accounts_df, features, ["label"]), ["feature_idx", "label"]
    )
    return histograms_df.select(feature_name_from_index(features), "*").drop(
        "feature_idx"
    )


def compute_correlations(
    accounts_df: DataFrame, features: Sequence[str] = CORRELATED_FEATURES
) -> DataFrame:
    """Compute each feature pair's Pearson correlation in one pass, over rows where both are present.

    The result is null if either feature is constant, detected by an exact comparison of min and max.
    """
    pairs = list(combinations_with_replacement(features, 2))
    xs, ys = (
        typed_array_sql(map(quoted, columns), "double") for columns in zip(*pairs)
    )
    has_variance = F.expr("min(x) < max(x) AND min(y) < max(y)")
    pearson = F.expr("try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))")
    stats_df = (
        accounts_df.selectExpr("*", f"{ys} AS ys")
        .selectExpr(f"posexplode({xs}) AS (pair_idx, x)", "ys")
        .selectExpr("pair_idx", "x", "ys[pair_idx] AS y")
        .dropna()
        .groupBy("pair_idx")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(has_variance, pearson).alias("pearson"),
        )
    )
    matrix_cells = sorted(
        {cell for i, (a, b) in enumerate(pairs) for cell in ((i, a, b), (i, b, a))}
    )
    pair_names_df = local_table(
        accounts_df.sparkSession,
        matrix_cells,
        "pair_idx int, feature_a string, feature_b string",
    )
    correlation = F.expr("if(feature_a = feature_b, signum(pearson), pearson)")
    return pair_names_df.join(stats_df, "pair_idx", "left").select(
        "feature_a",
        "feature_b",
        F.zeroifnull("n_pairs").alias("n_pairs"),
        clip(correlation, -1.0, 1.0).alias("correlation"),
    )


def compute_roll_rates(
    accounts_df: DataFrame, latest_month: int = SNAPSHOT_MONTH.month
) -> DataFrame:
    """Per month and status, compute the share of accounts that roll to each status a month later."""
    from_months = _get_calendar_months(latest_month)[1:]
    transitions_sql = ", ".join(
        f"struct({month} AS from_month, {from_col} AS from_status, {to_col} AS to_status)"
        for month, from_col, to_col in zip(
            from_months, STATUS_COLUMNS[1:], STATUS_COLUMNS
        )
    )
    return (
        accounts_df.selectExpr(f"inline(array({transitions_sql}))")
        .dropna()
        .groupBy("from_month", "from_status", "to_status")
        .agg(F.count("*").alias("n_accounts"))
        .withColumn("roll_rate", share_of_group(["from_month", "from_status"]))
    )


def _get_calendar_months(latest_month: int) -> list[int]:
    """Return the calendar month of each status column, most recent first."""
    return [(latest_month - 1 - lag) % 12 + 1 for lag in range(len(STATUS_COLUMNS))]


def label_repayment_history(accounts_df: DataFrame) -> DataFrame:
    """Map each account's statuses and max-delay band to names. Unmapped statuses keep their code."""
    names_by_code = dict(zip(REPORTED_STATUSES, STATUS_NAMES))
    status_name_cols = [
        F.coalesce(recode(name, names_by_code), F.col(name).cast("string"))
        for name in STATUS_COLUMNS
    ]
    return accounts_df.select(
        "id",
        *[
            status.alias(f"status_name_{i}")
            for i, status in enumerate(status_name_cols, start=1)
        ],
        "max_delay",
        cut("max_delay", DELAY_BAND_EDGES).alias("band_idx"),
        cut("max_delay", DELAY_BAND_EDGES, labels=DELAY_BAND_NAMES).alias("band_name"),
    )
