"""Operators for the log of scoring calls to deployed models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.aggregates import distinct_sketch
from riskloom.functions.risk import predicted_class
from riskloom.operators.features import labelled
from riskloom.operators.latest import get_latest_records
from riskloom.operators.lookups import LookupTable
from riskloom.operators.ordering import sort_groups

# The id comes first because Spark sorts fastest with a high-cardinality leading column.
CALL_KEYS = ("id", "model_name")
CALL_ORDER = ("scored_at", "score_id")

# Maximum number of calls for one account and model to sort in a single task.
MAX_CALLS_PER_TASK = 50_000

DAYS_PER_WEEK = 7


def is_successful_call() -> Column:
    """Check that a call returned a valid probability. NaN fails, as Spark orders it above 1."""
    return F.coalesce(F.col("prob").between(0, 1), F.lit(False))


def filter_successful_account_calls(calls: DataFrame) -> DataFrame:
    """Return successful calls with a non-null account id."""
    return calls.where(F.col("prob").between(0, 1) & F.col("id").isNotNull())


def evaluation_set(
    calls: DataFrame, accounts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the latest successful call per model and labelled account.

    The result includes the account's label and ``keep`` columns. Calls are deduplicated before the
    join to avoid skew from accounts with many calls.
    """
    latest_calls = get_latest_records(
        filter_successful_account_calls(calls), CALL_KEYS, CALL_ORDER
    )
    return latest_calls.join(
        labelled(accounts).select("id", "label", *keep), "id"
    ).select(
        "model_name",
        "id",
        "score_id",
        "prob",
        predicted_class(F.col("prob")).alias("prediction"),
        "label",
        *keep,
    )


def find_class_flips(
    calls: DataFrame, max_calls_per_task: int = MAX_CALLS_PER_TASK
) -> DataFrame:
    """Find accounts whose predicted class changed between successive calls to the same model."""
    prob = F.col("prob")
    next_prob = F.col("next_prob")
    aggs = [
        F.count("*").alias("n_calls"),
        F.count_if(predicted_class(prob) != predicted_class(next_prob)).alias(
            "n_flips"
        ),
        F.max(F.abs(next_prob - prob)).alias("max_jump"),
        F.max(F.when(next_prob.isNull(), prob)).alias("last_prob"),
    ]
    calls = filter_successful_account_calls(calls).select(
        *CALL_KEYS, *CALL_ORDER, "prob"
    )
    call_counts = calls.groupBy(*CALL_KEYS).agg(F.count("*").alias("n_busy"))
    hot_keys = LookupTable(
        call_counts.where(F.col("n_busy") > max_calls_per_task), CALL_KEYS
    )

    if hot_keys.rows == []:
        flip_stats = _with_next_call(calls).groupBy(*CALL_KEYS).agg(*aggs)
    else:
        regular_calls = _with_next_call(
            hot_keys.attach(calls, "left").where(F.col("n_busy").isNull())
        )
        sorted_groups = sort_groups(
            hot_keys.attach(calls).distinct(), CALL_KEYS, CALL_ORDER
        )
        hot_key_calls = sorted_groups.scan(following=["prob"]).rows()
        flip_stats = (
            regular_calls.groupBy(*CALL_KEYS)
            .agg(*aggs)
            .unionByName(hot_key_calls.groupBy(*CALL_KEYS).agg(*aggs))
        )
    return flip_stats.where(F.col("n_flips") > 0).selectExpr(
        "model_name", "* EXCEPT (model_name)"
    )


def compute_daily_metrics(distinct_calls: DataFrame) -> DataFrame:
    """Compute calls, failures, mean probability and predicted default rate per model and day."""
    prob = F.when(is_successful_call(), F.col("prob"))
    return distinct_calls.groupBy("model_name", "score_date").agg(
        F.count("*").alias("n_calls"),
        F.count_if(~is_successful_call()).alias("n_failed"),
        F.avg(prob).alias("mean_prob"),
        F.avg(predicted_class(prob)).alias("predicted_bad_rate"),
    )


def approx_account_coverage(calls: DataFrame) -> DataFrame:
    """Estimate the distinct accounts each model scored per day, trailing week and to date.

    One scan builds a HyperLogLog sketch per model and day. Longer periods merge those sketches.
    """
    daily_sketches = (
        filter_successful_account_calls(calls)
        .groupBy("model_name", F.to_date("scored_at").alias("score_date"))
        .agg(distinct_sketch("id").alias("sketch"))
    )
    date_window = Window.partitionBy("model_name").orderBy(F.unix_date("score_date"))

    def estimate_accounts_since(start: int) -> Column:
        merged = F.hll_union_agg("sketch").over(
            date_window.rangeBetween(start, Window.currentRow)
        )
        return F.hll_sketch_estimate(merged)

    return daily_sketches.select(
        "model_name",
        "score_date",
        F.hll_sketch_estimate("sketch").alias("accounts_day"),
        estimate_accounts_since(1 - DAYS_PER_WEEK).alias("accounts_week"),
        estimate_accounts_since(Window.unboundedPreceding).alias("accounts_to_date"),
    )


def _with_next_call(calls: DataFrame) -> DataFrame:
    """Add ``next_prob`` and deduplicate calls. Duplicates sort together, and the last is kept."""
    call_window = Window.partitionBy(*CALL_KEYS).orderBy(*CALL_ORDER)
    return calls.withColumns(
        {
            "next_prob": F.lead("prob").over(call_window),
            "next_id": F.lead("score_id").over(call_window),
        }
    ).where(~F.col("next_id").eqNullSafe(F.col("score_id")))
