"""Permutation importance: the drop in a model's AUC when one feature is permuted."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import digest, digest_to_fraction
from riskloom.functions.sqltext import typed_array_sql
from riskloom.operators.discrimination import ranking_metrics
from riskloom.operators.lookups import materialize
from riskloom.operators.ordering import sort_groups
from riskloom.operators.reshape import reindex_by_feature
from riskloom.operators.sampling import SEED

N_REPEATS = 5
BASELINE_IDX = -1


def compute_permutation_importance(
    df: DataFrame,
    features: Sequence[str],
    score_fn: Callable[[DataFrame], DataFrame],
    n_repeats: int = N_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Compute ``baseline_auc`` and the mean and population stddev of the AUC drop per feature.

    ``df`` must have an ``id``, a ``label`` and an ``inputs`` array with one element per feature.
    ``score_fn`` adds a ``risk`` column that ranks rows by their ``inputs``. All permuted copies are
    scored together, so the number of Spark jobs does not grow with features or repeats.
    """
    permuted_df = build_permuted_copies(df, len(features), n_repeats, seed)
    auc_df = materialize(
        ranking_metrics(score_fn(permuted_df), ["feature_idx", "repeat"], "risk")
    )
    baseline_row = auc_df.where(F.col("feature_idx") == BASELINE_IDX).first()
    baseline_auc = F.lit(baseline_row.auc if baseline_row else None).cast("double")
    auc_drop = baseline_auc - F.col("auc")
    importance_df = auc_df.groupBy("feature_idx").agg(
        F.avg(auc_drop).alias("importance"),
        F.stddev_pop(auc_drop).alias("importance_std"),
    )
    return reindex_by_feature(importance_df, features).select(
        "feature", baseline_auc.alias("baseline_auc"), "importance", "importance_std"
    )


def build_permuted_copies(
    df: DataFrame, n_features: int, n_repeats: int, seed: int
) -> DataFrame:
    """Build a permuted copy of ``df`` per ``repeat`` and ``feature_idx``, plus an unchanged baseline.

    Each repeat sorts the accounts by a hash of seed, repeat and id, then applies a cyclic shift:
    each account takes the element of ``inputs`` at ``feature_idx`` from the next account.
    """
    repeated_df = df.selectExpr(
        "id", "label", "inputs", f"explode(sequence(1, {n_repeats})) AS repeat"
    )
    # The hash compresses poorly, so recompute it after the shuffle instead of storing it as a column.
    sort_key = digest(seed, F.col("repeat"), F.col("id"))
    approx_percent_rank = (
        F.col("repeat") - 1 + digest_to_fraction(sort_key)
    ) / n_repeats
    sorted_groups = sort_groups(
        repeated_df, ["repeat"], [sort_key, "id"], approx_percent_rank
    )
    paired_df = sorted_groups.scan(following=["inputs"], cyclic=True).rows()
    input_exprs = (
        f"get(if(feature_idx = {i}, next_inputs, inputs), {i})"
        for i in range(n_features)
    )
    return (
        paired_df.selectExpr(
            "*", f"explode(sequence({BASELINE_IDX}, {n_features - 1})) AS feature_idx"
        )
        .where(f"feature_idx != {BASELINE_IDX} OR repeat = 1")
        .withColumn("inputs", F.expr(typed_array_sql(input_exprs, "double")))
        .select("id", "label", "repeat", "feature_idx", "inputs")
    )
