"""Feature importance for boosted trees and scorecards."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import divide_or_zero
from riskloom.functions.sqltext import typed_array_sql, number
from riskloom.models.boosting import BoostedTrees, model_inputs
from riskloom.operators.permutation import N_REPEATS, compute_permutation_importance
from riskloom.operators.reshape import reindex_by_feature
from riskloom.operators.sampling import SEED
from riskloom.operators.scorecards import Scorecard

TOP_FEATURES = 15
EXPLANATION_SAMPLE_SIZE = 3_000


def split_importance(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's share of the total impurity decrease from ``tree_nodes`` output.

    Unlike MLlib's built-in importances, this accounts for each tree's weight in the model.
    """
    gains = nodes.groupBy("feature_idx").agg(
        F.expr("sum(tree_weight * n_rows * gain) AS gain")
    )
    share = divide_or_zero("gain", F.sum("gain").over(Window.partitionBy()))
    return _rank_importances(
        reindex_by_feature(gains, features).select("feature", share.alias("importance"))
    )


def tree_permutation_importance(
    trees: BoostedTrees, df: DataFrame, repeats: int = N_REPEATS, seed: int = SEED
) -> DataFrame:
    """Compute the trees' AUC drop on ``df`` per permuted feature. Empty if a class is missing."""
    inputs_df = df.select("id", "label", model_inputs(trees.features))
    add_risk = partial(trees.predict_inputs, output="risk")
    auc_drops = compute_permutation_importance(
        inputs_df, trees.features, add_risk, repeats, seed
    )
    return _rank_importances(auc_drops.dropna(subset="baseline_auc"))


def term_permutation_importance(
    card: Scorecard, accounts: DataFrame, repeats: int = N_REPEATS, seed: int = SEED
) -> DataFrame:
    """Compute a scorecard's AUC drop on labelled ``accounts`` per permuted feature.

    Permuting a term's contribution is equivalent to permuting its feature, so bins are looked up
    only once. Log-odds are rounded to nine decimals so that floating-point error cannot break ties.
    """
    contributions = typed_array_sql(
        [card.contribution_sql(name) for name in card.features], "double"
    )
    inputs_df = accounts.selectExpr("id", "label", f"{contributions} AS inputs")
    terms = [
        number(card.intercept),
        *(f"inputs[{i}]" for i in range(len(card.features))),
    ]
    risk = F.expr(f"rint(({' + '.join(terms)}) * 1e9)")
    return compute_permutation_importance(
        inputs_df, card.features, lambda df: df.withColumn("risk", risk), repeats, seed
    )


def _rank_importances(importances: DataFrame) -> DataFrame:
    """Rank features by importance and flag the top ones. Expects one row per feature."""
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return importances.withColumns(
        {"importance_rank": rank, f"in_top_{TOP_FEATURES}": rank <= TOP_FEATURES}
    )
