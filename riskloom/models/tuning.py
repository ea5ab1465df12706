"""Staged evaluation and hyperparameter tuning for gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.categories import literal_at
from riskloom.functions.risk import log_loss
from riskloom.models.boosting import (
    STANDARD_BOOSTING,
    BoostedTrees,
    BoostingParams,
    TrainingSet,
    model_inputs,
    tree_nodes,
)
from riskloom.models.tree_scoring import collect_trees, running_log_odds
from riskloom.operators.discrimination import ranking_metrics
from riskloom.operators.lookups import materialize
from riskloom.operators.sampling import filter_split, split_accounts
from riskloom.session import checkpoint, run_concurrently
from riskloom.sources.folders import Folder

TREES_PER_POINT = 10
VALIDATION_SHARE = 0.25


@dataclass(frozen=True)
class Grid:
    """Hyperparameter grid. Only one fit is needed per combination of depth and learning rate.

    The default grid includes the standard model, so the best trial never scores below it.
    """

    depths: Sequence[int] = (2, 4)
    rates: Sequence[float] = (0.05, 0.2)
    tree_counts: Sequence[int] = (10, 25, 50, 100, 150, 200)


STANDARD_GRID = Grid()


def staged_log_odds(
    trees: BoostedTrees,
    nodes: DataFrame,
    df: DataFrame,
    tree_counts: Sequence[int],
    keep: Sequence[str],
) -> DataFrame:
    """Compute each row's ``log_odds`` from the first ``n_trees`` trees for each tree count.

    ``tree_counts`` must be ascending. Rows are scored once, keeping only the cumulative sum at
    each count.
    """
    cumulative_sums = running_log_odds(
        collect_trees(nodes), model_inputs(trees.features), tree_counts
    )
    return (
        checkpoint(df.select(*keep, cumulative_sums.alias("sums")))
        .selectExpr(*keep, "posexplode(sums) AS (stage, log_odds)")
        .select(*keep, literal_at(tree_counts, "stage").alias("n_trees"), "log_odds")
    )


def learning_curve(
    trees: BoostedTrees, nodes: DataFrame, df: DataFrame, step: int = TREES_PER_POINT
) -> DataFrame:
    """Compute train/test loss and test AUC every ``step`` trees, flagging the lowest test loss."""
    n_trees = trees.model.getNumTrees
    tree_counts = [*range(step, n_trees, step), n_trees]
    staged = staged_log_odds(trees, nodes, df, tree_counts, keep=["split", "label"])

    def mean_loss(split: str) -> Column:
        loss = F.when(
            F.col("split") == split, log_loss(F.col("log_odds"), F.col("label"))
        )
        return F.avg(loss).alias(f"{split}_log_loss")

    losses = staged.groupBy("n_trees").agg(mean_loss("train"), mean_loss("test"))
    aucs = ranking_metrics(filter_split(staged, "test"), ["n_trees"], "log_odds")
    return losses.join(
        aucs.selectExpr("n_trees", "auc AS test_auc"), "n_trees", "left"
    ).withColumn(
        "is_best", F.row_number().over(Window.orderBy("test_log_loss", "n_trees")) == 1
    )


def search_parameters(
    train: DataFrame,
    features: Sequence[str],
    folder: Folder,
    grid: Grid = STANDARD_GRID,
    base_params: BoostingParams = STANDARD_BOOSTING,
) -> tuple[DataFrame, BoostingParams]:
    """Run a grid search and return the ranked trials and the best parameters.

    Trials are ranked by AUC on a validation split of ``train``, with ties broken in favour of the
    simplest model. One model per depth and learning rate is fitted and saved in ``folder``;
    smaller tree counts are evaluated using its first trees.
    """
    # Use a different seed, since the test split has already selected rows by its hash order.
    splits = split_accounts(train, VALIDATION_SHARE, base_params.seed + 1)
    training_set = TrainingSet(
        filter_split(splits, "train"), features, base_params.rows_per_task
    )
    validation = checkpoint(filter_split(splits, "test"))
    tree_counts = sorted(grid.tree_counts)

    def fit_and_score(depth: int, rate: float) -> DataFrame:
        trees = training_set.fit(
            replace(
                base_params,
                n_trees=tree_counts[-1],
                max_depth=depth,
                learning_rate=rate,
            )
        )
        model_dir = folder / f"depth_{depth}_rate_{rate}"
        trees.save(model_dir)
        staged = staged_log_odds(
            trees, tree_nodes(model_dir), validation, tree_counts, keep=["label"]
        )
        return staged.withColumns(
            {"max_depth": F.lit(depth), "learning_rate": F.lit(rate)}
        )

    jobs = [
        partial(fit_and_score, depth, rate)
        for depth, rate in product(grid.depths, grid.rates)
    ]
    scored = reduce(DataFrame.union, run_concurrently(train.sparkSession, *jobs))
    keys = ["max_depth", "learning_rate", "n_trees"]
    rank_window = Window.orderBy(F.desc("auc"), "n_trees", "max_depth", "learning_rate")
    rank = F.row_number().over(rank_window)
    trials = materialize(
        ranking_metrics(scored, keys, "log_odds").select(
            *keys,
            F.col("n_accounts").alias("n_valid"),
            F.col("auc").alias("validation_auc"),
            F.col("ks").alias("validation_ks"),
            rank.alias("trial_rank"),
            (rank == 1).alias("is_best"),
        )
    )
    return trials, replace(
        base_params, **trials.where("is_best").select(keys).first().asDict()
    )
