"""MLlib gradient-boosted tree models for predicting the probability of default."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.risk import probability
from riskloom.functions.sqltext import typed_array_sql, isolate_codegen, number, quoted
from riskloom.models import MissingClassError
from riskloom.models.binned_rows import MAX_BINS
from riskloom.models.histogram_boosting import fit_by_histograms
from riskloom.models.tree_scoring import (
    Tree,
    collect_trees,
    running_log_odds,
    total_log_odds,
)
from riskloom.operators.sampling import SEED
from riskloom.session import checkpoint, new_shared_path
from riskloom.sources.folders import Folder
from riskloom.validation import require_numeric

# Sentinel for missing values. It is below any standardised value, so a split can separate
# accounts with no history instead of treating them as average.
MISSING = -1e9

# MLlib's margin (the weighted sum of tree predictions) is half the log-odds.
LOG_ODDS_PER_MARGIN = 2.0

ROWS_PER_TASK = 50_000
MIN_TASKS = 4

# Below this row count, the overhead of calling Python for each tree level outweighs the speedup.
MIN_HISTOGRAM_ROWS = 500_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting.

    ``row_share`` is the fraction of rows sampled per tree, and ``feature_share`` the fraction of
    features sampled per split. ``rows_per_task`` controls partitioning, so, like the seed, it
    affects which rows each tree samples.
    """

    n_trees: int = 200
    max_depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    max_bins: int = 64
    seed: int = SEED
    rows_per_task: int = ROWS_PER_TASK


STANDARD_BOOSTING = BoostingParams()


def model_inputs(features: Sequence[str]) -> Column:
    """Assemble the features into an ``inputs`` array, replacing null and NaN with ``MISSING``."""
    filled = [
        f"coalesce(nanvl(double({quoted(n)}), NULL), {number(MISSING)})"
        for n in features
    ]
    return F.expr(isolate_codegen(typed_array_sql(filled, "double"))).alias("inputs")


class TrainingSet:
    """Labelled data, partitioned and checkpointed for reuse across boosting runs.

    MLlib samples each tree's rows by their position in a partition. Partitioning and sorting by id
    makes training reproducible regardless of the input file layout.
    """

    def __init__(
        self,
        train: DataFrame,
        features: Sequence[str],
        rows_per_task: int = ROWS_PER_TASK,
    ):
        require_numeric(train, features)
        inputs_df = train.select("id", "label", model_inputs(features))
        class_counts = dict(inputs_df.groupBy("label").count().collect())
        if set(class_counts) != {0, 1}:
            raise MissingClassError
        self.features = tuple(features)
        self.n_rows = sum(class_counts.values())
        self.n_tasks = max(math.ceil(self.n_rows / rows_per_task), MIN_TASKS)
        self._rows = checkpoint(
            inputs_df.repartition(self.n_tasks, "id")
            .sortWithinPartitions("id")
            .drop("id")
        )

    def fit(self, params: BoostingParams = STANDARD_BOOSTING) -> BoostedTrees:
        """Fit gradient-boosted trees with log-loss."""
        booster = GBTClassifier(
            maxIter=params.n_trees,
            maxDepth=params.max_depth,
            stepSize=params.learning_rate,
            subsamplingRate=params.row_share,
            featureSubsetStrategy=str(
                max(1, int(params.feature_share * len(self.features)))
            ),
            maxBins=params.max_bins,
            seed=params.seed,
        )
        if self.n_rows >= MIN_HISTOGRAM_ROWS and params.max_bins <= MAX_BINS:
            return BoostedTrees(
                fit_by_histograms(booster, self._rows, self.n_rows), self.features
            )
        vectors = self._rows.select(
            "label", array_to_vector("inputs").alias("features")
        )
        return BoostedTrees(booster.fit(vectors), self.features)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model, in memory or saved in a folder, and its ordered feature names."""

    source: GBTClassificationModel | Folder
    features: Sequence[str]

    @classmethod
    def load(cls, folder: Folder) -> BoostedTrees:
        """Load a model written to ``folder`` by ``save``."""
        return cls(folder, cls.saved_features(folder))

    @cached_property
    def model(self) -> GBTClassificationModel:
        """The MLlib model, loaded lazily because scoring reads the saved nodes directly."""
        if isinstance(self.source, Folder):
            return GBTClassificationModel.load((self.source / "model").path)
        return self.source

    @staticmethod
    def saved_features(folder: Folder) -> list[str]:
        """Read the feature names of the model in ``folder``, ordered by ``feature_idx``."""
        return folder.read_manifest("features")["features"]

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder in MLlib's native format."""
        self.model.save((folder / "model").path)
        folder.write_manifest("features", {"features": list(self.features)})

    def predict(self, df: DataFrame, output: str = "prob") -> DataFrame:
        """Add the probability of default. Rows with missing features are also scored."""
        require_numeric(df, self.features)
        features = [F.expr(f"double({quoted(name)})") for name in self.features]
        log_odds = total_log_odds(self._trees, features, MISSING)
        return df.select("*", probability(log_odds).alias(output))

    def predict_inputs(self, df: DataFrame, output: str = "prob") -> DataFrame:
        """Like ``predict``, for rows that already have the array built by ``model_inputs``."""
        log_odds = running_log_odds(self._trees, F.col("inputs"), [len(self._trees)])[0]
        return df.select("*", probability(log_odds).alias(output))

    @cached_property
    def _trees(self) -> list[Tree]:
        """The parsed trees. MLlib exposes nodes only on disk, so a new model is saved first."""
        folder = self.source
        if not isinstance(folder, Folder):
            spark = SparkSession.active()
            folder = Folder(spark, new_shared_path(spark))
            self.save(folder)
        return collect_trees(tree_nodes(folder))


def tree_nodes(folder: Folder) -> DataFrame:
    """Read the nodes of the model saved in ``folder``, numbered in preorder within each tree.

    A leaf has a null ``feature_idx``, and ``log_odds`` is its contribution to the prediction. At an
    internal node, values at or below ``threshold`` go to the ``left`` child. MLlib holds the whole
    model in memory, so the result is always safe to collect.
    """
    model_dir = folder / "model"
    reader = folder.spark.read
    weights = reader.parquet((model_dir / "treesMetadata").path).toDF(
        "treeID", "metadata", "weight"
    )
    return (
        reader.parquet((model_dir / "data").path)
        .join(weights, "treeID")
        .selectExpr(
            "treeID AS tree_no",
            "nodeData.id AS node_no",
            "if(nodeData.leftChild < 0, NULL, nodeData.split.featureIndex) AS feature_idx",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.impurityStats[0] AS n_rows",
            "nodeData.gain",
            "weight AS tree_weight",
            f"{number(LOG_ODDS_PER_MARGIN)} * weight * nodeData.prediction AS log_odds",
        )
    )
