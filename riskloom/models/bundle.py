"""Persist both models with their fitted transforms so that downstream jobs can score raw data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import RAW_LABEL
from riskloom.functions.risk import STANDARD_SCALE, ScoreScale, probability
from riskloom.models.boosting import BoostedTrees
from riskloom.operators.features import model_view
from riskloom.operators.scaling import Scaler
from riskloom.operators.scorecards import Scorecard
from riskloom.session import run_concurrently
from riskloom.sources.folders import Folder
from riskloom.sources.schemas import ACCOUNT_COLUMNS
from riskloom.validation import require_numeric

LOGISTIC = "logistic_regression"
BOOSTED = "gbdt"

REQUIRED_RAW_COLUMNS = tuple(name for name in ACCOUNT_COLUMNS if name != RAW_LABEL)


@dataclass(frozen=True)
class ModelBundle:
    """Both models and the scaler. The scorecard uses unscaled features; the trees use scaled ones."""

    scorecard: Scorecard
    scaler: Scaler
    trees: BoostedTrees

    @classmethod
    def load(cls, folder: Folder) -> ModelBundle:
        """Load a bundle written to ``folder`` by ``save``. No training data is needed."""
        terms = folder.read_table("scorecard_terms")
        bins = folder.read_table("scorecard_bins")
        return cls(
            *run_concurrently(
                folder.spark,
                lambda: Scorecard.load(terms, bins, LOGISTIC),
                lambda: Scaler.from_table(folder.read_table("scaler")),
                lambda: BoostedTrees.load(folder / BOOSTED),
            )
        )

    def save(self, folder: Folder) -> None:
        """Save the bundle to a new folder, storing the logistic model as a regular scorecard."""
        terms, bins = self.scorecard.to_tables(folder.spark, LOGISTIC)
        scaler = self.scaler.to_table(folder.spark)
        folder.write_tables(
            {"scorecard_terms": terms, "scorecard_bins": bins, "scaler": scaler}
        )
        self.trees.save(folder / BOOSTED)

    def score(
        self,
        raw_df: DataFrame,
        keep_cols: Sequence[str] = ("id",),
        scale: ScoreScale = STANDARD_SCALE,
    ) -> DataFrame:
        """Compute ``lr_prob``, ``gbdt_prob`` and ``score`` for raw accounts. Labels are optional."""
        require_numeric(raw_df, REQUIRED_RAW_COLUMNS)
        return self.score_features(model_view(raw_df), keep_cols, scale)

    def score_features(
        self,
        df: DataFrame,
        keep_cols: Sequence[str] = ("id",),
        scale: ScoreScale = STANDARD_SCALE,
    ) -> DataFrame:
        """Like ``score``, for rows that already have the unscaled model features."""
        scored_df = df.withColumn("log_odds", self.scorecard.log_odds())
        return self.trees.predict(self.scaler.transform(scored_df), "gbdt_prob").select(
            *keep_cols,
            probability(F.col("log_odds")).alias("lr_prob"),
            "gbdt_prob",
            scale.score(F.col("log_odds")).alias("score"),
        )
