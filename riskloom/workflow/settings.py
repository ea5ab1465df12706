"""Configuration for the workflow and for jobs that run a single workflow step."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from riskloom.functions.risk import STANDARD_SCALE, ScoreScale
from riskloom.models.boosting import STANDARD_BOOSTING, BoostingParams
from riskloom.models.importance import EXPLANATION_SAMPLE_SIZE
from riskloom.models.logistic import DEFAULT_C
from riskloom.operators.binning import MIN_IV, N_BINS
from riskloom.operators.sampling import SEED, TEST_SHARE


@dataclass(frozen=True)
class Settings:
    """Workflow settings. Changing one invalidates the output of every stage that uses it."""

    seed: int = SEED
    test_share: float = TEST_SHARE
    n_bins: int = N_BINS
    min_iv: float = MIN_IV
    loss_weight: float = DEFAULT_C
    boosting: BoostingParams = STANDARD_BOOSTING
    explanation_sample: int = EXPLANATION_SAMPLE_SIZE
    scale: ScoreScale = STANDARD_SCALE
    table_format: str = "parquet"

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, using defaults for missing keys."""
        nested = {
            "boosting": BoostingParams(**config.get("boosting", {})),
            "scale": ScoreScale(**config.get("scale", {})),
        }
        return cls(**{**config, **nested})


DEFAULT_SETTINGS = Settings()
