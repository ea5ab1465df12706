"""Conversions from log-odds of default to probabilities, classes and credit scores."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import clip

CLASS_THRESHOLD = 0.5
APPROVAL_LINE = 580.0
BAND_POINTS = 50


@dataclass(frozen=True)
class ScoreScale:
    """Scorecard scaling that maps good-to-bad odds of ``base_odds`` to ``base_score``."""

    base_score: float = 600.0
    base_odds: float = 19.0
    points_to_double_odds: float = 50.0
    lowest: float = 300.0
    highest: float = 900.0

    @property
    def factor(self) -> float:
        """Points per unit of log-odds."""
        return self.points_to_double_odds / math.log(2)

    @property
    def offset(self) -> float:
        """The score at even odds."""
        return self.base_score - self.factor * math.log(self.base_odds)

    def score(self, log_odds: Column) -> Column:
        """Convert log-odds of default to an unrounded credit score. Higher means lower risk."""
        relative_log_odds = log_odds + math.log(self.base_odds)
        return clip(
            self.base_score - self.factor * relative_log_odds, self.lowest, self.highest
        )


STANDARD_SCALE = ScoreScale()


def probability(log_odds: Column) -> Column:
    """Convert log-odds of default to a probability of default."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def predicted_class(prob: Column) -> Column:
    """Return 1 (bad) if the probability exceeds 0.5, otherwise 0."""
    return (prob > CLASS_THRESHOLD).cast("int")


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the per-row log loss (natural log), which stays finite for extreme predictions."""
    neg_margin = log_odds * (1 - 2 * label)
    return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))


def risk_direction(coef: Column) -> Column:
    """Label a logistic regression coefficient as raising or lowering risk."""
    return F.when(coef > 0, "higher_risk").otherwise("lower_risk")


def score_band(score: Column, band_width: int = BAND_POINTS) -> Column:
    """Return the lower bound of a credit score's band, for bands of ``band_width`` points."""
    return (band_width * F.floor(score / band_width)).cast("int")


def exposure(balance: str) -> Column:
    """Return the credit exposure, which is 0 for a null or negative balance."""
    return F.greatest(balance, F.lit(0))


def is_approved(score: Column, cutoff: float = APPROVAL_LINE) -> Column:
    """Return whether a credit score meets the approval cutoff."""
    return score >= cutoff


def is_high_risk(min_utilization: float = 0.8, max_repay_ratio: float = 0.3) -> Column:
    """Flag accounts with high utilization and a low repayment ratio; false if either is null."""
    high_risk = (F.col("utilization") > min_utilization) & (
        F.col("repay_ratio") < max_repay_ratio
    )
    return F.coalesce(high_risk, F.lit(False))
