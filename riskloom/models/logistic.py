"""Regularised logistic regression on weight of evidence (WOE) features.

The objective is ``c`` times the summed log-loss plus half the sum of the squared coefficients,
including the intercept.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.risk import risk_direction
from riskloom.functions.sqltext import quoted
from riskloom.models import MissingClassError
from riskloom.operators.encoding import WoeEncoding
from riskloom.operators.features import labelled
from riskloom.operators.lookups import local_table
from riskloom.operators.scorecards import INTERCEPT, Scorecard
from riskloom.session import checkpoint

DEFAULT_C = 1.0
MAX_ITERATIONS = 1_000


def fit_logistic(
    train: DataFrame,
    columns: Sequence[str],
    c: float = DEFAULT_C,
    max_iter: int = MAX_ITERATIONS,
) -> list[float]:
    """Fit on non-null ``columns`` and return the intercept followed by their coefficients."""
    # Binned features produce many duplicates, so fit on distinct rows weighted by their counts.
    row_counts = checkpoint(labelled(train).groupBy("label", *columns).count())
    class_counts = dict(row_counts.groupBy("label").sum("count").collect())
    if set(class_counts) != {0, 1}:
        raise MissingClassError

    # MLlib neither penalises its own intercept nor fits a constant column. Negating a row's
    # features and flipping its label gives the same loss, so including both versions at half
    # weight preserves the objective and lets the intercept be fitted as an ordinary feature.
    signed_features_sql = ", ".join(
        ["sign", *(f"sign * {quoted(name)}" for name in columns)]
    )
    augmented = row_counts.selectExpr("*", "explode(array(1D, -1D)) AS sign").select(
        array_to_vector(F.expr(f"array({signed_features_sql})")).alias("features"),
        F.expr("if(sign > 0, label, 1 - label)").alias("label"),
        F.expr("count / 2").alias("weight"),
    )
    estimator = LogisticRegression(
        regParam=1 / (c * sum(class_counts.values())),
        fitIntercept=False,
        standardization=False,
        weightCol="weight",
        family="binomial",
        maxIter=max_iter,
    )
    return estimator.fit(augmented).coefficients.toArray().tolist()


def fit_scorecard(
    encoded_train: DataFrame, encoding: WoeEncoding, c: float = DEFAULT_C
) -> Scorecard:
    """Fit a scorecard on training data that contains the WOE columns of ``encoding``."""
    coefs = fit_logistic(encoded_train, encoding.columns, c)
    return Scorecard(dict(zip([INTERCEPT, *encoding.features], coefs)), encoding)


def ranked_coefficients(spark: SparkSession, card: Scorecard) -> DataFrame:
    """Return coefficients with risk direction and magnitude rank, both null for the intercept."""
    ranked = sorted(
        card.features, key=lambda feature: (-abs(card.terms[feature]), feature)
    )
    rows = [
        (feature, card.terms[feature], rank)
        for rank, feature in enumerate(ranked, start=1)
    ]
    rows.insert(0, (INTERCEPT, card.intercept, None))
    coefs_df = local_table(spark, rows, "feature string, coef double, coef_rank int")
    direction = F.when(F.col("feature") != INTERCEPT, risk_direction(F.col("coef")))
    return coefs_df.select("feature", "coef", direction.alias("direction"), "coef_rank")
