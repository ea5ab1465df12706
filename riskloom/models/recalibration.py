"""Probability recalibration (Platt scaling) for deployed models, without retraining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import clip
from riskloom.functions.risk import log_loss
from riskloom.models.shared_fits import RegressionFit, open_design
from riskloom.operators.lookups import local_table, collect_parameter_rows
from riskloom.session import checkpoint

# Clip probabilities to [epsilon, 1 - epsilon] to keep their log-odds finite.
PROBABILITY_EPSILON = 1e-6

RECALIBRATION_SCHEMA = (
    "model_name string, n_accounts bigint, intercept double, slope double, "
    "log_loss_before double, log_loss_after double"
)


def recalibrate(scored: DataFrame) -> DataFrame:
    """Fit calibrated log-odds, ``intercept + slope * log_odds``, per model with both classes.

    A well calibrated model has intercept 0 and slope 1; a slope below 1 means overconfidence. All
    fits use the scorecard's mild L2 penalty and share each pass over the data.
    """
    prob = clip(F.col("prob"), PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    log_odds_df = checkpoint(
        scored.select("model_name", "label", F.log(prob / (1 - prob)).alias("log_odds"))
    )
    summary = log_odds_df.groupBy("model_name").agg(
        F.count("*").alias("size"),
        F.avg(log_loss(F.col("log_odds"), F.col("label"))).alias("loss"),
        F.expr("min(label) < max(label) AS has_both_classes"),
    )
    models = collect_parameter_rows(summary.where("has_both_classes"), "models")
    model_names = F.lit([model.model_name for model in models]).cast("array<string>")
    indexed = log_odds_df.withColumn(
        "model_no", F.array_position(model_names, F.col("model_name"))
    )
    fits = [
        RegressionFit([0], group=model_no) for model_no in range(1, len(models) + 1)
    ]
    with open_design(indexed, ["log_odds"], "model_no") as design:
        design.solve(fits)
    result_rows = [
        (model.model_name, model.size, *fit.coefs, model.loss, fit.loss / model.size)
        for model, fit in zip(models, fits)
    ]
    return local_table(scored.sparkSession, result_rows, RECALIBRATION_SCHEMA)
