"""Regularisation tuning and feature selection for scorecards."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sqltext import typed_array_sql, isolate_codegen, number
from riskloom.models import MissingClassError
from riskloom.models.logistic import DEFAULT_C
from riskloom.models.shared_fits import RegressionFit, open_design
from riskloom.operators.binning import MIN_IV, N_BINS, Binning
from riskloom.operators.discrimination import ranking_metrics
from riskloom.operators.encoding import WoeEncoding, woe_column
from riskloom.operators.lookups import local_table, collect_parameter_rows
from riskloom.operators.reshape import explode_with_position
from riskloom.operators.sampling import SEED, assign_folds
from riskloom.operators.scorecards import INTERCEPT

N_FOLDS = 5
LOG10_C_GRID = (-3, -2, -1, 0, 1)
MIN_STEP_GAIN = 0.001
STEPS_SCHEMA = "step_no int, feature string, objective double"
INFLATION_SCHEMA = "feature string, r_squared double, vif double, closest_feature string, correlation double"


def cross_validate(
    accounts: DataFrame,
    features: Sequence[str],
    log10_cs: Sequence[int] = LOG10_C_GRID,
    n_folds: int = N_FOLDS,
    n_bins: int = N_BINS,
    min_iv: float = MIN_IV,
    seed: int = SEED,
) -> DataFrame:
    """Compute the validation AUC for each fold and inverse regularisation strength ``c``.

    Binning, feature selection and fitting all exclude the held-out fold to prevent data leakage.
    All folds and values of ``c`` share each pass over the data.
    """
    folds_df = assign_folds(accounts.select("id", "label", *features), n_folds, seed)
    encodings = _fit_per_fold(folds_df, features, n_folds, n_bins, min_iv)
    encoded = _encode_per_fold(folds_df, features, encodings)
    columns = [woe_column(name) for name in features]
    trials = [(log10_c, fold) for log10_c in log10_cs for fold in range(n_folds)]
    fits = [
        RegressionFit(
            [features.index(name) for name in encodings[fold].features],
            10.0**log10_c,
            fold,
        )
        for log10_c, fold in trials
    ]
    with open_design(
        encoded.where("fold_no != held_out"), columns, "held_out"
    ) as design:
        design.solve(fits)

    trials_df = local_table(
        accounts.sparkSession,
        [(i, *trial, len(fits[i].columns)) for i, trial in enumerate(trials)],
        "trial int, log10_c int, fold_no int, n_features int",
    )
    validation_scores = _score_trials(
        encoded.where("fold_no = held_out"), columns, fits
    )
    metrics = ranking_metrics(validation_scores, ["trial"], "log_odds")
    return _trial_report(trials_df.join(metrics, "trial", "left"))


def select_stepwise(
    encoded_train: DataFrame,
    features: Sequence[str],
    c: float = DEFAULT_C,
    min_gain: float = MIN_STEP_GAIN,
) -> DataFrame:
    """Run forward selection, adding the encoded feature that most reduces the objective.

    Stop when the best relative improvement is below ``min_gain``. The candidates at each step are
    fitted together, warm-started from the previous step's model.
    """
    if encoded_train.select("label").distinct().count() < 2:
        raise MissingClassError
    with open_design(encoded_train, [woe_column(name) for name in features]) as design:
        current = RegressionFit([], c)
        design.solve([current])
        steps = [(0, INTERCEPT, current.objective)]
        while remaining := [
            i for i in range(len(features)) if i not in current.columns
        ]:
            init_coefs = np.append(current.coefs, 0.0)
            candidates = [
                RegressionFit([*current.columns, i], c, coefs=init_coefs)
                for i in remaining
            ]
            design.solve(candidates)
            best = min(candidates, key=lambda fit: fit.objective)
            if best.objective > (1 - min_gain) * current.objective:
                break
            current = best
            steps.append((len(steps), features[best.columns[-1]], best.objective))
    return local_table(encoded_train.sparkSession, steps, STEPS_SCHEMA)


def variance_inflation(encoded_train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each encoded feature's variance inflation factor (VIF) and most correlated feature.

    ``vif`` is 1 / (1 - ``r_squared``), or null if the feature is perfectly collinear with others.
    All metrics are derived from the correlation matrix, so no regression is run over the rows.
    """
    vif_rows = []
    if features:
        woe_vector = array_to_vector(F.array(*map(woe_column, features)))
        vectors = encoded_train.select(woe_vector.alias("weights"))
        corr_matrix = np.nan_to_num(
            Correlation.corr(vectors, "weights").first()[0].toArray()
        )
        vif_rows = [
            _compute_feature_vif(corr_matrix, features, i) for i in range(len(features))
        ]
    return local_table(encoded_train.sparkSession, vif_rows, INFLATION_SCHEMA)


def _compute_feature_vif(
    corr_matrix: np.ndarray, features: Sequence[str], i: int
) -> tuple:
    others = [j for j in range(len(features)) if j != i]
    if not others:
        return features[i], 0.0, 1.0, None, None
    corrs = corr_matrix[i, others]
    r_squared = min(
        float(corrs @ np.linalg.pinv(corr_matrix[np.ix_(others, others)]) @ corrs), 1.0
    )
    vif = None if math.isclose(r_squared, 1.0) else 1 / (1 - r_squared)
    closest_idx = others[np.abs(corrs).argmax()]
    return (
        features[i],
        r_squared,
        vif,
        features[closest_idx],
        float(corr_matrix[i, closest_idx]),
    )


def _fit_per_fold(
    folds_df: DataFrame,
    features: Sequence[str],
    n_folds: int,
    n_bins: int,
    min_iv: float,
) -> dict[int, WoeEncoding]:
    """Fit a WOE encoding for each held-out fold using only the other folds."""
    replicated = folds_df.selectExpr(
        "*", f"explode(sequence(0, {n_folds - 1})) AS held_out"
    )
    train = replicated.where("fold_no != held_out")
    binning = Binning.exact(train, features, n_bins, by=["held_out"])
    bins = collect_parameter_rows(binning.table(train), "bins")
    return {
        fold: WoeEncoding.select([row for row in bins if row.held_out == fold], min_iv)
        for fold in range(n_folds)
    }


def _encode_per_fold(
    folds_df: DataFrame, features: Sequence[str], encodings: Mapping[int, WoeEncoding]
) -> DataFrame:
    """Apply each ``held_out`` fold's encoding to all rows, setting unselected features to 0."""
    encoded_dfs = [
        folds_df.selectExpr(
            f"{fold} AS held_out",
            "fold_no",
            "label",
            *[f"{encoding.woe_sql(name)} AS {woe_column(name)}" for name in features],
        )
        for fold, encoding in encodings.items()
    ]
    return reduce(DataFrame.union, encoded_dfs)


def _score_trials(
    held_out: DataFrame, columns: Sequence[str], fits: Sequence[RegressionFit]
) -> DataFrame:
    """Compute each row's ``log_odds`` for every ``trial`` that held out its fold."""

    def log_odds_sql(fit: RegressionFit) -> str:
        inputs = ["1D", *(columns[i] for i in fit.columns)]
        sum_sql = " + ".join(
            f"{number(coef)} * {name}" for coef, name in zip(fit.coefs, inputs)
        )
        return isolate_codegen(f"if(held_out = {fit.group}, {sum_sql}, NULL)")

    scores_sql = typed_array_sql(map(log_odds_sql, fits), "double")
    scores = held_out.selectExpr("label", f"{scores_sql} AS scores")
    return explode_with_position(scores, "scores", "trial", "log_odds").dropna()


def _trial_report(trials: DataFrame) -> DataFrame:
    """Report per-trial metrics. AUC is null if a class is missing from the training folds."""
    c_window = Window.partitionBy("log10_c")
    n_bad = F.col("n_bad")
    n_good = F.expr("n_accounts - n_bad")
    train_has_both_classes = (n_bad < F.sum(n_bad).over(c_window)) & (
        n_good < F.sum(n_good).over(c_window)
    )
    return trials.select(
        "log10_c",
        "fold_no",
        F.zeroifnull("n_accounts").alias("n_valid"),
        "n_features",
        F.when(train_has_both_classes, F.col("auc")).alias("auc"),
    ).withColumn("mean_auc", F.avg("auc").over(c_window))
