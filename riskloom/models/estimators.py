"""``pyspark.ml`` estimators for the preprocessing and scorecard stages.

Fitting each estimator returns a plain ``SQLTransformer``. A fitted ``Pipeline`` therefore uses
MLlib's built-in persistence, scores both batch and streaming data, and runs without this package.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sqltext import quoted
from riskloom.models.logistic import DEFAULT_C, fit_scorecard
from riskloom.operators.binning import MIN_IV, N_BINS
from riskloom.operators.encoding import WoeEncoding
from riskloom.operators.features import collect_category_levels, labelled
from riskloom.operators.scaling import Scaler


class _ColumnEstimator(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for estimators over ``inputCols`` that take params as keyword arguments."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class Standardizer(_ColumnEstimator):
    """Replaces ``inputCols`` with their z-scores, using the population standard deviation."""

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        scaler = Scaler.fit(dataset, self.getInputCols())
        return _build_sql_transformer(
            scaler.expressions(), replacing=self.getInputCols()
        )


class IndicatorEncoder(_ColumnEstimator):
    """Replaces categorical ``inputCols`` with one-hot columns, dropping the first level."""

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        # Levels come from the data, so write them as hex literals, which need no SQL escaping.
        indicators = {
            f"{name}_{level}": f"int(string({quoted(name)}) <=> string(X'{level.encode().hex()}'))"
            for name, levels in collect_category_levels(
                dataset, self.getInputCols()
            ).items()
            for level in levels
        }
        return _build_sql_transformer(indicators, replacing=self.getInputCols())


class WoeEncoder(_ColumnEstimator, HasLabelCol):
    """Adds ``<column>_WOE`` for each input column whose information value exceeds ``minIv``."""

    numBins = Param(
        Params._dummy(), "numBins", "bins per feature", TypeConverters.toInt
    )
    minIv = Param(
        Params._dummy(), "minIv", "information value to exceed", TypeConverters.toFloat
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(numBins=N_BINS, minIv=MIN_IV)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        return _build_sql_transformer(
            self._fit_encoding(self._train_rows(dataset)).expressions()
        )

    def _train_rows(self, dataset: DataFrame) -> DataFrame:
        labelled_df = labelled(dataset.withColumn("label", F.col(self.getLabelCol())))
        return labelled_df.withColumn("label", F.col("label").cast("int"))

    def _fit_encoding(self, train: DataFrame) -> WoeEncoding:
        n_bins = self.getOrDefault(self.numBins)
        min_iv = self.getOrDefault(self.minIv)
        return WoeEncoding.fit(train, self.getInputCols(), n_bins, min_iv)


class ScorecardClassifier(WoeEncoder):
    """Runs binning, feature selection and logistic regression in one stage.

    The fitted stage adds the ``log_odds`` of default.
    """

    lossWeight = Param(
        Params._dummy(),
        "lossWeight",
        "inverse strength of regularisation",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(lossWeight=DEFAULT_C)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        train = self._train_rows(dataset)
        encoding = self._fit_encoding(train)
        loss_weight = self.getOrDefault(self.lossWeight)
        card = fit_scorecard(encoding.transform(train), encoding, loss_weight)
        return _build_sql_transformer({"log_odds": card.log_odds_sql()})


def _build_sql_transformer(
    expressions: Mapping[str, str], replacing: Sequence[str] = ()
) -> SQLTransformer:
    passthrough = (
        f"* EXCEPT ({', '.join(map(quoted, replacing))})" if replacing else "*"
    )
    new_cols = [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]
    return SQLTransformer(
        statement=f"SELECT {', '.join([passthrough, *new_cols])} FROM __THIS__"
    )
