"""Jobs that fit and tune the logistic regression scorecard."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import WOE_CANDIDATES
from riskloom.models.card_store import CardStore
from riskloom.models.logistic import ranked_coefficients
from riskloom.models.selection import (
    STEPS_SCHEMA,
    cross_validate,
    select_stepwise,
    variance_inflation,
)
from riskloom.operators.encoding import WoeEncoding
from riskloom.operators.points import compute_bin_points
from riskloom.operators.scorecards import BINS_SCHEMA, Scorecard
from riskloom.plans.inputs import (
    book,
    empty_if_untrainable,
    fit_scorecard_on_accounts,
    load_train_split,
)
from riskloom.sources.folders import resolve_output_folder
from riskloom.workflow.settings import DEFAULT_SETTINGS, Settings


@empty_if_untrainable("feature string, coef double, direction string, coef_rank int")
def lr_coefficients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the logistic regression on WoE-encoded features and rank its coefficients."""
    return ranked_coefficients(spark, _fit_train_scorecard(spark, data_dir, settings))


def lr_cross_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Jointly cross-validate binning, selection and regression at five regularisation strengths."""
    return cross_validate(
        book(spark, data_dir),
        WOE_CANDIDATES,
        n_bins=settings.n_bins,
        min_iv=settings.min_iv,
        seed=settings.seed,
    )


@empty_if_untrainable(STEPS_SCHEMA)
def stepwise_feature_selection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run forward stepwise selection, adding scorecard features until the fit stops improving."""
    train_df, encoding = _encode_train_split(spark, data_dir, settings)
    return select_stepwise(train_df, encoding.features, settings.loss_weight)


def woe_feature_collinearity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute variance inflation factors to find collinearity, which destabilises coefficients."""
    train_df, encoding = _encode_train_split(spark, data_dir, settings)
    return variance_inflation(train_df, encoding.features)


@empty_if_untrainable(f"{BINS_SCHEMA}, points double, base_points double")
def publish_fitted_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    name: str = "fitted",
) -> DataFrame:
    """Fit a scorecard, save it in the production format, and return its points per bin.

    It is published to ``scorecards/<name>``, which can be passed to scoring jobs as ``cards_dir``.
    """
    store = CardStore(resolve_output_folder(spark, out_dir) / "scorecards" / name)
    store.publish(
        _fit_train_scorecard(spark, data_dir, settings).to_tables(spark, name)
    )
    return compute_bin_points(*store.tables())


def _fit_train_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Scorecard:
    return fit_scorecard_on_accounts(
        load_train_split(spark, data_dir, settings), settings
    )


def _encode_train_split(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, WoeEncoding]:
    train_df = load_train_split(spark, data_dir, settings)
    encoding = WoeEncoding.fit(
        train_df, WOE_CANDIDATES, settings.n_bins, settings.min_iv
    )
    return encoding.transform(train_df), encoding
