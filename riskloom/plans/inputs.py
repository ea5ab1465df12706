"""The views of a data folder that many jobs start from."""

import logging
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import DEMOGRAPHICS, LATEST_BILL, NUMERIC_FEATURES, WOE_CANDIDATES
from riskloom.models import MissingClassError
from riskloom.models.card_store import CardStore
from riskloom.models.logistic import fit_scorecard
from riskloom.operators.calls import evaluation_set
from riskloom.operators.encoding import WoeEncoding
from riskloom.operators.features import build_account_features, clean, labelled
from riskloom.operators.lookups import local_table
from riskloom.operators.sampling import filter_split, split_accounts
from riskloom.operators.scorecards import Scorecard, Scorecards
from riskloom.session import checkpoint, ensure_parallelism
from riskloom.sources.folders import Folder
from riskloom.sources.tables import read_input
from riskloom.workflow.runner import Stage, Workflow
from riskloom.workflow.settings import Settings

log = logging.getLogger(__name__)

PRODUCTION_SCORECARD = "champion"

# The account columns that evaluation jobs can ask for.
EVALUATED_COLUMNS = (*DEMOGRAPHICS, LATEST_BILL)

Job = Callable[..., DataFrame]


def book(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accounts, cleaned and with their behaviour features."""
    return build_account_features(read_input(spark, data_dir, "accounts"))


def load_repartitioned_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """``book`` for jobs with much work per row, which should use all cores even on one file."""
    return build_account_features(
        ensure_parallelism(read_input(spark, data_dir, "accounts"))
    )


def load_labelled_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts of ``book`` whose outcome is known."""
    return labelled(book(spark, data_dir))


def split_book(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """The labelled accounts of ``book`` with their ``split``."""
    return split_accounts(book(spark, data_dir), settings.test_share, settings.seed)


def load_train_split(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """The accounts of ``book`` that are in the train split."""
    return filter_split(split_book(spark, data_dir, settings), "train")


def materialize_candidates(accounts: DataFrame) -> DataFrame:
    """The label and the usual candidates, computed once for the several passes of binning."""
    return checkpoint(accounts.select("label", *WOE_CANDIDATES))


def fit_scorecard_on_accounts(train: DataFrame, settings: Settings) -> Scorecard:
    """Bin the usual candidates, select the informative ones and fit a scorecard on them."""
    train = materialize_candidates(train)
    encoding = WoeEncoding.fit(train, WOE_CANDIDATES, settings.n_bins, settings.min_iv)
    return fit_scorecard(encoding.transform(train), encoding, settings.loss_weight)


def load_scored_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Each logged model's latest probability per labelled account, with its ``keep`` columns.

    With an ``out_dir``, this set is saved there and serves every job until the input changes.
    """
    if not out_dir:
        accounts = clean(read_input(spark, data_dir, "accounts"))
        return evaluation_set(read_input(spark, data_dir, "score_log"), accounts, keep)

    def save(_flow: Workflow, out: Folder) -> None:
        out.write_table(
            "scored", load_scored_accounts(spark, data_dir, keep=EVALUATED_COLUMNS)
        )

    stage = Stage("evaluation_set", save, reads=("accounts", "score_log"))
    saved = Workflow(spark, data_dir, out_dir).refresh(stage).read_table("scored")
    return saved.drop(*set(EVALUATED_COLUMNS).difference(keep))


def load_scorecard_tables(
    spark: SparkSession, data_dir: str, cards_dir: str = ""
) -> list[DataFrame]:
    """The terms and the bins of the data folder, or those last published in ``cards_dir``."""
    if cards_dir:
        return CardStore(Folder(spark, cards_dir)).tables()
    return [
        read_input(spark, data_dir, name)
        for name in ("scorecard_terms", "scorecard_bins")
    ]


def load_scorecards(
    spark: SparkSession, data_dir: str, cards_dir: str = ""
) -> Scorecards:
    """All scorecards of ``scorecard_tables``. A feature that accounts lack weighs 0."""
    return Scorecards.load(
        *load_scorecard_tables(spark, data_dir, cards_dir), NUMERIC_FEATURES
    )


def load_scorecard_bins(
    spark: SparkSession, data_dir: str, cards_dir: str = ""
) -> DataFrame:
    """The bins of ``scorecard_tables``, for jobs that need no terms."""
    if cards_dir:
        return load_scorecard_tables(spark, data_dir, cards_dir)[1]
    return read_input(spark, data_dir, "scorecard_bins")


def load_scorecard(
    spark: SparkSession, data_dir: str, name: str, cards_dir: str = ""
) -> Scorecard | None:
    """One scorecard of ``scorecard_tables``, or None if it has no terms."""
    card = Scorecard.load(
        *load_scorecard_tables(spark, data_dir, cards_dir), name, NUMERIC_FEATURES
    )
    if card is None:
        log.warning("The scorecard '%s' has no terms, so no account is scored.", name)
    return card


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """An empty result."""
    return local_table(spark, [], schema)


def empty_if_untrainable(schema: str) -> Callable[[Job], Job]:
    """Let a job that trains a model return no rows when the train split lacks a class."""

    def decorate(job: Job) -> Job:
        @wraps(job)
        def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except MissingClassError as error:
                log.warning("%s has no result. %s", job.__name__, error)
                return create_empty_df(spark, schema)

        return run

    return decorate
