"""Model lifecycle jobs: decisioning with a new scorecard, promotion and backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import NUMERIC_FEATURES
from riskloom.functions.risk import (
    APPROVAL_LINE,
    STANDARD_SCALE,
    is_approved,
    probability,
)
from riskloom.models import MissingClassError
from riskloom.models.bundle import BOOSTED, LOGISTIC, ModelBundle
from riskloom.models.card_store import CardStore, upsert_card
from riskloom.operators import changes
from riskloom.operators.discrimination import ranking_metrics
from riskloom.operators.features import (
    build_account_features,
    clean,
    labelled,
    one_hot_encode,
)
from riskloom.operators.history import (
    CLOSING_MONTH,
    SNAPSHOT_MONTH,
    build_month_end_snapshots,
)
from riskloom.operators.lookups import materialize
from riskloom.operators.points import with_decline_reasons
from riskloom.operators.sampling import filter_split, split_accounts
from riskloom.operators.scorecards import INTERCEPT, Scorecards
from riskloom.operators.strategy import decide, decision_at_cutoff
from riskloom.plans import monitoring, scoring
from riskloom.plans.inputs import (
    PRODUCTION_SCORECARD,
    book,
    empty_if_untrainable,
    fit_scorecard_on_accounts,
    load_scorecard_tables,
    load_scorecard,
    load_train_split,
)
from riskloom.session import checkpoint
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.tables import read_input
from riskloom.workflow.modelling import saved_models
from riskloom.workflow.runner import Workflow
from riskloom.workflow.settings import DEFAULT_SETTINGS, Settings

FITTED = "fitted"
REFIT = "refit"


@empty_if_untrainable(
    "id bigint, prob double, score double, decision string, reason_1 string, points_lost_1 double, "
    "reason_2 string, points_lost_2 double, reason_3 string, points_lost_3 double, "
    "champion_decision string"
)
def fitted_scorecard_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    line: float = APPROVAL_LINE,
) -> DataFrame:
    """Fit a scorecard and return each account's decision, decline reasons and champion decision.

    The scorecard is published with the existing ones to ``trial_scorecards`` and reloaded from
    there. Its approval, decline reason and drift reports are written to ``trial_reports``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    store = CardStore(output_folder / "trial_scorecards")
    fitted = fit_scorecard_on_accounts(
        load_train_split(spark, data_dir, settings), settings
    )
    store.publish(upsert_card(load_scorecard_tables(spark, data_dir), FITTED, fitted))

    cards_dir = store.folder.path
    is_fitted = F.col("scorecard") == FITTED
    with (output_folder / "trial_reports").new_version() as reports_folder:
        reports_folder.write_tables(
            {
                "approval_line_report": lambda: scoring.approval_line_report(
                    spark, data_dir, reports_folder.path, line, cards_dir
                ).where(is_fitted),
                "decline_reason_codes": lambda: scoring.decline_reason_codes(
                    spark, data_dir, FITTED, line, cards_dir
                ),
                "feature_drift": lambda: monitoring.feature_drift(
                    spark, data_dir, cards_dir=cards_dir
                ).where(is_fitted),
            }
        )

    scorecard = load_scorecard(spark, data_dir, FITTED, cards_dir)
    champion = load_scorecard(spark, data_dir, PRODUCTION_SCORECARD, cards_dir)
    champion_decision = F.lit(None)
    if champion:
        champion_decision = decision_at_cutoff(
            STANDARD_SCALE.score(champion.log_odds()), line
        )
    accounts = book(spark, data_dir)
    log_odds = F.col("log_odds")
    scored = accounts.withColumn("log_odds", scorecard.log_odds()).withColumns(
        {"prob": probability(log_odds), "score": STANDARD_SCALE.score(log_odds)}
    )
    decisions = with_decline_reasons(decide(scored, line), scorecard, line)
    return decisions.withColumn(
        "champion_decision", champion_decision.cast("string")
    ).drop("log_odds", *accounts.drop("id").columns)


@empty_if_untrainable(
    "scorecard string, n_train bigint, n_test bigint, n_features int, auc double, ks double, "
    "approval_rate double, in_service boolean"
)
def refit_and_promote_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    incumbent: str = PRODUCTION_SCORECARD,
) -> DataFrame:
    """Refit the scorecard on corrected accounts and promote it if it beats the incumbent's AUC.

    All scorecards, their ``comparison`` on the test split and the name of the production
    scorecard are published together to ``service_scorecards``.
    """
    corrected = checkpoint(labelled(_load_corrected_book(spark, data_dir)))
    accounts = split_accounts(corrected, settings.test_share, settings.seed)
    class_counts = accounts.groupBy("split", "label").count().collect()
    if len(class_counts) < 4:
        raise MissingClassError
    refitted = fit_scorecard_on_accounts(filter_split(accounts, "train"), settings)
    tables = upsert_card(load_scorecard_tables(spark, data_dir), REFIT, refitted)

    metrics = materialize(
        _compute_test_metrics(*tables, filter_split(accounts, "test"))
    )
    candidates = metrics.where(F.col("scorecard").isin(REFIT, incumbent))
    best_scorecard = (
        candidates.orderBy(F.desc("auc"), F.col("scorecard") == REFIT).first().scorecard
    )
    n_train = sum(count for split, _, count in class_counts if split == "train")
    comparison = metrics.select(
        "scorecard",
        F.lit(n_train).cast("bigint").alias("n_train"),
        *metrics.columns[1:],
        (F.col("scorecard") == best_scorecard).alias("in_service"),
    )
    store = CardStore(resolve_output_folder(spark, out_dir) / "service_scorecards")
    return store.publish(tables, best_scorecard, {"comparison": comparison}).read_table(
        "comparison"
    )


@empty_if_untrainable(
    "model_name string, month_no int, n_accounts bigint, n_bad bigint, mean_prob double, "
    "auc double, ks double"
)
def out_of_time_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    snapshot_month: date = SNAPSHOT_MONTH,
    to_month: date = CLOSING_MONTH,
) -> DataFrame:
    """Backtest the saved models on month-end snapshots against next-month delinquency.

    The models are trained first only if ``out_dir`` has none. The per-account ``predictions`` and
    the returned ``report`` are written to ``backtest``.
    """
    workflow = Workflow(spark, data_dir, out_dir, settings)
    bundle = ModelBundle.load(saved_models(workflow))
    snapshots = build_month_end_snapshots(
        clean(workflow.raw_accounts()),
        workflow.read("monthly_statements"),
        snapshot_month,
        to_month,
    )
    relabelled = one_hot_encode(snapshots).withColumn(
        "label", (F.col("next_status") > 0).cast("int")
    )
    id_columns = ["id", "month_no", "label"]
    group_keys = ["model_name", "month_no"]
    scores = bundle.score_features(relabelled, id_columns).withColumnsRenamed(
        {"lr_prob": LOGISTIC, "gbdt_prob": BOOSTED}
    )
    with (workflow.folder / "backtest").new_version() as output_folder:
        output_folder.write_table(
            "predictions",
            scores.unpivot(id_columns, [LOGISTIC, BOOSTED], group_keys[0], "prob"),
        )
        predictions = output_folder.read_table("predictions")
        counts = predictions.groupBy(group_keys).agg(
            F.count("label").alias("n_accounts"),
            F.expr("count_if(label = 1)").alias("n_bad"),
            F.expr("avg(prob) FILTER (WHERE label IS NOT NULL)").alias("mean_prob"),
        )
        metrics = ranking_metrics(labelled(predictions), group_keys).select(
            *group_keys, "auc", "ks"
        )
        output_folder.write_table("report", counts.join(metrics, group_keys, "left"))
    return output_folder.read_table("report")


def _load_corrected_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts with all updates applied, overriding labels with any reported outcomes."""
    raw_accounts, updates, outcome_reports = (
        read_input(spark, data_dir, name)
        for name in ("accounts", "account_updates", "outcome_reports")
    )
    merged = build_account_features(changes.apply_updates(raw_accounts, updates))
    return merged.join(changes.reported_labels(outcome_reports), "id", "left").select(
        "id", F.coalesce("defaulted", "label").alias("label"), *NUMERIC_FEATURES
    )


def _compute_test_metrics(
    terms: DataFrame, bins: DataFrame, test: DataFrame
) -> DataFrame:
    """Compute the test size, feature count, AUC, KS and approval rate for each scorecard.

    Log-odds that are equal when rounded to nine decimals are ranked as ties.
    """
    scored = Scorecards.load(terms, bins, NUMERIC_FEATURES).log_odds(test, ["label"])
    metrics = ranking_metrics(
        scored.withColumn("risk", F.round("log_odds", 9)), ["scorecard"], "risk"
    )
    approved = is_approved(STANDARD_SCALE.score(F.col("log_odds"))).cast("int")
    approval_rates = scored.groupBy("scorecard").agg(
        F.avg(approved).alias("approval_rate")
    )
    n_features = (
        F.count_if(F.col("feature") != INTERCEPT).cast("int").alias("n_features")
    )
    return (
        metrics.join(approval_rates, "scorecard")
        .join(terms.groupBy("scorecard").agg(n_features), "scorecard")
        .selectExpr(
            "scorecard",
            "n_accounts AS n_test",
            "n_features",
            "auc",
            "ks",
            "approval_rate",
        )
    )
