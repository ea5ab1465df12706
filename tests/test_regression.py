"""Tests for logistic regression against an exact single-machine reference solver."""

from hashlib import md5

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.columns import WOE_CANDIDATES
from riskloom.models.logistic import fit_logistic, fit_scorecard
from riskloom.models.recalibration import recalibrate
from riskloom.models.selection import cross_validate, variance_inflation
from riskloom.models.shared_fits import RegressionFit, open_design
from riskloom.operators.discrimination import ranking_metrics
from riskloom.operators.encoding import WoeEncoding
from riskloom.operators.scorecards import Scorecards
from riskloom.plans import evaluation, regression
from riskloom.plans.inputs import book
from riskloom.plans.inputs_sql import BOOK
from riskloom.plans.stages_sql import ENGINEER_WOE_FEATURES
from riskloom.sources.folders import Folder
from tests.comparing import fit_reference_logistic, pair_auc, run_sql


def load_encoded_train(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    woe_long = (
        run_sql(data_dir, ENGINEER_WOE_FEATURES).to_pandas().query("split == 'train'")
    )
    woe_wide = woe_long.pivot(index=["id", "label"], columns="feature", values="woe")
    return woe_wide, woe_wide.index.get_level_values("label").to_numpy()


def encode_with_pandas(train: pd.DataFrame, accounts: pd.DataFrame) -> pd.DataFrame:
    """WoE-encode ``accounts`` with bins fitted on ``train``, keeping features with IV > 0.02."""
    encoded = pd.DataFrame(index=accounts.index)
    for name in WOE_CANDIDATES:
        binned = pd.qcut(
            train[name], min(5, max(2, train[name].nunique())), duplicates="drop"
        )
        counts = pd.crosstab(binned, train["label"])
        shares = counts.clip(lower=0.5) / train["label"].value_counts()
        woe = np.log(shares[1] / shares[0])
        if ((shares[1] - shares[0]) * woe).sum() > 0.02:
            bin_indices = pd.IntervalIndex(woe.index).get_indexer(
                accounts[name].astype(float)
            )
            encoded[name] = np.append(woe.to_numpy(), 0.0)[bin_indices]
    return encoded


@pytest.mark.parametrize("book_name", ["sample_book", "awkward_book"])
def test_coefficients_match_reference_solver(request, spark, book_name):
    data_dir = request.getfixturevalue(book_name)
    x, y = load_encoded_train(data_dir)
    expected = dict(
        zip(["intercept", *x.columns], fit_reference_logistic(x.to_numpy(), y)[0])
    )
    actual = regression.lr_coefficients(spark, data_dir).orderBy("coef_rank").collect()
    assert {row.feature: row.coef for row in actual} == pytest.approx(
        expected, abs=0.005
    )
    intercept, *ranked = actual
    assert (intercept.feature, intercept.direction, intercept.coef_rank) == (
        "intercept",
        None,
        None,
    )
    assert ranked == sorted(ranked, key=lambda row: -abs(row.coef))
    assert all((row.direction == "higher_risk") == (row.coef > 0) for row in ranked)


@pytest.mark.parametrize(
    ("rows", "columns"),
    [
        ([(0.7, 0.3, 1), (-0.7, 0.3, 0)], ["a", "b"]),
        ([(1.0, 0.0, 1), *[(-0.2, 0.0, 0)] * 9], ["a", "b"]),
        ([(0.0, 0.0, 1), *[(0.0, 0.0, 0)] * 4], []),
    ],
    ids=["separable with a constant", "with a zero column", "intercept only"],
)
def test_intercept_is_regularised_on_small_datasets(table, rows, columns):
    matrix = np.array(rows)
    expected, _ = fit_reference_logistic(matrix[:, : len(columns)], matrix[:, 2])
    actual = fit_logistic(table(rows, "a double, b double, label int"), columns)
    assert actual == pytest.approx(expected, abs=1e-3)


@pytest.mark.usefixtures("many_ranges")
def test_shared_fits_converge_even_from_poor_initial_coefficients(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.normal(size=(600, 3)).round(), columns=list("abc"))
    pdf["label"] = (rng.logistic(size=600) < pdf["a"] - pdf["c"] - 1).astype(int)
    pdf["part"] = np.arange(600) % 2
    fits = [
        RegressionFit([0, 1, 2]),
        RegressionFit([2], 0.01, group=1),
        RegressionFit([0], 10.0, coefs=np.array([4.0, -5.0])),
    ]
    with open_design(spark.createDataFrame(pdf), list("abc"), "part") as design:
        design.solve(fits)
    for fit in fits:
        group_pdf = pdf[pdf["part"] == fit.group]
        coefs, objective = fit_reference_logistic(
            group_pdf.to_numpy()[:, fit.columns], group_pdf["label"].to_numpy(), fit.c
        )
        assert fit.coefs == pytest.approx(coefs, abs=1e-3)
        assert fit.objective == pytest.approx(objective, rel=1e-5)


def test_scorecard_and_metrics_ignore_unlabelled_rows(table):
    labelled = [(float(i % 23), int(i % 23 + i % 7 > 18)) for i in range(200)]

    def fit(rows):
        train = table(rows, "x double, label int")
        encoding = WoeEncoding.fit(train, ["x"])
        card = fit_scorecard(encoding.transform(train), encoding)
        scored = train.select(
            F.lit("m").alias("model_name"), "label", card.log_odds().alias("z")
        )
        return encoding, card.terms, ranking_metrics(scored, score="z").first()[1:5]

    expected = fit(labelled)
    actual = fit([*labelled, *[(500.0, None)] * 50, (3.0, 9)])
    assert actual == (expected[0], pytest.approx(expected[1]), expected[2])


def test_cross_validation_refits_encoding_and_model_on_training_folds(
    spark, sample_book
):
    accounts = run_sql(sample_book, f"WITH {BOOK} SELECT * FROM labelled").to_pandas()
    accounts["digest"] = [md5(f"42:{i}".encode()).hexdigest() for i in accounts["id"]]
    folds = accounts.sort_values("digest").groupby("label").cumcount().sort_index() % 5
    labels = accounts["label"].to_numpy()
    actual = regression.lr_cross_validation(spark, sample_book).toPandas()
    assert len(actual) == 25
    for fold, trials in actual.groupby("fold_no"):
        held_out = (folds == fold).to_numpy()
        x = encode_with_pandas(accounts[~held_out], accounts).to_numpy()
        for trial in trials.itertuples():
            coefs, _ = fit_reference_logistic(
                x[~held_out], labels[~held_out], 10.0**trial.log10_c
            )
            auc = pair_auc(labels[held_out], x[held_out] @ coefs[1:])
            assert (trial.n_valid, trial.n_features) == (held_out.sum(), x.shape[1])
            assert trial.auc == pytest.approx(auc, abs=1e-4)
    mean_aucs = actual.groupby("log10_c")["auc"].transform("mean")
    assert actual["mean_auc"].tolist() == pytest.approx(mean_aucs.tolist())


def test_auc_is_null_for_folds_missing_a_class(table):
    accounts = table(
        [(i, int(i == 0), float(i)) for i in range(4)], "id bigint, label int, x double"
    )
    trials = cross_validate(accounts, ["x"], log10_cs=[0]).orderBy("fold_no").collect()
    assert [trial.n_valid for trial in trials] == [2, 1, 1, 0, 0]
    assert {(trial.auc, trial.mean_auc) for trial in trials} == {(None, None)}


def test_cross_validation_returns_all_trials_for_empty_input(spark, empty_book):
    trials = regression.lr_cross_validation(spark, empty_book).collect()
    assert len(trials) == 25 and {trial[2:] for trial in trials} == {(0, 0, None, None)}


def test_stepwise_selection_matches_brute_force(spark, sample_book):
    x, y = load_encoded_train(sample_book)
    selected = []
    objectives = [fit_reference_logistic(x[[]].to_numpy(), y)[1]]
    while candidates := [name for name in x.columns if name not in selected]:
        objective, best = min(
            (fit_reference_logistic(x[[*selected, n]].to_numpy(), y)[1], n)
            for n in candidates
        )
        if objective > 0.999 * objectives[-1]:
            break
        selected.append(best)
        objectives.append(objective)
    steps = (
        regression.stepwise_feature_selection(spark, sample_book)
        .orderBy("step_no")
        .collect()
    )
    assert [step.feature for step in steps] == ["intercept", *selected]
    assert [step.objective for step in steps] == pytest.approx(objectives, rel=1e-5)


def test_vif_matches_least_squares(spark, small_book):
    x, _ = load_encoded_train(small_book)
    actual = regression.woe_feature_collinearity(spark, small_book).collect()
    assert {row.feature for row in actual} == set(x.columns)
    centred = x - x.mean()
    for row in actual:
        target = centred[row.feature]
        predictors = centred.drop(columns=row.feature)
        (residual_ss,) = np.linalg.lstsq(predictors, target)[1]
        assert row.vif == pytest.approx((target**2).sum() / residual_ss)
        assert row.closest_feature == predictors.corrwith(target).abs().idxmax()


def test_vif_is_null_for_perfectly_collinear_feature(table):
    df = table(
        [(x, -2 * x, x % 2) for x in np.arange(8.0)],
        "a_WOE double, b_WOE double, c_WOE double",
    )
    a, _, c = variance_inflation(df, ["a", "b", "c"]).collect()
    assert tuple(a) == pytest.approx(("a", 1.0, None, "b", -1.0))
    assert c.vif < 1.1


def test_recalibration_corrects_known_miscalibration(spark):
    rng = np.random.default_rng(11)
    true_log_odds = rng.normal(-1, 1, 4000)
    labels = (rng.logistic(size=4000) < true_log_odds).astype(int)
    log_odds_by_model = {
        "honest": true_log_odds,
        "overconfident": 2 * true_log_odds + 1,
    }
    pdfs = [
        pd.DataFrame(
            {"model_name": name, "label": labels, "prob": 1 / (1 + np.exp(-log_odds))}
        )
        for name, log_odds in log_odds_by_model.items()
    ]
    actual = {
        row[0]: row
        for row in recalibrate(spark.createDataFrame(pd.concat(pdfs))).collect()
    }
    assert actual["overconfident"][2:4] == pytest.approx((-0.5, 0.5), abs=0.1)
    for name, log_odds in log_odds_by_model.items():
        coefs, objective = fit_reference_logistic(log_odds[:, None], labels)
        assert actual[name][2:4] == pytest.approx(coefs, abs=1e-3)
        assert actual[name].log_loss_after == pytest.approx(
            (objective - coefs @ coefs / 2) / 4000
        )
    assert actual["overconfident"].log_loss_before > actual["honest"].log_loss_before


@pytest.mark.parametrize(
    ("book_name", "n_models"), [("awkward_book", 5), ("one_class_book", 0)]
)
def test_recalibration_handles_extreme_probabilities(
    request, spark, book_name, n_models
):
    actual = evaluation.model_recalibration(
        spark, request.getfixturevalue(book_name)
    ).collect()
    assert len(actual) == n_models
    assert all(0 < row.log_loss_after < row.log_loss_before < np.inf for row in actual)


def test_bin_points_sum_to_published_scorecard_scores(spark, small_book, tmp_path):
    points = regression.publish_fitted_scorecard(
        spark, small_book, str(tmp_path)
    ).collect()
    saved = (Folder(spark, str(tmp_path)) / "scorecards" / "fitted").current_version()
    cards = Scorecards.load(saved.read_table("terms"), saved.read_table("bins"))
    for account in cards.scores(
        book(spark, small_book), ["id", *WOE_CANDIDATES]
    ).collect():
        bins = [row for row in points if account[row.feature] is not None]
        bin_points = [
            b.points
            for b in bins
            if b.lower_bound < account[b.feature] <= b.upper_bound
        ]
        assert account.score == pytest.approx(
            np.clip(points[0].base_points + sum(bin_points), 300, 900)
        )


@pytest.mark.parametrize(
    "job",
    [
        regression.lr_coefficients,
        regression.stepwise_feature_selection,
        regression.publish_fitted_scorecard,
        regression.woe_feature_collinearity,
    ],
)
def test_single_class_input_returns_no_rows(spark, one_class_book, job):
    assert job(spark, one_class_book).isEmpty()
