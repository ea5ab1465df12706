"""Tests for boosted trees on synthetic data: determinism, staged predictions and importances."""

import gc
import math

import numpy as np
import pandas as pd
import pytest

from riskloom.models import MissingClassError, boosting
from riskloom.models.boosting import (
    BoostedTrees,
    BoostingParams,
    TrainingSet,
    tree_nodes,
)
from riskloom.models.importance import split_importance, tree_permutation_importance
from riskloom.models.tuning import (
    Grid,
    learning_curve,
    search_parameters,
    staged_log_odds,
)
from riskloom.operators.sampling import filter_split
from riskloom.sources.folders import Folder
from tests.comparing import assert_tables_equal, pair_auc, physical_plan

FEATURES = ["strong", "weak", "gappy", "constant"]
PARAMS = BoostingParams(n_trees=5, learning_rate=0.3)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame(rng.normal(size=(1200, 3)), columns=FEATURES[:3]).assign(
        constant=1.0
    )
    pdf.loc[rng.random(1200) < 0.2, "gappy"] = None
    log_odds = (
        2 * pdf["strong"] + pdf["strong"] * pdf["weak"] + 1.5 * pdf["gappy"].isna() - 1
    )
    pdf["label"] = (rng.logistic(size=1200) < log_odds).astype("int32")
    pdf["split"] = np.where(pdf.index % 4 == 0, "test", "train")
    return spark.createDataFrame(pdf.rename_axis("id").reset_index())


@pytest.fixture(scope="module")
def trees(rows):
    return TrainingSet(filter_split(rows, "train"), FEATURES).fit(PARAMS)


@pytest.fixture(scope="module")
def saved(spark, trees, tmp_path_factory):
    folder = Folder(spark, tmp_path_factory.mktemp("trees"))
    trees.save(folder)
    return folder


def test_fit_is_independent_of_partitioning(rows, trees):
    repartitioned = filter_split(rows, "train").repartition(7, "weak")
    refitted = TrainingSet(repartitioned, FEATURES).fit(PARAMS)
    assert_tables_equal(
        refitted.predict(rows).select("id", "prob"),
        trees.predict(rows).select("id", "prob"),
    )


@pytest.mark.parametrize(
    ("n_rows", "params"),
    [
        (30_000, BoostingParams(n_trees=11)),
        (
            3_000,
            BoostingParams(
                3, max_depth=2, row_share=1.0, feature_share=1.0, max_bins=300
            ),
        ),
        (3_000, BoostingParams(2, max_depth=0, seed=-7)),
    ],
)
def test_histogram_training_matches_mllib_trees(
    monkeypatch, spark, tmp_path, n_rows, params
):
    rng = np.random.default_rng(4)
    features = [*FEATURES, "flag", "grade"]
    pdf = pd.DataFrame(rng.normal(size=(n_rows, 3)), columns=FEATURES[:3]).assign(
        constant=1.0, flag=rng.integers(0, 2, n_rows), grade=rng.integers(-2, 9, n_rows)
    )
    pdf.loc[rng.random(n_rows) < 0.2, "gappy"] = None
    log_odds = (
        pdf["strong"] * (1 + pdf["flag"]) + pdf["gappy"].isna() - pdf["grade"] / 4
    )
    pdf["label"] = (rng.logistic(size=n_rows) < log_odds).astype("int32")
    train = TrainingSet(
        spark.createDataFrame(pdf.rename_axis("id").reset_index()), features
    )

    def fit_and_get_nodes(name: str):
        train.fit(params).save(Folder(spark, tmp_path / name))
        impurities = spark.read.parquet(f"{tmp_path}/{name}/model/data").selectExpr(
            "treeID AS tree_no", "nodeData.id AS node_no", "nodeData.impurity"
        )
        nodes = tree_nodes(Folder(spark, tmp_path / name)).join(
            impurities, ["tree_no", "node_no"]
        )
        return nodes.orderBy("tree_no", "node_no").toPandas().to_numpy(float)

    expected = fit_and_get_nodes("mllib")
    monkeypatch.setattr(boosting, "MIN_HISTOGRAM_ROWS", n_rows)
    monkeypatch.setattr(boosting.GBTClassifier, "fit", None)
    np.testing.assert_allclose(
        fit_and_get_nodes("histograms"), expected, rtol=0, atol=1e-9
    )


def test_reloaded_model_gives_identical_predictions(rows, trees, saved):
    before, after = (
        m.predict(rows).select("id", "prob") for m in (trees, BoostedTrees.load(saved))
    )
    assert_tables_equal(after, before, tolerance=0)


def test_training_set_rejects_single_class_input(rows):
    with pytest.raises(MissingClassError):
        TrainingSet(rows.where("label = 1"), FEATURES)


def test_staged_predictions_match_model_with_same_tree_count(rows, trees, saved):
    two_tree_model = TrainingSet(filter_split(rows, "train"), FEATURES).fit(
        BoostingParams(2, learning_rate=0.3)
    )
    staged = staged_log_odds(trees, tree_nodes(saved), rows, [2, 5], keep=["id"])
    for n_trees, model in ((2, two_tree_model), (5, trees)):
        stage_probs = staged.where(f"n_trees = {n_trees}").selectExpr(
            "id", "1 / (1 + exp(-log_odds)) AS prob"
        )
        assert_tables_equal(stage_probs, model.predict(rows).select("id", "prob"))


def test_learning_curve_ends_with_full_model_metrics(rows, trees, saved):
    curve = (
        learning_curve(trees, tree_nodes(saved), rows, step=2)
        .orderBy("n_trees")
        .collect()
    )
    test = trees.predict(filter_split(rows, "test")).toPandas()
    loss = -np.log(np.where(test["label"] == 1, test["prob"], 1 - test["prob"])).mean()
    assert [point.n_trees for point in curve] == [2, 4, 5]
    assert curve[-1][2:4] == pytest.approx(
        (loss, pair_auc(test["label"], test["prob"]))
    )
    assert [p for p in curve if p.is_best] == [
        min(curve, key=lambda point: point.test_log_loss)
    ]


def test_importances_rank_strong_feature_first_and_are_zero_for_constant(
    rows, trees, saved
):
    split_imp = (
        split_importance(tree_nodes(saved), FEATURES)
        .orderBy("importance_rank")
        .collect()
    )
    assert sum(row.importance for row in split_imp) == pytest.approx(1)
    assert (split_imp[0].feature, *split_imp[-1][:2]) == ("strong", "constant", 0.0)

    test = filter_split(rows, "test")
    perm_imp = {
        row.feature: row for row in tree_permutation_importance(trees, test).collect()
    }
    scored = trees.predict(test).toPandas()
    assert perm_imp["strong"].importance_rank == 1
    assert perm_imp["strong"].baseline_auc == pytest.approx(
        pair_auc(scored.label, scored.prob)
    )
    assert perm_imp["constant"][2:4] == (0.0, 0.0)
    assert tree_permutation_importance(trees, test.where("label = 0")).isEmpty()


def test_split_importance_matches_mllib_with_equal_tree_weights(trees, saved):
    unweighted = tree_nodes(saved).selectExpr(
        "* EXCEPT (tree_weight)", "1D AS tree_weight"
    )
    actual = dict(
        split_importance(unweighted, FEATURES).select("feature", "importance").collect()
    )
    assert [actual[name] for name in FEATURES] == pytest.approx(
        trees.model.featureImportances.toArray()
    )


def test_training_task_count_scales_with_row_count(rows):
    sets = [
        TrainingSet(rows.where(f"id < {n}"), FEATURES, rows_per_task=100)
        for n in (600, 1200)
    ]
    assert [training_set.n_tasks for training_set in sets] == [6, 12]


def test_default_grid_contains_default_params():
    grid, params = Grid(), BoostingParams()
    assert params.max_depth in grid.depths and params.learning_rate in grid.rates
    assert params.n_trees in grid.tree_counts


def test_grid_search_ranks_zero_depth_models_last(spark, rows, tmp_path):
    grid = Grid(depths=(0, 3), rates=(0.3,), tree_counts=(3, 1))
    trials, best = search_parameters(
        filter_split(rows, "train"), FEATURES, Folder(spark, tmp_path), grid
    )
    ranked = trials.orderBy("trial_rank").collect()
    assert (best.max_depth, best.learning_rate, best.n_trees) == ranked[0][:3]
    assert [trial.max_depth for trial in ranked] == [3, 3, 0, 0]
    assert [(trial.n_trees, trial.validation_auc) for trial in ranked[2:]] == [
        (1, 0.5),
        (3, 0.5),
    ]
    assert {trial.n_valid for trial in ranked} == {225}


def test_batch_scoring_matches_mllib_probabilities(
    monkeypatch, rows, table, trees, saved
):
    splits = [
        node.threshold
        for node in tree_nodes(saved).dropna(subset="feature_idx").collect()
    ]
    values = [
        *splits,
        *np.nextafter(splits, np.inf).tolist(),
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    edge_cases = [
        (-1 - i, *[value] * len(FEATURES), 0, "test") for i, value in enumerate(values)
    ]
    accounts = rows.union(table(edge_cases, rows.schema.toDDL()))
    vectors = boosting.array_to_vector(boosting.model_inputs(FEATURES))
    scored = trees.model.transform(accounts.withColumn("features", vectors)).collect()
    expected = {row.id: row.probability[1] for row in scored}
    monkeypatch.setattr(boosting.GBTClassificationModel, "transform", None)
    actual = dict(trees.predict(accounts).select("id", "prob").collect())
    assert actual == pytest.approx(expected, rel=0, abs=1e-14)
    assert trees.predict(accounts.where("id < -9999")).collect() == []


def test_unpivoted_monthly_predictions_use_single_scoring_pass(rows, trees):
    months = rows.selectExpr(
        "*", "explode(array(9, 10, 11)) AS month_no", "0.5D AS rival"
    )
    long_df = trees.predict(months).unpivot(
        ["id", "month_no"], ["prob", "rival"], "model", "value"
    )
    assert physical_plan(long_df).count("log_odds(") == 1
    probs = long_df.where("model = 'prob'").selectExpr("id", "value AS prob").distinct()
    assert_tables_equal(probs, trees.predict(rows).select("id", "prob"), tolerance=0)


def test_training_data_is_checkpointed_once(monkeypatch, rows):
    checkpointed = []
    monkeypatch.setattr(
        boosting, "checkpoint", lambda df: checkpointed.append(df) or df
    )
    assert TrainingSet(rows, FEATURES).n_rows == 1200
    assert len(checkpointed) == 1


def test_probability_and_predicted_class_use_single_scoring_pass(rows, trees):
    predictions = trees.predict(rows).selectExpr(
        "prob", "int(prob > 0.5) AS prediction"
    )
    assert physical_plan(predictions).count("log_odds(") == 1


def test_permutation_importance_uses_batch_scoring(monkeypatch, rows, trees):
    monkeypatch.setattr(boosting.GBTClassificationModel, "transform", None)
    importances = tree_permutation_importance(
        trees, filter_split(rows, "test"), repeats=1
    )
    assert importances.where("importance_rank = 1").first().feature == "strong"


def test_staged_log_odds_uses_batch_scoring(monkeypatch, rows, trees, saved):
    monkeypatch.setattr(boosting.GBTClassificationModel, "transform", None)
    staged = staged_log_odds(trees, tree_nodes(saved), rows, [0, 5, 5], keep=["id"])
    probs = staged.selectExpr("id", "n_trees", "1 / (1 + exp(-log_odds)) AS prob")
    assert probs.where("n_trees = 0 AND prob = 0.5").count() == 1200
    expected = trees.predict(rows).select("id", "prob")
    assert_tables_equal(
        probs.where("n_trees = 5").drop("n_trees"), expected.union(expected)
    )


def test_predict_uses_feature_columns_directly_and_matches_array_input(rows, trees):
    scored = trees.predict(rows).select("id", "prob")
    assert "array(" not in physical_plan(scored)
    assembled = rows.select("id", boosting.model_inputs(FEATURES))
    assert_tables_equal(
        scored, trees.predict_inputs(assembled).select("id", "prob"), tolerance=0
    )


def test_permutation_importance_of_saved_trees_does_not_load_mllib_model(
    monkeypatch, rows, trees, saved
):
    monkeypatch.setattr(boosting.GBTClassificationModel, "load", None)
    actual, expected = (
        tree_permutation_importance(model, filter_split(rows, "test"), repeats=1)
        for model in (BoostedTrees.load(saved), trees)
    )
    assert_tables_equal(actual, expected, tolerance=0)
