"""Test training, tuning and explainability on synthetic data with a known label distribution."""

import dataclasses
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from propensity.functions.levels import hash_bucket
from propensity.ml import tuning
from propensity.ml.classifiers import boosted_trees, logistic_regression, random_forest
from propensity.ml.encoding import Encoder
from propensity.ml.ensembles import fit_and_score
from propensity.ml.explain import (
    compute_linear_importance,
    compute_odds_ratios,
    compute_tree_importance,
)
from propensity.ml.training import Formula, Model, TrainingSet
from propensity.ml.tuning import CrossValidation, grid_search
from propensity.operators.evaluation import area_under_roc
from tests import brute_force
from tests.comparison import assert_same_rows

SCHEMA = "id int, y int, signal double, noise double, constant double, town string"
FORMULA = Formula("id", "y", ("signal", "noise", "constant"), ("town",))

ESTIMATORS = {
    "logistic": lambda: logistic_regression(regParam=0.01),
    "forest": lambda: random_forest(seed=1),
    "boosted": lambda: boosted_trees(seed=1, maxIter=3, maxDepth=2),
}


def _generate_synthetic_rows(seed, count):
    rng = random.Random(seed)
    for id_ in range(count):
        signal = rng.gauss(0, 1)
        label = int(rng.random() < 1 / (1 + math.exp(-3 * signal)))
        noise = rng.choice(
            [None, math.nan, math.inf, rng.gauss(0, 100), rng.gauss(0, 100)]
        )
        yield id_, label, signal, noise, 7.0, rng.choice(
            [None, "", "a", f"only in {seed}"]
        )


@pytest.fixture(scope="module")
def train(frame):
    return frame(_generate_synthetic_rows(seed=1, count=600), SCHEMA)


@pytest.fixture(scope="module")
def held_out(frame):
    return frame(_generate_synthetic_rows(seed=2, count=300), SCHEMA)


@pytest.fixture(scope="module")
def training(train):
    return TrainingSet(train, FORMULA)


@pytest.fixture(scope="module")
def models(training):
    return training.fit_all({name: make() for name, make in ESTIMATORS.items()})


@pytest.fixture(scope="module")
def validation(train):
    return CrossValidation(train, FORMULA, folds=2, seed=1)


def _collect_probabilities(model, df):
    return model.score(df).select("id", "probability").collect()


@pytest.mark.parametrize("name", ESTIMATORS)
def test_model_generalizes_to_held_out_data(models, held_out, name):
    scored = models[name].score(held_out).collect()
    assert len(scored) == 300
    assert all(row.prediction == (row.probability > 0.5) for row in scored)
    assert brute_force.auc((row.probability, row.y) for row in scored) > 0.85


def test_model_save_and_load_preserves_scores(spark, models, held_out, tmp_path):
    path = str(tmp_path / "model")
    models["forest"].save(path)
    loaded = Model.load(spark, path)
    assert _collect_probabilities(loaded, held_out) == _collect_probabilities(
        models["forest"], held_out
    )
    [spark_model] = PipelineModel.load(f"{path}/classifier").stages
    assert len(spark_model.trees) == len(models["forest"].classifier.trees)


def test_random_forest_is_independent_of_row_order(train, held_out, monkeypatch):
    monkeypatch.setattr("propensity.ml.training._MAX_PARTITION_ROWS", 200)
    shuffled_df = train.repartition(7).sortWithinPartitions("signal")
    datasets = [TrainingSet(df, FORMULA) for df in (train, shuffled_df)]
    assert [dataset.vectors.rdd.getNumPartitions() for dataset in datasets] == [3, 3]
    first, second = (
        _collect_probabilities(dataset.fit(random_forest(seed=1)), held_out)
        for dataset in datasets
    )
    assert first == second


def test_training_partition_count_is_configurable(spark, train):
    assert TrainingSet(train, FORMULA, partitions=5).vectors.rdd.getNumPartitions() == 5
    spark.conf.set("spark.propensity.fitPartitions", 3)
    try:
        assert TrainingSet(train, FORMULA).vectors.rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset("spark.propensity.fitPartitions")


def test_training_requires_labels_but_allows_single_class(train, held_out):
    with pytest.raises(ValueError, match="no labelled rows"):
        TrainingSet(train.replace([0, 1], None, "y"), FORMULA)
    single_class = TrainingSet(train.where("y = 0"), FORMULA)
    for model in single_class.fit_all(
        {name: make() for name, make in ESTIMATORS.items()}
    ).values():
        assert {row.prediction for row in model.score(held_out).collect()} == {0}


def test_feature_names_support_special_characters(train, held_out, models):
    renames = {
        "signal": "Food&Beverage share",
        "noise": "attributes.noise",
        "town": "owner's.town",
    }
    renamed_df = train.withColumnsRenamed(renames)
    training = TrainingSet(
        renamed_df, Formula.from_other_columns(renamed_df, "id", "y")
    )
    model = training.fit(ESTIMATORS["boosted"]())
    probabilities = _collect_probabilities(model, held_out.withColumnsRenamed(renames))
    assert probabilities == _collect_probabilities(models["boosted"], held_out)
    features = {row.feature for row in training.encoder.slots().collect()}
    assert {"Food&Beverage share", "owner's.town=a"} <= features


def test_tree_importances_rank_signal_first_and_sum_to_one(models, training):
    ranked = compute_tree_importance(models["forest"], training, k=100).collect()
    assert (ranked[0].feature, ranked[-1].feature) == ("signal", "constant")
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_linear_importances_use_standardized_coefficients(models, training, train):
    ranked = {
        row.feature: row
        for row in compute_linear_importance(models["logistic"], training).collect()
    }
    noise = np.nan_to_num([row.noise or 0.0 for row in train.collect()], posinf=0)
    assert ranked["signal"].rank == 1
    assert "constant" not in ranked
    assert ranked["noise"].std_dev == pytest.approx(noise.std(ddof=1))
    assert all(
        row.importance == abs(row.coefficient) * row.std_dev for row in ranked.values()
    )


def test_binary_feature_odds_ratio_matches_contingency_table(frame):
    df = frame(
        [(0, 0)] * 30 + [(0, 1)] * 10 + [(1, 0)] * 5 + [(1, 1)] * 20, "x int, y int"
    )
    ratios = dict(
        compute_odds_ratios(df, ["x"], "y").select("term", "odds_ratio").collect()
    )
    assert ratios == pytest.approx({"intercept": 1 / 3, "x": 12})
    null_ratios_df = compute_odds_ratios(df.limit(0), ["x"], "y")
    assert_same_rows(null_ratios_df, [("intercept", None, None), ("x", None, None)])


def test_truncated_boosted_model_matches_fit_with_fewer_iterations(training, held_out):
    estimators = [
        boosted_trees(seed=1, maxDepth=2, maxIter=max_iter) for max_iter in (2, 4, 1)
    ]
    encoded_df = training.encoder.transform(held_out)
    scored_df, probability_cols = fit_and_score(
        estimators, training.vectors, encoded_df
    )
    for estimator, probability_col in zip(estimators, probability_cols, strict=True):
        expected = _collect_probabilities(training.fit(estimator), held_out)
        assert_same_rows(scored_df.select("id", probability_col), expected)


def test_grid_search_forest_scores_match_independent_fits(validation, train, tmp_path):
    result = grid_search(
        random_forest(seed=1), {"numTrees": [3, 8]}, validation, str(tmp_path)
    )
    fold = hash_bucket("id", "fold-1", 2)
    splits = [
        (TrainingSet(train.where(fold != n), FORMULA), train.where(fold == n))
        for n in (0, 1)
    ]
    for params, mean_auc in result.scores:
        scored_dfs = [
            training.fit(random_forest(seed=1, **params)).score(df)
            for training, df in splits
        ]
        aucs = [
            brute_force.auc(df.select("probability", "y").collect())
            for df in scored_dfs
        ]
        assert mean_auc == pytest.approx(statistics.mean(aucs), abs=1e-9)


def test_each_row_is_scored_out_of_fold(validation, train):
    [scores_df] = validation.out_of_fold_scores({"boosted": ESTIMATORS["boosted"]()})
    fold_by_id = dict(scores_df.select("id", "fold").collect())
    assert len(fold_by_id) == scores_df.count() == 600
    assert statistics.mean(fold_by_id.values()) == pytest.approx(0.5, abs=0.06)

    in_fold = train["id"].isin([id_ for id_, fold in fold_by_id.items() if fold == 0])
    model = TrainingSet(train.where(~in_fold), FORMULA).fit(ESTIMATORS["boosted"]())
    expected = _collect_probabilities(model, train.where(in_fold))
    assert_same_rows(scores_df.where("fold = 0").select("id", "probability"), expected)


@pytest.fixture
def towns(frame, monkeypatch):
    """Build multi-partition CV folds whose label depends on `signal` and 6 of the 20 towns."""
    monkeypatch.setattr("propensity.ml.training._MAX_PARTITION_ROWS", 800)
    rng, rows = random.Random(3), []
    for id_ in range(3000):
        signal, town = rng.gauss(0, 1), rng.randrange(21)
        log_odds = signal / 2 + {1: 4, 2: -4, 3: 3, 4: -3, 5: 2, 6: -2}.get(town, 0)
        label = int(rng.random() < 1 / (1 + math.exp(-log_odds)))
        rows.append((id_, label, signal, None, 7.0, f"town {town}" if town else None))
    return CrossValidation(frame(rows, SCHEMA), FORMULA, folds=2, seed=1)


@pytest.fixture
def fitted_slots(monkeypatch):
    """Record the feature vector size used in each cross-validation fit."""
    vector_sizes = []

    def spy_fit_and_score(estimators, train_df, held_out_df):
        vector_sizes.append(train_df.first().features.size)
        return fit_and_score(estimators, train_df, held_out_df)

    monkeypatch.setattr(tuning, "fit_and_score", spy_fit_and_score)
    return vector_sizes


def test_boosted_cv_scores_match_for_paired_and_one_hot_encoding(towns, fitted_slots):
    estimator = boosted_trees(seed=1, maxIter=3, maxDepth=3)
    [scores_df] = towns.out_of_fold_scores({"boosted": estimator})
    assert fitted_slots == [3 + 11] * 2

    in_fold = hash_bucket("id", "fold-1", 2) == 0
    one_hot_model = TrainingSet(towns.rows.where(~in_fold), FORMULA).fit(estimator)
    used_town_slots = [
        slot for slot in one_hot_model.classifier.featureImportances.indices if slot > 3
    ]
    assert {slot % 2 for slot in used_town_slots} == {0, 1}
    expected = _collect_probabilities(one_hot_model, towns.rows.where(in_fold))
    assert_same_rows(scores_df.where("fold = 0").select("id", "probability"), expected)


@pytest.mark.parametrize(
    "make",
    [
        lambda: logistic_regression(maxIter=1),
        lambda: boosted_trees(seed=1, maxIter=1, maxDepth=1, maxBins=2),
        lambda: boosted_trees(
            seed=1, maxIter=1, maxDepth=1, featureSubsetStrategy="sqrt"
        ),
    ],
    ids=["linear", "one threshold", "some slots"],
)
def test_uses_one_hot_when_paired_encoding_would_change_model(
    towns, fitted_slots, make
):
    list(towns.out_of_fold_scores({"model": make()}))
    assert fitted_slots == [3 + 20] * 2


def test_encoder_save_and_load_preserves_paired_encoding(spark, training, tmp_path):
    dataclasses.replace(training.encoder, paired=True).save(str(tmp_path))
    slots_df = Encoder.load(spark, str(tmp_path)).slots()
    assert sorted(row.slot for row in slots_df.collect()) == [0, 1, 2, 3, 4, 4]


def test_grid_search_uses_compact_model_ids_and_refits_with_one_hot(
    towns, monkeypatch, tmp_path
):
    model_ids = set()

    def spy_area_under_roc(scores_df, *columns, by):
        model_ids.update(row.model for row in scores_df.collect())
        return area_under_roc(scores_df, *columns, by=by)

    monkeypatch.setattr(tuning, "area_under_roc", spy_area_under_roc)
    estimator = boosted_trees(seed=1, maxDepth=1)
    result = grid_search(estimator, {"maxIter": [1, 2]}, towns, str(tmp_path))
    assert model_ids == {"0", "1"}
    assert result.best == {"maxIter": 2}
    assert result.model.classifier.numFeatures == 3 + 20


def test_interrupted_grid_search_resumes_unfinished_candidates(
    validation, monkeypatch, tmp_path
):
    # Fit sequentially so the failure occurs exactly between two maxDepth values.
    validation = dataclasses.replace(validation, parallelism=1)
    grid, fitted_depths, failing_depth = {"maxIter": [1, 2], "maxDepth": [0, 2]}, [], 2

    def flaky_fit_and_score(estimators, *args):
        if estimators[0].getMaxDepth() == failing_depth:
            raise ConnectionError("the cluster is gone")
        fitted_depths.append(estimators[0].getMaxDepth())
        return fit_and_score(estimators, *args)

    monkeypatch.setattr(tuning, "fit_and_score", flaky_fit_and_score)
    with pytest.raises(ConnectionError):
        grid_search(boosted_trees(seed=1), grid, validation, str(tmp_path))
    assert fitted_depths == [0, 0]

    failing_depth = None
    resumed = grid_search(boosted_trees(seed=1), grid, validation, str(tmp_path))
    assert fitted_depths == [0, 0, 2, 2]
    assert [auc for params, auc in resumed.scores if params["maxDepth"] == 0] == [
        0.5,
        0.5,
    ]
    assert resumed.best == max(resumed.scores, key=lambda candidate: candidate[1])[0]
    assert resumed.model.classifier.getMaxDepth() == 2

    grid_search(
        boosted_trees(seed=1, stepSize=0.5),
        {"maxDepth": [0]},
        validation,
        str(tmp_path),
    )
    assert fitted_depths == [0, 0, 2, 2, 0, 0]


def test_fingerprint_changes_with_data_or_fold_count(train):
    def fingerprint(df, folds=2):
        return CrossValidation(df, FORMULA, folds, seed=1).fingerprint()

    assert fingerprint(train) == fingerprint(train.repartition(5))
    assert fingerprint(train) == fingerprint(
        train.withColumn("signal", train["signal"] + 1e-14)
    )
    changed_fingerprints = [
        fingerprint(train, folds=3),
        fingerprint(train.where("id > 0")),
        fingerprint(train.withColumn("y", 1 - train["y"])),
        fingerprint(train.withColumn("signal", train["signal"] * 2)),
    ]
    assert fingerprint(train) not in changed_fingerprints
    with pytest.raises(ValueError, match="at least 2"):
        fingerprint(train, folds=1)
