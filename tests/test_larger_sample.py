"""Model quality tests with thousands of training rows. Fitted models are shared across tests."""

import statistics

import pytest
from pyspark.sql.functions import col, desc, when

from propensity.delivery.basetable import NUMERIC_FEATURES
from propensity.delivery.experiment import CLASSIFIERS, Experiment
from propensity.delivery.features import CUTOFF
from propensity.delivery.labels import LABEL
from propensity.delivery.tables import Sources
from propensity.ml.explain import compute_tree_importance
from propensity.operators.evaluation import feature_aucs
from propensity.plans.models import top_prospects_by_city
from propensity.plans.tuning import boosted_grid_search, cross_validated_predictions
from tests import brute_force
from tests.comparison import assert_same_rows

FOOD = "category_food_beverage"


@pytest.fixture(scope="module")
def tables(spark, large_dir):
    """Yield the full-coverage basetable and experiment, patching Experiment so jobs reuse them."""
    full_df, experiment = Experiment.with_full_coverage(
        Sources.read(spark, large_dir), CUTOFF
    )
    assert experiment.training.size >= 5_000
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Experiment, "with_full_coverage", lambda *_: (full_df, experiment)
        )
        patch.setattr(Experiment, "read", lambda *_: experiment)
        yield full_df, experiment


@pytest.fixture(scope="module")
def experiment(tables):
    return tables[1]


@pytest.fixture(scope="module")
def models(experiment):
    return experiment.fit_all()


@pytest.fixture(scope="module")
def held_out(experiment, models):
    return experiment.predictions(models, ["test"])


def _auc(df, score_col="probability", label_col="label"):
    return brute_force.auc(df.select(score_col, label_col).collect())


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_model_outperforms_food_flag_baseline(experiment, held_out, name):
    assert _auc(held_out.where(col("model") == name)) > _auc(
        experiment.test, FOOD, LABEL
    )


def test_out_of_fold_predictions_and_tuned_model_outperform_baseline(
    spark, large_dir, experiment
):
    scores_df = cross_validated_predictions(spark, large_dir, folds=2)
    for name in CLASSIFIERS:
        assert _auc(scores_df.where(col("model") == name)) > _auc(
            experiment.train, FOOD, LABEL
        )
    best = boosted_grid_search(spark, large_dir, folds=2).where("is_best").first()
    assert best.test_auc > _auc(experiment.test, FOOD, LABEL)


def test_holdout_labels_do_not_leak_into_predictions(experiment, held_out):
    flipped_label = when(col("split") == "test", 1 - col(LABEL)).otherwise(col(LABEL))
    flipped_experiment = Experiment(experiment.rows.withColumn(LABEL, flipped_label))
    predictions_df = flipped_experiment.predictions(
        flipped_experiment.fit_all(), ["test"]
    )
    assert_same_rows(predictions_df.withColumn("label", 1 - col("label")), held_out)


def test_forest_top_features_include_strongest_univariate_feature(experiment, models):
    strongest = (
        feature_aucs(experiment.rows, NUMERIC_FEATURES, LABEL)
        .sort(desc("strength"))
        .first()
    )
    top_features = compute_tree_importance(
        models["forest"], experiment.training
    ).collect()
    assert strongest.feature in [row.feature for row in top_features]


def test_top_prospects_serve_food_more_often_than_all_prospects(
    spark, large_dir, tables
):
    prospects_df = tables[0].where(f"is_open = 1 AND {LABEL} IS DISTINCT FROM 1")
    food_flags = dict(prospects_df.select("business_id", FOOD).collect())
    top_prospect_flags = [
        food_flags[row.business_id]
        for row in top_prospects_by_city(spark, large_dir).collect()
    ]
    assert statistics.mean(top_prospect_flags) > statistics.mean(food_flags.values())
