"""Test forward selection against a brute-force reference that refits each candidate."""

import math

import numpy as np
import pytest

from propensity.ml.selection import forward_selection
from propensity.ml.training import Model
from propensity.plans.common_sql import NUMERIC_FEATURES, SPLIT
from propensity.plans.features_sql import DELIVERY_BASETABLE
from propensity.plans.tuning import forward_variable_selection
from tests import brute_force
from tests.comparison import assert_same_rows, connect


def _steps_by_brute_force(data_dir):
    sql = f"SELECT *, {SPLIT} AS split FROM ({DELIVERY_BASETABLE}) WHERE delivery_takeout >= 0"
    with connect(data_dir) as connection:
        pdf = connection.sql(sql).df()
    features_pdf = (
        pdf[NUMERIC_FEATURES].astype(float).replace([np.inf, -np.inf], 0).fillna(0)
    )
    labels = pdf.delivery_takeout.to_numpy(float)
    is_train = (pdf.split == "train").to_numpy()

    def fit(features):
        x = features_pdf[features].to_numpy()
        intercept, *weights = brute_force.logistic_coefficients(
            x[is_train], labels[is_train]
        )
        logits = intercept + x @ np.array(weights)
        deviance = 2 * (np.logaddexp(0, logits) - labels * logits)[is_train].sum()
        return deviance, *(
            brute_force.auc(zip(logits[mask], labels[mask]))
            for mask in (is_train, ~is_train)
        )

    selected, steps = [], [(None, *fit([]))]
    while True:
        candidates = [
            (name, *fit([*selected, name]))
            for name in NUMERIC_FEATURES
            if name not in selected
        ]
        best = min(candidates, key=lambda step: step[1])
        if best[1] >= steps[-1][1] - 2:
            return steps
        selected.append(best[0])
        steps.append(best)


def test_selection_steps_match_brute_force(spark, sample_dir, tmp_path):
    steps = sorted(
        forward_variable_selection(spark, sample_dir, model_dir=str(tmp_path)).collect()
    )
    features, deviances, *aucs = zip(*_steps_by_brute_force(sample_dir))
    assert [row[:2] for row in steps] == list(enumerate(features))
    assert [row.deviance for row in steps] == pytest.approx(deviances, rel=1e-8)
    assert np.allclose([row[3:] for row in steps], np.transpose(aucs), atol=1e-3)
    assert Model.load(spark, str(tmp_path)).encoder.numeric == list(features[1:])


def test_handles_constant_features_ties_and_perfect_separation(frame):
    rows = [(7.0, math.nan, n * 1e300, n, int(n > 10)) for n in range(20)] + [
        (0.0, 1.0, 0.0, 0, None)
    ]
    train_df = frame(
        rows, "constant double, missing double, huge double, small int, y int"
    )
    first, last = forward_selection(
        train_df, ["constant", "missing", "huge", "small"], "y"
    )
    assert first.deviance == pytest.approx(
        -2 * (9 * math.log(0.45) + 11 * math.log(0.55))
    )
    assert (last.feature, last.deviance) == ("huge", pytest.approx(0, abs=1e-6))


def test_empty_input_returns_intercept_only_step(spark, empty_dir):
    assert_same_rows(
        forward_variable_selection(spark, empty_dir), [(0, None, 0.0, None, None)]
    )


def test_intercept_only_model_predicts_base_rate(spark, frame, odd_dir, tmp_path):
    [step] = forward_variable_selection(spark, odd_dir, [], str(tmp_path)).collect()
    assert (step.train_auc, step.test_auc) == (0.5, 0.5)
    assert (
        0
        < Model.load(spark, str(tmp_path))
        .score(frame([(1,)], "id int"))
        .first()
        .probability
        < 1
    )
