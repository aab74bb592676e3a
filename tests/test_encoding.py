"""Tests for feature encoding."""

import math

import pytest

from propensity.ml.encoding import Encoder
from propensity.ml.training import Formula
from propensity.plans.encodings import encode_with_training_levels, feature_vectors
from propensity.plans.encodings_sql import ENCODE_WITH_TRAINING_LEVELS, FEATURE_VECTORS
from propensity.plans.explanations import logistic_feature_importance
from tests import odd_tables
from tests.comparison import assert_matches_sql

SCHEMA = "x double, n int, city string, state string"


@pytest.fixture(scope="module")
def training_rows(frame):
    cities = ["b", "b", "", "😀", "Ａ", None]
    return frame([(1.0, 1, city, None) for city in cities], SCHEMA)


@pytest.fixture(scope="module")
def many_cities_dir(tmp_path_factory):
    """Write 150,000 single-business cities and one large city where every business delivers."""
    cities = [f"town {index}" for index in range(150_000)] + ["Metropolis"] * 3_000
    rows = [
        {
            "business_id": str(index),
            "review_id": str(index),
            "city": city,
            "date": "2019-06-01 12:00:00",
            "delivery_or_takeout": "TRUE" if city == "Metropolis" else "FALSE",
        }
        for index, city in enumerate(cities)
    ]
    tables = dict.fromkeys(["business", "checkin", "tip", "review", "lockdown"], rows)
    return odd_tables.write_tables(tmp_path_factory.mktemp("cities"), tables)


def _features(encoded_df):
    return sorted(row.features.toArray().tolist() for row in encoded_df.collect())


def _slot_names(slots_df):
    return [row.feature for row in sorted(slots_df.collect())]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_transform_uses_training_levels(
    frame, training_rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "propensity.operators.joins.BROADCAST_MAX_ROWS", broadcast_limit
    )
    encoder = Encoder.fit(training_rows, ["x", "n"], ["city", "state"])
    rows = [
        (math.nan, None, "", "AZ"),
        (2.5, 3, "unseen", None),
        (-math.inf, 0, None, ""),
    ]
    new_df = frame(rows, SCHEMA)
    encoded_df = encoder.transform(new_df)
    assert encoder.small == bool(broadcast_limit)
    assert encoded_df.columns == [*new_df.columns, "features"]
    assert _slot_names(encoder.slots()) == [
        "x",
        "n",
        "city=b",
        "city=",
        "city=Ａ",
        "city=😀",
    ]
    assert _features(encoded_df) == [[0] * 6, [0, 0, 0, 1, 0, 0], [2.5, 3, 0, 0, 0, 0]]


def test_drop_last_uses_last_level_as_reference(training_rows):
    encoder = Encoder.fit(training_rows, [], ["city"], drop_last=True)
    assert _slot_names(encoder.slots()) == ["city=b", "city=", "city=Ａ"]
    assert _features(encoder.transform(training_rows.where("city = '😀'"))) == [
        [0, 0, 0]
    ]


def test_high_cardinality_slots_match_sql(spark, many_cities_dir):
    one_hot_df = encode_with_training_levels(spark, many_cities_dir)
    assert_matches_sql(one_hot_df, ENCODE_WITH_TRAINING_LEVELS, many_cities_dir)
    city_slots_df = feature_vectors(spark, many_cities_dir).where("slot >= 25")
    assert_matches_sql(
        city_slots_df, f"FROM ({FEATURE_VECTORS}) WHERE slot >= 25", many_cities_dir
    )


def test_feature_importance_resolves_names_at_high_cardinality(spark, many_cities_dir):
    first, second = (
        logistic_feature_importance(spark, many_cities_dir, k=2).sort("rank").collect()
    )
    assert first.feature == "city=Metropolis"
    assert second.feature.startswith("city=town ")


def test_formula_infers_features_excluding_key_and_label(frame):
    df = frame([], f"id long, y int, {SCHEMA}, day date")
    formula = Formula.from_other_columns(df, "id", "y", exclude=["day"])
    assert formula == Formula("id", "y", ("x", "n"), ("city", "state"))
    with pytest.raises(ValueError, match="day"):
        Formula.from_other_columns(df, "id", "y")


def test_feature_vectors_are_written_with_slot_names(spark, odd_dir, tmp_path):
    slots = feature_vectors(spark, odd_dir, str(tmp_path)).collect()
    written_df = spark.read.parquet(str(tmp_path / "vectors"))
    names = _slot_names(spark.read.parquet(str(tmp_path / "slots")))
    vectors = dict(written_df.select("business_id", "features").collect())
    for row in slots:
        assert (names[row.slot], vectors[row.business_id][row.slot]) == (
            row.feature,
            row.value,
        )


def test_one_hot_vectors_and_encoder_are_saved(spark, frame, odd_dir, tmp_path):
    slots_df = encode_with_training_levels(spark, odd_dir, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / "vectors"))
    for row in slots_df.join(written_df, "business_id").collect():
        expected = [float(slot == row.state_slot) for slot in range(row.state_size)]
        assert row.state_vector.toArray().tolist() == expected

    new_df = frame([("😀", "a new state")], "city string, state string")
    encoded = Encoder.load(spark, str(tmp_path / "encoder")).one_hot(new_df).first()
    assert encoded.city_vector == written_df.where("city = '😀'").first().city_vector
    assert (encoded.city_vector.numNonzeros(), encoded.state_vector.numNonzeros()) == (
        1,
        0,
    )
