"""Tests for renaming, casting, indicator columns, date filters, deduplication and splits."""

import datetime as dt
from collections import Counter

import pytest

from propensity.operators import columns
from propensity.operators.cleaning import assign_split, dedupe_by_key, filter_period
from propensity.plans.encodings import discovered_level_indicators, train_test_split
from propensity.plans.features import checkins_in_period, delivery_basetable
from propensity.plans.features_sql import CHECKINS_IN_PERIOD, DELIVERY_BASETABLE
from tests.comparison import assert_matches_sql, assert_same_rows


def test_strip_column_prefix_preserves_unprefixed_names(frame):
    df = frame([], "`attributes.wifi` string, `my attributes.x` string")
    assert columns.strip_column_prefix(df, "attributes.").columns == [
        "wifi",
        "my attributes.x",
    ]


def test_strip_column_prefix_raises_on_name_collision(frame):
    with pytest.raises(ValueError, match="name"):
        columns.strip_column_prefix(
            frame([], "`attributes.Name` int, name int"), "attributes."
        )


def test_select_and_cast_handle_special_column_names_and_invalid_values(frame):
    raw_df = frame(
        [("1", 2**31, 0), ("maybe", 5, 0)], "`a or b` string, `x.y` long, dropped int"
    )
    cast_df = columns.cast_columns(raw_df, {"a or b": "int", "x.y": "int"})
    renamed_df = columns.select_columns(cast_df, {"a or b": "flag", "x.y": "size"})
    assert [row.asDict() for row in renamed_df.collect()] == [
        {"flag": 1, "size": None},
        {"flag": None, "size": 5},
    ]


def test_each_discovered_level_gets_unique_indicator_column(spark, odd_dir):
    encoded_df = discovered_level_indicators(spark, odd_dir)
    levels = {field.name: field.metadata["level"] for field in encoded_df.schema[2:]}
    assert levels == {
        "state_": "",
        "state_AZ": "AZ",
        "state_N_V": "N.V",
        "state_NV": "NV",
        "state_az_2": "az",
    }
    rows = encoded_df.collect()
    assert any(row.state is None for row in rows)
    assert all(
        row[name] == (row.state == level)
        for row in rows
        for name, level in levels.items()
    )


def test_indicator_columns_uses_explicit_levels(frame):
    result = columns.indicator_columns(
        frame([("b",), ("c",)], "x string"), "x", ["a", "b"], "is_"
    )
    assert result.columns == ["x", "is_a", "is_b"]
    assert_same_rows(result, [("b", 0, 1), ("c", 0, 0)])


def test_indicator_columns_enforces_configurable_max_levels(spark):
    ids_df = spark.range(2_100)
    with pytest.raises(ValueError, match="Raise max_levels"):
        columns.indicator_columns(ids_df, "id")
    encoded_df = columns.indicator_columns(ids_df, "id", max_levels=2_100)
    assert encoded_df.where("id = 2099").first()[1:] == (0,) * 2_099 + (1,)


def test_filter_period_supports_custom_date_formats(frame):
    dates = [
        "01/01/2019",
        "2019-01-31T23:59:59",
        "31/12/2018",
        "01/02/2019",
        "2019-01-15 00:00:00",
    ]
    df = frame([(date,) for date in dates], "date string")
    formats = ["dd/MM/yyyy", "yyyy-MM-dd'T'HH:mm:ss"]
    filtered_df = filter_period(
        df, "date", after="2018-12-31", until="2019-01-31", fmt=formats
    )
    assert [row.date for row in filtered_df.collect()] == dates[:2]


def test_filter_period_excludes_start_date_and_includes_end_date(frame):
    included = [" 2019-01-01 00:00:00", "2019-01-31 23:59:59 "]
    excluded = ["2018-12-31 23:59:59", "2019-02-01 00:00:00", "2019-01-15", None]
    df = frame([(date,) for date in included + excluded], "date string")
    filtered_df = filter_period(
        df, "date", after="2018-12-31", until=dt.date(2019, 1, 31)
    )
    assert [row.date for row in filtered_df.collect()] == included


@pytest.mark.parametrize("data_type", ["date", "timestamp", "timestamp_ntz"])
def test_filter_period_supports_date_and_timestamp_types(frame, data_type):
    times = [
        "2018-12-31 23:59:59.9",
        "2019-01-01",
        "2019-01-31 23:59:59.9",
        "2019-02-01",
        None,
    ]
    df = columns.cast_columns(
        frame(enumerate(times), "id int, time string"), {"time": data_type}
    )
    filtered_df = filter_period(df, "time", after="2018-12-31", until="2019-01-31")
    assert [(row.id, row.event_time.day) for row in filtered_df.collect()] == [
        (1, 1),
        (2, 31),
    ]


def test_jobs_respect_date_parameters(spark, odd_dir):
    def replace_dates(sql):
        return sql.replace("2018-12-31", "2019-03-09").replace(
            "2019-12-31", "2019-11-03"
        )

    checkins_df = checkins_in_period(
        spark, odd_dir, after="2019-03-09", until="2019-11-03"
    )
    assert_matches_sql(checkins_df, replace_dates(CHECKINS_IN_PERIOD), odd_dir)
    basetable_df = delivery_basetable(spark, odd_dir, cutoff=dt.date(2019, 3, 9))
    assert_matches_sql(basetable_df, replace_dates(DELIVERY_BASETABLE), odd_dir)


def test_dedupe_by_key_keeps_highest_ranked_row_intact(frame):
    rows = [
        (1, "a", 5, "x"),
        (2, "a", None, None),
        (None, "a", 9, "y"),
        (None, "b", None, "z"),
    ]
    df = frame(
        rows + [(0, None, 0, "no key")] * 2,
        "major int, key string, minor int, note string",
    )
    deduped_df = dedupe_by_key(df, ["key"], ["major", "minor"])
    assert_same_rows(deduped_df, [rows[1], rows[3], (0, None, 0, "no key")])


@pytest.mark.parametrize(
    "weights", [{"a": 7, "b": 3}, {"a": 1 / 3, "b": 0, "c": 2 / 3}, {"a": 1}]
)
def test_assign_split_respects_weights_regardless_of_partitioning(spark, weights):
    keys_df = spark.range(20_000)
    splits = dict(assign_split(keys_df, "id", weights, seed=1).collect())
    assert splits == dict(
        assign_split(keys_df.repartition(5), "id", weights, seed=1).collect()
    )
    counts = Counter(splits.values())
    for name, weight in weights.items():
        assert counts[name] / 20_000 == pytest.approx(
            weight / sum(weights.values()), rel=0.04
        )


def test_train_test_split_accepts_weights_and_seed(spark, odd_dir):
    default_splits = dict(train_test_split(spark, odd_dir).collect())
    assert (
        dict(train_test_split(spark, odd_dir, weights=(70, 30)).collect())
        == default_splits
    )
    assert dict(train_test_split(spark, odd_dir, seed=5).collect()) != default_splits
    with pytest.raises(ValueError, match="Weights"):
        train_test_split(spark, odd_dir, weights=(1, -1))
