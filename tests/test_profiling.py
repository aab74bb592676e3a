"""Tests for profiling edge cases and the error bounds of approximate counts."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from propensity.delivery.categories import default_rules
from propensity.delivery.tables import read_table
from propensity.operators.profiling import (
    column_profile,
    completeness_profile,
    list_length_stats,
)
from propensity.operators.sketches import approx_distinct_counts, approx_frequent_items
from propensity.plans.profiles import approx_distinct_profile
from propensity.plans.words import approx_review_terms
from propensity.plans.words_sql import term_occurrences
from tests.comparison import assert_same_rows, connect


def test_nan_counts_as_value_in_profile_but_missing_in_completeness(frame):
    df = frame([(0.0,), (-0.0,), (math.nan,), (math.nan,), (None,)], "`a.b c` double")
    assert_same_rows(column_profile(df), [("a.b c", 5, 1, 2)])
    assert_same_rows(column_profile(df, count_null=True), [("a.b c", 5, 1, 3)])
    assert_same_rows(approx_distinct_counts(df), [("a.b c", 4, 2)])
    assert_same_rows(completeness_profile(df, 0.4), [("a.b c", 2, 3, 0.4, True)])


def test_distinct_counts_are_exact_for_long_and_nested_values(frame):
    stem = "x" * 10_000
    rows = [
        (stem + "a", ["a, b"]),
        (stem + "b", ["a", "b"]),
        (stem + "a", None),
        ("", ["a", "b"]),
    ]
    profile_df = column_profile(frame(rows, "text string, items array<string>"))
    assert_same_rows(profile_df, [("text", 4, 0, 3), ("items", 4, 1, 2)])


def test_median_is_interpolated_for_even_count(frame):
    df = frame([("",), ("a,b",), ("a,b,c",), ("a,,,,",), (None,)], "items string")
    assert_same_rows(list_length_stats(df, "items"), [(4, 5, 2.5)])


def test_default_category_rules_match_sample_table(spark, tiny_dir):
    assert_same_rows(
        default_rules(spark), read_table(spark, tiny_dir, "category_bucket")
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = approx_distinct_profile(spark, data_dir).collect()
    assert len(estimates) == 44
    with connect(data_dir) as connection:
        for table, column, value_count, estimate in estimates:
            sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
            [(expected_count, exact)] = connection.sql(sql).fetchall()
            assert value_count == expected_count
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def _assert_frequent_within_error(actual, exact: Counter, one_in: int):
    total = exact.total()
    assert {item for item, _, _ in actual} >= {
        i for i, n in exact.items() if n * one_in >= total
    }
    for item, estimate, reported_total in actual:
        assert 0 <= estimate - exact[item] <= total / one_in / 4
        assert reported_total == total


def test_frequent_items_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    # In each partition, the frequent items appear only after rare ones have filled the sketch.
    frequent_item_sql = "concat('é👍', int(1000 / (id % 997 + 1)))"
    item_expr = expr(f"if(id % 40000 < 20000, concat('rare', id), {frequent_item_sql})")
    items_df = spark.range(0, 200_000, numPartitions=5).select(item_expr.alias("item"))
    exact = Counter(dict(items_df.groupBy("item").count().collect()))
    actual = approx_frequent_items(items_df, "item", one_in=100).collect()
    assert any(estimate > exact[item] for item, estimate, _ in actual)
    _assert_frequent_within_error(actual, exact, one_in=100)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "broadcast_limit", [1_000, 0], ids=["few stop words", "many stop words"]
)
def test_approx_review_terms_within_error_bound(
    spark, request, monkeypatch, data, broadcast_limit
):
    monkeypatch.setattr(
        "propensity.operators.joins.BROADCAST_MAX_ROWS", broadcast_limit
    )
    data_dir = request.getfixturevalue(data)
    with connect(data_dir) as connection:
        sql = f"SELECT term, count(*) FROM {term_occurrences('review')} GROUP BY term"
        exact = Counter(dict(connection.sql(sql).fetchall()))
    _assert_frequent_within_error(
        approx_review_terms(spark, data_dir).collect(), exact, 1_000
    )
