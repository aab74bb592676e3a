"""Tests for the scans and shuffles in the basetable query plan, which drive its cost at scale."""

import re

import pytest

from propensity.plans import features, words
from tests.plan_rules import get_query_plan


@pytest.fixture
def basetable_plan(spark, tiny_dir):
    return get_query_plan(features.delivery_basetable(spark, tiny_dir))


def test_text_and_unused_columns_are_pruned(basetable_plan):
    read_cols = set(
        re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", basetable_plan)))
    )
    assert {"business_id", "date", "stars"} <= read_cols
    assert read_cols.isdisjoint(
        {"text", "name", "latitude", "banner", "attributes_wifi"}
    )


def test_cutoff_filter_is_pushed_down_to_all_activity_scans(basetable_plan):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*\bdate:", basetable_plan
    )
    assert len(pushed_filters) == 4
    assert all(
        "GreaterThanOrEqual(date,2019-01-01)" in filters for filters in pushed_filters
    )


def test_each_table_is_shuffled_by_business_only_once(basetable_plan):
    leading_partition_keys = re.findall(
        r"Arguments: hashpartitioning\((\w+)#", basetable_plan
    )
    assert leading_partition_keys.count("business_id") == 5


def test_only_category_rules_and_hot_reviewer_keys_are_broadcast(basetable_plan):
    assert (
        len(re.findall(r"^\(\d+\) BroadcastExchange", basetable_plan, re.MULTILINE))
        == 2
    )


def test_date_is_parsed_once_per_row(spark, tiny_dir):
    assert (
        get_query_plan(features.checkins_in_period(spark, tiny_dir)).count("RLIKE") == 1
    )


def test_terms_are_aggregated_before_stop_word_shuffle_join(
    spark, tiny_dir, as_if_large
):
    top_down_plan = get_query_plan(words.tip_top_terms(spark, tiny_dir), "simple")
    assert top_down_plan.index("SortMergeJoin") < top_down_plan.index("partial_count")


def test_broadcast_stop_words_are_removed_before_aggregation(spark, tiny_dir):
    top_down_plan = get_query_plan(words.tip_top_terms(spark, tiny_dir), "simple")
    assert top_down_plan.index("partial_count") < top_down_plan.index(
        "BroadcastHashJoin"
    )
