"""Tests for correctness and partition balance of joins and group means on skewed keys."""

import pytest
from pyspark.sql.functions import avg, col, count_distinct, expr

from propensity.operators import joins
from tests.comparison import assert_same_rows
from tests.plan_rules import largest_partition_share, get_query_plan

ROWS = 18_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0 and a third have a null key."""
    key = expr("case id % 3 when 0 then 0 when 1 then id % 1000 end")
    return spark.range(ROWS).select(
        "id", key.alias("key"), (col("id") % 7).alias("value")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("doubled")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(
    facts, lookup, as_if_large, how
):
    unsalted_df = facts.join(lookup, "key", how)
    salted_df = joins.salted_join(facts, lookup, ["key"], spread_by="id", how=how)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        largest_partition_share(salted_df) < 0.25 < largest_partition_share(unsalted_df)
    )


def test_salt_count_is_proportional_to_key_frequency(spark, configure):
    configure("spark.sql.shuffle.partitions", 100)
    df = spark.range(20_510).selectExpr(
        "id", "if(id < 10, 0, if(id < 510, 1, 2)) AS key"
    )
    counts_df = (
        joins.with_salt(df, ["key"], "id")
        .groupBy("key")
        .agg(count_distinct(joins.SALT))
    )
    assert_same_rows(counts_df, [(0, 1), (1, 1), (2, 40)])


def test_salted_join_rejects_full_join_to_avoid_duplicate_lookup_rows(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(facts, lookup, ["key"], spread_by="id", how="full")


@pytest.mark.parametrize("limit", ["BROADCAST_MAX_ROWS", "BROADCAST_MAX_BYTES"])
def test_dimension_is_broadcast_only_within_size_limits(
    facts, lookup, monkeypatch, limit
):
    broadcast_df = joins.enrich_with_dimension(facts, lookup, ["key"], spread_by="id")
    monkeypatch.setattr(joins, limit, 899)
    shuffled_df = joins.enrich_with_dimension(facts, lookup, ["key"], spread_by="id")
    assert "_salt" not in get_query_plan(broadcast_df)
    assert "_salt" in get_query_plan(shuffled_df)
    assert_same_rows(broadcast_df, shuffled_df)


def test_attach_group_mean_is_exact_and_balances_partitions(facts, as_if_large):
    means_df = facts.groupBy("key").agg(avg("value").alias("mean"))
    expected = facts.join(means_df, "key", "left").select(*facts.columns, "mean")
    result = joins.attach_group_mean(facts, ["key"], "value", "mean", spread_by="id")
    assert_same_rows(result, expected)
    assert largest_partition_share(result) < 0.25


def test_filter_by_keys_broadcasts_only_small_key_sets(
    facts, lookup, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "BroadcastHashJoin" in get_query_plan(
        joins.filter_by_keys(facts, lookup, "key")
    )
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 899)
    assert "Broadcast" not in get_query_plan(joins.filter_by_keys(facts, lookup, "key"))


def test_key_filters_have_semi_and_anti_join_semantics(frame):
    df = frame([(1, "a"), (2, "b"), (5, "c")], "key int, note string")
    keys_df = frame([(2,), (2,), (9,), (None,)], "key int")
    assert_same_rows(joins.filter_by_keys(df, keys_df, "key"), [(2, "b")])
    assert_same_rows(
        joins.exclude_existing_keys(df, keys_df, "key"), [(1, "a"), (5, "c")]
    )
    assert joins.exclude_existing_keys(df.limit(0), keys_df, "key").isEmpty()
