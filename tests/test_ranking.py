"""Check top-k and running totals against pure Python reference implementations."""

import itertools
import random

import pytest
from pyspark.sql.functions import desc

from propensity.operators.ranking import (
    number_rows,
    running_totals,
    top_rows,
    top_rows_per_group,
)
from tests.comparison import assert_same_rows
from tests.plan_rules import largest_partition_share, get_query_plan

SCHEMA = "group string, score int, id int, amount long"


@pytest.fixture(scope="module")
def rows():
    """Return skewed data where one group holds most rows and most of its scores are tied."""
    rng = random.Random(1)
    groups = ["big"] * 20 + [None, "small"]
    scores = [5] * 10 + list(range(10))
    data = [
        (rng.choice(groups), rng.choice(scores), i, rng.randint(-3, 9))
        for i in range(4_000)
    ]
    return [*data, ("single", 1, 4_000, 2)]


def _sort_by_score(rows):
    return sorted(rows, key=lambda row: (-row[1], row[2]))


def _sorted_groups(rows):
    return [
        _sort_by_score(row for row in rows if row[0] == group)
        for group in {row[0] for row in rows}
    ]


def test_running_totals_are_exact_and_distribute_skewed_group(frame, rows, as_if_large):
    expected = [
        (*row, running_total, sum(group_row[3] for group_row in group))
        for group in _sorted_groups(rows)
        for row, running_total in zip(
            group, itertools.accumulate(row[3] for row in group)
        )
    ]
    result = running_totals(
        frame(rows, SCHEMA), [desc("score"), "id"], ["amount"], by=["group"]
    )
    assert_same_rows(result, expected)
    assert largest_partition_share(result) < 0.2
    assert "SinglePartition" not in get_query_plan(result)


def test_number_rows_avoids_single_partition(frame, rows, as_if_large):
    result = number_rows(frame(rows, SCHEMA), [desc("score"), "id"], "number", start=0)
    assert_same_rows(
        result, [(*row, index) for index, row in enumerate(_sort_by_score(rows))]
    )
    assert "SinglePartition" not in get_query_plan(result)


def test_top_rows_applies_limit_per_partition_first(frame, rows):
    top_df = top_rows(frame(rows, SCHEMA).repartition(4), 7, [desc("score"), "id"])
    assert_same_rows(
        top_df,
        [(rank, *row) for rank, row in enumerate(_sort_by_score(rows)[:7], start=1)],
    )
    assert "TakeOrderedAndProject" in get_query_plan(top_df)


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_rows_per_group(frame, rows, as_if_large, k):
    expected = [
        (*row, rank)
        for group in _sorted_groups(rows)
        for rank, row in enumerate(group[:k], 1)
    ]
    top_df = top_rows_per_group(
        frame(rows, SCHEMA), ["group"], k, [desc("score"), "id"]
    )
    assert_same_rows(top_df, expected)
