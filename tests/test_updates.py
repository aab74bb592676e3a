"""Stored tables are consistent across split, reordered, replayed and interrupted input batches."""

import datetime as dt
import json
import math
import re

import pytest

from propensity.operators.incremental import merge_totals
from propensity.operators.upsert import as_initial_rows, resolve_upserts
from propensity.plans import ingest, ingest_sql, updates, updates_sql
from propensity.plans.features_sql import DELIVERY_BASETABLE
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.outages import Outage, failing_commits
from tests.plan_rules import get_query_plan


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """Two data directories, each with the same base tables and half the feed lines and files."""
    tables = odd_tables.build()
    return [
        odd_tables.write_tables(
            tmp_path_factory.mktemp("delivery"),
            tables
            | {
                name: tables[name][offset::2] for name in ("feed_line", "business_file")
            },
        )
        for offset in (1, 0)
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (updates.upsert_businesses, updates_sql.UPSERT_BUSINESSES),
        (updates.upsert_reviews, updates_sql.UPSERT_REVIEWS),
        (updates.refresh_basetable, updates_sql.REFRESH_BASETABLE),
    ],
    ids=["businesses", "reviews", "basetable"],
)
def test_incremental_runs_with_failure_match_full_run(
    spark, odd_dir, deliveries, tmp_path, job, sql
):
    first_batch_dir, second_batch_dir = deliveries
    state_dir = str(tmp_path)
    job(spark, first_batch_dir, state_dir)
    with failing_commits(), pytest.raises(Outage):
        job(spark, second_batch_dir, state_dir)
    assert_matches_sql(job(spark, first_batch_dir, state_dir), sql, first_batch_dir)
    assert_matches_sql(job(spark, second_batch_dir, state_dir), sql, odd_dir)
    assert_matches_sql(job(spark, odd_dir, state_dir), sql, odd_dir)


def test_upsert_writes_only_changed_rows(spark, odd_dir, tmp_path):
    merged_df = updates.upsert_reviews(spark, odd_dir, str(tmp_path))
    changed_count = merged_df.where("action != 'kept'").count()
    updates.upsert_reviews(spark, odd_dir, str(tmp_path))
    commits = sorted((tmp_path / "rows").iterdir())
    assert [spark.read.parquet(str(commit)).count() for commit in commits] == [
        600,
        changed_count,
        0,
    ]


def test_review_updates_add_and_remove_businesses_and_correct_nan(spark, tmp_path):
    date = "2019-06-01 12:00:00"
    received_at = dt.datetime(2020, 6, 1)

    def make_review(review_id, business_id, user_id, stars, **overrides):
        ids = {"review_id": review_id, "business_id": business_id, "user_id": user_id}
        return ids | {"stars": stars, "date": date} | overrides

    business_ids = ["leaves", "enters", "bystander", "healed"]
    base_rows = [
        {"business_id": business_id, "date": date} for business_id in business_ids
    ]
    tables = dict.fromkeys(["business", "checkin", "tip", "lockdown"], base_rows)
    tables["review"] = [
        make_review("r1", "leaves", "ann", 1.0),
        make_review("r2", "bystander", "ann", 3.0),
        make_review("r3", "healed", "bob", math.nan),
        make_review("r4", "healed", "bob", 2.0),
    ]
    review_updates = [
        make_review("r1", "leaves", "ann", 1.0, date="2018-01-01 12:00:00"),
        make_review("r5", "enters", "ann", 5.0),
        make_review("r3", "healed", "bob", 4.0),
    ]
    feed_lines = [
        {
            "line_id": n,
            "source": "review",
            "received_at": received_at,
            "payload": json.dumps(row),
        }
        for n, row in enumerate(review_updates)
    ]
    initial_dir = odd_tables.write_tables(tmp_path / "before", tables)
    updates_dir = odd_tables.write_tables(tmp_path / "after", {"feed_line": feed_lines})

    state_dir = str(tmp_path / "state")
    initial_df = updates.refresh_basetable(spark, initial_dir, state_dir)
    assert_matches_sql(initial_df, DELIVERY_BASETABLE, initial_dir)
    refreshed_df = updates.refresh_basetable(spark, updates_dir, state_dir)
    assert_same_rows(
        refreshed_df.select("business_id", "star_mean", "star_centered_mean"),
        [("enters", 5.0, 1.0), ("bystander", 3.0, -1.0), ("healed", 3.0, 0.0)],
    )


def test_refresh_avoids_redundant_snapshot_scans(
    spark, odd_dir, as_if_large, checked_plans, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        "tests.conftest.assert_scalable_plan",
        lambda df: plans.append(get_query_plan(df)),
    )
    updates.refresh_basetable(spark, odd_dir)
    scanned_tables = re.findall(
        r"Location: .*/after-[\d-]+/(\w+)/\d+-snapshot-", "".join(plans)
    )
    # One scan each for skewed author keys, the ratings log, the totals and the review updates.
    assert scanned_tables.count("reviews") == 4
    assert scanned_tables.count("ratings") == 1


def test_review_updates_handle_duplicate_ids_and_null_keys(
    spark, tmp_path, as_if_large
):
    date = "2019-06-01 12:00:00"
    received_at = dt.datetime(2020, 6, 1)

    def make_reviews(*rows):
        columns = ("review_id", "business_id", "user_id", "stars")
        return [dict(zip(columns, row), date=date) for row in rows]

    # These reviews are synthetic test data.
    base_rows = [{"business_id": business_id, "date": date} for business_id in "ab"]
    tables = dict.fromkeys(["business", "checkin", "tip", "lockdown"], base_rows)
    tables["review"] = 2 * make_reviews(("r1", "a", "ann", 1.0)) + make_reviews(
        ("r2", "b", "ann", 3.0), ("r3", None, None, None), ("r4", "a", None, 2.0)
    )
    review_updates = make_reviews(
        ("r1", "a", "ann", 5.0), ("r3", "b", None, 4.0), (None, "a", "ann", 1.0)
    )
    tables["feed_line"] = [
        {
            "line_id": n,
            "source": "review",
            "received_at": received_at,
            "payload": json.dumps(row),
        }
        for n, row in enumerate(2 * review_updates)
    ]
    refreshed_df = updates.refresh_basetable(
        spark, odd_tables.write_tables(tmp_path, tables)
    )
    assert_same_rows(
        refreshed_df.select(
            "business_id", "review_count_rev", "star_mean", "star_centered_mean"
        ),
        [("a", 3, 4.0, 2 / 3), ("b", 2, 3.5, -4 / 3)],
    )


def test_large_change_sets_merge_without_semi_join(frame, as_if_large):
    current_df = frame([(1, 5), (2, 5), (None, 5)], "key int, value int")
    changes_df = frame([(1, 7), (3, 7), (None, 7)], "key int, value int")
    totals_df = merge_totals(current_df, changes_df, "key")
    upserts_df = resolve_upserts(
        as_initial_rows(current_df), changes_df, "key", ["value"]
    )
    assert "LeftSemi" not in get_query_plan(totals_df) + get_query_plan(upserts_df)
    assert_same_rows(totals_df, [(1, 12), (3, 7), (None, 7)])
    assert_same_rows(upserts_df, [(1, 7, "updated"), (3, 7, "inserted")])


def test_large_integer_totals_correct_exactly_and_overflow_to_null(spark, tmp_path):
    event = {"business_id": "b", "date": "2019-06-01 12:00:00"}
    tables = dict.fromkeys(["business", "checkin", "lockdown"], [event])
    tables["review"] = [
        event | {"review_id": str(n), "useful": n} for n in (10**18, 7, 8)
    ]
    tables["tip"] = [event | {"compliment_count": 2**63 - 1}]
    corrected_review = tables["review"][0] | {"useful": 5}
    tables["feed_line"] = [
        {
            "line_id": n,
            "source": source,
            "received_at": dt.datetime(2020, 6, 1),
            "payload": payload,
        }
        for n, (source, record) in enumerate(
            [("review", corrected_review), ("tip", tables["tip"][0])]
        )
        for payload in [json.dumps(record)]
    ]
    refreshed_df = updates.refresh_basetable(
        spark, odd_tables.write_tables(tmp_path, tables)
    )
    totals_df = refreshed_df.select(
        "review_useful_mean", "tip_count", "tip_compliments_total"
    )
    assert_same_rows(totals_df, [(20 / 3, 2, None)])


def test_validation_stores_each_line_once(spark, odd_dir, deliveries, tmp_path):
    for data_dir in (deliveries[0], odd_dir, deliveries[1]):
        counts_df = ingest.validate_feed(spark, data_dir, str(tmp_path))
    assert_matches_sql(counts_df, ingest_sql.VALIDATE_FEED, odd_dir)

    lockdown_df = spark.read.parquet(str(tmp_path / "lockdown.parquet"))
    assert_same_rows(
        lockdown_df.select("delivery_or_takeout").distinct(), [("TRUE",), ("FALSE",)]
    )
    payloads = {
        line["line_id"]: line["payload"] for line in odd_tables.build()["feed_line"]
    }
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "quarantine.parquet")
    ).collect()
    assert all(row.payload == payloads[row.line_id] for row in quarantined_rows)
    expected_statuses = {"blank", "malformed", "missing_key", "bad_date", "bad_flag"}
    assert {row.status for row in quarantined_rows} == expected_statuses
