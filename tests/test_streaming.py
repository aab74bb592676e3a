"""Test that streaming matches batch results regardless of arrival order, batch size or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from propensity.delivery.experiment import score_businesses
from propensity.delivery.scoring_kit import ScoringBundle
from propensity.delivery.tables import SCHEMAS, Sources
from propensity.plans import features_sql, streams, streams_sql
from propensity.plans.features import full_coverage_basetable
from propensity.plans.models import logistic_delivery_model
from propensity.sources.parquet import stream_parquet
from propensity.streaming.checkins import LiveCheckinFeatures
from propensity.streaming.reviews import LiveReviewFeatures
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.outages import failing_commits


def _simulate_file_arrivals(data_dir, table, num_files):
    """Write `table` in random row order, one file at a time, yielding `data_dir` after each."""
    tables = odd_tables.build()
    rows = tables.pop(table)
    for name, static_rows in tables.items():
        odd_tables.write_file(data_dir / f"{name}.parquet", name, static_rows)
    random.Random(0).shuffle(rows)
    for part in range(num_files):
        path = data_dir / f"{table}.parquet" / f"{part}.parquet"
        odd_tables.write_file(path, table, rows[part::num_files])
        yield str(data_dir)


def _run_with_commit_failures(spark, job, table, tmp_path):
    """Yield the data directory and the job result after each of three file arrivals.

    For the second and third files, inject a failure during the commit and then restart the job.
    """
    state_dir = str(tmp_path / "state")
    for data_dir, committed in zip(
        _simulate_file_arrivals(tmp_path / "data", table, 3), [None, True, False]
    ):
        if committed is not None:
            with failing_commits(committed), pytest.raises(
                StreamingQueryException, match="Outage"
            ):
                job(spark, data_dir, state_dir)
        yield data_dir, job(spark, data_dir, state_dir)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (streams.stream_checkin_features, "checkin", features_sql.CHECKIN_FEATURES),
        (streams.stream_review_features, "review", features_sql.REVIEW_FEATURES),
        (streams.stream_label_upsert, "feed_line", streams_sql.STREAM_LABEL_UPSERT),
        (streams.stream_daily_activity, "feed_line", streams_sql.STREAM_DAILY_ACTIVITY),
    ],
    ids=["check-ins", "reviews", "labels", "daily activity"],
)
def test_stream_matches_sql_after_each_file_arrival(spark, tmp_path, job, table, sql):
    for data_dir, result_df in _run_with_commit_failures(spark, job, table, tmp_path):
        assert_matches_sql(result_df, sql, data_dir)


def test_micro_batches_with_compaction_match_batch_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(LiveReviewFeatures, "compact_after", 2)
    *_, data_dir = _simulate_file_arrivals(tmp_path / "data", "review", 4)
    state_dir = tmp_path / "state"
    result_df = streams.stream_review_features(
        spark, data_dir, str(state_dir), files_per_batch=1
    )
    assert_matches_sql(result_df, features_sql.REVIEW_FEATURES, data_dir)
    assert any(state_dir.glob("*/ratings/*-snapshot-*"))


def test_source_directory_must_exist_but_can_be_empty(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    state_dir = str(tmp_path / "state")
    with pytest.raises(FileNotFoundError):
        streams.stream_review_features(spark, data_dir, state_dir)
    (tmp_path / "data" / "review.parquet").mkdir(parents=True)
    assert streams.stream_review_features(spark, data_dir, state_dir).isEmpty()

    next(_simulate_file_arrivals(tmp_path / "data", "review", 1))
    result_df = streams.stream_review_features(spark, data_dir, state_dir)
    assert_matches_sql(result_df, features_sql.REVIEW_FEATURES, data_dir)


def test_output_is_readable_between_micro_batches(spark, tmp_path):
    arrivals = _simulate_file_arrivals(tmp_path / "data", "checkin", 3)
    next(arrivals)
    data_dir = next(arrivals)
    table = LiveCheckinFeatures(spark, str(tmp_path / "state"))
    source_dir = f"{data_dir}/checkin.parquet"
    stream_df = stream_parquet(spark, source_dir, SCHEMAS["checkin"], files_per_batch=1)
    query = table.follow(stream_df, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_matches_sql(table.read(), features_sql.CHECKIN_FEATURES, data_dir)
        next(arrivals)
        query.processAllAvailable()
        assert_matches_sql(table.read(), features_sql.CHECKIN_FEATURES, data_dir)
    finally:
        query.stop()
    assert table.store.version == 3


def test_streaming_predictions_match_batch_scoring(spark, odd_dir, tmp_path):
    bundle = ScoringBundle.load_or_build(
        str(tmp_path / "state" / "kit"), Sources.read(spark, odd_dir)
    )
    runs = list(
        _run_with_commit_failures(
            spark, streams.stream_business_scoring, "business", tmp_path
        )
    )
    _, streamed_df = runs[-1]

    batch_df = score_businesses(bundle.model, full_coverage_basetable(spark, odd_dir))
    assert_same_rows(streamed_df, batch_df.select(*streamed_df.columns))
    held_out_df = logistic_delivery_model(spark, odd_dir).select(*streamed_df.columns)
    assert_same_rows(
        streamed_df.join(held_out_df, "business_id", "left_semi"), held_out_df
    )
