"""Check every job that has an exact result against an independent DuckDB reference query."""

import pytest

from propensity.plans import (
    audits,
    audits_sql,
    encodings,
    encodings_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    profiles,
    profiles_sql,
    scores,
    scores_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
    words,
    words_sql,
)
from tests.comparison import assert_matches_sql
from tests.plan_rules import assert_scalable_plan

STATEMENTS = {
    features.delivery_basetable: features_sql.DELIVERY_BASETABLE,
    features.full_coverage_basetable: features_sql.FULL_COVERAGE_BASETABLE,
    features.business_features: features_sql.BUSINESS_FEATURES,
    features.checkin_features: features_sql.CHECKIN_FEATURES,
    features.tip_features: features_sql.TIP_FEATURES,
    features.review_features: features_sql.REVIEW_FEATURES,
    features.reviewer_features: features_sql.REVIEWER_FEATURES,
    features.yearly_activity_features: features_sql.YEARLY_ACTIVITY_FEATURES,
    features.delivery_labels: features_sql.DELIVERY_LABELS,
    features.checkins_in_period: features_sql.CHECKINS_IN_PERIOD,
    features.centered_reviews: features_sql.CENTERED_REVIEWS,
    features.reviews_with_reviewer: features_sql.REVIEWS_WITH_REVIEWER,
    profiles.source_profile: profiles_sql.SOURCE_PROFILE,
    profiles.business_completeness: profiles_sql.BUSINESS_COMPLETENESS,
    profiles.key_cardinalities: profiles_sql.KEY_CARDINALITIES,
    profiles.business_geo_density: profiles_sql.BUSINESS_GEO_DENSITY,
    profiles.category_count_stats: profiles_sql.CATEGORY_COUNT_STATS,
    profiles.top_categories: profiles_sql.TOP_CATEGORIES,
    profiles.frequent_first_categories: profiles_sql.FREQUENT_FIRST_CATEGORIES,
    profiles.most_reviewed_businesses: profiles_sql.MOST_REVIEWED_BUSINESSES,
    audits.basetable_join_counts: audits_sql.BASETABLE_JOIN_COUNTS,
    audits.activity_loss_audit: audits_sql.ACTIVITY_LOSS_AUDIT,
    audits.label_conflicts: audits_sql.LABEL_CONFLICTS,
    audits.observed_levels: audits_sql.OBSERVED_LEVELS,
    audits.unbucketed_categories: audits_sql.UNBUCKETED_CATEGORIES,
    audits.class_balance: audits_sql.CLASS_BALANCE,
    words.tip_top_terms: words_sql.TIP_TOP_TERMS,
    words.review_terms_by_label: words_sql.REVIEW_TERMS_BY_LABEL,
    words.business_text_features: words_sql.BUSINESS_TEXT_FEATURES,
    encodings.level_index: encodings_sql.LEVEL_INDEX,
    encodings.train_test_split: encodings_sql.TRAIN_TEST_SPLIT,
    encodings.encode_with_training_levels: encodings_sql.ENCODE_WITH_TRAINING_LEVELS,
    encodings.feature_vectors: encodings_sql.FEATURE_VECTORS,
    segments.delivery_share_by_category: segments_sql.DELIVERY_SHARE_BY_CATEGORY,
    segments.label_segment_profile: segments_sql.LABEL_SEGMENT_PROFILE,
    segments.category_flag_shares: segments_sql.CATEGORY_FLAG_SHARES,
    segments.feature_auc_ranking: segments_sql.FEATURE_AUC_RANKING,
    segments.feature_correlations: segments_sql.FEATURE_CORRELATIONS,
    scores.roc_curve: scores_sql.ROC_CURVE,
    scores.precision_recall_curve: scores_sql.PRECISION_RECALL_CURVE,
    scores.area_under_roc: scores_sql.AREA_UNDER_ROC,
    scores.class_metrics: scores_sql.CLASS_METRICS,
    scores.cumulative_gains: scores_sql.CUMULATIVE_GAINS,
    scores.lift_table: scores_sql.LIFT_TABLE,
    scores.metrics_by_state: scores_sql.METRICS_BY_STATE,
    ingest.ingest_business_files: ingest_sql.INGEST_BUSINESS_FILES,
    ingest.infer_feed_schemas: ingest_sql.INFER_FEED_SCHEMAS,
    ingest.discover_business_fields: ingest_sql.DISCOVER_BUSINESS_FIELDS,
    ingest.normalize_activity_dates: ingest_sql.NORMALIZE_ACTIVITY_DATES,
    ingest.validate_feed: ingest_sql.VALIDATE_FEED,
    updates.upsert_businesses: updates_sql.UPSERT_BUSINESSES,
    updates.upsert_reviews: updates_sql.UPSERT_REVIEWS,
    updates.refresh_basetable: updates_sql.REFRESH_BASETABLE,
    exports.export_predictions_json: exports_sql.EXPORTED_PREDICTIONS,
    exports.export_predictions_csv: exports_sql.EXPORTED_PREDICTIONS,
    streams.stream_checkin_features: features_sql.CHECKIN_FEATURES,
    streams.stream_review_features: features_sql.REVIEW_FEATURES,
    streams.stream_label_upsert: streams_sql.STREAM_LABEL_UPSERT,
    streams.stream_daily_activity: streams_sql.STREAM_DAILY_ACTIVITY,
}

each_job = pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)


@each_job
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), STATEMENTS[job], sample_dir)


@each_job
def test_matches_sql_on_edge_cases_with_large_table_plan(
    spark, odd_dir, as_if_large, checked_plans, job
):
    result = job(spark, odd_dir)
    assert_scalable_plan(result)
    assert_matches_sql(result, STATEMENTS[job], odd_dir)


@each_job
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), STATEMENTS[job], empty_dir)
