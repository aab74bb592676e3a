"""Review aggregates that support incremental updates.

A new or updated review changes its author's mean rating, which affects the centered stars of every
business that author has reviewed. Updates are therefore computed from only the affected authors'
reviews, as deltas to each business's sums and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from propensity.delivery.features import REVIEW_MEANS, center_stars
from propensity.delivery.tables import KEY
from propensity.operators.incremental import (
    build_group_changelog,
    mean_from_totals,
    mean_delta_aggregates,
)
from propensity.operators.joins import find_hot_keys
from propensity.sources.scratch import checkpoint
from propensity.sources.store import AppendOnlyTable

RATING_COLUMNS = ("review_id", KEY, "user_id", "stars")
VOTE_COLUMNS = ("useful", "funny", "cool")

RATINGS_BY_AUTHOR = AppendOnlyTable("user_id", spread_by="review_id")


def find_hot_authors(reviews: DataFrame) -> DataFrame:
    """Find and checkpoint hot author keys, reused by the rating log and `compute_review_totals`."""
    return checkpoint(find_hot_keys(reviews, ["user_id"], mean_of="stars"))


def _aggregate_signed_reviews(
    signed_reviews: DataFrame, hot_authors: DataFrame | None = None
) -> DataFrame:
    centered_reviews = center_stars(
        signed_reviews, within=["sign"], hot=hot_authors
    ).where(isnotnull(KEY))
    agg_exprs = [
        expr
        for column in REVIEW_MEANS.values()
        for expr in mean_delta_aggregates(column, whole=column in VOTE_COLUMNS)
    ]
    return centered_reviews.groupBy(KEY).agg(
        F.sum("sign").alias("review_count_rev"), *agg_exprs
    )


def compute_review_totals(
    reviews: DataFrame, hot_authors: DataFrame | None = None
) -> DataFrame:
    """Compute totals per business. `reviews` must already be filtered to eligible reviews.

    Pass the result of `find_hot_authors` as `hot_authors` to avoid an extra scan.
    """
    signed_hot_authors = (
        None if hot_authors is None else hot_authors.withColumn("sign", lit(1))
    )
    return _aggregate_signed_reviews(
        reviews.withColumn("sign", lit(1)), signed_hot_authors
    )


def compute_review_total_deltas(
    unchanged_reviews: DataFrame,
    added_reviews: DataFrame,
    removed_reviews: DataFrame | None = None,
) -> DataFrame:
    """Compute the deltas to apply to the totals when reviews are added or removed.

    `unchanged_reviews` contains the affected authors' other reviews.
    """
    # Prune the vote columns of unchanged reviews, since their contributions cancel out.
    changelog_df = build_group_changelog(
        unchanged_reviews.select(*RATING_COLUMNS), added_reviews, removed_reviews
    )
    return _aggregate_signed_reviews(
        checkpoint(changelog_df.select(*RATING_COLUMNS, *VOTE_COLUMNS, "sign"))
    )


def with_review_means(totals: DataFrame) -> DataFrame:
    """Add or recompute the five review mean columns."""
    return totals.withColumns(
        {
            mean_column: mean_from_totals(source_column)
            for mean_column, source_column in REVIEW_MEANS.items()
        }
    )
