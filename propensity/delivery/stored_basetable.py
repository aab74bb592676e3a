"""A basetable updated incrementally from the feed, without a full rebuild from raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from propensity.delivery import features
from propensity.delivery.basetable import (
    filter_active_businesses,
    conform_to_basetable_schema,
)
from propensity.delivery.features import CUTOFF
from propensity.delivery.feed import LINE_ORDER, parse_feed, extract_source_records
from propensity.delivery.labels import LABEL, parse_label_reports
from propensity.delivery.review_totals import (
    RATING_COLUMNS,
    RATINGS_BY_AUTHOR,
    VOTE_COLUMNS,
    find_hot_authors,
    compute_review_total_deltas,
    compute_review_totals,
    with_review_means,
)
from propensity.delivery.tables import KEY, Sources
from propensity.functions.dates import parse_date
from propensity.operators.cleaning import Day
from propensity.operators.incremental import EXACT_SUM_TYPE, merge_totals
from propensity.operators.joins import join_on_key, exclude_existing_keys
from propensity.operators.upsert import as_initial_rows, resolve_upserts
from propensity.sources.frames import local_frame
from propensity.sources.scratch import checkpoint
from propensity.sources.store import KeyedTable, AppendOnlyTable, Store, WriteTable


class StoredBasetable:
    """The persisted basetable and its state for one cutoff. Four tables are committed together:

    ``basetable``
        One row per listed business, with its review totals. Businesses that are not yet eligible
        are included, since they may qualify later.
    ``reviews``
        Stars and votes of counted and edited reviews, so that an update can retract old values.
    ``ratings``
        A changelog of counted ratings by author, in which ``sign`` -1 retracts an earlier row.
    ``applied_lines``
        IDs of the feed lines already processed, so that none is applied twice.
    """

    def __init__(self, spark: SparkSession, base_dir: str, cutoff: Day = CUTOFF):
        tables = {
            "basetable": KeyedTable([KEY]),
            "reviews": KeyedTable(["review_id"]),
            "ratings": RATINGS_BY_AUTHOR,
            "applied_lines": AppendOnlyTable(),
        }
        self.store = Store(spark, f"{base_dir}/after-{cutoff}", tables)
        self._cutoff = cutoff

    def create_if_missing(self, sources: Sources) -> None:
        """Build and persist the basetable from `sources` if the store is empty."""
        if not self.store.is_empty:
            return
        business_features = features.business_features(
            sources.business, sources.category_bucket
        )
        recent_reviews = features.filter_recent_activity(sources.review, self._cutoff)
        counted_reviews = recent_reviews.select(
            *RATING_COLUMNS, *VOTE_COLUMNS, lit(True).alias("counted")
        )
        with self.store.commit() as write:
            reviews = write("reviews", as_initial_rows(counted_reviews, LINE_ORDER))
            hot_authors = find_hot_authors(reviews)
            write("ratings", _signed_ratings(reviews, 1), hot_authors)
            rollups = self._rollups(sources.checkin, sources.tip, sources.lockdown)
            joined = join_on_key(
                business_features,
                [*rollups, compute_review_totals(reviews, hot_authors)],
                KEY,
                "left",
            )
            write("basetable", with_review_means(joined))
            write("applied_lines", local_frame(self.store.spark, [], "line_id long"))

    def apply(self, feed: DataFrame) -> None:
        """Apply the well-formed lines of `feed`, skipping those already processed."""
        new_lines = exclude_existing_keys(
            feed, self.store.read("applied_lines"), "line_id"
        )
        lines = checkpoint(parse_feed(new_lines).drop("payload"))
        if lines.isEmpty():
            return
        basetable = self.store.read("basetable")
        reviews = self.store.read("reviews")
        is_recent = coalesce(
            parse_date("date") > lit(self._cutoff).cast("date"), lit(False)
        )
        edits = (
            extract_source_records(lines, "review")
            .withColumn("counted", is_recent)
            .drop("date", "text")
        )
        with self.store.commit() as write:
            write("applied_lines", lines.select("line_id"))
            rollups = self._rollups(
                *(
                    extract_source_records(lines, s)
                    for s in ("checkin", "tip", "lockdown")
                )
            )
            # Each full join reshuffles the intermediate result, so join the largest input last.
            rollups.append(self._apply_edits(reviews, edits, write))
            deltas = checkpoint(join_on_key(rollups[0], rollups[1:], KEY, "full"))
            updated = merge_totals(
                basetable, deltas, KEY, maxima=[LABEL], new_keys=False
            )
            write("basetable", with_review_means(updated))

    def read(self) -> DataFrame:
        """Return the stored rows of active businesses with at least one label report."""
        return conform_to_basetable_schema(
            filter_active_businesses(self.store.read("basetable")).where("reports > 0")
        )

    def _rollups(
        self, checkin: DataFrame, tip: DataFrame, lockdown: DataFrame
    ) -> list[DataFrame]:
        reports = parse_label_reports(lockdown).groupBy(KEY)
        tip = tip.withColumn(
            "compliment_count", col("compliment_count").cast(EXACT_SUM_TYPE)
        )
        return [
            features.checkin_features(checkin, self._cutoff),
            features.tip_features(tip, self._cutoff),
            reports.agg(count("*").alias("reports"), F.max(LABEL).alias(LABEL)),
        ]

    def _apply_edits(
        self, reviews: DataFrame, edits: DataFrame, write: WriteTable
    ) -> DataFrame:
        """Upsert the latest `edits`, log the ratings they add and retract, and return the deltas
        to the review totals."""
        value_columns = [*RATING_COLUMNS, *VOTE_COLUMNS, "counted"]
        upserts = checkpoint(
            resolve_upserts(reviews, edits, "review_id", LINE_ORDER, value_columns)
        )
        new_rows = write("reviews", upserts.select(*reviews.columns))
        old_rows = upserts.select(
            *[col(f"old_{name}").alias(name) for name in value_columns]
        )
        added = new_rows.select(*value_columns).where("counted")
        removed = old_rows.where("counted")
        rating_changes = write(
            "ratings", _signed_ratings(added, 1).union(_signed_ratings(removed, -1))
        )
        grouped_ratings = self.store.lookup("ratings", rating_changes).groupBy(
            *RATING_COLUMNS
        )
        current_ratings = grouped_ratings.agg(F.sum("sign").alias("sign")).where(
            "sign > 0"
        )
        unchanged_ratings = current_ratings.join(
            new_rows.select("review_id"), "review_id", "left_anti"
        )
        return compute_review_total_deltas(unchanged_ratings, added, removed)


def _signed_ratings(reviews: DataFrame, sign: int) -> DataFrame:
    return reviews.select(*RATING_COLUMNS, lit(sign).alias("sign"))
