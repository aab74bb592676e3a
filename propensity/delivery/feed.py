"""Parse incremental feeds: JSON lines of activity and reports, and JSON files of businesses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, posexplode, struct, trim, when

from propensity.delivery.tables import JSON_FIELDS, KEY, SCHEMAS
from propensity.functions.dates import parse_timestamp
from propensity.functions.levels import flag_to_int
from propensity.functions.strict_json import parse_document, parse_object
from propensity.operators.columns import with_column_once

FEED_SOURCES = ("checkin", "tip", "review", "lockdown")

# Sort columns that determine the latest record, in order of precedence.
LINE_ORDER = {"received_at": "timestamp_ntz", "line_id": "long"}
FILE_ORDER = {"received_at": "timestamp_ntz", "file_id": "long", "position": "int"}


def parse_feed(feed: DataFrame, sources: Sequence[str] = FEED_SOURCES) -> DataFrame:
    """Filter the feed to `sources` and parse each line once, adding a struct column per source.

    The column matching a line's source contains its parsed record, or null if it is malformed.
    """
    source = col("source")
    record_exprs = [
        when(source == name, parse_object("payload", SCHEMAS[name], JSON_FIELDS)).alias(
            name
        )
        for name in sources
    ]
    parsed_df = with_column_once(
        feed.where(source.isin(*sources)), "records", struct(*record_exprs)
    )
    return parsed_df.select(*feed.columns, "records.*")


def extract_source_records(parsed_feed: DataFrame, source: str) -> DataFrame:
    """Return the well-formed records for `source`, with the `LINE_ORDER` columns appended."""
    return parsed_feed.where(isnotnull(source)).select(f"{source}.*", *LINE_ORDER)


def parse_source_records(feed: DataFrame, source: str) -> DataFrame:
    """Parse a single source from a raw feed and apply `extract_source_records`."""
    return extract_source_records(parse_feed(feed, [source]), source)


def _record_status(source: str) -> Column:
    record = col(source)
    is_missing_key = isnull(record[KEY])
    if source == "review":
        is_missing_key |= isnull(record["review_id"])
    status = when(isnull(record), "malformed").when(is_missing_key, "missing_key")
    if source == "lockdown":
        status = status.when(
            isnull(flag_to_int(record["delivery_or_takeout"])), "bad_flag"
        )
    else:
        status = status.when(isnull(parse_timestamp(record["date"])), "bad_date")
    return status.otherwise("ok")


def with_status(parsed_feed: DataFrame) -> DataFrame:
    """Add each line's validation ``status``: the first match among ``blank``, ``malformed``,
    ``missing_key``, ``bad_date``, ``bad_flag`` and ``ok``."""
    status = when(trim("payload") == "", "blank")
    for source in FEED_SOURCES:
        status = status.when(col("source") == source, _record_status(source))
    return parsed_feed.withColumn("status", status)


def parse_business_file(body_column: str) -> Column:
    """Parse a file's text into an array of businesses, or null if any part is malformed."""
    return parse_document(body_column, SCHEMAS["business"], JSON_FIELDS)


def extract_business_changes(business_file: DataFrame) -> DataFrame:
    """Explode well-formed files into business records, with the `FILE_ORDER` columns appended."""
    businesses = posexplode(parse_business_file("body")).alias("position", "business")
    return business_file.select("*", businesses).select("business.*", *FILE_ORDER)
