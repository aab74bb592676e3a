"""Streaming metrics for the raw feed's daily volume and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.types import StringType, StructField, StructType

from propensity.delivery.features import filter_recent_activity
from propensity.functions.strict_json import parse_object
from propensity.operators.columns import with_column_once
from propensity.sources.store import KeyedTable
from propensity.streaming.live_table import LiveAggregate

# Parse only the date, so a record is counted even if another field has the wrong type.
_DATE_ONLY = StructType([StructField("date", StringType())])
_IS_LATE = "received_at > event_time + interval 24 hours"


class LiveDailyActivity(LiveAggregate):
    """Total and late record counts per source and event day, from a stream of feed records.

    A late record updates the counts for its event day. State is one entry per source and day.
    """

    tables = {"groups": KeyedTable(["source", "event_day"])}

    def prepare(self, stream: DataFrame) -> DataFrame:
        activity = stream.where(col("source").isin("checkin", "tip", "review"))
        parsed = with_column_once(
            activity, "date", parse_object("payload", _DATE_ONLY)["date"]
        )
        return (
            filter_recent_activity(parsed)
            .groupBy("source", col("event_time").cast("date").alias("event_day"))
            .agg(
                count("*").alias("line_count"),
                count_if(expr(_IS_LATE)).alias("late_count"),
            )
        )
