"""DuckDB reference queries for the final output tables of the jobs in `streams`.

The check-in and review stream outputs must match the corresponding batch queries in `features_sql`.
"""

from propensity.plans.common_sql import FEED_OBJECTS, FEED_REPORTS, after_cutoff
from propensity.plans.features_sql import build_labels_sql

_ALL_REPORTS = (
    f"(SELECT business_id, delivery_or_takeout FROM lockdown UNION ALL {FEED_REPORTS})"
)

STREAM_LABEL_UPSERT = f"""
SELECT later.*,
       CASE WHEN earlier.business_id IS NULL THEN 'inserted'
            WHEN earlier.delivery_takeout IS DISTINCT FROM later.delivery_takeout THEN 'updated'
            ELSE 'kept' END AS action
FROM ({build_labels_sql(_ALL_REPORTS)}) later
LEFT JOIN ({build_labels_sql("lockdown")}) earlier ON later.business_id = earlier.business_id
"""

_DATED_LINES = f"""(
    SELECT source, received_at, record->>'date' AS date
    FROM {FEED_OBJECTS} WHERE source IN ('checkin', 'tip', 'review')
)"""

STREAM_DAILY_ACTIVITY = f"""
SELECT source, event_time::DATE AS event_day, count(*) AS line_count,
       count(*) FILTER (received_at > event_time + INTERVAL 24 HOURS) AS late_count
FROM {after_cutoff(_DATED_LINES)} GROUP BY 1, 2
"""
