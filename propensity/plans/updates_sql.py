"""DuckDB reference queries for the jobs in `updates`, written as full rebuilds."""

from propensity.plans.common_sql import (
    FEED_OBJECTS,
    FEED_REPORTS,
    FEED_REVIEWS,
    IS_WELL_FORMED,
)
from propensity.plans.features_sql import build_basetable_sql
from propensity.plans.ingest_sql import INGESTED_BUSINESSES


def _build_upsert_sql(table: str, key: str, changes: str, order_by: list[str]) -> str:
    order_clause = ", ".join(f"{column} DESC" for column in order_by)
    return f"""
        WITH winners AS (
            SELECT * EXCLUDE ({", ".join(order_by)}) FROM {changes} WHERE {key} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_clause}) = 1)
        SELECT *, 'kept' AS action FROM {table} WHERE {key} NOT IN (SELECT {key} FROM winners)
        UNION ALL
        SELECT *, if({key} IN (SELECT {key} FROM {table}), 'updated', 'inserted') FROM winners"""


UPSERT_BUSINESSES = _build_upsert_sql(
    "business", "business_id", INGESTED_BUSINESSES, ["received_at", "file_id", "place"]
)

UPSERT_REVIEWS = _build_upsert_sql(
    "review", "review_id", FEED_REVIEWS, ["received_at", "line_id"]
)

REFRESH_BASETABLE = build_basetable_sql(
    checkin=f"""(
        SELECT business_id, date FROM checkin UNION ALL
        SELECT record->>'business_id', record->>'date'
        FROM {FEED_OBJECTS} WHERE source = 'checkin' AND {IS_WELL_FORMED})""",
    tip=f"""(
        SELECT business_id, date, compliment_count FROM tip UNION ALL
        SELECT record->>'business_id', record->>'date',
               try_cast(record->>'compliment_count' AS BIGINT)
        FROM {FEED_OBJECTS} WHERE source = 'tip' AND {IS_WELL_FORMED})""",
    review=f"({UPSERT_REVIEWS})",
    lockdown=f"(SELECT business_id, delivery_or_takeout FROM lockdown UNION ALL {FEED_REPORTS})",
)
