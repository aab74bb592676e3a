"""DuckDB reference queries for the jobs in `audits`."""

from propensity.plans import features_sql
from propensity.plans.common_sql import (
    BUCKETED_BUSINESSES,
    KNOWN_LABELS,
    SPLIT,
    after_cutoff,
    parse_timestamp,
)

_STAGES = {
    **{
        table: f"FROM {table}"
        for table in ("business", "checkin", "tip", "review", "lockdown")
    },
    "business_features": features_sql.BUSINESS_FEATURES,
    "checkin_features": features_sql.CHECKIN_FEATURES,
    "tip_features": features_sql.TIP_FEATURES,
    "review_features": features_sql.REVIEW_FEATURES,
    "delivery_labels": features_sql.DELIVERY_LABELS,
    "delivery_basetable": features_sql.DELIVERY_BASETABLE,
}

BASETABLE_JOIN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS row_count,
               count(DISTINCT business_id) AS distinct_businesses FROM ({query})"""
    for stage, query in _STAGES.items()
)

ACTIVITY_LOSS_AUDIT = f"""
SELECT source,
       CASE WHEN business_id IS NULL THEN 'null_business'
            WHEN date IS NULL THEN 'null_date'
            WHEN {parse_timestamp("date")} IS NULL THEN 'bad_date'
            WHEN {parse_timestamp("date")} < TIMESTAMP '2019-01-01' THEN 'too_old'
            WHEN business_id NOT IN (SELECT business_id FROM business) THEN 'unlisted_business'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count, count(DISTINCT business_id) AS businesses
FROM (SELECT 'checkin' AS source, business_id, date FROM checkin
      UNION ALL SELECT 'tip', business_id, date FROM tip
      UNION ALL SELECT 'review', business_id, date FROM review)
GROUP BY 1, 2
"""

LABEL_CONFLICTS = """
SELECT *, reports - true_reports - false_reports AS unknown_reports,
       true_reports > 0 AND false_reports > 0 AS conflicting
FROM (SELECT business_id, count(*) AS reports,
             count(*) FILTER (delivery_or_takeout = 'TRUE') AS true_reports,
             count(*) FILTER (delivery_or_takeout = 'FALSE') AS false_reports
      FROM lockdown WHERE business_id IS NOT NULL GROUP BY business_id HAVING count(*) >= 2)
"""

OBSERVED_LEVELS = f"""
SELECT 'category' AS variable, bucket AS level FROM {BUCKETED_BUSINESSES}
UNION SELECT 'week_day', strftime(event_time, '%a') FROM {after_cutoff("checkin")}
UNION SELECT 'label', label::VARCHAR FROM {KNOWN_LABELS}
"""

CLASS_BALANCE = f"""
SELECT delivery_takeout, count(*) AS businesses, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER ({SPLIT} = 'train') AS train_businesses,
       count(*) FILTER ({SPLIT} = 'test') AS test_businesses
FROM ({features_sql.DELIVERY_BASETABLE}) GROUP BY delivery_takeout
"""

UNBUCKETED_CATEGORIES = f"""
SELECT string_split(categories, ',')[1] AS first_category, count(*) AS businesses,
       count(label) AS labelled, count(*) FILTER (label = 1) AS delivering,
       avg(label) AS delivery_share
FROM {BUCKETED_BUSINESSES} LEFT JOIN {KNOWN_LABELS} USING (business_id)
WHERE bucket = 'other' AND categories IS NOT NULL GROUP BY 1 HAVING count(*) >= 5
"""
