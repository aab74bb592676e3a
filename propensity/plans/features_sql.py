"""DuckDB reference queries for the jobs in `features`."""

from propensity.plans.common_sql import (
    BUCKETED_BUSINESSES,
    LABEL_FROM_REPORTS,
    after_cutoff,
    with_event_time,
)

_WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
_CHECKIN_COUNTS = ("count_checkin", *(f"checkin_{day}" for day in _WEEKDAYS))
_PROFILE = ("review_count", "useful", "funny", "cool", "fans", "average_stars")

BUSINESS_FEATURES = f"""
SELECT business_id, coalesce(city, 'unknown') AS city, state, stars,
       review_count AS review_count_bus, is_open,
       (bucket = 'Food&Beverage')::INT AS category_food_beverage,
       (bucket = 'Beauty and lifestyle')::INT AS category_beauty_lifestyle,
       (bucket = 'Nightlife')::INT AS category_nightlife,
       (bucket = 'Services and appliances')::INT AS category_services_appliances,
       (bucket = 'Health')::INT AS category_health,
       (bucket = 'other')::INT AS category_other
FROM {BUCKETED_BUSINESSES}
"""


def _checkin_features_sql(checkin: str) -> str:
    weekday_counts = ", ".join(
        f"count(*) FILTER (isodow(event_time) = {iso_weekday}) AS checkin_{day}"
        for iso_weekday, day in enumerate(_WEEKDAYS, start=1)
    )
    return f"""
        SELECT business_id, count(*) AS count_checkin, {weekday_counts}
        FROM {after_cutoff(checkin)} WHERE business_id IS NOT NULL GROUP BY business_id"""


def _tip_features_sql(tip: str) -> str:
    return f"""
        SELECT business_id, count(*) AS tip_count,
               try_cast(sum(compliment_count) AS BIGINT) AS tip_compliments_total
        FROM {after_cutoff(tip)} WHERE business_id IS NOT NULL GROUP BY business_id"""


def _with_centered_stars(reviews: str, author: str = "user_id") -> str:
    return f"""(
        SELECT *, stars - user_star_mean AS star_centered FROM (
            SELECT *, CASE WHEN user_id IS NOT NULL
                           THEN avg(stars) OVER (PARTITION BY {author}) END AS user_star_mean
            FROM {reviews}))"""


def _review_features_sql(review: str) -> str:
    return f"""
        SELECT business_id, count(*) AS review_count_rev, avg(stars) AS star_mean,
               avg(star_centered) AS star_centered_mean, avg(useful) AS review_useful_mean,
               avg(funny) AS review_funny_mean, avg(cool) AS review_cool_mean
        FROM {_with_centered_stars(after_cutoff(review))} WHERE business_id IS NOT NULL GROUP BY business_id"""


def build_labels_sql(lockdown: str) -> str:
    """Build a query that derives one label per business from the given report table."""
    return f"""
        SELECT business_id, {LABEL_FROM_REPORTS} AS delivery_takeout
        FROM {lockdown} WHERE business_id IS NOT NULL GROUP BY business_id"""


def build_basetable_sql(
    checkin: str, tip: str, review: str, lockdown: str, join: str = "INNER"
) -> str:
    """Build the basetable query over the given activity and report tables."""
    count_columns = (*_CHECKIN_COUNTS, "tip_count", "review_count_rev")
    count_casts = ", ".join(
        f"try_cast(coalesce({c}, 0) AS INT) AS {c}" for c in count_columns
    )
    return f"""
        SELECT * REPLACE (
            {count_casts},
            try_cast(review_count_bus AS INT) AS review_count_bus,
            try_cast(is_open AS INT) AS is_open,
            try_cast(if(tip_count IS NULL, 0, tip_compliments_total) AS INT)
                AS tip_compliments_total)
        FROM ({BUSINESS_FEATURES})
        {join} JOIN ({_checkin_features_sql(checkin)}) USING (business_id)
        {join} JOIN ({_tip_features_sql(tip)}) USING (business_id)
        {join} JOIN ({_review_features_sql(review)}) USING (business_id)
        {join} JOIN ({build_labels_sql(lockdown)}) USING (business_id)"""


CHECKIN_FEATURES = _checkin_features_sql("checkin")
TIP_FEATURES = _tip_features_sql("tip")
REVIEW_FEATURES = _review_features_sql("review")
DELIVERY_LABELS = build_labels_sql("lockdown")
DELIVERY_BASETABLE = build_basetable_sql("checkin", "tip", "review", "lockdown")
FULL_COVERAGE_BASETABLE = build_basetable_sql(
    "checkin", "tip", "review", "lockdown", join="LEFT"
)

CENTERED_REVIEWS = f"""
SELECT review_id, business_id, user_id, stars, user_star_mean, star_centered
FROM {_with_centered_stars(after_cutoff("review"))}
"""

REVIEWS_WITH_REVIEWER = f"""
SELECT review_id, business_id, r.user_id, stars, a.user_id IS NOT NULL AS known_author,
       {", ".join(f"a.{column} AS user_{column}" for column in _PROFILE)}
FROM {after_cutoff("review")} r LEFT JOIN reviewer a ON r.user_id = a.user_id
"""

REVIEWER_FEATURES = f"""
SELECT business_id, count(*) AS reviews, count(*) FILTER (known_author) AS matched_reviews,
       {", ".join(f"avg(user_{column}) AS user_{column}_mean" for column in _PROFILE)}
FROM ({REVIEWS_WITH_REVIEWER}) WHERE business_id IS NOT NULL GROUP BY business_id
"""

CHECKINS_IN_PERIOD = f"""
SELECT business_id, event_time AS checkin_time, event_time::DATE AS checkin_day,
       strftime(event_time, '%a') AS week_day
FROM {after_cutoff("checkin")} WHERE event_time::DATE <= DATE '2019-12-31'
"""

YEARLY_ACTIVITY_FEATURES = f"""
WITH checkins AS (
    SELECT business_id, year(event_time) AS y, count(*) AS n FROM {with_event_time("checkin")} GROUP BY ALL
), tips AS (
    SELECT business_id, year(event_time) AS y, count(*) AS n, sum(compliment_count) AS compliments
    FROM {with_event_time("tip")} GROUP BY ALL
), reviews AS (
    SELECT business_id, year(event_time) AS y, count(*) AS n, avg(stars) AS star_mean,
           avg(star_centered) AS star_centered_mean
    FROM {_with_centered_stars(with_event_time("review"), author="user_id, year(event_time)")} GROUP BY ALL
)
SELECT business_id, y::INT AS activity_year, coalesce(checkins.n, 0) AS count_checkin,
       coalesce(tips.n, 0) AS tip_count,
       try_cast(coalesce(compliments, 0) AS BIGINT) AS tip_compliments_total,
       coalesce(reviews.n, 0) AS review_count_rev, star_mean, star_centered_mean
FROM checkins FULL JOIN tips USING (business_id, y) FULL JOIN reviews USING (business_id, y)
WHERE business_id IS NOT NULL
"""
