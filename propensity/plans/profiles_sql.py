"""DuckDB reference queries for the exact (non-approximate) jobs in `profiles`."""

from propensity.plans.common_sql import ATTRIBUTES

_BUSINESS_COLUMNS = [
    *"business_id name city state latitude longitude stars review_count is_open categories".split(),
    *(f"attributes_{attribute}" for attribute in ATTRIBUTES),
]
_COLUMNS = {
    "business": _BUSINESS_COLUMNS,
    "checkin": "business_id date".split(),
    "tip": "business_id user_id date compliment_count text".split(),
    "review": "review_id business_id user_id date stars useful funny cool text".split(),
    "lockdown": "business_id delivery_or_takeout banner".split(),
}

SOURCE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
        FROM {table}"""
    for table, columns in _COLUMNS.items()
    for column in columns
)


def _is_present(column: str) -> str:
    is_double = column in ("latitude", "longitude", "stars")
    return f"NOT isnan({column})" if is_double else f"{column} IS NOT NULL"


BUSINESS_COMPLETENESS = " UNION ALL ".join(
    f"""SELECT '{column.removeprefix("attributes_")}' AS column_name, present,
               total - present AS missing, present / nullif(total, 0) AS share,
               coalesce(present / nullif(total, 0) >= 0.9, false) AS keep
        FROM (SELECT count(*) FILTER ({_is_present(column)}) AS present, count(*) AS total
              FROM business)""" for column in _BUSINESS_COLUMNS
)

KEY_CARDINALITIES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, *,
               row_count = distinct_count AS is_unique
        FROM (SELECT count(*) AS row_count, count(DISTINCT [{column}]) AS distinct_count
              FROM {table})"""
    for table, column in [
        ("business", "business_id"),
        ("business", "city"),
        ("business", "state"),
        ("business", "is_open"),
        ("lockdown", "business_id"),
    ]
)

BUSINESS_GEO_DENSITY = """
SELECT floor(latitude * 4)::INT AS lat_cell, floor(longitude * 4)::INT AS lon_cell,
       count(*) AS businesses
FROM business
WHERE isfinite(latitude + longitude)
  AND latitude BETWEEN 25 AND 52 AND longitude BETWEEN -130 AND -65
GROUP BY ALL
"""

CATEGORY_COUNT_STATS = """
SELECT count(*) AS businesses, max(n)::INT AS max_categories, median(n)::DOUBLE AS median_categories
FROM (SELECT len(string_split(categories, ',')) AS n FROM business WHERE categories IS NOT NULL)
"""

TOP_CATEGORIES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS rank, category,
       count(*) AS mentions
FROM (SELECT trim(unnest(string_split(categories, ',')), ' ') AS category FROM business)
WHERE category <> '' GROUP BY category QUALIFY rank <= 20
"""

FREQUENT_FIRST_CATEGORIES = """
SELECT string_split(categories, ',')[1] AS first_category, count(*) AS businesses
FROM business GROUP BY ALL HAVING count(*) >= 30
"""

MOST_REVIEWED_BUSINESSES = """
SELECT (row_number() OVER (ORDER BY review_count DESC NULLS LAST, business_id))::INT AS rank,
       business_id, name, city, state, stars, review_count
FROM business QUALIFY rank <= 10
"""
