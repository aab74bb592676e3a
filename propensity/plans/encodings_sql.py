"""DuckDB reference queries for the jobs in `encodings` that have a fixed output schema."""

from propensity.plans.common_sql import BUCKETED_BUSINESSES, NUMERIC_FEATURES, SPLIT
from propensity.plans.features_sql import DELIVERY_BASETABLE

TRAIN_TEST_SPLIT = f"SELECT business_id, {SPLIT} AS split FROM business"

LEVEL_INDEX = f"""
SELECT variable, level, count(*) AS businesses,
       (row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, level) - 1)::INT
           AS level_index
FROM (SELECT 'category' AS variable, bucket AS level FROM {BUCKETED_BUSINESSES}
      UNION ALL SELECT 'city', coalesce(city, 'unknown') FROM business
      UNION ALL SELECT 'state', state FROM business WHERE state IS NOT NULL)
GROUP BY variable, level
"""


def _slots(column: str, table: str) -> str:
    return f"""
        SELECT {column}, (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::INT AS slot
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""


ENCODE_WITH_TRAINING_LEVELS = f"""
WITH everyone AS (
    SELECT business_id, coalesce(city, 'unknown') AS city, state, {SPLIT} AS split FROM business
), training AS (FROM everyone WHERE split = 'train'),
cities AS ({_slots("city", "training")}),
states AS ({_slots("state", "training")})
SELECT business_id, split,
       cities.slot AS city_slot, (SELECT count(*) FROM cities)::INT AS city_size,
       states.slot AS state_slot, (SELECT count(*) FROM states)::INT AS state_size
FROM everyone LEFT JOIN cities USING (city) LEFT JOIN states USING (state)
"""

_NUMERIC_SLOTS = " UNION ALL ".join(
    f"""SELECT business_id, {slot} AS slot, '{feature}' AS feature,
               if(isnan({feature}::DOUBLE), 0, coalesce({feature}, 0))::DOUBLE AS value,
               delivery_takeout AS label FROM labelled"""
    for slot, feature in enumerate(NUMERIC_FEATURES)
)

FEATURE_VECTORS = f"""
WITH labelled AS MATERIALIZED (FROM ({DELIVERY_BASETABLE}) WHERE delivery_takeout IS NOT NULL),
cities AS ({_slots("city", "labelled")} QUALIFY slot < count(*) OVER () - 1),
states AS ({_slots("state", "labelled")} QUALIFY slot < count(*) OVER () - 1),
slots AS (
    {_NUMERIC_SLOTS}
    UNION ALL SELECT business_id, 25 + slot, 'city=' || city, 1, delivery_takeout
              FROM labelled JOIN cities USING (city)
    UNION ALL SELECT business_id, 25 + (SELECT count(*) FROM cities) + slot, 'state=' || state, 1,
                     delivery_takeout
              FROM labelled JOIN states USING (state)
)
SELECT business_id, slot::INT AS slot, feature, value,
       (25 + (SELECT count(*) FROM cities) + (SELECT count(*) FROM states))::INT AS vector_size,
       label
FROM slots
"""
