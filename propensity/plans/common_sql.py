"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The queries expect each table to be registered as a view of the same name. These modules import
nothing from the rest of the library, so a library bug cannot be masked by affecting both results.
"""

NUMERIC_FEATURES = """
    stars review_count_bus is_open category_food_beverage category_beauty_lifestyle
    category_nightlife category_services_appliances category_health category_other count_checkin
    checkin_mon checkin_tue checkin_wed checkin_thu checkin_fri checkin_sat checkin_sun tip_count
    tip_compliments_total review_count_rev star_mean star_centered_mean review_useful_mean
    review_funny_mean review_cool_mean
""".split()

ATTRIBUTES = """
    accepts_cards price_range parking wifi outdoor_seating alcohol noise_level drive_thru
""".split()


def parse_timestamp(column: str) -> str:
    """Build SQL that parses `column` as yyyy-MM-dd HH:mm:ss, yielding null if it is invalid."""
    trimmed = f"trim({column}, ' ')"
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"""
        CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND NOT starts_with({trimmed}, '0000')
             THEN try_strptime({trimmed}, '%Y-%m-%d %H:%M:%S') END"""


def with_event_time(table: str) -> str:
    """Build a subquery that adds ``event_time`` to `table` and drops rows with no valid time."""
    return f"(SELECT *, {parse_timestamp('date')} AS event_time FROM {table} WHERE event_time IS NOT NULL)"


def after_cutoff(table: str) -> str:
    """Build a subquery that filters `table` to rows after the cutoff date."""
    return f"(SELECT * FROM {with_event_time(table)} WHERE event_time::DATE > DATE '2018-12-31')"


SPLIT = """
    CASE WHEN ('0x' || md5('123:' || business_id)[1:8])::BIGINT % 100 < 70
         THEN 'train' ELSE 'test' END"""

LABEL_FROM_REPORTS = """
    CASE WHEN bool_or(delivery_or_takeout = 'TRUE') THEN 1
         WHEN bool_or(delivery_or_takeout = 'FALSE') THEN 0 END"""

KNOWN_LABELS = f"""(
    SELECT business_id, {LABEL_FROM_REPORTS} AS label
    FROM lockdown WHERE business_id IS NOT NULL GROUP BY business_id HAVING label IS NOT NULL
)"""

BUCKETED_BUSINESSES = """(
    SELECT *, coalesce((SELECT bucket FROM category_bucket
                        WHERE category = string_split(categories, ',')[1]
                        ORDER BY rule_id LIMIT 1), 'other') AS bucket
    FROM business
)"""

BASELINE_CASES = f"""(
    SELECT *, review_count + is_open * latitude AS score, (score > 65)::INT AS prediction
    FROM business JOIN {KNOWN_LABELS} USING (business_id)
    WHERE review_count IS NOT NULL AND is_open IS NOT NULL AND isfinite(latitude)
)"""

# All feed lines; ``record`` is null unless the payload is a single JSON object.
FEED_OBJECTS = """(
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
                   THEN try_cast(payload AS JSON) END AS record
    FROM feed_line
)"""


def numeric_fields_valid(
    whole: tuple[str, ...] = (), real: tuple[str, ...] = ()
) -> str:
    """Build a predicate that checks each given ``record`` field is missing, null or a valid number.

    Fields in `whole` accept only integers; fields in `real` also accept floating-point values.
    """
    allowed_types = {field: "'NULL', 'BIGINT', 'UBIGINT'" for field in whole}
    allowed_types |= {field: "'NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'" for field in real}
    return " AND ".join(
        f"coalesce(json_type(record, '$.{field}'), 'NULL') IN ({types})"
        for field, types in allowed_types.items()
    )


IS_WELL_FORMED = f"""
    (record IS NOT NULL AND CASE source
        WHEN 'review' THEN {numeric_fields_valid(whole=("useful", "funny", "cool"), real=("stars",))}
        WHEN 'tip' THEN {numeric_fields_valid(whole=("compliment_count",))}
        ELSE true END)"""

FEED_REVIEWS = f"""(
    SELECT record->>'review_id' AS review_id, record->>'business_id' AS business_id,
           record->>'user_id' AS user_id, record->>'date' AS date,
           try_cast(record->>'stars' AS DOUBLE) AS stars,
           try_cast(record->>'useful' AS BIGINT) AS useful,
           try_cast(record->>'funny' AS BIGINT) AS funny,
           try_cast(record->>'cool' AS BIGINT) AS cool,
           record->>'text' AS text, received_at, line_id
    FROM {FEED_OBJECTS} WHERE source = 'review' AND {IS_WELL_FORMED}
)"""

FEED_REPORTS = f"""(
    SELECT record->>'business_id' AS business_id,
           record->>'$."delivery or takeout"' AS delivery_or_takeout
    FROM {FEED_OBJECTS} WHERE source = 'lockdown' AND record IS NOT NULL
)"""
