"""DuckDB reference queries for the jobs in `ingest`.

DuckDB's JSON parser is more lenient than the jobs': it accepts trailing commas and unquoted NaN.
"""

from propensity.plans.common_sql import (
    ATTRIBUTES,
    FEED_OBJECTS,
    IS_WELL_FORMED,
    numeric_fields_valid,
    parse_timestamp,
)

_ATTRIBUTE_COLUMNS = ", ".join(
    f"record->>'$.\"attributes.{a}\"' AS {a}" for a in ATTRIBUTES
)
_NUMERIC_FIELDS_VALID = numeric_fields_valid(
    ("review_count", "is_open"), ("latitude", "longitude", "stars")
)

# Explode each file containing a JSON object or array into one row per element, with its position.
_FILE_ELEMENTS = """(
    SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM (SELECT file_id, received_at,
                 CASE json_type(document) WHEN 'OBJECT' THEN [document]
                      WHEN 'ARRAY' THEN json_extract(document, '$[*]') END AS records
          FROM (SELECT *, try_cast(body AS JSON) AS document FROM business_file))
)"""

# Business records from all valid files. The trailing columns give their arrival order.
INGESTED_BUSINESSES = f"""(
    SELECT record->>'business_id' AS business_id, record->>'name' AS name, record->>'city' AS city,
           record->>'state' AS state, try_cast(record->>'latitude' AS DOUBLE) AS latitude,
           try_cast(record->>'longitude' AS DOUBLE) AS longitude,
           try_cast(record->>'stars' AS DOUBLE) AS stars,
           try_cast(record->>'review_count' AS BIGINT) AS review_count,
           try_cast(record->>'is_open' AS BIGINT) AS is_open, record->>'categories' AS categories,
           {_ATTRIBUTE_COLUMNS}, received_at, file_id, place
    FROM {_FILE_ELEMENTS}
    QUALIFY bool_and(json_type(record) IS NOT DISTINCT FROM 'OBJECT' AND {_NUMERIC_FIELDS_VALID})
            OVER (PARTITION BY file_id)
)"""

INGEST_BUSINESS_FILES = f"""
SELECT * EXCLUDE (received_at, file_id, place) FROM {INGESTED_BUSINESSES}
"""

_FIELD_TYPE = """
    CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
         WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
         WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
         WHEN bool_and(kind = 'OBJECT') THEN 'struct'
         WHEN bool_and(kind = 'ARRAY') THEN 'array'
         ELSE 'string' END"""

_DECLARED_COLUMNS = (
    *(
        "business_id",
        "name",
        "city",
        "state",
        "latitude",
        "longitude",
        "stars",
        "review_count",
    ),
    *("is_open", "categories", *ATTRIBUTES),
)

DISCOVER_BUSINESS_FIELDS = f"""
WITH objects AS (
    SELECT file_id, place, record FROM {_FILE_ELEMENTS}
    QUALIFY bool_and(json_type(record) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY file_id)
)
SELECT field, regexp_replace(field, '^attributes[.]', '') AS column_name,
       {_FIELD_TYPE} AS field_type,
       count(DISTINCT (file_id, place)) FILTER (kind IS NOT NULL) AS present,
       (SELECT count(*) FROM objects) - present AS missing,
       column_name NOT IN {_DECLARED_COLUMNS} AS is_new
FROM (SELECT file_id, place, unnest(json_keys(record)) AS field,
             nullif(unnest(json_type(record, '$.*')), 'NULL') AS kind
      FROM objects)
GROUP BY field
"""

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_DATE_FORMATS_BY_PATTERN = {
    rf"\d{{4}}-\d\d-\d\d {_HOUR_MINUTE_PATTERN}:[0-5]\d": "%Y-%m-%d %H:%M:%S",
    rf"\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d": "%Y-%m-%dT%H:%M:%S",
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    rf"\d\d/\d\d/\d{{4}} {_HOUR_MINUTE_PATTERN}": "%d/%m/%Y %H:%M",
}
_DATE_PARSE_EXPRESSIONS = ", ".join(
    f"""CASE WHEN regexp_full_match(trim(date, ' '), '{regex}') AND NOT contains(date, '0000')
             THEN try_strptime(trim(date, ' '), '{date_format}') END"""
    for regex, date_format in _DATE_FORMATS_BY_PATTERN.items()
)
_ALL_DATES = " UNION ALL ".join(
    f"SELECT '{table}' AS source, business_id, date FROM {table}"
    for table in ("checkin", "tip", "review")
)

NORMALIZE_ACTIVITY_DATES = f"""
SELECT source, business_id, date,
       list_position([reading IS NOT NULL FOR reading IN readings], true) AS format_number,
       readings[format_number] AS event_time,
       coalesce(event_time::DATE > DATE '2018-12-31', false) AS is_recent
FROM (SELECT *, [{_DATE_PARSE_EXPRESSIONS}] AS readings FROM ({_ALL_DATES}))
"""

INFER_FEED_SCHEMAS = f"""
SELECT source, field, {_FIELD_TYPE} AS field_type,
       count(kind) AS value_count
FROM (SELECT source, unnest(json_keys(record)) AS field,
             nullif(unnest(json_type(record, '$.*')), 'NULL') AS kind
      FROM {FEED_OBJECTS})
GROUP BY source, field
"""

_EVENT_TIME = parse_timestamp("(record->>'date')")

VALIDATE_FEED = f"""
SELECT source,
       CASE WHEN trim(payload, ' ') = '' THEN 'blank'
            WHEN NOT {IS_WELL_FORMED} THEN 'malformed'
            WHEN (record->>'business_id') IS NULL THEN 'missing_key'
            WHEN source = 'review' AND (record->>'review_id') IS NULL THEN 'missing_key'
            WHEN source <> 'lockdown' AND {_EVENT_TIME} IS NULL THEN 'bad_date'
            WHEN source = 'lockdown'
                 AND coalesce(record->>'$."delivery or takeout"', '') NOT IN ('TRUE', 'FALSE')
                THEN 'bad_flag'
            ELSE 'ok' END AS status,
       count(*) AS line_count
FROM {FEED_OBJECTS} WHERE source IN ('checkin', 'tip', 'review', 'lockdown') GROUP BY 1, 2
"""
