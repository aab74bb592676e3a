"""Ingestion and validation jobs for raw JSON data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from propensity.concurrency import parallel_map
from propensity.delivery import feed
from propensity.delivery.categories import default_rules
from propensity.delivery.features import CUTOFF
from propensity.delivery.raw_files import load_raw_table, load_raw_tables
from propensity.delivery.tables import (
    ATTRIBUTE_PREFIX,
    KEY,
    SCHEMAS,
    read_with_inferred_schema,
    read_table,
    get_table_path,
)
from propensity.functions.dates import (
    STANDARD_FORMAT,
    find_matching_format,
    parse_timestamp,
)
from propensity.functions.strict_json import parse_object_fields
from propensity.operators.cleaning import Day
from propensity.operators.columns import (
    strip_column_prefix,
    union_named,
    with_column_once,
)
from propensity.operators.profiling import json_field_profile
from propensity.sources.discovery import MAX_FIELDS, discover_fields
from propensity.sources.files import move
from propensity.sources.frames import local_frame
from propensity.sources.json_files import load_json, read_whole_files
from propensity.sources.parquet import append_missing, write_and_read
from propensity.sources.scratch import scratch_folder

DATE_FORMATS = (
    STANDARD_FORMAT,
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "dd/MM/yyyy HH:mm",
)

_QUARANTINE = "quarantine"


def ingest_raw_tables(spark: SparkSession, input_dir: str, data_dir: str) -> DataFrame:
    """Ingest the five raw JSON sources into a new directory and return loaded and rejected counts.

    Also writes the default category rules and Spark's English stop words. The output supports all
    jobs except those that read ``reviewer``, ``feed_line`` or ``business_file``, which are not raw
    sources. Malformed input is stored in ``rejected/<table>``.
    """
    counts = []
    # Parse and write each source only once, then move its valid partition to the table path.
    for table, result in load_raw_tables(
        spark, input_dir, f"{data_dir}/rejected"
    ).items():
        loaded_count = result.records.count()
        counts += [
            (table, "loaded", loaded_count),
            (table, "rejected", result.rejected.count()),
        ]
        if loaded_count:
            move(
                spark,
                f"{data_dir}/rejected/{table}/status=loaded",
                get_table_path(data_dir, table),
            )
        else:
            result.records.write.parquet(get_table_path(data_dir, table))
    stop_word_rows = [
        (word,) for word in StopWordsRemover.loadDefaultStopWords("english")
    ]
    stop_words = local_frame(spark, stop_word_rows, SCHEMAS["stop_word"])
    stop_words.write.parquet(get_table_path(data_dir, "stop_word"))
    default_rules(spark).write.parquet(get_table_path(data_dir, "category_bucket"))
    return local_frame(
        spark, counts, "table_name string, status string, row_count long"
    )


def ingest_business_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the ``business_file`` table into typed records, stripping the attribute column prefix.

    Malformed files are stored in full in the ``status=rejected`` partition of `output_dir`. Use
    `ingest_business_folder` to read the files from a directory instead.
    """
    files = read_table(spark, data_dir, "business_file")
    output_dir = output_dir or scratch_folder(spark, "business-files")
    result = load_json(files, feed.parse_business_file("body"), output_dir)
    return strip_column_prefix(result.records, ATTRIBUTE_PREFIX)


def ingest_business_folder(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of multi-line JSON files into the same schema as `ingest_business_files`.

    Malformed files are stored in full in the ``status=rejected`` partition of `output_dir`.
    """
    output_dir = output_dir or scratch_folder(spark, "business-files")
    result = load_raw_table(spark, "business", input_dir, output_dir)
    return strip_column_prefix(result.records, ATTRIBUTE_PREFIX)


def ingest_review_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load typed reviews from a directory of JSON Lines files, including duplicates and edits.

    Malformed lines are stored with their text in the ``status=rejected`` partition of `output_dir`.
    """
    output_dir = output_dir or scratch_folder(spark, "review-lines")
    return load_raw_table(spark, "review", input_dir, output_dir).records


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw JSON source's fields and types from all its lines to detect schema drift."""
    lines = read_table(spark, data_dir, "feed_line")
    return json_field_profile(lines, parse_object_fields("payload"), by=["source"])


def discover_business_fields(
    spark: SparkSession,
    data_dir: str | None = None,
    input_dir: str | None = None,
    output_dir: str | None = None,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Profile each business field's type and completeness, and flag fields not in the schema.

    Reads either the ``business_file`` table in `data_dir` or the files in `input_dir`. Writes the
    parsed ``objects`` (one column per field), the ``rejected`` files and a report of column name
    collisions to `output_dir`.
    """
    if (data_dir is None) == (input_dir is None):
        raise ValueError("Name either a data folder or a folder of JSON files.")
    if input_dir:
        files = read_whole_files(spark, input_dir).withColumnRenamed("text", "body")
    else:
        files = read_table(spark, data_dir, "business_file")
    output_dir = output_dir or scratch_folder(spark, "business-fields")
    fields = discover_fields(files, "body", output_dir, "attributes.", max_fields)
    schema_columns = [
        name.removeprefix(ATTRIBUTE_PREFIX) for name in SCHEMAS["business"].names
    ]
    return fields.withColumn("is_new", ~col("column_name").isin(schema_columns))


def normalize_activity_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: Sequence[str] = DATE_FORMATS,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Convert activity log dates to the standard format and return how each date was parsed.

    Uses the first matching format in `formats`. Valid rows are written to `output_dir` as one table
    per log for the feature jobs. Unparseable rows are written unchanged to ``unreadable/<table>``.
    """
    output_dir = output_dir or scratch_folder(spark, "normalized-activity")
    event_time = parse_timestamp("date", formats)
    is_recent = col("event_time").cast("date") > lit(cutoff).cast("date")

    def normalize_table(table: str) -> DataFrame:
        df = read_with_inferred_schema(spark, data_dir, table)
        valid_df = with_column_once(df, "date", event_time.cast("string")).where(
            isnotnull("date")
        )
        valid_df.write.parquet(get_table_path(output_dir, table))
        df.where(isnull(event_time)).write.parquet(f"{output_dir}/unreadable/{table}")
        format_number = find_matching_format("date", formats).alias("format_number")
        return df.select(KEY, "date", format_number, event_time.alias("event_time"))

    tables = ("checkin", "tip", "review")
    dates = union_named(
        dict(zip(tables, parallel_map(spark, normalize_table, tables))), "source"
    )
    return dates.withColumn("is_recent", coalesce(is_recent, lit(False)))


def validate_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and store all feed lines, and return stored line counts by source and status.

    Valid records are appended to one typed table per source, ``<output_dir>/<source>.parquet``, and
    invalid lines to ``quarantine.parquet`` with their rejection reason. Reruns are idempotent.
    """
    output_dir = output_dir or scratch_folder(spark, "feed")
    is_valid = col("status") == "ok"
    validated_df = feed.with_status(
        feed.parse_feed(read_table(spark, data_dir, "feed_line"))
    )
    routed_df = validated_df.withColumns(
        {
            "table": when(is_valid, col("source")).otherwise(_QUARANTINE),
            "payload": when(~is_valid, col("payload")),
        }
    )
    # Materialize so the feed is parsed only once and each table reads only its own partition.
    routed_df = write_and_read(
        routed_df, scratch_folder(spark, "checked-feed"), partition_by="table"
    )

    def append_to_table(table: str) -> DataFrame:
        lines = routed_df.where(col("table") == table)
        if table == _QUARANTINE:
            records = lines.select(
                "line_id", "source", "received_at", "payload", "status"
            )
        else:
            records = feed.extract_source_records(lines, table)
        return append_missing(records, get_table_path(output_dir, table), "line_id")

    quarantine_df, *valid_dfs = parallel_map(
        spark, append_to_table, [_QUARANTINE, *feed.FEED_SOURCES]
    )
    status_dfs = {
        s: df.select(lit("ok").alias("status"))
        for s, df in zip(feed.FEED_SOURCES, valid_dfs)
    }
    stored_df = union_named(status_dfs, "source").unionByName(
        quarantine_df.select("source", "status")
    )
    return stored_df.groupBy("source", "status").agg(count("*").alias("line_count"))
