"""Schemas, paths and readers for the study's tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from propensity.sources.json_files import REJECTED
from propensity.sources.parquet import stream_parquet

KEY = "business_id"

ATTRIBUTE_PREFIX = "attributes_"
ATTRIBUTES = (
    "accepts_cards",
    "price_range",
    "parking",
    "wifi",
    "outdoor_seating",
    "alcohol",
    "noise_level",
    "drive_thru",
)

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "business": _schema(
        business_id=_TEXT,
        name=_TEXT,
        city=_TEXT,
        state=_TEXT,
        latitude=_REAL,
        longitude=_REAL,
        stars=_REAL,
        review_count=_WHOLE,
        is_open=_WHOLE,
        categories=_TEXT,
        **{ATTRIBUTE_PREFIX + attribute: _TEXT for attribute in ATTRIBUTES},
    ),
    "checkin": _schema(business_id=_TEXT, date=_TEXT),
    "tip": _schema(
        business_id=_TEXT,
        user_id=_TEXT,
        date=_TEXT,
        compliment_count=_WHOLE,
        text=_TEXT,
    ),
    "review": _schema(
        review_id=_TEXT,
        business_id=_TEXT,
        user_id=_TEXT,
        date=_TEXT,
        stars=_REAL,
        useful=_WHOLE,
        funny=_WHOLE,
        cool=_WHOLE,
        text=_TEXT,
    ),
    "reviewer": _schema(
        user_id=_TEXT,
        review_count=_WHOLE,
        useful=_WHOLE,
        funny=_WHOLE,
        cool=_WHOLE,
        fans=_WHOLE,
        average_stars=_REAL,
    ),
    "lockdown": _schema(business_id=_TEXT, delivery_or_takeout=_TEXT, banner=_TEXT),
    "feed_line": _schema(
        line_id=_WHOLE, source=_TEXT, received_at=_TIME, payload=_TEXT
    ),
    "business_file": _schema(file_id=_WHOLE, received_at=_TIME, body=_TEXT),
    "category_bucket": _schema(rule_id=_WHOLE, category=_TEXT, bucket=_TEXT),
    "stop_word": _schema(word=_TEXT),
}

RAW_TABLES = ("business", "checkin", "tip", "review", "lockdown")

# Maps column names to raw JSON field names where the two differ.
JSON_FIELDS = {
    "delivery_or_takeout": "delivery or takeout",
    **{
        ATTRIBUTE_PREFIX + attribute: f"attributes.{attribute}"
        for attribute in ATTRIBUTES
    },
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of `table` under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, as needed for profiling."""
    # A table loaded from JSON shares its schema with the rejected records, but contains none.
    return spark.read.parquet(get_table_path(data_dir, table)).drop(REJECTED)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and newly arriving files with its declared schema."""
    return stream_parquet(
        spark, get_table_path(data_dir, table), SCHEMAS[table], files_per_batch
    )


class Sources(NamedTuple):
    """The source tables used to build the basetable."""

    business: DataFrame
    checkin: DataFrame
    tip: DataFrame
    review: DataFrame
    lockdown: DataFrame
    category_bucket: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Read all source tables from `data_dir`."""
        return cls(*(read_table(spark, data_dir, table) for table in cls._fields))
