"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from propensity.plans.common_sql import SPLIT
from propensity.plans.features_sql import DELIVERY_BASETABLE
from propensity.session import build_session
from propensity.sources.frames import local_frame
from tests import brute_force, odd_tables
from tests.comparison import connect
from tests.plan_rules import assert_scalable_plan


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST transitions to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory ``frame(rows, schema)`` that creates a small DataFrame."""
    return partial(local_frame, spark)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield ``configure(name, value)``, which overrides a session config for one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force large-table code paths on small data: no broadcasts or partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr("propensity.operators.joins.BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr("propensity.operators.joins.HOT_KEY_MIN_ROWS", 5)
    monkeypatch.setattr("propensity.operators.joins.HOT_KEYS", 3)


@pytest.fixture
def checked_plans(spark, monkeypatch) -> None:
    """Assert that every checkpointed or written DataFrame has a scalable query plan."""
    frame_type = type(spark.range(0))
    writer_type = type(spark.range(0).write)
    original_checkpoint = frame_type.checkpoint
    original_writer_init = writer_type.__init__

    def checked_checkpoint(df: DataFrame) -> DataFrame:
        assert_scalable_plan(df)
        return original_checkpoint(df)

    def checked_writer_init(writer, df: DataFrame) -> None:
        assert_scalable_plan(df)
        original_writer_init(writer, df)

    monkeypatch.setattr(frame_type, "checkpoint", checked_checkpoint)
    monkeypatch.setattr(writer_type, "__init__", checked_writer_init)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def food_auc(sample_dir) -> float:
    """Return the baseline AUC on the sample's test split, using only the food category flag.

    The training set is small, so a model may overfit and score up to 0.15 below this baseline.
    """
    sql = f"""
        SELECT category_food_beverage, delivery_takeout FROM ({DELIVERY_BASETABLE})
        WHERE {SPLIT} = 'test'"""
    with connect(sample_dir) as connection:
        return brute_force.auc(connection.sql(sql).fetchall())
