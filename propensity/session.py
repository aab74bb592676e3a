"""SparkSession setup for the CLI and package distribution to executors."""

from __future__ import annotations

import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and tuning candidates reuse plans that exceed the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, codegen does a remote lookup for every unknown class.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort and aggregate starts by zeroing a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Streaming state has one entry per business, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs, applying `overrides` to the defaults.

    These settings do not affect results, so the library also works with any other session.
    """
    builder = SparkSession.builder.appName("propensity")
    return builder.config(map={**_SETTINGS, **(overrides or {})}).getOrCreate()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so Python tasks run without installing it."""
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "shipped", f"{package_dir.name}.zip"
    )
    # If the package is not a directory, it was imported from an archive Spark already distributed.
    if package_dir.is_dir() and not archive_path.exists():
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))
