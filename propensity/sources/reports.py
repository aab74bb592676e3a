"""Summary reports written alongside a job's output."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from propensity.concurrency import parallel_map
from propensity.sources.exports import write_json
from propensity.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

_LOGGED_ROWS = 60


def publish_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], report_dir: str | None = None
) -> None:
    """Write each report as JSON Lines to ``<report_dir>/<name>`` and log a preview.

    If `report_dir` is not set, the reports are written to a scratch directory.
    """
    report_dir = report_dir or scratch_folder(spark, "reports")

    def write_report(name: str) -> str:
        write_json(reports[name], f"{report_dir}/{name}", compression="none")
        return f"{report_dir}/{name}"

    for path in parallel_map(spark, write_report, reports):
        if log.isEnabledFor(logging.INFO):
            lines = [row.value for row in spark.read.text(path).take(_LOGGED_ROWS)]
            log.info("Report %s\n%s", path, "\n".join(lines))
