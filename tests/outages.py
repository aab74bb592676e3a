"""Fault injection helpers that simulate job failures during a commit."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest import mock

from propensity.sources.files import create_marker


class Outage(Exception):
    """Simulated cluster failure."""


def failing_commits(fail_after_commit: bool = False) -> AbstractContextManager:
    """Fail each commit once its data is written, just before or after the commit marker is created."""

    def failing_create_marker(spark, path):
        if fail_after_commit:
            create_marker(spark, path)
        raise Outage

    return mock.patch("propensity.sources.store.create_marker", failing_create_marker)
