"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from tests.llm.corpus import DOCUMENTS


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce parallelism, since the test tables are tiny and Python tasks have a fixed overhead."""
    conf_key = "spark.sql.leafNodeDefaultParallelism"
    spark.conf.set(conf_key, 2)
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def documents(frame):
    """Return a DataFrame factory taking `texts` (IDs start at 0) and/or (ID, text) `rows`."""

    def make_documents(texts=(), rows=()):
        return frame([*enumerate(texts), *rows], DOCUMENTS)

    return make_documents
