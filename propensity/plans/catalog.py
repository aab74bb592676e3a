"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from propensity.plans import (
    audits,
    encodings,
    explanations,
    exports,
    features,
    ingest,
    models,
    profiles,
    scores,
    segments,
    streams,
    study,
    tuning,
    updates,
    words,
)

Job = Callable[..., DataFrame]

_MODULES = (
    study,
    ingest,
    profiles,
    words,
    features,
    audits,
    segments,
    encodings,
    scores,
    models,
    tuning,
    explanations,
    exports,
    updates,
    streams,
)

# Every public function defined in a job module is registered as a job.
JOBS: dict[str, Job] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
