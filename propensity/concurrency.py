"""Submit independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 8


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
    ordered: bool = True,
) -> Iterator[Result]:
    """Yield ``func(item)`` for each of `items`, running the calls in a thread pool.

    Fitting a model runs many short sequential jobs, leaving executors idle in between; concurrent
    fits improve utilization. Results are yielded in input order if `ordered`, otherwise in
    completion order. Calls inherit the caller's job group and scheduler pool. On failure, calls
    that have not yet started are cancelled.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        for future in futures if ordered else as_completed(futures):
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)
