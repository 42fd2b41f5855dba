"""Run independent Spark actions concurrently so that small tables do not leave executors idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``. On exit, wait for all actions and propagate any failure."""
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable[..., Any], *args: Any) -> Future:
            target = inheritable_thread_target(spark)(action)
            future = pool.submit(copy_context().run, target, *args)
            futures.append(future)
            return future

        yield submit
    for future in futures:
        future.result()


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently and return the results in input order."""
    with background(spark) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]
