"""Helpers for determining cluster parallelism and submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def parallelism(spark: SparkSession) -> int:
    """Return the target number of concurrent tasks for the session.

    The shuffle partition count is a lower bound, since an autoscaling cluster starts with few cores.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items concurrently, preserving order. Jobs inherit the caller's job group."""
    items = list(items)
    if len(items) == 1:
        return [func(items[0])]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def call_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Call independent functions concurrently and return their results in order.

    If several fail, the first exception in argument order is raised.
    """
    return map_concurrently(spark, lambda func: func(), funcs)
