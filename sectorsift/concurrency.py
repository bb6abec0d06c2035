"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Result](
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 6
) -> list[Result]:
    """Call ``actions`` concurrently and return their results in order.

    This lets jobs too small to saturate the cluster share it. They inherit the caller's job group
    and tags.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
