"""Concurrent submission of independent Spark jobs to improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 12


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run the steps in threads that inherit the caller's job group, and return their results.

    Waits for all steps to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
