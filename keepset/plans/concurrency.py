"""Run independent chains of Spark jobs concurrently to improve cluster utilisation."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_WORKERS = 4


def run_concurrently[Key](
    spark: SparkSession, jobs: Mapping[Key, Callable[[], DataFrame]]
) -> dict[Key, DataFrame]:
    """Return each job's result by key. Jobs inherit the caller's job group for cancellation."""
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job))
            for key, job in jobs.items()
        }
    return {key: future.result() for key, future in futures.items()}
