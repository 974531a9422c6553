"""Helpers for cluster parallelism, shuffle partition sizing and concurrent jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_JOBS = 6


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of task slots, or ``spark.default.parallelism`` if it is set."""
    return spark.sparkContext.defaultParallelism


def get_fixed_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution will not resize.

    Uses the session setting, or one partition per core if it is unset and dynamic allocation is off.
    """
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    if spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None and not dynamic_allocation:
        return get_parallelism(spark)
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order.

    Overlapping stages that have very few tasks improves cluster utilisation.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
