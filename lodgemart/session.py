"""Spark session setup for the CLI, and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CONCURRENT_JOBS = 32

# These settings only tune performance and resource usage; they never affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches per channel and month produce hundreds of groups; above 128, Spark would use sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # One build generates several hundred classes; the default cache size of 100 would force many to recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The daily fact table is read as one directory per month, and listing a few dozen isn't worth a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Late messages are never dropped, so streaming state grows with the feed and is kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. If `master` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("lodgemart").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and not spark.sparkContext.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


class JobPool(ThreadPoolExecutor):
    """Thread pool for independent Spark actions, so that straggler tasks don't leave the cluster idle.

    Each action inherits the job group, tags and context variables of the thread that submitted it.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(max_workers=CONCURRENT_JOBS)
        self._spark = spark

    def submit(
        self, job: Callable[..., T], /, *args: object, **kwargs: object
    ) -> Future[T]:
        return super().submit(
            copy_context().run,
            inheritable_thread_target(self._spark)(job),
            *args,
            **kwargs,
        )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run jobs concurrently and return their results in order. Failures are raised only after all jobs finish."""
    with JobPool(spark) as pool:
        futures = [pool.submit(job) for job in jobs]
    return [future.result() for future in futures]
