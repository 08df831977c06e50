"""SparkSession defaults and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Session config key for the maximum number of concurrent jobs, such as the model fits in a study.
CONCURRENT_JOBS_OPTION = "spark.riskframe.concurrentJobs"

# These defaults are for performance and convenience only; they do not affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A batch of 434 columns must fit in the CPU cache during columnar-to-row conversion.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The JVM does not JIT-compile larger methods, and identical column slices should hit the codegen cache.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("riskframe").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(scan: DataFrame, *order: Column | str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work.

    Only small inputs qualify, so large tables are never shuffled. Range partitioning by ``order`` colocates related rows.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.select().rdd.getNumPartitions() >= n_cores:
        return scan
    return (
        scan.repartitionByRange(n_cores, *order) if order else scan.repartition(n_cores)
    )


def cache_bytes(spark: SparkSession) -> int:
    """Estimate executor storage memory in bytes. On a cluster, skip the largest entry, which may be the driver."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    sizes = sorted(executor.totalOnHeapStorageMemory() for executor in executors)
    return sum(sizes[:-1] or sizes)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Compute ``[job(item) for item in items]`` in a thread pool capped by the session limit and ``max_workers``."""
    session_limit = int(spark.conf.get(CONCURRENT_JOBS_OPTION, "8"))
    pool = ThreadPoolExecutor(min(session_limit, max_workers or session_limit))
    try:
        # Each call gets its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def memoize(factory: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe function that calls ``factory`` on first use and caches the result."""
    lock, cached_factory = Lock(), cache(factory)

    def get() -> Result:
        with lock:
            return cached_factory()

    return get
