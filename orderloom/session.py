"""Build a SparkSession tuned for these jobs and share it across threads."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark reports only the average size of a task's shuffle blocks,
    # which would hide a hot key from the skew join. This keeps skewed block sizes accurate.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Report rows are compute-heavy for their size, so even a small tenant should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single label plan generates about as many classes as the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Every sort, aggregate and hash table allocates a full page up front, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # JVM case mappings are cheaper per string and need no lookup tables built on first use.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column slows plan construction for wide reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "orderloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def side_by_side(
    spark: SparkSession, tasks: Iterable[Callable], limit: int
) -> Iterator[Iterator]:
    """Run up to ``limit`` tasks concurrently and yield an iterator of results in task order.

    On exit, wait for running tasks and cancel those that have not started.
    """
    pool = ThreadPoolExecutor(limit)
    try:
        thread_targets = [inheritable_thread_target(spark)(task) for task in tasks]
        futures = [pool.submit(copy_context().run, task) for task in thread_targets]
        yield (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *tasks: Callable) -> list:
    """Run a few independent tasks concurrently and return their results."""
    with side_by_side(spark, tasks, len(tasks)) as results:
        return list(results)
