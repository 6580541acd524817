"""Spark session configuration, and helpers for running Spark jobs concurrently or in batches."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this encoding has the statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A load compiles more than the default 100 classes, and a stream would recompile them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates the planning time of wide extracts.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "forgelake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings; the master and resources come from ``spark-submit``."""
    options = REQUIRED_SETTINGS | PREFERRED_SETTINGS | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def whole_file_session(spark: SparkSession) -> SparkSession:
    """Create a separate session in which each task reads exactly one file and writes its rows without splitting."""
    session = configure(spark.newSession())
    for key in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{key}", "1t")
    session.conf.set("spark.sql.files.maxRecordsPerFile", 0)
    return session


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count for data that adaptive query execution cannot resize, such as cached edges or state.

    Uses the session's shuffle partitions. If unset in local mode, uses the default parallelism instead of Spark's 200.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_single_machine(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``func`` on each item in a thread pool, so that one job's straggler tasks do not leave the cluster idle.

    The jobs inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def split_into_batches(items: Sequence[Item], batch_size: int) -> list[Sequence[Item]]:
    """Split items into consecutive batches of at most ``batch_size``, so a long job can checkpoint after each."""
    if batch_size < 1:
        raise ValueError("a wave needs at least one item")
    return [
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    ]
