"""Build rows for the load log, which records the latest attempt for each archive hour."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from forgelake.functions.hour_names import format_hour_file_name
from forgelake.functions.times import timestamp_or_now
from forgelake.operators.decode import BLANK, CHECKS, is_invalid, is_valid
from forgelake.operators.merge import conform_to_schema
from forgelake.schemas import INGEST_LOG

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
COUNTERS = ["event_count", "inserted_count", "raw_inserted_count"]
NEW_FACT, NEW_RAW = "is_new_fact", "is_new_raw"


def start_attempts(manifest: DataFrame, now: datetime | None = None) -> DataFrame:
    """Create a ``running`` log row for each manifest hour, resetting all state from previous attempts."""
    initial_columns = {
        "status": lit(RUNNING),
        "started_at": timestamp_or_now(now),
    } | dict.fromkeys(COUNTERS, lit(0))
    return conform_to_schema(
        manifest.select("archive_hour", "archive_url").withColumns(initial_columns),
        INGEST_LOG,
    )


def finish_attempts(
    attempts: DataFrame, outcomes: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Complete running attempts with each hour's counters and ``error_message`` from ``outcomes``.

    An hour fails if and only if it has an error. An hour missing from ``outcomes`` had an empty file and succeeds.
    """
    finished_attempts = (
        attempts.select("archive_hour", "archive_url", "started_at")
        .join(outcomes, "archive_hour", "left")
        .fillna(0, COUNTERS)
        .withColumn("status", when(isnull("error_message"), SUCCESS).otherwise(FAILED))
        .withColumn("finished_at", timestamp_or_now(now))
    )
    return conform_to_schema(finished_attempts, INGEST_LOG)


def abort_attempts(
    attempts: DataFrame, reason: str, now: datetime | None = None
) -> DataFrame:
    """Mark running attempts as failed for a reason unrelated to their input files."""
    return attempts.withColumns(
        {
            "status": lit(FAILED),
            "error_message": lit(reason),
            "finished_at": timestamp_or_now(now),
        }
    )


def count_lines_by_hour(decoded: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count total, blank and invalid lines per non-empty hour, along with any ``extra_aggs``."""
    return decoded.groupBy("archive_hour").agg(
        count("*").alias("line_count"),
        count_if(col("error") == BLANK).alias("blank_count"),
        count_if(is_invalid()).alias("rejected_count"),
        *extra_aggs,
    )


def with_line_numbers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file, and any per-file ``extra_aggs``."""
    file_stats = lines.groupBy("archive_hour").agg(
        F.min("line_order").alias("first_order"), *extra_aggs
    )
    # Safe to broadcast: one small row per hour, so under 10,000 rows for a year of files.
    joined = lines.join(broadcast(file_stats), "archive_hour")
    return joined.withColumn(
        "line_no", col("line_order") - col("first_order") + 1
    ).drop("first_order")


def validate_hours(decoded: DataFrame) -> DataFrame:
    """Return each non-empty hour's ``event_count`` before its first invalid line, and that line's error message."""
    line_order = col("line_order")
    first_invalid = col("first_invalid")
    check_messages = map_from_arrays(lit(list(CHECKS)), lit(list(CHECKS.values())))
    message = format_string(
        "line %d fails the %s check: %s",
        "line_no",
        "error",
        check_messages[col("error")],
    )
    invalid_line_no = when(line_order == first_invalid, col("line_no"))
    counts_by_error = (
        with_line_numbers(
            decoded, F.min(when(is_invalid(), line_order)).alias("first_invalid")
        )
        .filter(first_invalid.isNull() | (line_order <= first_invalid))
        .groupBy("archive_hour", "error")
        .agg(count("*").alias("lines"), F.max(invalid_line_no).alias("line_no"))
    )
    return counts_by_error.groupBy("archive_hour").agg(
        F.sum(when(is_valid(), col("lines")).otherwise(0)).alias("event_count"),
        F.max(when(is_invalid(), message)).alias("error_message"),
    )


def insert_counts(events: DataFrame) -> DataFrame:
    """Count inserted fact and raw rows per hour using the ``NEW_FACT`` and ``NEW_RAW`` flags."""
    counts = count_if(NEW_FACT).alias("inserted_count"), count_if(NEW_RAW).alias(
        "raw_inserted_count"
    )
    return events.groupBy("archive_hour").agg(*counts)


def rejected_lines(decoded: DataFrame, now: datetime | None = None) -> DataFrame:
    """Convert invalid lines to reject table rows, preserving their original text."""
    return (
        with_line_numbers(decoded)
        .filter(is_invalid())
        .select(
            "archive_hour",
            format_hour_file_name("archive_hour").alias("file_name"),
            "line_no",
            "line",
            col("error").alias("reason"),
            timestamp_or_now(now).alias("rejected_at"),
        )
    )
