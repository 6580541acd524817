"""Time filters with partition pruning for tables partitioned by day.

Dashboard periods have no upper bound: an event with a timestamp slightly after ``as_of`` is still included.
"""

import time
from bisect import bisect_left
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, unix_date, unix_seconds

from forgelake.functions.times import (
    DASHBOARD_ZONE,
    DAY,
    HOUR,
    as_utc,
    day_start,
    timestamp_or_now,
    add_interval,
    utc_day,
)
from forgelake.schemas import BY_EVENT_DATE, DayPartition

_LOOKBACK_DAYS = (0, 1, 4, 32, 1024, 32_768)
_EPOCH = datetime.fromtimestamp(0, UTC)


def filter_since(
    df: DataFrame, start: Column, partition: DayPartition = BY_EVENT_DATE
) -> DataFrame:
    """Return rows at or after ``start``. Adds a partition filter, which Spark cannot derive from the time filter."""
    if partition.column in df.columns:
        df = df.filter(col(partition.column) >= utc_day(start))
    return df.filter(col(partition.source) >= start)


def before(
    df: DataFrame, end: Column, partition: DayPartition = BY_EVENT_DATE
) -> DataFrame:
    """Return rows strictly before ``end``."""
    if partition.column in df.columns:
        df = df.filter(col(partition.column) <= utc_day(end))
    return df.filter(col(partition.source) < end)


def filter_recent(
    df: DataFrame, as_of: datetime | None, lookback: timedelta = DAY
) -> DataFrame:
    return filter_since(df, add_interval(timestamp_or_now(as_of), -lookback))


def filter_today(
    df: DataFrame, as_of: datetime | None, zone: str = DASHBOARD_ZONE
) -> DataFrame:
    return filter_since(df, day_start(timestamp_or_now(as_of), zone))


def filter_latest_partitions(
    df: DataFrame, min_rows: int, partition: DayPartition = BY_EVENT_DATE
) -> DataFrame:
    """Keep the fewest recent day partitions that hold ``min_rows`` rows. Unpartitioned tables are returned unchanged.

    Expands the lookback from today in growing steps, then binary searches the last step. Each probe runs eagerly,
    scans only the partitions in its lookback, and stops as soon as it has enough rows.
    """
    if partition.column not in df.columns:
        return df
    current_epoch_day = int(time.time() // DAY.total_seconds())

    def filter_last_days(days: int) -> DataFrame:
        return df.filter(unix_date(partition.column) > current_epoch_day - days)

    def has_enough_rows(days: int) -> bool:
        return len(filter_last_days(days).select().take(min_rows)) == min_rows

    for previous_days, days in pairwise(_LOOKBACK_DAYS):
        if has_enough_rows(days):
            return filter_last_days(
                bisect_left(
                    range(days), True, lo=previous_days + 1, key=has_enough_rows
                )
            )
    return df


def day_range_window(
    key: str, start: int = Window.unboundedPreceding, end: int = 0
) -> WindowSpec:
    """Build a range window in calendar days relative to ``day``. One row per key and day keeps partitions small."""
    return Window.partitionBy(key).orderBy(unix_date("day")).rangeBetween(start, end)


def collect_partition_days(df: DataFrame, partition: DayPartition) -> list[int]:
    """Collect the distinct partition values as epoch days, since Python cannot represent every Spark date."""
    return [
        row[0] for row in df.select(unix_date(partition.column)).distinct().collect()
    ]


def day_partition_filter(days: Iterable[int], partition: DayPartition) -> Column:
    """Build a partition filter for the given epoch days."""
    return unix_date(partition.column).isin(*days)


def timestamp_filter(column: str, timestamps: Iterable[datetime]) -> Column:
    """Build a timestamp ``IN`` predicate. A SQL string takes one JVM call instead of several per timestamp."""
    micros = ", ".join(
        f"{(as_utc(timestamp) - _EPOCH) // timedelta(microseconds=1)}L"
        for timestamp in timestamps
    )
    return expr(f"unix_micros({column}) IN ({micros})" if micros else "false")


def filter_matching_periods(
    df: DataFrame,
    other_df: DataFrame,
    period: Column,
    partition: DayPartition,
    duration: timedelta = HOUR,
) -> DataFrame:
    """Return the rows of a partitioned table whose ``period``, such as the hour, also appears in ``other_df``.

    ``period`` is the start of a row's period, which must be less than ``duration`` before its partition timestamp.
    Calendar periods have low cardinality, so they are collected as literals to enable partition pruning.
    """
    starts = [
        row[0] for row in other_df.select(unix_seconds(period)).distinct().collect()
    ]
    end_offset = int(duration.total_seconds()) - 1
    days = {
        day
        for start in starts
        for day in range(start // 86400, (start + end_offset) // 86400 + 1)
    }
    return df.filter(
        day_partition_filter(days, partition) & unix_seconds(period).isin(starts)
    )
