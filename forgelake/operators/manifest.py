"""Build the manifest of archive hours to load."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from forgelake.functions.hour_names import format_hour_file_name, parse_hour
from forgelake.functions.times import HOUR, resolve_now
from forgelake.operators.load_log import FAILED, SUCCESS
from forgelake.sources.literals import create_literal_df

Hour = str | datetime


@dataclass(frozen=True)
class HourSelection:
    """The union of explicit hours, an inclusive range, the latest completed hours and previously failed hours.

    Hours are ``YYYY-MM-DD-H`` strings or hour-aligned datetimes. An invalid selection raises ``ValueError``.
    """

    hours: Sequence[Hour] = ()
    start: Hour | None = None
    end: Hour | None = None
    last_hours: int = 0
    retry_failed: bool = False

    def __post_init__(self) -> None:
        if (self.start is None) != (self.end is None):
            raise ValueError("a range of hours needs both a start and an end")
        if self.last_hours < 0:
            raise ValueError("the number of last hours must not be negative")
        if any(start > end for start, end in self.named_spans()):
            raise ValueError("a range of hours must not end before it starts")

    def named_spans(self) -> list[tuple[datetime, datetime]]:
        """Return the inclusive ``(start, end)`` ranges that do not depend on the current time or the load log."""
        hour_ranges = [(hour, hour) for hour in self.hours]
        if self.start is not None:
            hour_ranges.append((self.start, self.end))
        return [(parse_hour(start), parse_hour(end)) for start, end in hour_ranges]


def hour_manifest(
    load_log: DataFrame,
    selection: HourSelection,
    base_url: str,
    force: bool = False,
    clock: datetime | None = None,
) -> DataFrame:
    """Return one row per selected hour, with its file URL under ``base_url`` and a ``pending`` flag.

    An empty selection defaults to the last completed hour. An hour is pending unless it is logged
    as successful; ``force`` marks every hour as pending.
    """
    last_completed = (
        resolve_now(clock).replace(minute=0, second=0, microsecond=0) - HOUR
    )
    retry_hours = load_log.filter(
        (col("status") == FAILED) & lit(selection.retry_failed)
    ).select("archive_hour")
    hour_ranges = selection.named_spans()
    if selection.last_hours or (not hour_ranges and retry_hours.isEmpty()):
        hour_ranges.append(
            (last_completed - HOUR * max(selection.last_hours - 1, 0), last_completed)
        )

    epoch_seconds = explode(
        sequence(unix_seconds("first"), unix_seconds("last"), lit(3600))
    )
    selected_hours = (
        create_literal_df(
            load_log.sparkSession, hour_ranges, "first timestamp, last timestamp"
        )
        .select(epoch_seconds.alias("second"))
        .select(timestamp_seconds("second").alias("archive_hour"))
        .unionByName(retry_hours)
        .coalesce(1)
        .distinct()
    )
    return selected_hours.join(
        load_log.select("archive_hour", "status"), "archive_hour", "left"
    ).select(
        "archive_hour",
        concat(
            lit(base_url.rstrip("/") + "/"), format_hour_file_name("archive_hour")
        ).alias("archive_url"),
        (lit(force) | ~col("status").eqNullSafe(SUCCESS)).alias("pending"),
    )


def pending_hours(df: DataFrame, load_log: DataFrame, force: bool = False) -> DataFrame:
    """Drop rows whose ``archive_hour`` was loaded successfully, unless ``force`` is set.

    Failed, interrupted and unattempted hours are retained.
    """
    if force:
        return df
    loaded_hours = load_log.filter(col("status") == SUCCESS).select("archive_hour")
    # Safe to broadcast: one timestamp per hour, so under 10,000 rows for a year of loads.
    return df.join(broadcast(loaded_hours), "archive_hour", "left_anti")
