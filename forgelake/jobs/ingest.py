"""Load hourly files from the landing zone into the raw and fact tables."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forgelake.functions.hour_names import hour_label
from forgelake.functions.times import as_utc, resolve_now
from forgelake.operators import decode, load_log, merge
from forgelake.operators.manifest import HourSelection, hour_manifest
from forgelake.operators.periods import timestamp_filter
from forgelake.schemas import (
    ATTEMPTED_FILES,
    EVENT_FACT,
    EVENT_RAW,
    INGEST_LOG,
    REJECTED_LINES,
)
from forgelake.session import split_into_batches
from forgelake.sources.landing import (
    LINE_POSITION_COLUMNS,
    HourFile,
    Landing,
    delivered_bytes,
)
from forgelake.sources.literals import create_literal_df
from forgelake.sources.scratch import Scratch
from forgelake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

HOURS_PER_BATCH = 4096
"""Number of hours loaded and logged per batch. Limits scratch space and the work lost in a crash."""

_OUTCOME_SCHEMA = """archive_hour timestamp, event_count int, error_message string, inserted_count int,
                     raw_inserted_count int"""
_LINE_COUNTS_SCHEMA = """archive_hour timestamp, line_count bigint, blank_count bigint, rejected_count bigint,
                   inserted_count bigint, duplicate_count bigint, raw_inserted_count bigint"""


@dataclass(frozen=True)
class LoadAttempt:
    """One row of the load log."""

    archive_hour: datetime
    archive_url: str
    status: str
    event_count: int
    inserted_count: int
    raw_inserted_count: int
    error_message: str | None
    started_at: datetime
    finished_at: datetime | None


@dataclass(frozen=True)
class LoadReport:
    """The outcome of each hour attempted by a load, oldest first."""

    attempts: list[LoadAttempt]

    @property
    def failed(self) -> list[LoadAttempt]:
        return [
            attempt for attempt in self.attempts if attempt.status == load_log.FAILED
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(spark, map(astuple, self.attempts), INGEST_LOG.schema)


def ingest(
    warehouse: Warehouse,
    landing: Landing,
    selection: HourSelection = HourSelection(),
    force: bool = False,
    clock: datetime | None = None,
    hours_per_wave: int = HOURS_PER_BATCH,
) -> LoadReport:
    """Load the selected hours that are not logged as successful, or all of them with ``force``.

    Each hour is all or nothing: if its file is missing, truncated or has an invalid line, none of its events are
    written and it is logged and reported as failed, while the other hours load. Deduplication keeps the first
    occurrence of an event and stored events are never updated, so loads are idempotent, even after a crash.

    Only partitions that may contain an incoming id are read. All writes are append-only, including to the log, so
    all three tables stay readable during the load.
    """
    log_table = warehouse.table(ATTEMPTED_FILES)
    log_table.recover()
    manifest = hour_manifest(
        log_table.read(), selection, landing.folder, force, clock
    ).filter("pending")
    pending = sorted(
        (as_utc(row["archive_hour"]), row["archive_url"])
        for row in _collect_hourly_rows(manifest)
    )
    attempts = []
    for batch in split_into_batches(pending, hours_per_wave):
        hours = [hour for hour, _ in batch]
        batch_df = create_literal_df(
            warehouse.spark, batch, "archive_hour timestamp, archive_url string"
        )
        running_attempts = load_log.start_attempts(batch_df, resolve_now(clock))
        log_table.append(running_attempts)
        try:
            hour_files = landing.hour_files(hours)
            report = _load_hours(
                warehouse, landing, hours, hour_files, running_attempts, clock
            )
        except Exception as error:
            log_table.append(
                load_log.abort_attempts(
                    running_attempts,
                    f"the load was aborted: {error!r}",
                    resolve_now(clock),
                )
            )
            raise
        file_metadata = {file.hour: (file.size, file.landed_at) for file in hour_files}
        finished_rows = [
            (*astuple(row), *file_metadata.get(row.archive_hour, (None, None)))
            for row in report.attempts
        ]
        log_table.append(
            create_literal_df(warehouse.spark, finished_rows, ATTEMPTED_FILES.schema)
        )
        attempts += report.attempts
        for attempt in report.failed:
            logger.warning(
                "hour %s failed: %s",
                hour_label(attempt.archive_hour),
                attempt.error_message,
            )
    return LoadReport(attempts)


def find_retryable_hours(warehouse: Warehouse, landing: Landing) -> list[datetime]:
    """Return landed hours whose latest attempt failed or never finished, unless it rejected the same file."""
    unsuccessful_df = warehouse.read(ATTEMPTED_FILES).filter(
        col("status") != load_log.SUCCESS
    )
    attempted_files = {
        as_utc(row["archive_hour"]): (row["file_size"], row["file_landed_at"])
        for row in _collect_hourly_rows(unsuccessful_df)
    }
    return [
        file.hour
        for file in landing.hour_files(attempted_files)
        if (file.size, file.landed_at) != attempted_files[file.hour]
    ]


def ingest_permissive(
    warehouse: Warehouse,
    landing: Landing,
    hours: Sequence[datetime] | None = None,
    clock: datetime | None = None,
    hours_per_wave: int = HOURS_PER_BATCH,
) -> DataFrame:
    """Load the intact files for ``hours`` (all landed files by default), writing invalid lines to the reject table.

    This recovers hours that fail a strict load, so it neither reads nor writes the load log. Returns hourly counts
    that account for every line of each loaded file.
    """
    spark = warehouse.spark
    line_counts = []
    for batch in split_into_batches(landing.hour_files(hours), hours_per_wave):
        with Scratch(spark) as scratch:
            decoded_df, _, file_errors = _parse_hour_files(landing, batch, scratch)
            for reason in file_errors.values():
                logger.warning("skipped: %s", reason)
            intact_files = [file for file in batch if file.hour not in file_errors]
            warehouse.table(REJECTED_LINES).insert_missing(
                load_log.rejected_lines(decoded_df, resolve_now(clock))
            )
            insert_counts = append_new_events(
                warehouse,
                decoded_df.filter(decode.is_valid()),
                scratch,
                resolve_now(clock),
            )
            counts_df = (
                create_literal_df(
                    spark,
                    [(file.hour,) for file in intact_files],
                    "archive_hour timestamp",
                )
                .join(load_log.count_lines_by_hour(decoded_df), "archive_hour", "left")
                .join(insert_counts, "archive_hour", "left")
                .fillna(0)
                .selectExpr(
                    "* except (raw_inserted_count)",
                    "line_count - blank_count - rejected_count - inserted_count as duplicate_count",
                    "raw_inserted_count",
                )
            )
            line_counts += [
                tuple(row.values()) for row in _collect_hourly_rows(counts_df)
            ]
    return create_literal_df(spark, line_counts, _LINE_COUNTS_SCHEMA)


def append_new_events(
    warehouse: Warehouse, events: DataFrame, scratch: Scratch, now: datetime
) -> DataFrame:
    """Append new events to the raw table, then to the fact table, and return both insert counts by hour.

    Events are deduplicated against each table separately, so a rerun repairs a load that failed between the writes.
    """
    raw_table = warehouse.table(EVENT_RAW)
    fact_table = warehouse.table(EVENT_FACT)
    raw_table.recover()
    fact_table.recover()
    ranges = merge.id_ranges(events)
    targets = {
        load_log.NEW_RAW: raw_table.near(ranges),
        load_log.NEW_FACT: fact_table.near(ranges),
    }
    flagged_df = merge.mark_new(
        events, targets, "id", LINE_POSITION_COLUMNS, scratch.table
    )
    raw_table.append(decode.raw_events(flagged_df.filter(load_log.NEW_RAW), now))
    fact_table.append(decode.event_facts(flagged_df.filter(load_log.NEW_FACT)))
    return load_log.insert_counts(flagged_df)


def _verdicts(
    decoded_df: DataFrame, line_counts: list[dict]
) -> list[tuple[datetime, int, str | None]]:
    """Return ``(hour, event count, error)`` for each non-empty hour.

    Only hours with rejected lines are scanned to find their first error.
    """
    results = {
        row["archive_hour"]: (row["line_count"] - row["blank_count"], None)
        for row in line_counts
    }
    if invalid_hours := [
        row["archive_hour"] for row in line_counts if row["rejected_count"]
    ]:
        error_rows = _collect_hourly_rows(
            load_log.validate_hours(
                decoded_df.filter(col("archive_hour").isin(invalid_hours))
            )
        )
        results |= {
            row["archive_hour"]: (row["event_count"], row["error_message"])
            for row in error_rows
        }
    return [(hour, *result) for hour, result in results.items()]


def _load_hours(
    warehouse: Warehouse,
    landing: Landing,
    hours: list[datetime],
    hour_files: list[HourFile],
    running_attempts: DataFrame,
    clock: datetime | None,
) -> LoadReport:
    spark = warehouse.spark
    missing_file_errors = dict.fromkeys(
        set(hours) - {file.hour for file in hour_files}, "the hour file has not landed"
    )
    with Scratch(spark) as scratch:
        decoded_df, line_counts, file_errors = _parse_hour_files(
            landing, hour_files, scratch
        )
        validation_results = _verdicts(decoded_df, line_counts)
        events = decoded_df.filter(
            decode.is_valid()
            & ~timestamp_filter(
                "archive_hour", [row[0] for row in validation_results if row[2]]
            )
        )
        insert_counts = _collect_hourly_rows(
            append_new_events(warehouse, events, scratch, resolve_now(clock))
        )
    inserts_by_hour = {
        row["archive_hour"]: (row["inserted_count"], row["raw_inserted_count"])
        for row in insert_counts
    }
    validation_results += [
        (hour, 0, reason)
        for hour, reason in (missing_file_errors | file_errors).items()
    ]
    outcomes = create_literal_df(
        spark,
        [(*row, *inserts_by_hour.get(row[0], (0, 0))) for row in validation_results],
        _OUTCOME_SCHEMA,
    )
    attempts = [
        LoadAttempt(**row)
        for row in _collect_hourly_rows(
            load_log.finish_attempts(running_attempts, outcomes, resolve_now(clock))
        )
    ]
    return LoadReport(sorted(attempts, key=lambda attempt: attempt.archive_hour))


def _parse_hour_files(
    landing: Landing, hour_files: Sequence[HourFile], scratch: Scratch
) -> tuple[DataFrame, list[dict], dict[datetime, str]]:
    """Decompress and parse the files once into a columnar staging table, so later steps read only what they need.

    Returns the decoded lines and line counts of the intact files, and the errors of the corrupt files by hour.
    """
    decoded_df = decode.decode_lines(landing.lines(hour_files))
    staged_df = scratch.table(
        decoded_df.withColumn("line", when(decode.is_invalid(), col("line")))
    )
    line_counts = _collect_hourly_rows(
        load_log.count_lines_by_hour(staged_df, delivered_bytes())
    )
    file_errors = landing.damage(
        hour_files, {row["archive_hour"]: row["delivered_bytes"] for row in line_counts}
    )
    intact_line_counts = [
        row for row in line_counts if row["archive_hour"] not in file_errors
    ]
    return (
        staged_df.filter(~timestamp_filter("archive_hour", file_errors)),
        intact_line_counts,
        file_errors,
    )


def _collect_hourly_rows(hourly_df: DataFrame) -> list[dict]:
    """Collect a DataFrame with one row per archive hour, using Arrow to keep timestamps timezone-aware."""
    return hourly_df.toArrow().to_pylist()
