"""Run the warehouse unattended: load what has landed, then replay exactly the hours that need it.

A run is told no hours, and remembers nothing but what the warehouse stores. The load log says which files are done.
``replayed_hours`` says what each archive hour held when it was last replayed, and the tables' day indexes say where
that can have changed, so the cost of a run does not grow with history.
"""

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count_if, xxhash64

from forgelake.functions.times import as_utc, resolve_now
from forgelake.jobs.backfill import (
    DAYS_PER_BATCH,
    OUTCOMES,
    look_up_facts,
    replay_events,
)
from forgelake.jobs.ingest import LoadReport, ingest
from forgelake.operators.manifest import HourSelection
from forgelake.operators.periods import timestamp_filter
from forgelake.schemas import DETAIL_TABLES, EVENT_FACT, EVENT_RAW, REPLAYED_HOURS
from forgelake.session import split_into_batches
from forgelake.sources.landing import Landing
from forgelake.sources.literals import create_literal_df
from forgelake.sources.scratch import Scratch
from forgelake.sources.warehouse import Warehouse


class HourStats(NamedTuple):
    """Row counts and id digest of an archive hour. The digest detects a purge offset by equally many new rows."""

    archive_hour: datetime
    raw_count: int
    fact_count: int
    id_digest: int


@dataclass(frozen=True)
class RunReport:
    """A run's load report and the rows it added to ``replayed_hours``, oldest hour first."""

    load: LoadReport
    replayed: list[tuple]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(spark, self.replayed, REPLAYED_HOURS.schema)


def run_scheduled_load(
    warehouse: Warehouse, landing: Landing, clock: datetime | None = None
) -> RunReport:
    """Ingest every hourly file that is not logged as successful, regardless of age, then run ``replay_due``.

    If ``clock`` is set, files that landed after it are deferred to a later run. Failed hours do not block the run and
    are retried by the next one. A repeated run replays nothing, and rerunning completes an interrupted run.
    """
    hours = [
        file.hour
        for file in landing.hour_files()
        if clock is None or file.landed_at <= as_utc(clock)
    ]
    load_report = (
        ingest(warehouse, landing, HourSelection(hours), clock=clock)
        if hours
        else LoadReport([])
    )
    return RunReport(load_report, replay_due(warehouse, clock))


def replay_due(
    warehouse: Warehouse,
    clock: datetime | None = None,
    days_per_wave: int = DAYS_PER_BATCH,
) -> list[tuple]:
    """Replay each due archive hour in full and return the rows appended to ``replayed_hours``.

    An hour is due if this job has never replayed it, or if raw rows or their facts were added since its last replay.
    Afterwards the detail tables match the result of a full historical replay.
    """
    replay_log = warehouse.table(REPLAYED_HOURS)
    for spec in (EVENT_RAW, EVENT_FACT, REPLAYED_HOURS):
        warehouse.table(spec).recover()
    bookmark = warehouse.bookmark(
        REPLAYED_HOURS.name, [EVENT_RAW, EVENT_FACT], start_over=not replay_log.exists()
    )
    changed_days = bookmark.changed_days(EVENT_RAW)
    affected_days = bookmark.days_reached(EVENT_RAW, by=[EVENT_FACT])
    previous_stats = (
        _collect_hour_stats(replay_log.read())
        if changed_days or affected_days
        else set()
    )
    days_missing_facts = {
        str(as_utc(stats.archive_hour).date())
        for stats in previous_stats
        if stats.fact_count < stats.raw_count
    }
    replayed = []
    for days in split_into_batches(
        sorted(changed_days | (affected_days & days_missing_facts)), days_per_wave
    ):
        raw = warehouse.table(EVENT_RAW).read(days)
        with Scratch(warehouse.spark) as scratch:
            fact_lookup_df = scratch.table(look_up_facts(warehouse, raw))
            if due_hours := _compute_hour_stats(fact_lookup_df) - previous_stats:
                rows = _replay_hours(
                    warehouse, raw, fact_lookup_df, due_hours, resolve_now(clock)
                )
                replay_log.append(
                    create_literal_df(warehouse.spark, rows, REPLAYED_HOURS.schema)
                )
                replayed += rows
    bookmark.advance()
    return replayed


def _compute_hour_stats(fact_lookup_df: DataFrame) -> set[HourStats]:
    by_hour = fact_lookup_df.groupBy("archive_hour")
    return _collect_hour_stats(
        by_hour.agg(F.count("*"), count_if("has_fact"), bit_xor(xxhash64("id"))).toDF(
            *HourStats._fields
        )
    )


def _replay_hours(
    warehouse: Warehouse,
    raw: DataFrame,
    fact_lookup_df: DataFrame,
    due_hours: Collection[HourStats],
    now: datetime,
) -> list[tuple]:
    due_events = raw.filter(
        timestamp_filter("archive_hour", [stats.archive_hour for stats in due_hours])
    )
    counts = Counter()
    for (_, archive_hour, outcome), count in replay_events(
        warehouse, due_events, list(DETAIL_TABLES), now, fact_lookup_df
    ).items():
        counts[archive_hour, outcome] += count
    return [
        (*stats, *(counts[stats.archive_hour, outcome] for outcome in OUTCOMES), now)
        for stats in sorted(due_hours)
    ]


def _collect_hour_stats(hourly_df: DataFrame) -> set[HourStats]:
    """Collect the statistics to the driver. There is one row per archive hour, so fewer than 10,000 per year."""
    return {
        HourStats(**row)
        for row in hourly_df.select(*HourStats._fields).toArrow().to_pylist()
    }
