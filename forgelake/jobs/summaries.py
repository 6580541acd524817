"""Materialized summary tables derived from the fact table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from forgelake.functions.times import DAY, HOUR, day_start, timestamp_or_now, utc_hour
from forgelake.operators import (
    decode,
    developers,
    merge,
    repositories,
    sketches,
    volume,
)
from forgelake.operators.periods import filter_matching_periods, filter_since
from forgelake.schemas import EVENT_FACT, EVENT_RAW, DayPartition, TableSpec
from forgelake.sources.landing import LINE_POSITION_COLUMNS
from forgelake.sources.scratch import Scratch, materialize
from forgelake.sources.warehouse import Warehouse

DAILY_SUMMARY_PARTITION = DayPartition("summary_date", "day")
HOURLY_SUMMARY_PARTITION = DayPartition("event_date", "event_hour")


@dataclass(frozen=True)
class Period:
    """A time grain: ``start`` truncates a timestamp to its period, and ``longest`` is the maximum period length."""

    start: Callable[[str], Column]
    longest: timedelta


UTC_HOUR = Period(utc_hour, HOUR)
LOCAL_DAY = Period(day_start, DAY + HOUR)


@dataclass(frozen=True)
class Summary:
    """A summary table and its aggregation over the facts. ``period`` is set if each row depends on a single period."""

    table: TableSpec
    derive: Callable[[DataFrame], DataFrame]
    period: Period | None = None


REPO_DAILY = Summary(
    TableSpec(
        "repo_daily_summary",
        """repo_id bigint not null, day date not null, repo_name string, event_count bigint,
           developer_count bigint, push_count bigint, fork_count bigint, issue_event_count bigint,
           pull_request_event_count bigint, star_count bigint""",
        key=("repo_id", "day"),
        partition=DAILY_SUMMARY_PARTITION,
    ),
    repositories.daily_summary,
    LOCAL_DAY,
)
REPO_NAMES = Summary(
    TableSpec(
        "repo_name_history",
        """repo_id bigint not null, version int not null, repo_name string, valid_from timestamp,
           valid_to timestamp, event_count bigint""",
        key=("repo_id", "version"),
    ),
    repositories.name_history,
)
DEVELOPER_PROFILES = Summary(
    TableSpec(
        "developer_profiles",
        """actor_id bigint not null, actor_login string, event_count bigint, repo_count bigint,
           top_type string, top_type_share double, active_day_count bigint, longest_streak bigint,
           first_event_at timestamp, latest_event_at timestamp""",
        key=("actor_id",),
    ),
    developers.profiles,
)
FILTER_CUBE = Summary(
    TableSpec(
        "dashboard_filter_cube",
        """day date, type string, language string, all_days boolean not null, all_types boolean not null,
           all_languages boolean not null, event_count bigint, developer_count bigint, repo_count bigint""",
        key=("all_days", "all_types", "all_languages", "day", "type", "language"),
    ),
    volume.filter_cube,
)
ORG_SKETCHES = Summary(
    TableSpec(
        "org_daily_sketches",
        "org_id bigint not null, day date not null, developers binary",
        key=("org_id", "day"),
        partition=DAILY_SUMMARY_PARTITION,
    ),
    sketches.org_daily_sketches,
    LOCAL_DAY,
)
HOURLY = Summary(
    TableSpec(
        "hourly_summary",
        "event_hour timestamp not null, type string, event_count bigint, developer_count bigint, repo_count bigint",
        key=("event_hour", "type"),
        partition=HOURLY_SUMMARY_PARTITION,
    ),
    volume.hourly_summary,
    UTC_HOUR,
)

SUMMARIES = {
    summary.table.name: summary
    for summary in (
        REPO_DAILY,
        REPO_NAMES,
        DEVELOPER_PROFILES,
        FILTER_CUBE,
        ORG_SKETCHES,
        HOURLY,
    )
}


def build_summary(
    warehouse: Warehouse, summary: Summary, facts_df: DataFrame | None = None
) -> DataFrame:
    """Rebuild a summary table from ``facts``, by default the warehouse's own, and return it as stored."""
    table = warehouse.table(summary.table)
    table.rebuild(
        summary.derive(warehouse.read(EVENT_FACT) if facts_df is None else facts_df)
    )
    return table.read().select(summary.table.columns)


def refresh_summaries(warehouse: Warehouse, from_hour: datetime) -> None:
    """Refresh the existing hourly and daily summaries for events loaded from archive hour ``from_hour`` onward.

    Only the affected periods are read and rewritten, including those of late-arriving events. Distinct counts
    are not additive, so each period is recomputed from the facts, which also avoids double counting.
    """
    loaded_df = filter_since(
        warehouse.read(EVENT_RAW), timestamp_or_now(from_hour), EVENT_RAW.partition
    )
    for summary in SUMMARIES.values():
        if summary.period and warehouse.table(summary.table).exists():
            _recompute(
                warehouse,
                summary,
                _read_affected_facts(warehouse, loaded_df, summary.period),
            )


def ingest_archive_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Ingest new events from archive lines, including late-arriving ones, into the fact table and hourly summary.

    The summary is written first, from the union of existing and new facts. If the job fails before the
    facts are appended, a rerun detects the same new events and rewrites the summary idempotently.
    Returns the ``added_count`` per hour and type.
    """
    fact_table = warehouse.table(EVENT_FACT)
    fact_table.recover()
    with Scratch(warehouse.spark) as scratch:
        events_df = scratch.table(
            decode.valid_events(lines_df).select(
                *LINE_POSITION_COLUMNS, *EVENT_FACT.columns
            )
        )
        new_df = merge.insert_new(
            fact_table.near(merge.id_ranges(events_df)),
            events_df,
            "id",
            LINE_POSITION_COLUMNS,
            scratch.table,
        )
        _recompute(
            warehouse,
            HOURLY,
            merge.union_by_name(
                [_read_affected_facts(warehouse, new_df, UTC_HOUR), new_df]
            ),
        )
        fact_table.append(new_df)
        added_counts_df = new_df.groupBy(utc_hour().alias("event_hour"), "type").agg(
            count("*").alias("added_count")
        )
        return materialize(added_counts_df)


def _read_affected_facts(
    warehouse: Warehouse, events_df: DataFrame, period: Period
) -> DataFrame:
    facts_df = warehouse.read(EVENT_FACT)
    return filter_matching_periods(
        facts_df,
        events_df,
        period.start("created_at"),
        EVENT_FACT.partition,
        period.longest,
    )


def _recompute(warehouse: Warehouse, summary: Summary, facts_df: DataFrame) -> None:
    with Scratch(warehouse.spark) as scratch:
        warehouse.table(summary.table).upsert(scratch.table(summary.derive(facts_df)))
