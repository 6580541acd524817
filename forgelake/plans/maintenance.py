"""Jobs that write tables in a working copy at ``location`` and return the results."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, length, lit, when, zeroifnull

from forgelake import schemas
from forgelake.jobs import compaction, evolve, summaries
from forgelake.jobs.backfill import OUTCOMES, backfill, backfill_details
from forgelake.jobs.repair import repair_facts
from forgelake.jobs.trace import trace_events
from forgelake.operators import details, languages, quality, sketches
from forgelake.operators.merge import union_by_name
from forgelake.plans.defaults import LOAD_TIME
from forgelake.sources.literals import create_literal_df
from forgelake.sources.scratch import materialize
from forgelake.sources.snapshot import Snapshot
from forgelake.sources.warehouse import Warehouse
from forgelake.sources.working_copy import WorkingCopy

_EVENT_TABLES = [schemas.EVENT_RAW, schemas.EVENT_FACT]


def init_warehouse(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Create the eight core tables from the snapshot, rerun the idempotent setup, and return a column inventory."""
    snapshot = Snapshot(spark, folder)
    warehouse = WorkingCopy(snapshot, schemas.CORE_TABLES, location)
    warehouse.set_up(snapshot)
    return quality.column_inventory(
        {spec: warehouse.read(spec) for spec in schemas.CORE_TABLES}
    )


def backfill_all_details(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    clock: datetime = LOAD_TIME,
) -> DataFrame:
    """Backfill the five detail tables from all raw JSON and report the outcomes per event type."""
    specs = [*_EVENT_TABLES, *schemas.DETAIL_TABLES.values()]
    return backfill(WorkingCopy(Snapshot(spark, folder), specs, location), clock=clock)


def backfill_oldest_events(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    types: tuple[str, ...] = (schemas.PUSH, schemas.PULL_REQUEST),
    limit: int = 100,
) -> DataFrame:
    """Backfill only the oldest events of the given types to test a change, and return each event's outcome."""
    snapshot = Snapshot(spark, folder)
    detail_specs = {
        event_type: schemas.DETAIL_TABLES[event_type]
        for event_type in details.replayable_types(types)
    }
    warehouse = WorkingCopy(
        snapshot, [*_EVENT_TABLES, *detail_specs.values()], location
    )
    backfill(warehouse, types, limit)

    join_keys = ["event_id", "type"]
    oldest = details.raw_replay(warehouse.read(schemas.EVENT_RAW), types, limit)
    replayed = materialize(
        oldest.select(col("id").alias("event_id"), "type", "created_at")
    )
    rejected = warehouse.read(schemas.REFUSED_EVENTS).select(*join_keys, "reason")
    existing = union_by_name(
        snapshot.read(spec).select(
            "event_id", lit(event_type).alias("type"), "parsed_at"
        )
        for event_type, spec in detail_specs.items()
    ).join(replayed, join_keys, "left_semi")
    outcome = (
        when(isnotnull("reason"), "refused")
        .when(isnotnull("parsed_at"), "updated")
        .otherwise("inserted")
    )
    joined = replayed.join(rejected, join_keys, "left").join(
        existing, join_keys, "left"
    )
    return joined.select(*join_keys, "created_at", outcome.alias("outcome"))


def _backfill_table(
    snapshot: Snapshot, event_type: str, location: str | None, clock: datetime
) -> DataFrame:
    spec = schemas.DETAIL_TABLES[event_type]
    warehouse = WorkingCopy(snapshot, [*_EVENT_TABLES, spec], location)
    backfill(warehouse, [event_type], clock=clock)
    return warehouse.read(spec).select(spec.columns)


def backfill_push_details(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    clock: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert raw push events into their detail table and return the table."""
    return _backfill_table(Snapshot(spark, folder), schemas.PUSH, location, clock)


def backfill_watch_details(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    clock: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert raw watch events into their detail table and return the table."""
    return _backfill_table(Snapshot(spark, folder), schemas.WATCH, location, clock)


def backfill_fork_details(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    clock: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert raw fork events into their detail table and return the table."""
    return _backfill_table(Snapshot(spark, folder), schemas.FORK, location, clock)


def backfill_issue_details(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    clock: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert raw issue events into their detail table and return the table."""
    return _backfill_table(Snapshot(spark, folder), schemas.ISSUES, location, clock)


def backfill_pull_request_details(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    clock: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert raw pull request events into their detail table and return the table."""
    return _backfill_table(
        Snapshot(spark, folder), schemas.PULL_REQUEST, location, clock
    )


def split_raw_by_type(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    types: tuple[str, ...] = (schemas.PUSH, schemas.PULL_REQUEST),
) -> DataFrame:
    """Partition the raw JSON by event type, replay the given types, and return metrics per type and hour."""
    detail_specs = [
        schemas.DETAIL_TABLES[event_type]
        for event_type in details.replayable_types(types)
    ]
    warehouse = WorkingCopy(
        Snapshot(spark, folder),
        [*_EVENT_TABLES, *detail_specs],
        location,
        [schemas.EVENT_FACT],
    )
    counts = [
        (*key, count) for key, count in backfill_details(warehouse, types).items()
    ]
    outcomes = create_literal_df(
        spark,
        counts,
        "type string, archive_hour timestamp, outcome string, events bigint",
    )
    raw_sizes = warehouse.read(schemas.EVENT_RAW).select(
        "type", "archive_hour", length("raw_event").alias("length")
    )
    outcome = col("outcome")
    event_count = col("events")
    outcome_aggs = (
        F.sum(when(outcome == name, event_count).otherwise(0)).alias(name)
        for name in OUTCOMES
    )
    grouped = union_by_name([raw_sizes, outcomes]).groupBy("type", "archive_hour")
    return grouped.agg(
        F.count("length").alias("raw_count"),
        F.sum("length").alias("json_length"),
        *outcome_aggs
    )


def compact_and_compare(
    warehouse: Warehouse, before: date, target_bytes: int = compaction.TARGET_BYTES
) -> DataFrame:
    """Compact raw and fact partitions older than ``before``. Return each day's profile with old and new file counts."""
    join_keys = ["table_name", "day"]
    files_before = col("file_count").alias("files_before")
    baseline = materialize(
        compaction.profile_storage(warehouse, _EVENT_TABLES).select(
            *join_keys, files_before
        )
    )
    compaction.compact(warehouse, before, _EVENT_TABLES, target_bytes)
    comparison = compaction.profile_storage(warehouse, _EVENT_TABLES).join(
        baseline, join_keys, "left"
    )
    return comparison.withColumn("files_after", col("file_count")).drop("file_count")


def repair_facts_from_raw(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Restore missing fact rows and values from the raw JSON, and return each raw row's outcome and fact."""
    return repair_facts(
        WorkingCopy(
            Snapshot(spark, folder), _EVENT_TABLES, location, [schemas.EVENT_RAW]
        )
    )


def backfill_fact_language(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Backfill missing languages in the fact table and report the source of each value."""
    snapshot = Snapshot(spark, folder)
    facts = evolve.copy_with_schema_change(
        snapshot, WorkingCopy(snapshot, location=location), languages.fill_language
    )
    return facts.select("id", "language", "language_source")


def enrich_event_facts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Add hour, repository owner, organisation flag and ingestion time to all historical fact rows."""
    snapshot = Snapshot(spark, folder)
    facts = evolve.copy_with_schema_change(
        snapshot, WorkingCopy(snapshot, location=location), evolve.with_derived_columns
    )
    return facts.select("id", "event_hour", "repo_owner", "is_org_repo", "ingested_at")


def _build_and_store_summary(
    snapshot: Snapshot, summary: summaries.Summary, location: str | None
) -> DataFrame:
    warehouse = WorkingCopy(snapshot, location=location)
    return summaries.build_summary(
        warehouse, summary, snapshot.read(schemas.EVENT_FACT)
    )


def repo_daily_summary(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write one wide row of activity metrics per repository and day."""
    return _build_and_store_summary(
        Snapshot(spark, folder), summaries.REPO_DAILY, location
    )


def repo_name_history(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the slowly changing repository dimension, with one version per name that a repository has had."""
    return _build_and_store_summary(
        Snapshot(spark, folder), summaries.REPO_NAMES, location
    )


def developer_profiles(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write each developer's activity, contribution mix, reach and streaks."""
    return _build_and_store_summary(
        Snapshot(spark, folder), summaries.DEVELOPER_PROFILES, location
    )


def dashboard_filter_cube(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the dashboard KPIs for every filter combination."""
    return _build_and_store_summary(
        Snapshot(spark, folder), summaries.FILTER_CUBE, location
    )


def approx_rolling_developers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write daily sketches per organisation and use them to estimate daily, weekly and all-time distinct developers."""
    daily_sketches = _build_and_store_summary(
        Snapshot(spark, folder), summaries.ORG_SKETCHES, location
    )
    return sketches.rolling_developers(daily_sketches)


def trace_polled_events(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the event tables partitioned by day and report the pipeline stage each live feed event has reached."""
    snapshot = Snapshot(spark, folder)
    warehouse = WorkingCopy(
        snapshot,
        [*_EVENT_TABLES, *schemas.DETAIL_TABLES.values()],
        location,
        in_place=(),
    )
    return trace_events(warehouse, snapshot.read(schemas.LIVE_EVENTS)).drop("refusal")


def refresh_hourly_summary(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Build the hourly summary, then incrementally refresh the hours that gain events from the landed files."""
    snapshot = Snapshot(spark, folder)
    warehouse = WorkingCopy(snapshot, [schemas.EVENT_FACT], location)
    summaries.build_summary(warehouse, summaries.HOURLY)
    deltas = summaries.ingest_archive_lines(warehouse, snapshot.hour_lines())
    summary = warehouse.read(summaries.HOURLY.table).select(
        summaries.HOURLY.table.columns
    )
    join_condition = [
        summary[column].eqNullSafe(deltas[column])
        for column in summaries.HOURLY.table.key
    ]
    added_count = zeroifnull("added_count").alias("added_count")
    return summary.join(deltas, join_condition, "left").select(
        summary["*"], added_count
    )
