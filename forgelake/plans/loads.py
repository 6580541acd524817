"""Incremental loads from a landing zone into a working copy of a snapshot's tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forgelake.jobs import quality_history, views
from forgelake.jobs.backfill import OUTCOMES, backfill_details
from forgelake.jobs.bootstrap import bootstrap_warehouse
from forgelake.jobs.ingest import LoadReport, ingest, ingest_permissive
from forgelake.jobs.schedule import run_scheduled_load
from forgelake.operators import dashboard, decode, details, load_log
from forgelake.operators.manifest import Hour, HourSelection
from forgelake.operators.merge import union_by_name
from forgelake.operators.periods import timestamp_filter
from forgelake.schemas import (
    CORE_TABLES,
    DETAIL_TABLES,
    EVENT_FACT,
    EVENT_RAW,
    INGEST_LOG,
)
from forgelake.sources.landing import Landing, delivered_bytes
from forgelake.sources.scratch import materialize
from forgelake.sources.snapshot import Snapshot
from forgelake.sources.warehouse import Warehouse
from forgelake.sources.working_copy import WorkingCopy

LOAD_TABLES = (INGEST_LOG, EVENT_RAW, EVENT_FACT)


def landed_lines(landing: Landing) -> DataFrame:
    """Return non-blank lines with their archive hour and line number, skipping corrupt hourly files."""
    hour_files = landing.hour_files()
    lines = materialize(landing.lines(hour_files))
    byte_counts = (
        lines.groupBy("archive_hour").agg(delivered_bytes()).toArrow().to_pylist()
    )
    corrupt_hours = landing.damage(
        hour_files, {row["archive_hour"]: row["delivered_bytes"] for row in byte_counts}
    )
    intact_lines = lines.filter(~timestamp_filter("archive_hour", corrupt_hours))
    return (
        load_log.with_line_numbers(intact_lines)
        .filter(~decode.is_blank())
        .select("archive_hour", "line_no", "line")
    )


def load_range(
    snapshot: Snapshot, landing: Landing, start: Hour, end: Hour
) -> DataFrame:
    """Load an inclusive range of hours and return the outcome of every hour in the updated ingest log."""
    warehouse = WorkingCopy(snapshot, LOAD_TABLES)
    ingest(warehouse, landing, HourSelection(start=start, end=end))
    return _outcomes(warehouse.read(INGEST_LOG))


def load_last_hours(
    snapshot: Snapshot,
    landing: Landing,
    last_hours: int = 1,
    clock: datetime | None = None,
) -> DataFrame:
    """Load the latest completed hours, as a scheduled run would, and return the appended fact rows."""
    warehouse = WorkingCopy(snapshot, LOAD_TABLES)
    ingest(warehouse, landing, HourSelection(last_hours=last_hours), clock=clock)
    return warehouse.appended(EVENT_FACT)


def retry_failed_hours(
    snapshot: Snapshot, landing: Landing, clock: datetime | None = None
) -> DataFrame:
    """Retry the hours marked as failed in the ingest log and return the retry outcomes."""
    report = ingest(
        WorkingCopy(snapshot, LOAD_TABLES),
        landing,
        HourSelection(retry_failed=True),
        clock=clock,
    )
    return _outcomes(report.to_frame(snapshot.spark))


def reload_hours(
    snapshot: Snapshot, landing: Landing, hours: Sequence[Hour]
) -> DataFrame:
    """Force-reload hours, to restore purged JSON or ingest republished files, and return the outcomes."""
    warehouse = WorkingCopy(snapshot, LOAD_TABLES)
    report = (
        ingest(warehouse, landing, HourSelection(hours), force=True)
        if hours
        else LoadReport([])
    )
    return _outcomes(report.to_frame(snapshot.spark))


def load_with_quarantine(snapshot: Snapshot, landing: Landing) -> DataFrame:
    """Load all intact hourly files, quarantining invalid lines, and return a report that covers every line."""
    return ingest_permissive(WorkingCopy(snapshot, [EVENT_RAW, EVENT_FACT]), landing)


def load_and_rank(
    snapshot: Snapshot, landing: Landing, as_of: datetime | None = None
) -> DataFrame:
    """Load the last 24 hours, then rank the most active repositories across existing and new events."""
    warehouse = WorkingCopy(snapshot, LOAD_TABLES)
    ingest(warehouse, landing, HourSelection(last_hours=24), clock=as_of)
    return dashboard.top_active_repos(warehouse.read(EVENT_FACT), as_of)


def serve_views(
    snapshot: Snapshot,
    landing: Landing,
    start: Hour,
    end: Hour,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish the views once and report their metrics initially, after a load, and in a new session after backfill."""
    spark = snapshot.spark
    warehouse = WorkingCopy(snapshot, CORE_TABLES, in_place=())
    names = views.publish_views(warehouse, as_of)
    stages = {"published": views.collect_view_metrics(spark, names)}
    ingest(warehouse, landing, HourSelection(start=start, end=end))
    stages["loaded"] = views.collect_view_metrics(spark, names)
    backfill_details(warehouse)
    stages["replayed"] = views.collect_view_metrics(
        views.open_warehouse(spark.newSession(), warehouse.root).spark, names
    )
    return _union_stages(stages)


def track_quality(
    snapshot: Snapshot, landing: Landing, last_hours: int, clock: datetime | None = None
) -> DataFrame:
    """Refresh and return the data quality history initially, after loading the latest hours, and after a backfill."""
    warehouse = WorkingCopy(snapshot, CORE_TABLES, in_place=())

    def refresh_history() -> DataFrame:
        quality_history.refresh_quality(warehouse)
        return materialize(quality_history.daily_history(warehouse))

    stages = {"stored": refresh_history()}
    ingest(warehouse, landing, HourSelection(last_hours=last_hours), clock=clock)
    stages["loaded"] = refresh_history()
    backfill_details(warehouse, clock=clock)
    stages["replayed"] = refresh_history()
    return _union_stages(stages)


def run_on_schedule(
    snapshot: Snapshot, landing: Landing, run_times: Sequence[datetime]
) -> DataFrame:
    """Run a scheduled load for each run time, using only persisted state, and return the backfilled hours."""
    spark = snapshot.spark
    root = WorkingCopy(snapshot, CORE_TABLES, in_place=()).root
    backfilled = union_by_name(
        [
            run_scheduled_load(Warehouse(spark, root), landing, time).to_frame(spark)
            for time in run_times
        ]
    )
    return backfilled.select(
        col("replayed_at").alias("run_at"), "archive_hour", "raw_count", *OUTCOMES
    )


def build_details(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Bootstrap a warehouse and return the events in its five detail tables."""
    bootstrap_warehouse(warehouse, landing)
    return details.union_details(
        {event_type: warehouse.read(spec) for event_type, spec in DETAIL_TABLES.items()}
    )


def gained_events(warehouse: WorkingCopy) -> DataFrame:
    """Return each event appended to a working copy, with its raw row and flags for the tables it was added to."""
    new_raw = warehouse.appended(EVENT_RAW).select("id", lit(True).alias("added_raw"))
    new_facts = warehouse.appended(EVENT_FACT).select(
        "id", lit(True).alias("added_fact")
    )
    raw = warehouse.read(EVENT_RAW).select(
        "id", "archive_hour", "type", "created_at", "raw_event"
    )
    return new_raw.join(new_facts, "id", "full").fillna(False).join(raw, "id", "left")


def facts_with_origin(warehouse: Warehouse) -> DataFrame:
    """Return the stored fact rows with the ``archive_hour`` of their source file."""
    source_hours = warehouse.read(EVENT_RAW).select("id", "archive_hour")
    return (
        warehouse.read(EVENT_FACT)
        .select(EVENT_FACT.columns)
        .join(source_hours, "id", "left")
    )


def _union_stages(stages: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(lit(stage).alias("stage"), "*") for stage, df in stages.items()
    )


def _outcomes(log_df: DataFrame) -> DataFrame:
    counters = [col(counter).cast("bigint") for counter in load_log.COUNTERS]
    return log_df.select("archive_hour", "status", *counters, "error_message")
