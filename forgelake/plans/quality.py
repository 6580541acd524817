"""Data quality checks on source deliveries and warehouse tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgelake import schemas
from forgelake.functions.events import has_type
from forgelake.operators import audit, quality, volume
from forgelake.plans.defaults import LAST_WEEK_START
from forgelake.sources.snapshot import Snapshot


def ingest_hourly_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest load attempt for each archive hour, with its duration."""
    return quality.ingest_hourly_status(
        Snapshot(spark, folder).read(schemas.INGEST_LOG)
    )


def failed_ingest_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive hours whose latest load failed, with the failure reason."""
    return quality.failed_ingest_hours(Snapshot(spark, folder).read(schemas.INGEST_LOG))


def event_hourly_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly volume, uniqueness and missing keys over the full history."""
    return quality.event_hourly_quality(
        Snapshot(spark, folder).read(schemas.EVENT_FACT)
    )


def event_field_null_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null rate of each descriptive column in the fact table."""
    return quality.event_field_null_rate(
        Snapshot(spark, folder).read(schemas.EVENT_FACT)
    )


def event_detail_parse_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many raw events of each replayable type have been parsed into the detail tables."""
    snapshot = Snapshot(spark, folder)
    detail_tables = {
        spec: snapshot.read(spec) for spec in schemas.DETAIL_TABLES.values()
    }
    return quality.event_detail_parse_coverage(
        snapshot.read(schemas.EVENT_RAW), detail_tables
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report the constraints that would be violated by appending all raw events to their detail tables."""
    snapshot = Snapshot(spark, folder)
    tables = {spec: snapshot.read(spec) for spec in schemas.CORE_TABLES}
    batches = {
        spec: tables[schemas.EVENT_RAW]
        .filter(has_type(event_type))
        .select(col("id").alias("event_id"))
        for event_type, spec in schemas.DETAIL_TABLES.items()
    }
    return quality.constraint_violations(tables, batches)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find events that were delivered more than once and flag conflicting duplicates."""
    snapshot = Snapshot(spark, folder)
    return audit.duplicate_deliveries(
        snapshot.read(schemas.ARCHIVE_LINES), snapshot.read(schemas.EVENT_FACT)
    )


def ingest_lag_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """How long events took to reach the warehouse, and how many came in another hour's file."""
    return audit.ingest_lag(Snapshot(spark, folder).read(schemas.EVENT_RAW))


def raw_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly discrepancies between the raw and fact tables, which are written separately."""
    snapshot = Snapshot(spark, folder)
    return audit.raw_fact_reconciliation(
        snapshot.read(schemas.EVENT_RAW), snapshot.read(schemas.EVENT_FACT)
    )


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each event type's payload fields and when they first appeared, to detect schema drift."""
    return audit.payload_field_profile(Snapshot(spark, folder).read(schemas.EVENT_RAW))


def hourly_volume_anomalies(
    spark: SparkSession, folder: str, first_hour: datetime = LAST_WEEK_START
) -> DataFrame:
    """Return a week of hourly volume per event type, with spikes and drops flagged."""
    return volume.hourly_anomalies(
        Snapshot(spark, folder).read(schemas.EVENT_FACT), first_hour
    )
