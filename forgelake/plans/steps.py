"""Dry runs of individual load and replay steps. Each returns its output without writing to any table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat_ws, isnull, lit

from forgelake import schemas
from forgelake.functions.json_values import strip_nul_escapes
from forgelake.operators import decode, details, load_log, manifest, merge
from forgelake.operators.manifest import HourSelection
from forgelake.plans.defaults import ARCHIVE_ADDRESS, LOAD_TIME
from forgelake.sources.landing import LINE_POSITION_COLUMNS
from forgelake.sources.scratch import materialize
from forgelake.sources.snapshot import Snapshot

CATCH_UP_SELECTION = HourSelection(
    hours=("2025-03-03-20", "2025-03-09-6"),
    start="2025-03-11-0",
    end="2025-03-18-5",
    last_hours=24,
    retry_failed=True,
)
"""A catch-up load after a one-week gap: two hours to recheck, the missed week, the last day, and any failed hours."""


def hour_manifest(
    spark: SparkSession,
    folder: str,
    selection: HourSelection = CATCH_UP_SELECTION,
    clock: datetime = LOAD_TIME,
) -> DataFrame:
    """List the hours that a load would cover and flag those still pending."""
    ingest_log = Snapshot(spark, folder).read(schemas.INGEST_LOG)
    return manifest.hour_manifest(ingest_log, selection, ARCHIVE_ADDRESS, clock=clock)


def pending_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed lines whose archive hour is not logged as loaded."""
    snapshot = Snapshot(spark, folder)
    pending = manifest.pending_hours(
        snapshot.hour_lines(), snapshot.read(schemas.INGEST_LOG)
    )
    return pending.select("archive_hour", "file_name", "line_no")


def scrub_nul(spark: SparkSession, folder: str) -> DataFrame:
    """Strip escaped NUL characters from every landed line."""
    lines = Snapshot(spark, folder).read(schemas.ARCHIVE_LINES)
    return lines.withColumn("line", strip_nul_escapes(col("line")))


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each non-blank landed line and return its event or its first validation error."""
    lines = (
        Snapshot(spark, folder).read(schemas.ARCHIVE_LINES).filter(~decode.is_blank())
    )
    return decode.decode_lines(lines).select(
        "file_name", "line_no", "id", "type", "created_at", "error"
    )


def event_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the valid lines of the hourly files to fact rows, without deduplicating."""
    return decode.event_facts(decode.decode_lines(Snapshot(spark, folder).hour_lines()))


def raw_events(
    spark: SparkSession, folder: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Convert the valid lines of the hourly files to raw rows, without deduplicating."""
    return decode.raw_events(
        decode.decode_lines(Snapshot(spark, folder).hour_lines()), clock
    )


def _rows_to_insert(
    snapshot: Snapshot, spec: schemas.TableSpec, events: DataFrame
) -> DataFrame:
    return merge.insert_new(snapshot.read(spec), events, "id", LINE_POSITION_COLUMNS)


def insert_new_raw(
    spark: SparkSession, folder: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Return the rows that the valid lines of the hourly files would insert into the raw table."""
    snapshot = Snapshot(spark, folder)
    events = materialize(decode.valid_events(snapshot.hour_lines()).drop("line"))
    return decode.raw_events(
        _rows_to_insert(snapshot, schemas.EVENT_RAW, events), clock
    )


def insert_new_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the valid lines of the hourly files would insert into the fact table."""
    snapshot = Snapshot(spark, folder)
    events = materialize(
        decode.valid_events(snapshot.hour_lines()).drop("line", "raw_event")
    )
    return decode.event_facts(_rows_to_insert(snapshot, schemas.EVENT_FACT, events))


def _upsert_log(snapshot: Snapshot, attempts: DataFrame) -> DataFrame:
    ingest_log = merge.conform_to_schema(
        snapshot.read(schemas.INGEST_LOG), schemas.INGEST_LOG
    )
    return merge.upsert(ingest_log, attempts, schemas.INGEST_LOG.key)


def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the load log to its declared schema, applying the default for the counter missing from older rows."""
    return merge.conform_to_schema(
        Snapshot(spark, folder).read(schemas.INGEST_LOG), schemas.INGEST_LOG
    )


def log_load_started(
    spark: SparkSession,
    folder: str,
    selection: HourSelection = CATCH_UP_SELECTION,
    clock: datetime = LOAD_TIME,
) -> DataFrame:
    """Return the load log as it would be after starting an attempt for each pending hour in the selection."""
    pending = hour_manifest(spark, folder, selection, clock).filter("pending")
    return _upsert_log(Snapshot(spark, folder), load_log.start_attempts(pending, clock))


def log_load_finished(
    spark: SparkSession, folder: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Return the load log as it would be after loading all pending hourly files."""
    snapshot = Snapshot(spark, folder)
    pending = manifest.pending_hours(
        snapshot.hour_files(), snapshot.read(schemas.INGEST_LOG)
    )
    # The file listing and the validation results have one row per hour, so they are safe to broadcast.
    complete_files = broadcast(pending.filter("is_complete"))
    lines = snapshot.hour_lines().join(complete_files, "archive_hour", "left_semi")
    decoded = materialize(
        decode.decode_lines(lines).select(*LINE_POSITION_COLUMNS, "id", "error")
    )
    validation_results = materialize(load_log.validate_hours(decoded))
    valid_hours = broadcast(validation_results.filter(isnull("error_message")))
    events = decoded.filter(decode.is_valid()).join(
        valid_hours, "archive_hour", "left_semi"
    )
    targets = {
        load_log.NEW_RAW: snapshot.read(schemas.EVENT_RAW),
        load_log.NEW_FACT: snapshot.read(schemas.EVENT_FACT),
    }
    insert_counts = load_log.insert_counts(
        merge.mark_new(events, targets, "id", LINE_POSITION_COLUMNS)
    )
    truncated_files = pending.filter("not is_complete").select(
        "archive_hour", lit("cut off").alias("error_message")
    )
    outcomes = merge.union_by_name(
        [
            validation_results.join(insert_counts, "archive_hour", "left"),
            truncated_files,
        ]
    )
    with_urls = pending.withColumn(
        "archive_url", concat_ws("/", lit(ARCHIVE_ADDRESS), "file_name")
    )
    return _upsert_log(
        snapshot,
        load_log.finish_attempts(
            load_log.start_attempts(with_urls, clock), outcomes, clock
        ),
    )


def _extract_details(snapshot: Snapshot, event_type: str, clock: datetime) -> DataFrame:
    return details.extract_valid_details(
        snapshot.read(schemas.EVENT_RAW), event_type, clock
    )


def raw_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw events that a full replay would read."""
    return details.raw_replay(Snapshot(spark, folder).read(schemas.EVENT_RAW)).select(
        "id", "type", "raw_event"
    )


def push_details(
    spark: SparkSession, folder: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Extract the branch, hashes and commit counts from raw push events."""
    return _extract_details(Snapshot(spark, folder), schemas.PUSH, clock)


def watch_details(
    spark: SparkSession, folder: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Extract the action from raw watch events."""
    return _extract_details(Snapshot(spark, folder), schemas.WATCH, clock)


def fork_details(
    spark: SparkSession, folder: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Extract the newly created repository from each raw fork event."""
    return _extract_details(Snapshot(spark, folder), schemas.FORK, clock)


def issue_details(
    spark: SparkSession, folder: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Extract the identifiers, state, author, comment count and labels from raw issue events."""
    return _extract_details(Snapshot(spark, folder), schemas.ISSUES, clock)


def pull_request_details(
    spark: SparkSession, folder: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Extract the state, merge status and diff size from raw pull request events."""
    return _extract_details(Snapshot(spark, folder), schemas.PULL_REQUEST, clock)


def upsert_details(
    spark: SparkSession, folder: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Return the union of all five detail tables as they would be after a replay, tagged with ``table_name``."""
    snapshot = Snapshot(spark, folder)
    fact_ids = snapshot.read(schemas.EVENT_FACT).select(col("id").alias("event_id"))

    def with_table_name(spec: schemas.TableSpec, df: DataFrame) -> DataFrame:
        return df.select(lit(spec.name).alias("table_name"), "*")

    specs = schemas.DETAIL_TABLES.items()
    existing = merge.union_by_name(
        with_table_name(spec, snapshot.read(spec)) for _, spec in specs
    )
    extracted = merge.union_by_name(
        with_table_name(spec, _extract_details(snapshot, event_type, clock))
        for event_type, spec in specs
    )
    # Fact ids are unique, so this acts as a semi join. Spark would repeat an explicit one for each of the five tables.
    updates = materialize(
        extracted.join(fact_ids.hint("merge"), "event_id").select(extracted.columns)
    )
    return merge.upsert(existing, updates, ["table_name", "event_id"])
