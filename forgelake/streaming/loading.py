"""Streaming ingestion and replay. Both reuse the batch code, so their results match the batch jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from forgelake.functions.events import filter_by_types
from forgelake.functions.times import resolve_now
from forgelake.jobs.backfill import replay_events
from forgelake.jobs.ingest import find_retryable_hours, ingest
from forgelake.jobs.schedule import replay_due
from forgelake.operators.manifest import HourSelection
from forgelake.operators.merge import union_by_name
from forgelake.schemas import DETAIL_TABLES
from forgelake.sources.landing import Landing, collect_hour_files
from forgelake.sources.scratch import Scratch
from forgelake.sources.warehouse import Warehouse
from forgelake.streaming.runner import start_foreach_batch


def stream_ingest(
    warehouse: Warehouse,
    landing: Landing,
    every: str | None = None,
    with_details: bool = False,
) -> StreamingQuery:
    """Ingest hourly files as they land and log each outcome. If ``with_details`` is set, also replay their events.

    The stream contains files rather than lines, so empty files are logged too and a truncated file fails only
    its own hour, not the query. A failed hour is retried when its file's size or modification time changes.
    Spark's file source reports each name only once, so a heartbeat row makes every trigger check for such files.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int, _scratch: Scratch) -> None:
        if hours := {
            *(file.hour for file in collect_hour_files(batch_df)),
            *find_retryable_hours(warehouse, landing),
        }:
            ingest(warehouse, landing, HourSelection(sorted(hours)))
        if with_details:
            replay_due(warehouse)

    rate_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    heartbeats = rate_stream.select(lit(None).cast("timestamp").alias("hour"))
    return start_foreach_batch(
        union_by_name([landing.arrivals(), heartbeats]),
        process_batch,
        warehouse,
        "landing",
        every,
    )


def stream_details(
    warehouse: Warehouse,
    raw: DataFrame,
    every: str | None = None,
    clock: datetime | None = None,
) -> StreamingQuery:
    """Upsert a stream of raw events into the five detail tables.

    Ingestion writes raw rows before their facts, and events without a fact row are rejected, so run this after each
    load rather than during one. For continuous ingestion, ``stream_ingest`` can replay events after each batch.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int, scratch: Scratch) -> None:
        replay_events(
            warehouse, scratch.table(batch_df), list(DETAIL_TABLES), resolve_now(clock)
        )

    replayable = filter_by_types(raw, DETAIL_TABLES).drop("ingested_at")
    return start_foreach_batch(replayable, process_batch, warehouse, "details", every)
