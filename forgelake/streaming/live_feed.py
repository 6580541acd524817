"""Serve events from the polled live feed immediately, then reconcile and backfill them from the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from forgelake.functions.events import all_not_null
from forgelake.functions.hour_names import parse_hour_file_name
from forgelake.operators import merge
from forgelake.operators.decode import valid_events
from forgelake.schemas import BY_EVENT_DATE, EVENT_FACT, TableSpec
from forgelake.sources.scratch import Scratch
from forgelake.sources.warehouse import Warehouse
from forgelake.streaming.runner import start_foreach_batch

STORED, ARCHIVE, LIVE = SOURCES = ["stored", "archive", "live"]
"""Event sources, from highest to lowest priority."""

SERVED_EVENTS = TableSpec(
    "live_served_events",
    """id bigint not null, source string not null, type string, action string, actor_id bigint, actor_login string,
       repo_id bigint, repo_name string, created_at timestamp not null, first_polled_at timestamp,
       delivered_at timestamp, line_no bigint""",
    key=("id",),
    partition=BY_EVENT_DATE,
)
"""``delivered_at`` and ``line_no`` locate the selected record in its source: by poll time, or by file hour and line."""

_CONTENT_COLUMNS = [
    "type",
    "action",
    "actor_id",
    "actor_login",
    "repo_id",
    "repo_name",
    "created_at",
]


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep each id's first record from its highest-priority source, with the earliest poll time of all its records.

    Both aggregates are minima, so the result is independent of ordering, batching and redelivery.
    """
    source_priority = array_position(lit(SOURCES), col("source")).alias("trust")
    best_record = F.min(
        struct(source_priority, "delivered_at", "line_no", "source", *_CONTENT_COLUMNS)
    ).alias("best")
    deduplicated = events.groupBy("id").agg(
        best_record, F.min("first_polled_at").alias("first_polled_at")
    )
    return deduplicated.select("*", "best.*").select(SERVED_EVENTS.columns)


def stream_served_events(
    warehouse: Warehouse, polls: DataFrame, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per event from streams of polled events and archive lines, however late either arrives.

    If an incoming event is already in the fact table, the stored version is served. Invalid lines and lines from
    files other than hourly archives are skipped. The fact table is only read, and only within the batch's id ranges.
    Unchanged rows are not rewritten, so overlapping polls just append a file of their new events.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int, scratch: Scratch) -> None:
        table = warehouse.table(SERVED_EVENTS)
        table.recover()
        incoming = scratch.table(deduplicate_events(batch_df))
        stored_facts = (
            warehouse.table(EVENT_FACT)
            .lookup(incoming)
            .select("id", lit(STORED).alias("source"), *_CONTENT_COLUMNS)
        )
        existing = table.lookup(incoming)
        table.upsert(
            scratch.table(
                deduplicate_events(
                    merge.union_by_name([incoming, existing, stored_facts])
                ).exceptAll(existing)
            )
        )

    polled_at = col("polled_at")
    live_events = polls.withColumns(
        {"source": lit(LIVE), "delivered_at": polled_at, "first_polled_at": polled_at}
    )
    archive_lines = lines.withColumn(
        "delivered_at", parse_hour_file_name(col("file_name"))
    ).filter(all_not_null("delivered_at"))
    events = merge.union_by_name(
        [live_events, valid_events(archive_lines).withColumn("source", lit(ARCHIVE))]
    )
    return start_foreach_batch(
        events.select(SERVED_EVENTS.columns),
        process_batch,
        warehouse,
        SERVED_EVENTS.name,
        every,
    )
