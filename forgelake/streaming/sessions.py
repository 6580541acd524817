"""Sessionization of developer activity from out-of-order events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from forgelake.functions.events import has_type, all_not_null, row_count
from forgelake.functions.times import add_interval, truncate_timestamp
from forgelake.operators.periods import filter_since
from forgelake.schemas import PUSH, DayPartition, TableSpec
from forgelake.sources.scratch import Scratch
from forgelake.sources.warehouse import Warehouse
from forgelake.streaming.runner import start_foreach_batch

SESSION_GAP = timedelta(minutes=30)

SESSIONS = TableSpec(
    "live_developer_sessions",
    """actor_id bigint not null, session_start timestamp not null, session_end timestamp not null,
       event_count bigint, push_count bigint, batch_id bigint""",
    key=("actor_id", "session_end"),
    partition=DayPartition("end_date", "session_end"),
)
"""``batch_id`` is the last batch that updated the session."""


def compute_activity_spans(facts: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate each developer's events into time buckets of length ``gap``.

    Events in the same bucket always share a session, and even the busiest bot produces only one row per bucket.
    """
    return (
        facts.filter(all_not_null("actor_id"))
        .groupBy("actor_id", truncate_timestamp("created_at", gap).alias("slot"))
        .agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            row_count(),
            count_if(has_type(PUSH)).alias("push_count"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge a developer's spans and sessions that overlap or are at most ``gap`` apart."""
    actor_window = Window.partitionBy("actor_id").orderBy(
        "session_start", "session_end", "batch_id"
    )
    max_previous_end = F.max("session_end").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "is_new", col("session_start") > add_interval(max_previous_end, gap)
        )
        .withColumn("session", count_if("is_new").over(actor_window))
        .groupBy("actor_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("push_count").alias("push_count"),
            F.max("batch_id").alias("batch_id"),
        )
        .drop("session")
    )


def stream_sessions(
    warehouse: Warehouse,
    facts: DataFrame,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain the session table, including open sessions. A late event can merge two existing sessions.

    Without a watermark, ``session_window`` would have to emit every session in every batch. Instead, each batch
    is merged with only the existing sessions within ``gap`` of its time range.
    """

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        spans = scratch.table(
            compute_activity_spans(batch_df, gap).withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            )
        )
        start_micros, end_micros = spans.agg(
            unix_micros(F.min("session_start")), unix_micros(F.max("session_end"))
        ).first()
        if start_micros is None:
            return
        table = warehouse.table(SESSIONS)
        table.recover()
        candidates = filter_since(
            table.read(),
            add_interval(timestamp_micros(lit(start_micros)), -gap),
            SESSIONS.partition,
        )
        candidates = candidates.filter(
            col("session_start") <= add_interval(timestamp_micros(lit(end_micros)), gap)
        )
        in_current_batch = col("batch_id") == batch_id
        # Upserts are atomic, so any row with this batch id means the batch has already been applied.
        if not candidates.filter(in_current_batch).isEmpty():
            return
        actor_bounds = spans.groupBy("actor_id").agg(
            add_interval(F.min("session_start"), -gap).alias("reach_start"),
            add_interval(F.max("session_end"), gap).alias("reach_end"),
        )
        overlaps_bounds = (col("session_end") >= col("reach_start")) & (
            col("session_start") <= col("reach_end")
        )
        affected = (
            candidates.join(actor_bounds, "actor_id")
            .filter(overlaps_bounds)
            .select(SESSIONS.columns)
        )
        sessions = scratch.table(merge_spans(affected.unionByName(spans), gap))
        superseded = scratch.table(
            affected.join(sessions, list(SESSIONS.key), "left_anti")
        )
        table.upsert(sessions.filter(in_current_batch), remove=superseded)

    return start_foreach_batch(
        facts.select("actor_id", "type", "created_at"),
        process_batch,
        warehouse,
        SESSIONS.name,
        every,
    )
