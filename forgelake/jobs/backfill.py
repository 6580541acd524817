"""Replay stored raw JSON into the detail tables."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from forgelake.functions.events import filter_by_types
from forgelake.functions.times import timestamp_or_now, resolve_now
from forgelake.operators import details, merge
from forgelake.operators.periods import (
    collect_partition_days,
    day_partition_filter,
    filter_since,
)
from forgelake.schemas import (
    BY_ARCHIVE_DATE,
    DETAIL_TABLES,
    EVENT_FACT,
    EVENT_RAW,
    REFUSED_EVENTS,
)
from forgelake.session import split_into_batches, run_concurrently
from forgelake.sources.literals import create_literal_df
from forgelake.sources.scratch import Scratch
from forgelake.sources.warehouse import Warehouse

DAYS_PER_BATCH = 180
"""Archive days replayed and written per batch. Limits scratch space usage and the work lost in a crash."""

INSERTED, UPDATED, REFUSED = OUTCOMES = "inserted", "updated", "refused"

ReplayCounts = Counter[tuple[str, datetime, str]]
"""Replayed event counts keyed by type, archive hour and outcome."""


def backfill(
    warehouse: Warehouse,
    types: Iterable[str] | None = None,
    limit: int | None = None,
    from_hour: datetime | None = None,
    clock: datetime | None = None,
    days_per_wave: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Run ``backfill_details`` and return the outcome counts and current table row count for each event type."""
    types = details.replayable_types(types)
    totals = Counter()
    replay_counts = backfill_details(
        warehouse, types, limit, from_hour, clock, days_per_wave
    )
    for (event_type, _, outcome), count in replay_counts.items():
        totals[event_type, outcome] += count

    def build_summary_row(event_type: str) -> tuple[str, int, int, int, int]:
        inserted, updated, rejected = (
            totals[event_type, outcome] for outcome in OUTCOMES
        )
        return (
            event_type,
            inserted + updated,
            inserted,
            rejected,
            warehouse.read(DETAIL_TABLES[event_type]).count(),
        )

    schema = "type string, upserted bigint, inserted bigint, refused bigint, stored_count bigint"
    return create_literal_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, build_summary_row, types),
        schema,
    )


def backfill_details(
    warehouse: Warehouse,
    types: Iterable[str] | None = None,
    limit: int | None = None,
    from_hour: datetime | None = None,
    clock: datetime | None = None,
    days_per_wave: int = DAYS_PER_BATCH,
) -> ReplayCounts:
    """Replay raw events of the given types (all five by default), pruning the partitions of other types.

    ``limit`` selects only the oldest events across those types, for testing a change. ``from_hour`` skips
    earlier archive hours. For an incremental replay, use ``schedule.replay_due``.
    """
    types = details.replayable_types(types)
    raw_df = warehouse.read(EVENT_RAW)
    if from_hour:
        raw_df = filter_since(raw_df, timestamp_or_now(from_hour), BY_ARCHIVE_DATE)
    replay_df = details.raw_replay(raw_df, types, limit)
    now = resolve_now(clock)
    if limit is not None:
        with Scratch(warehouse.spark) as scratch:
            return replay_events(warehouse, scratch.table(replay_df), types, now)
    replay_counts = Counter()
    for days in split_into_batches(
        sorted(collect_partition_days(replay_df, BY_ARCHIVE_DATE)), days_per_wave
    ):
        replay_counts += replay_events(
            warehouse,
            replay_df.filter(day_partition_filter(days, BY_ARCHIVE_DATE)),
            types,
            now,
        )
    return replay_counts


def look_up_facts(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Return each raw event's ``id``, ``type``, ``archive_hour`` and a ``has_fact`` flag, without reading the JSON."""
    facts_df = (
        warehouse.table(EVENT_FACT)
        .near(merge.id_ranges(raw_df))
        .select("id", lit(True).alias("has_fact"))
    )
    return (
        raw_df.select("id", "type", "archive_hour")
        .join(facts_df.hint("merge"), "id", "left")
        .fillna(False, "has_fact")
    )


def replay_events(
    warehouse: Warehouse,
    raw_df: DataFrame,
    types: list[str],
    now: datetime,
    fact_lookup_df: DataFrame | None = None,
) -> ReplayCounts:
    """Upsert the given raw events into their detail tables.

    Events with no matching fact row, or with a value that cannot be stored, are quarantined in ``REFUSED_EVENTS``
    until a later replay accepts them.

    The fact table is scanned once for all types. A caller that has just materialized ``look_up_facts`` for these
    events, or a superset of them, can pass the result as ``fact_lookup_df``.
    """
    spark = warehouse.spark
    raw_df = filter_by_types(raw_df, types)
    is_valid = isnull("refusal")
    with Scratch(spark) as scratch:
        if fact_lookup_df is None:
            fact_lookup_df = scratch.table(look_up_facts(warehouse, raw_df))
        orphans_df = filter_by_types(fact_lookup_df, types).filter(~col("has_fact"))
        orphans_df = scratch.table(
            orphans_df.select(col("id").alias("event_id"), lit(True).alias("is_orphan"))
        )

        def stage_details(event_type: str) -> DataFrame:
            details_df = details.extract_details(
                raw_df, event_type, now, keep=["type", "archive_hour"]
            )
            reject_reason = when(col("is_orphan"), details.MISSING_FACT).otherwise(
                col("refusal")
            )
            return scratch.table(
                details_df.join(orphans_df, "event_id", "left").withColumn(
                    "refusal", reject_reason
                )
            )

        details_by_type = dict(
            zip(types, run_concurrently(spark, stage_details, types), strict=True)
        )
        status_columns = ["event_id", "type", "archive_hour", "created_at", "refusal"]
        status_df = merge.union_by_name(
            df.select(status_columns) for df in details_by_type.values()
        )

        def upsert_details(event_type: str) -> ReplayCounts:
            table = warehouse.table(DETAIL_TABLES[event_type])
            valid_df = details_by_type[event_type].filter(is_valid)
            facts_df = filter_by_types(fact_lookup_df, [event_type]).filter("has_fact")
            counts = table.upsert(
                valid_df, count_by=["archive_hour"], parent_keys=facts_df.select("id")
            ).items()
            return Counter(
                {
                    (event_type, hour, UPDATED if is_update else INSERTED): n
                    for (hour, is_update), n in counts
                }
            )

        def update_quarantine() -> ReplayCounts:
            rejected_df = status_df.filter(~is_valid).withColumns(
                {"reason": col("refusal"), "refused_at": timestamp_or_now(now)}
            )
            warehouse.table(REFUSED_EVENTS).upsert(
                rejected_df, remove=status_df.filter(is_valid)
            )
            counts = (
                rejected_df.groupBy("type", "archive_hour")
                .count()
                .toArrow()
                .to_pylist()
            )
            return Counter(
                {
                    (row["type"], row["archive_hour"], REFUSED): row["count"]
                    for row in counts
                }
            )

        write_tasks = [
            *(partial(upsert_details, event_type) for event_type in types),
            update_quarantine,
        ]
        return sum(run_concurrently(spark, lambda task: task(), write_tasks), Counter())


def find_unprocessed_events(warehouse: Warehouse) -> DataFrame:
    """Return replayable raw events that are in neither their detail table nor ``REFUSED_EVENTS``."""
    detail_dfs = [
        warehouse.read(spec).withColumn("type", lit(name))
        for name, spec in DETAIL_TABLES.items()
    ]
    processed_df = merge.union_by_name(
        [*detail_dfs, warehouse.read(REFUSED_EVENTS)]
    ).select(col("event_id").alias("id"), "type")
    return details.raw_replay(warehouse.read(EVENT_RAW)).join(
        processed_df, ["id", "type"], "left_anti"
    )
