"""Live totals with exact distinct counts, which streaming aggregations do not support.

Each job maintains a table of seen entities, with one row per period and entity. A batch inserts the new
rows and re-aggregates only the affected periods, so old periods are not recomputed unless a late event
arrives for them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from forgelake.functions.events import all_not_null, row_count
from forgelake.functions.times import DASHBOARD_ZONE, day_start, local_day, utc_hour
from forgelake.operators.decode import valid_events
from forgelake.operators.merge import union_by_name
from forgelake.operators.periods import filter_matching_periods
from forgelake.schemas import DayPartition, TableSpec
from forgelake.sources.scratch import Scratch
from forgelake.sources.warehouse import Warehouse
from forgelake.streaming.runner import start_foreach_batch

HOURLY_TREND = TableSpec(
    "live_hourly_trend",
    "event_hour timestamp not null, event_count bigint, developer_count bigint, repo_count bigint",
    key=("event_hour",),
)
DAILY_KPIS = TableSpec(
    "live_daily_kpis",
    """day date not null, event_count bigint, developer_count bigint, repo_count bigint,
       first_event_at timestamp, latest_event_at timestamp""",
    key=("day",),
)


def _build_seen_entities_spec(name: str, extra_columns_ddl: str = "") -> TableSpec:
    ddl = f"period timestamp not null, kind string not null, entity_id bigint not null{extra_columns_ddl}"
    return TableSpec(
        name,
        ddl,
        key=("period", "kind", "entity_id"),
        partition=DayPartition("period_date", "period"),
    )


_HOURLY_SEEN_ENTITIES = _build_seen_entities_spec("live_hourly_sightings")
_DAILY_SEEN_ENTITIES = _build_seen_entities_spec(
    "live_daily_sightings", ", events bigint, first_at timestamp, latest_at timestamp"
)


def stream_hourly_trend(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the hourly trend directly from archive lines. Redelivered events are counted once."""

    def process_batch(batch_df: DataFrame, _batch_id: int, scratch: Scratch) -> None:
        seen_entities = scratch.table(
            _extract_seen_entities(batch_df, ["id", "actor_id", "repo_id"])
        )
        totals = (
            _update_seen_entities(warehouse, _HOURLY_SEEN_ENTITIES, seen_entities)
            .groupBy(col("period").alias("event_hour"))
            .agg(
                _count_entities("id", "event_count"),
                _count_entities("actor_id", "developer_count"),
                _count_entities("repo_id", "repo_count"),
            )
        )
        warehouse.table(HOURLY_TREND).upsert(scratch.table(totals))

    events = valid_events(lines).select(
        utc_hour().alias("period"), "id", "actor_id", "repo_id"
    )
    return start_foreach_batch(
        events, process_batch, warehouse, HOURLY_TREND.name, every
    )


def stream_daily_kpis(
    warehouse: Warehouse,
    facts: DataFrame,
    every: str | None = None,
    zone: str = DASHBOARD_ZONE,
) -> StreamingQuery:
    """Maintain daily totals in time zone ``zone`` from a stream of facts."""

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        events = scratch.table(batch_df)
        # Facts are unique, so their ids need not be stored: record the batch as one entity per period, with its count.
        batch_stats = (
            events.groupBy("period")
            .agg(
                row_count("events"),
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("latest_at"),
            )
            .withColumns({"kind": lit("batch"), "entity_id": lit(batch_id)})
        )
        seen_entities = scratch.table(
            union_by_name(
                [_extract_seen_entities(events, ["actor_id", "repo_id"]), batch_stats]
            )
        )
        totals = (
            _update_seen_entities(warehouse, _DAILY_SEEN_ENTITIES, seen_entities)
            .groupBy(local_day("period", zone).alias("day"))
            .agg(
                F.sum("events").alias("event_count"),
                _count_entities("actor_id", "developer_count"),
                _count_entities("repo_id", "repo_count"),
                F.min("first_at").alias("first_event_at"),
                F.max("latest_at").alias("latest_event_at"),
            )
        )
        warehouse.table(DAILY_KPIS).upsert(scratch.table(totals))

    events = facts.select(
        day_start("created_at", zone).alias("period"),
        "created_at",
        "actor_id",
        "repo_id",
    )
    return start_foreach_batch(events, process_batch, warehouse, DAILY_KPIS.name, every)


def _extract_seen_entities(events: DataFrame, id_columns: list[str]) -> DataFrame:
    return (
        events.unpivot("period", id_columns, "kind", "entity_id")
        .filter(all_not_null("entity_id"))
        .distinct()
    )


def _update_seen_entities(
    warehouse: Warehouse, spec: TableSpec, seen_entities: DataFrame
) -> DataFrame:
    """Insert newly seen entities and return all stored rows for the periods in ``seen_entities``."""
    table = warehouse.table(spec)
    table.insert_missing(seen_entities)
    return filter_matching_periods(
        table.read(), seen_entities, col("period"), spec.partition
    )


def _count_entities(id_column: str, alias: str) -> Column:
    return count_if(col("kind") == id_column).alias(alias)
