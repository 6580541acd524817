"""Look up events by id across all tables and report their pipeline state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from forgelake.operators import merge
from forgelake.schemas import DETAIL_TABLES, EVENT_FACT, EVENT_RAW, REFUSED_EVENTS
from forgelake.sources.scratch import materialize
from forgelake.sources.warehouse import Warehouse

_TRACE_COLUMNS = {
    EVENT_RAW: ("type", "created_at", "archive_hour"),
    EVENT_FACT: ("type", "created_at"),
    REFUSED_EVENTS: ("reason",),
    **dict.fromkeys(DETAIL_TABLES.values(), ("parsed_at",)),
}


def trace_events(warehouse: Warehouse, requested_df: DataFrame) -> DataFrame:
    """Return one row per distinct non-null ``id`` in ``requested_df``, with the first matching ``state``:

    - ``unknown``: not found in any table.
    - ``missing_fact``: not in the fact table. A repair restores it if a raw row exists.
    - ``refused``: rejected by its latest replay, with the reason in ``refusal``.
    - ``replayed``: written to the detail table for its type at ``parsed_at``.
    - ``loaded``: its type has no detail table, so processing is complete.
    - ``awaiting_replay``: will be processed by the next replay of its ``archive_hour``.
    - ``raw_purged``: never replayed, and replaying it would require reloading its archive hour.

    ``type`` and ``created_at`` come from the raw row, falling back to the fact row. Day partitions are pruned by id
    range before listing and no JSON is read, so the cost does not grow with history. Any number of ids is supported.
    """
    ids_df = materialize(
        requested_df.select(col("id").cast("bigint").alias("id")).dropna().distinct()
    )
    id_ranges = merge.undated_id_ranges(ids_df)
    candidates_df = merge.union_by_name(
        warehouse.table(spec)
        .near(id_ranges)
        .select(*spec.key, struct(*columns))
        .toDF("id", spec.name)
        for spec, columns in _TRACE_COLUMNS.items()
    )
    table_aggs = (F.max(spec.name).alias(spec.name) for spec in _TRACE_COLUMNS)
    trace_df = (
        merge.union_by_name([ids_df, candidates_df.join(ids_df, "id")])
        .groupBy("id")
        .agg(count("*").alias("copies"), *table_aggs)
    )

    raw = col(EVENT_RAW.name)
    fact = col(EVENT_FACT.name)
    event_type = coalesce(raw["type"], fact["type"])
    refusal_reason = col(REFUSED_EVENTS.name)["reason"]
    parsed_at = _parsed_at(event_type)
    state = (
        when(col("copies") == 1, "unknown")
        .when(fact.isNull(), "missing_fact")
        .when(refusal_reason.isNotNull(), "refused")
        .when(parsed_at.isNotNull(), "replayed")
        .when(event_type.isNull() | ~event_type.isin(*DETAIL_TABLES), "loaded")
        .when(raw.isNotNull(), "awaiting_replay")
        .otherwise("raw_purged")
    )
    return trace_df.select(
        "id",
        state.alias("state"),
        event_type.alias("type"),
        coalesce(raw["created_at"], fact["created_at"]).alias("created_at"),
        raw["archive_hour"].alias("archive_hour"),
        parsed_at.alias("parsed_at"),
        refusal_reason.alias("refusal"),
    )


def _parsed_at(event_type: Column) -> Column:
    detail_structs = (
        when(event_type == type_name, col(spec.name))
        for type_name, spec in DETAIL_TABLES.items()
    )
    return coalesce(*detail_structs)["parsed_at"]
