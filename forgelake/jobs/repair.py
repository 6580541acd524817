"""Repair the fact table from the stored raw JSON, without fetching the hourly files again."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    when,
)

from forgelake.functions.times import timestamp_or_now, resolve_now
from forgelake.jobs.backfill import DAYS_PER_BATCH
from forgelake.jobs.evolve import EXTENDED_FACT
from forgelake.operators import decode, merge
from forgelake.operators.periods import (
    collect_partition_days,
    day_partition_filter,
    filter_since,
)
from forgelake.schemas import BY_ARCHIVE_DATE, EVENT_FACT, EVENT_RAW, TableSpec
from forgelake.session import split_into_batches
from forgelake.sources.scratch import materialize
from forgelake.sources.warehouse import Warehouse

REFUSED = "refused"
INSERTED = "inserted"
FILLED = "filled"
UNCHANGED = "unchanged"
ID_MISMATCH = "other_id"

UNUSABLE_RAW = TableSpec(
    "unusable_raw_events",
    "id bigint not null, archive_hour timestamp not null, reason string not null, refused_at timestamp not null",
    key=("id",),
    partition=BY_ARCHIVE_DATE,
)


def repair_facts(
    warehouse: Warehouse,
    from_hour: datetime | None = None,
    clock: datetime | None = None,
    days_per_wave: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Insert facts missed by interrupted loads, and backfill null columns from the raw JSON.

    Non-null values are never overwritten, even if the JSON differs, so the repair is idempotent. Raw rows that fail
    validation or whose JSON has a different id are recorded in ``unusable_raw_events`` instead. Only partitions with
    repaired facts are rewritten, and ``from_hour`` excludes earlier archive hours. Each batch of archive days is
    written before the next begins.

    Returns each raw row's ``id``, its ``outcome``, and the remaining fact columns after the repair.
    """
    raw = warehouse.read(EVENT_RAW)
    fact_table = warehouse.table(EXTENDED_FACT)
    if from_hour:
        raw = filter_since(raw, timestamp_or_now(from_hour), BY_ARCHIVE_DATE)
    fact_table.recover()
    outcome, batch_results = col("outcome"), []
    for days in split_into_batches(
        sorted(collect_partition_days(raw, BY_ARCHIVE_DATE)), days_per_wave
    ) or [[]]:
        batch_df = raw.filter(day_partition_filter(days, BY_ARCHIVE_DATE))
        repairs_df = materialize(
            _compute_repairs(batch_df, fact_table.near(merge.id_ranges(batch_df)))
        )
        rejected_df = repairs_df.filter(outcome == REFUSED).withColumn(
            "refused_at", timestamp_or_now(resolve_now(clock))
        )
        warehouse.table(UNUSABLE_RAW).insert_missing(rejected_df)
        # A null ``event_hour`` makes the next ``enrich_facts`` recompute the derived columns from the repaired values.
        fact_table.upsert(
            repairs_df.filter(outcome.isin(INSERTED, FILLED)).drop("event_hour")
        )
        batch_results.append(
            repairs_df.select("id", "outcome", *EVENT_FACT.columns[1:])
        )
    return merge.union_by_name(batch_results)


def _compute_repairs(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the ``outcome``, rejection ``reason`` and repaired extended fact for each raw row."""
    value_columns = EVENT_FACT.columns[1:]
    lines = raw.select(
        col("id").alias("raw_id"), "archive_hour", col("raw_event").alias("line")
    )
    reason = coalesce("error", when(col("id") != col("raw_id"), ID_MISMATCH))
    decoded_df = decode.decode_lines(lines).select(
        col("raw_id").alias("id"),
        "archive_hour",
        reason.alias("reason"),
        when(reason.isNull(), struct(*value_columns)).alias("derived"),
    )
    filled_columns = {
        column: coalesce(column, f"derived.{column}") for column in value_columns
    }
    fills_any_null = array_contains(
        array(
            *(
                isnull(column) & filled_columns[column].isNotNull()
                for column in value_columns
            )
        ),
        True,
    )
    outcome = (
        when(isnotnull("reason"), REFUSED)
        .when(isnull("created_at"), INSERTED)
        .when(fills_any_null, FILLED)
    )
    joined_df = decoded_df.join(facts.select(EXTENDED_FACT.columns), "id", "left")
    return joined_df.withColumns(
        filled_columns | {"outcome": outcome.otherwise(UNCHANGED)}
    ).drop("derived")
