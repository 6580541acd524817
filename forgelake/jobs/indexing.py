"""Validate the day indexes against their tables, and rebuild them after external writes.

The library's own writers keep the indexes consistent. A file restored or added externally can contain ids outside its
day's indexed ranges: a load would then duplicate those events, and incremental jobs would miss the change.
"""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, exists, lit

from forgelake.operators.merge import union_by_name
from forgelake.schemas import (
    DETAIL_TABLES,
    EVENT_FACT,
    EVENT_RAW,
    REFUSED_EVENTS,
    TableSpec,
)
from forgelake.session import run_concurrently
from forgelake.sources.literals import create_literal_df
from forgelake.sources.warehouse import Warehouse

INDEXED_TABLES = (EVENT_RAW, EVENT_FACT, *DETAIL_TABLES.values(), REFUSED_EVENTS)


def audit_indexes(
    warehouse: Warehouse, tables: Iterable[TableSpec] = INDEXED_TABLES
) -> DataFrame:
    """Return ``row_count`` and ``missed_count`` (ids not covered by the index) per table and non-empty day.

    Only ids are read and only counts are shuffled. The audit is read-only, so it can run concurrently with a load.
    """

    def audit_table(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        # List the files before reading the index, since writers widen the ranges before their rows become visible.
        ids_df = (
            table.read().select(table.layout.spelled(), *spec.key).toDF("day", "id")
        )
        index_rows = [(day, entry.ranges) for day, entry in table.index.days().items()]
        index_df = create_literal_df(
            warehouse.spark, index_rows, "day string, ranges array<array<bigint>>"
        )
        is_covered = exists(
            "ranges", lambda id_range: col("id").between(id_range[0], id_range[1])
        )
        by_day = ids_df.join(broadcast(index_df), "day").groupBy(
            lit(spec.name).alias("table_name"), "day"
        )
        return by_day.agg(
            count("*").alias("row_count"), count_if(~is_covered).alias("missed_count")
        )

    return union_by_name(map(audit_table, tables))


def reindex(
    warehouse: Warehouse,
    tables: Iterable[TableSpec] = INDEXED_TABLES,
    days: Collection[date] | None = None,
) -> dict[str, list[str]]:
    """Rebuild the id ranges for ``days`` (all by default) and return the reindexed days by table.

    The ranges are tightened to fit the data, the partitions are registered in published catalog tables, and the next
    scheduled replay and quality refresh treat them as changed. No rows change, but this counts as a table write.
    """
    partition_values = None if days is None else [day.isoformat() for day in days]

    def reindex_table(spec: TableSpec) -> tuple[str, list[str]]:
        return spec.name, warehouse.table(spec).reindex(partition_values)

    return dict(run_concurrently(warehouse.spark, reindex_table, tables))
