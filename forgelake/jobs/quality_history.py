"""Persist daily data quality metrics, so reports avoid scanning events and refreshes read only changed days.

The metrics are partitioned like their source events. Fact metrics are stored per hour, the finest grain of any
report, because distinct counts are not additive. Replay coverage metrics are stored per archive day and event day,
because an event day's raw rows can arrive in any later file.

Reports reflect the last refresh. With ``current``, they also recompute the days that have changed since, without
persisting the result. This matches a full recomputation while scanning only those days and staying read-only.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when, zeroifnull

from forgelake.functions.events import filter_by_types
from forgelake.functions.times import utc_day
from forgelake.operators import merge, quality
from forgelake.schemas import (
    DETAIL_TABLES,
    EVENT_FACT,
    EVENT_RAW,
    DayPartition,
    TableSpec,
)
from forgelake.session import split_into_batches, run_concurrently
from forgelake.sources.day_index import Bookmark
from forgelake.sources.warehouse import Warehouse

OPTIONAL_COLUMNS = ["type", *quality.DESCRIPTIVE_COLUMNS]

_SOURCE_TABLES = (EVENT_FACT, EVENT_RAW, *DETAIL_TABLES.values())
_JOB_NAME = "quality_figures"
_VOLUME_COLUMNS = [
    "event_count",
    "distinct_event_count",
    "developer_count",
    "repo_count",
]
_NULL_COUNT_COLUMNS = {column: f"missing_{column}_count" for column in OPTIONAL_COLUMNS}
_COVERAGE_COLUMNS = [
    "raw_event_count",
    *(f"{spec.name}_count" for spec in DETAIL_TABLES.values()),
]


def _count_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} bigint not null" for name in names)


FACT_METRICS = TableSpec(
    "fact_quality_figures",
    f"event_hour timestamp not null, {_count_columns_ddl([*_VOLUME_COLUMNS, *_NULL_COUNT_COLUMNS.values()])}",
    key=("event_hour",),
    partition=DayPartition("event_date", "event_hour"),
)
COVERAGE_METRICS = TableSpec(
    "replay_coverage_figures",
    f"archive_day date not null, day date not null, type string not null, {_count_columns_ddl(_COVERAGE_COLUMNS)}",
    key=("archive_day", "day", "type"),
    partition=DayPartition("archive_date", "archive_day"),
)


@dataclass(frozen=True)
class Recount:
    """The fact and raw table days whose metrics were recomputed by a refresh."""

    fact_days: list[str]
    raw_days: list[str]


def refresh_quality(warehouse: Warehouse, days_per_wave: int = 180) -> Recount:
    """Incrementally refresh the stored metrics to match a full recomputation. The first run processes all days.

    Later runs recompute the fact and raw days that were written by any job or purged, regardless of age, and the raw
    days that may share an id with a changed detail partition. Each day's metrics are overwritten rather than
    incremented, so the refresh is idempotent and safe to restart after a crash.
    """
    targets = [warehouse.table(FACT_METRICS), warehouse.table(COVERAGE_METRICS)]
    for table in targets:
        table.recover()
    needs_full_refresh = not all(table.exists() for table in targets)
    bookmark = warehouse.bookmark(
        _JOB_NAME, _SOURCE_TABLES, start_over=needs_full_refresh
    )

    def refresh_table(spec: TableSpec) -> list[str]:
        stale_days = sorted(_find_stale_days(bookmark, spec))
        for batch in split_into_batches(stale_days, days_per_wave):
            warehouse.table(spec).overwrite(_count(warehouse, spec, batch), batch)
        warehouse.table(spec).create()
        return stale_days

    result = Recount(
        *run_concurrently(
            warehouse.spark, refresh_table, [FACT_METRICS, COVERAGE_METRICS]
        )
    )
    bookmark.advance()
    return result


def daily_history(warehouse: Warehouse, current: bool = False) -> DataFrame:
    """Return the number of checked and failing rows per UTC event ``day`` and ``check_name``.

    A check named after a fact column counts its nulls. A check named after a detail table counts the raw events of
    that table's type that are not in any of its partitions.
    """
    null_count_exprs = [
        F.sum(count_column).alias(column)
        for column, count_column in _NULL_COUNT_COLUMNS.items()
    ]
    by_day = _figures(warehouse, FACT_METRICS, current).groupBy(
        col("event_date").alias("day")
    )
    null_counts = by_day.agg(
        F.sum("event_count").alias("total_count"), *null_count_exprs
    )
    coverage_exprs = [
        when(
            col("type") == event_type,
            struct(lit(spec.name).alias("name"), col(count_column).alias("count")),
        )
        for (event_type, spec), count_column in zip(
            DETAIL_TABLES.items(), _COVERAGE_COLUMNS[1:], strict=True
        )
    ]
    coverage = coalesce(*coverage_exprs)
    total = F.sum("raw_event_count")
    by_table = _figures(warehouse, COVERAGE_METRICS, current).groupBy(
        "day", coverage["name"].alias("check_name")
    )
    coverage_gaps = by_table.agg(
        total.alias("total_count"),
        (total - F.sum(coverage["count"])).alias("missing_count"),
    )
    return coverage_gaps.unionByName(
        null_counts.unpivot(
            ["day", "total_count"], OPTIONAL_COLUMNS, "check_name", "missing_count"
        )
    )


def event_hourly_quality(warehouse: Warehouse, current: bool = False) -> DataFrame:
    """Return the hourly quality report of ``operators.quality``, as of the last refresh unless ``current``."""
    null_count_columns = [_NULL_COUNT_COLUMNS[column] for column in quality.KEY_COLUMNS]
    hourly_metrics = _figures(warehouse, FACT_METRICS, current)
    return hourly_metrics.select(
        "event_hour", *_VOLUME_COLUMNS, *null_count_columns
    ).orderBy(desc("event_hour"))


def event_field_null_rate(warehouse: Warehouse, current: bool = False) -> DataFrame:
    """Return the null rate report of ``operators.quality``, as of the last refresh unless ``current``."""
    source_columns = {"total_count": "event_count"} | _NULL_COUNT_COLUMNS
    hourly_metrics = _figures(warehouse, FACT_METRICS, current)
    totals = hourly_metrics.agg(
        *(
            zeroifnull(F.sum(source_columns[name])).alias(name)
            for name in source_columns
        )
    )
    return quality.null_rates(
        totals.unpivot(
            "total_count", quality.DESCRIPTIVE_COLUMNS, "field_name", "null_count"
        )
    )


def event_detail_parse_coverage(
    warehouse: Warehouse, current: bool = False
) -> DataFrame:
    """Return the parse coverage report of ``operators.quality``, as of the last refresh unless ``current``."""
    by_type = _figures(warehouse, COVERAGE_METRICS, current).groupBy("type")
    totals = by_type.agg(*(F.sum(name).alias(name) for name in _COVERAGE_COLUMNS))
    return totals.orderBy(desc("raw_event_count"), "type")


STORED_REPORTS = {
    report.__name__: report
    for report in (
        daily_history,
        event_hourly_quality,
        event_field_null_rate,
        event_detail_parse_coverage,
    )
}


def _figures(warehouse: Warehouse, spec: TableSpec, current: bool) -> DataFrame:
    table = warehouse.table(spec)
    if not current:
        return table.read()
    days = set(
        warehouse.table(EVENT_FACT if spec is FACT_METRICS else EVENT_RAW).partitions()
    )
    stale_days = (
        _find_stale_days(warehouse.bookmark(_JOB_NAME, _SOURCE_TABLES), spec)
        if table.exists()
        else days
    )
    recomputed_df = table.layout.placed(
        merge.conform_to_schema(_count(warehouse, spec, stale_days), spec)
    )
    return table.read(days - stale_days).unionByName(recomputed_df)


def _find_stale_days(bookmark: Bookmark, spec: TableSpec) -> set[str]:
    if spec is FACT_METRICS:
        return bookmark.changed_days(EVENT_FACT)
    return bookmark.changed_days(EVENT_RAW) | bookmark.days_reached(
        EVENT_RAW, by=DETAIL_TABLES.values()
    )


def _count(warehouse: Warehouse, spec: TableSpec, days: Collection[str]) -> DataFrame:
    return (
        _compute_fact_metrics(warehouse, days)
        if spec is FACT_METRICS
        else _compute_coverage_metrics(warehouse, days)
    )


def _compute_fact_metrics(warehouse: Warehouse, days: Collection[str]) -> DataFrame:
    return quality.hourly_figures(
        warehouse.table(EVENT_FACT).read(days), OPTIONAL_COLUMNS
    )


def _compute_coverage_metrics(warehouse: Warehouse, days: Collection[str]) -> DataFrame:
    raw = filter_by_types(warehouse.table(EVENT_RAW).read(days), DETAIL_TABLES)
    ranges = merge.id_ranges(raw)
    details = {
        spec: warehouse.table(spec).near(ranges) for spec in DETAIL_TABLES.values()
    }
    raw_with_days = raw.withColumns(
        {"archive_day": col("archive_date"), "day": utc_day()}
    )
    return quality.coverage_figures(raw_with_days, details, by=["archive_day", "day"])
