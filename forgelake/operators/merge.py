"""Primary key semantics for DataFrames: insert-if-absent, upsert and schema enforcement."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from heapq import nlargest
from itertools import chain

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
)

from forgelake.functions.times import utc_day
from forgelake.schemas import TableSpec
from forgelake.sources.scratch import materialize

MAX_PUSHED_RANGES = 32

# One day's event ids span a few blocks of 2**_NEIGHBOURHOOD_BITS ids.
_NEIGHBOURHOOD_BITS, _NEIGHBOURHOODS = 24, 61
_UNDATED_ID_BUCKETS = 4093

IdRange = tuple[int, int]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the table's columns in schema order, filling in defaults for values missing from older rows."""
    columns = []
    for field in spec.schema:
        is_present = field.name in df.columns
        if not (is_present or field.nullable or field.name in spec.defaults):
            raise ValueError(f"{spec.name} requires the column {field.name}")
        value = col(field.name) if is_present else lit(None)
        if field.name in spec.defaults:
            value = coalesce(value, lit(spec.defaults[field.name]))
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(columns)


def id_bucket(id_column: str, num_buckets: int = _NEIGHBOURHOODS) -> Column:
    """Assign nearby ids to the same bucket, so that grouping by bucket usually puts an outlier in its own range."""
    return pmod(shiftright(id_column, _NEIGHBOURHOOD_BITS), lit(num_buckets))


def id_ranges(events: DataFrame, id_column: str = "id") -> list[IdRange]:
    """Return ranges that cover every id in ``events``, a few per day.

    Ids increase roughly with time, so late-arriving events add a few narrow ranges instead of widening one range
    over the full history. The ranges cover every id even if ids are out of order.
    """
    return _collect_id_bounds(
        events.groupBy(utc_day(), id_bucket(id_column)), id_column
    )


def undated_id_ranges(ids: DataFrame, id_column: str = "id") -> list[IdRange]:
    """Return up to a few thousand ranges that cover ids without timestamps. Distant ids rarely share a range."""
    return _collect_id_bounds(
        ids.groupBy(id_bucket(id_column, _UNDATED_ID_BUCKETS)), id_column
    )


def _collect_id_bounds(grouped: GroupedData, id_column: str) -> list[IdRange]:
    bounds = grouped.agg(F.min(id_column).alias("low"), F.max(id_column).alias("high"))
    return [(low, high) for low, high in bounds.select("low", "high").collect()]


def coalesce_ranges(ranges: Sequence[IdRange], max_ranges: int) -> list[IdRange]:
    """Merge ranges into at most ``max_ranges`` sorted, disjoint ranges, preserving the widest gaps."""
    if not ranges:
        return []
    lows, highs = map(sorted, zip(*ranges, strict=True))
    gaps = [
        (high, low)
        for high, low in zip(highs, lows[1:], strict=False)
        if low > high + 1
    ]
    widest_gaps = nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = [lows[0], *chain.from_iterable(sorted(widest_gaps)), highs[-1]]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def range_filter(column: str, ranges: Sequence[IdRange]) -> Column:
    """Build a compact filter for Parquet predicate pushdown that matches a superset of the given ranges."""
    terms = [
        f"{column} >= {low}L AND {column} <= {high}L"
        for low, high in coalesce_ranges(ranges, MAX_PUSHED_RANGES)
    ]
    return expr(" OR ".join(terms) or "false")


def anti_join_stored(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key is not in a large existing table.

    Forces a sort-merge join: ids compress so well that Spark would otherwise broadcast millions of them.
    """
    return incoming.join(existing.select(key).hint("merge"), key, "left_anti")


def mark_new(
    incoming: DataFrame,
    targets: Mapping[str, DataFrame],
    key: str,
    order_by: Sequence[str],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a flag per target table that marks the first row, by ``order_by``, of each key missing from that table.

    The ``order_by`` columns must uniquely identify a row. Only those columns and the key are shuffled, once for all
    targets, with duplicate keys combined map-side. Duplicate and existing keys are materialized, so the flags stay
    stable after the rows are appended. When there are few such keys, the wide rows are not shuffled at all.
    """
    sort_key = struct(*order_by)
    target_keys = [
        df.select(key, lit(True).alias(name)) for name, df in targets.items()
    ]
    conflicts = materialize_fn(
        union_by_name([incoming.select(key, sort_key.alias("_first")), *target_keys])
        .groupBy(key)
        .agg(
            count("*").alias("_copies"),
            *(F.min(column).alias(column) for column in ("_first", *targets)),
        )
        .filter(isnotnull("_first") & (col("_copies") > 1))
    )
    is_first = isnull("_first") | (col("_first") == sort_key)
    flags = ((is_first & isnull(name)).alias(name) for name in targets)
    return incoming.join(conflicts, key, "left").select(*incoming.columns, *flags)


def insert_new(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    order_by: Sequence[str],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return the rows to insert: the first incoming row, by ``order_by``, of each key not in ``existing``."""
    return (
        mark_new(incoming, {"_is_new": existing}, key, order_by, materialize_fn)
        .filter("_is_new")
        .drop("_is_new")
    )


def null_safe_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a ``left_semi`` or ``left_anti`` join with null-safe equality on each join key."""
    right_keys = right.select(
        *(col(column).alias(f"_other_{column}") for column in keys)
    )
    return left.join(
        right_keys,
        [col(column).eqNullSafe(col(f"_other_{column}")) for column in keys],
        how,
    )


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``existing`` with ``incoming`` upserted: matching rows are replaced in full and new keys are inserted."""
    return (
        null_safe_filter_join(existing, incoming, keys, "left_anti")
        .select(incoming.columns)
        .unionByName(incoming)
    )
