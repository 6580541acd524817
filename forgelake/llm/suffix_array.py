"""Distributed suffix array and longest common prefix (LCP) intervals over many sequences, using built-in functions.

Each row is a suffix whose ``rank`` gives its global sort order. Ranks have gaps, and equal suffixes share a rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    explode,
    last,
    lead,
    max_by,
    monotonically_increasing_id,
    shiftright,
    when,
    zeroifnull,
    zip_with,
)

from forgelake.llm.frames import salted_join
from forgelake.sources.scratch import Scratch

# ``monotonically_increasing_id`` stores the partition id above this many low bits.
_ROW_BITS = 33


def assign_global_rank(distinct_rows: DataFrame, output_col: str) -> DataFrame:
    """Rank distinct rows with a range-partitioned sort. Materialize the result, since the range bounds are sampled."""
    return distinct_rows.orderBy(*distinct_rows.columns).withColumn(
        output_col, monotonically_increasing_id()
    )


def sort_suffixes(
    suffixes: DataFrame,
    sequence_cols: Sequence[str],
    position_col: str,
    depth: int,
    scratch: Scratch,
) -> DataFrame:
    """Refine the first-symbol ``rank`` of materialized ``suffixes`` until it covers at least ``depth`` symbols.

    Uses the prefix doubling of Manber and Myers (1993): the ranks of the h-symbol prefixes at positions i and i + h
    determine the rank of the 2h-symbol prefix at i. Only distinct rank pairs are sorted, so frequent symbols add no
    cost. Stops early once an iteration splits no rank, since no later iteration could.
    """
    window = Window.partitionBy(*sequence_cols).orderBy(position_col)
    sorted_depth, n_ranks = 1, None
    while sorted_depth < depth:
        with Scratch(suffixes.sparkSession) as step_scratch:
            paired = step_scratch.table(
                suffixes.withColumn(
                    "onward", lead("rank", sorted_depth, -1).over(window)
                )
            )
            ranks = step_scratch.table(
                assign_global_rank(paired.groupBy("rank", "onward").count(), "refined")
            )
            prev_n_ranks, n_ranks = n_ranks, ranks.count()
            if n_ranks == prev_n_ranks:
                break
            refined = salted_join(paired, ranks, ["rank", "onward"]).drop(
                "rank", "onward", "count"
            )
            suffixes = scratch.table(refined.withColumnRenamed("refined", "rank"))
        sorted_depth *= 2
    return suffixes


def lcp_intervals(entries: DataFrame, lengths: Column, scratch: Scratch) -> DataFrame:
    """Explode each entry by ``lengths`` and add the ``interval`` of entries that share its prefix of that ``length``.

    ``entries`` must be materialized, with one row per ``rank`` and the suffix's symbols in ``ahead``. Entries that
    share a prefix must agree on whether its length is in ``lengths``. A new interval starts wherever the LCP with
    the previous entry is shorter than the length, and is identified by its starting rank.
    """
    with_previous = _forward_fill(entries, [], col("ahead"), "before", up_to=-1)
    symbol_matches = zip_with(
        "ahead", "before", lambda current, previous: current.eqNullSafe(previous)
    )
    lcp_length = zeroifnull(
        array_position(array_append(symbol_matches, False), False) - 1
    )
    prefixes = scratch.table(
        with_previous.withColumn("common", lcp_length)
        .withColumn("length", explode(lengths))
        .drop("ahead", "before")
    )
    interval_start = when(col("common") < col("length"), col("rank"))
    return _forward_fill(
        prefixes, ["length"], interval_start, "interval", up_to=0
    ).drop("common")


def _forward_fill(
    df: DataFrame, keys: list[str], value: Column, output_col: str, up_to: int
) -> DataFrame:
    """Add the last non-null ``value`` per key in rank order, with the window frame ending at row offset ``up_to``.

    Each range partition is scanned independently, and one value per range and key is carried over to later ranges.
    """
    df = df.withColumn("range", shiftright("rank", _ROW_BITS))
    range_keys = [*keys, "range"]
    within_range = (
        Window.partitionBy(*range_keys)
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, up_to)
    )
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_values = df.groupBy(range_keys).agg(
        max_by(value, when(value.isNotNull(), col("rank"))).alias("carried")
    )
    carryover = last_values.withColumn(
        "carried", last("carried", True).over(preceding_ranges)
    )
    filled_value = coalesce(last(value, True).over(within_range), "carried")
    return (
        df.join(broadcast(carryover), range_keys)
        .withColumn(output_col, filled_value)
        .drop("range", "carried")
    )
