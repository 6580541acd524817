"""Skew-resistant ordered window functions that split hot keys across tasks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from forgelake.operators.skew import HotKeys
from forgelake.sources.scratch import materialize

_SLICE, _CARRIED = "_slice", "_carried"
_DEFAULT_SLICE = -1


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, with window functions evaluated per slice.

    A non-hot key is a single slice and costs the same as a regular window. Hot-key rows are range partitioned
    into slices of similar size, regardless of their distribution over time. Only the first key of a slice can
    also appear in earlier slices, so the state carried between slices is at most two rows per slice and is
    broadcast.
    """

    sliced: DataFrame
    keys: list[str]
    order: list[str]
    first_keys: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> Self:
        """Build a timeline from ``df``. Keys must be non-null and ``order`` must be unique within each key.

        Pass ``hot_keys`` if they can be detected from a source that is cheaper to scan than ``df``.
        """
        hot_keys = hot_keys or HotKeys.find(df, keys)
        unsliced = df.withColumn(_SLICE, lit(_DEFAULT_SLICE))
        if not hot_keys.hashes:
            return cls(unsliced, list(keys), list(order), None)
        # Range boundaries are sampled, so materialize the slices to keep them consistent across reads.
        partitioned = df.filter(hot_keys.matches()).repartitionByRange(*keys, *order)
        sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        first_keys = (
            sliced.groupBy(_SLICE, *keys)
            .count()
            .groupBy(_SLICE)
            .agg(F.min(struct(*keys)).alias("key"))
        )
        return cls(
            unsliced.filter(~hot_keys.matches()).unionByName(sliced),
            list(keys),
            list(order),
            first_keys.select("key.*"),
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the last non-null ``value`` from the preceding rows with the same key."""
        in_slice = last(value, True).over(self._in_slice(up_to=-1))
        slice_latest = max_by(value, when(value.isNotNull(), struct(*self.order)))
        with_carry = self._carry(
            slice_latest, lambda latest: last(latest, True), up_to=-1
        )
        return replace(
            self,
            sliced=with_carry.withColumn(name, coalesce(in_slice, _CARRIED)).drop(
                _CARRIED
            ),
        )

    def with_running_total(self, name: str, value: Column) -> Self:
        """Add the per-key cumulative sum of a non-null integer ``value``, including the current row."""
        total = F.sum(value).over(self._in_slice(up_to=0)) + zeroifnull(_CARRIED)
        with_carry = self._carry(F.sum(value), F.sum, up_to=-1)
        return replace(self, sliced=with_carry.withColumn(name, total).drop(_CARRIED))

    def with_total(self, name: str, value: Column) -> Self:
        """Add the sum of a non-null ``value`` over all rows with the same key."""
        total = coalesce(
            _CARRIED, F.sum(value).over(self._in_slice(up_to=Window.unboundedFollowing))
        )
        with_carry = self._carry(F.sum(value), F.sum, up_to=Window.unboundedFollowing)
        return replace(self, sliced=with_carry.withColumn(name, total).drop(_CARRIED))

    def _in_slice(self, up_to: int) -> WindowSpec:
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        return window.rowsBetween(Window.unboundedPreceding, up_to)

    def _carry(
        self, slice_agg: Column, combine: Callable[[Column], Column], up_to: int
    ) -> DataFrame:
        """Add a column combining each key's per-slice aggregates, from its first slice to offset ``up_to``."""
        if self.first_keys is None:
            return self.sliced.withColumn(_CARRIED, lit(None))
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, up_to)
        )
        carry_df = (
            self.sliced.filter(col(_SLICE) != _DEFAULT_SLICE)
            .join(broadcast(self.first_keys), self.keys, "left_semi")
            .groupBy(_SLICE, *self.keys)
            .agg(slice_agg.alias(_CARRIED))
            .withColumn(_CARRIED, combine(col(_CARRIED)).over(window))
        )
        return self.sliced.join(broadcast(carry_df), [_SLICE, *self.keys], "left")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key: the value at rank ceil(n * p / 100) of the n non-null values.

    Spark's built-in exact percentiles would hold all of a group's values in one task's memory.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    histogram = non_null_df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    ranked = (
        Timeline.of(histogram, keys, [value_col], HotKeys.find(non_null_df, keys))
        .with_running_total("reached", col("copies"))
        .with_total("total", col("copies"))
    )
    percentile_aggs = [
        F.min(
            when(col("reached") * 100 >= col("total") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return ranked.rows.groupBy(*keys).agg(*percentile_aggs)
