"""Skew-resistant joins and rankings, for data where one repository or bot accounts for a large share of rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from forgelake.session import fixed_partitions
from forgelake.sources.literals import create_literal_df

SALT = "_salt"

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 1000
"""Maximum number of hot keys to track. Any less frequent key accounts for under 0.1% of the rows."""

PAIRS_PER_TILE = 100_000


@dataclass(frozen=True)
class HotKeys:
    """Key values with too many rows for a single task.

    Hot keys only affect partitioning: results are the same regardless of which keys are listed.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    lanes: int

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Detect hot keys from a 1% sample, shuffling only the sampled key hashes."""
        frequent_keys = (
            df.select(xxhash64(*columns).alias("hash"))
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy("hash")
            .count()
            .filter(col("count") >= MIN_HOT_ROWS * SAMPLE_FRACTION)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        return cls(
            tuple(columns),
            tuple(row.hash for row in frequent_keys),
            fixed_partitions(df.sparkSession),
        )

    @property
    def join_columns(self) -> list[str]:
        return [*self.columns, SALT] if self.hashes else list(self.columns)

    def matches(self) -> Column:
        """Return a predicate matching hot keys, built as a SQL string to avoid one JVM call per key."""
        if not self.hashes:
            return lit(False)
        return expr(
            f"xxhash64(`{'`, `'.join(self.columns)}`) IN ({', '.join(f'{key}L' for key in self.hashes)})"
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt hot-key rows with a row hash, which keeps the salt deterministic across task retries."""
        if not self.hashes:
            return df
        salt = pmod(F.hash(*df.columns), lit(self.lanes))
        return df.withColumn(SALT, when(self.matches(), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per salt value."""
        if not self.hashes:
            return lookup_df
        max_salt = when(self.matches(), self.lanes - 1).otherwise(0)
        return lookup_df.withColumn(SALT, explode(sequence(lit(0), max_salt)))

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join. ``lookup_df`` should have few rows per key."""
        return (
            self.scatter(df)
            .join(self.replicate(lookup_df), self.join_columns, how)
            .drop(SALT)
        )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with hot keys salted. Detecting them triggers an extra, eager scan of the join keys in ``df``."""
    return HotKeys.find(df, on).join(df, lookup_df, how)


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on either or both sides. Eagerly counts both sides.

    Each hot key is salted in two dimensions, forming a grid of at most about one tile per partition, shaped to
    minimise row replication. The grids only affect partitioning, not the result.
    """
    spark = left.sparkSession
    key_hash = xxhash64(*on).alias("_key")
    num_partitions = fixed_partitions(spark)
    tagged_keys = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    is_left = col("is_left")
    counts = tagged_keys.groupBy("_key").agg(
        count_if(is_left).alias("lefts"), count_if(~is_left).alias("rights")
    )
    pairs = col("lefts").cast("double") * col("rights")
    grids = []
    for key, left_count, right_count in (
        counts.filter(pairs > PAIRS_PER_TILE).orderBy(pairs.desc()).take(MAX_HOT_KEYS)
    ):
        num_tiles = min(
            math.ceil(left_count * right_count / PAIRS_PER_TILE), num_partitions
        )
        left_buckets = min(
            math.ceil(math.sqrt(num_tiles * left_count / right_count)), num_tiles
        )
        grids.append((key, left_buckets, math.ceil(num_tiles / left_buckets)))
    if not grids:
        return left.join(right, list(on))
    grids = broadcast(
        create_literal_df(spark, grids, "_key long, _down int, _across int")
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = pmod(F.hash(*df.columns), coalesce(salt_col, lit(1)))
        replica = explode(sequence(lit(0), coalesce(replica_col, lit(1)) - 1))
        salted = (
            df.select("*", key_hash)
            .join(grids, "_key", "left")
            .withColumns({salt_col: salt, replica_col: replica})
            .drop("_key")
        )
        # Set the partition count explicitly, because AQE would size partitions by the join's small input.
        return salted.repartition(num_partitions, *on, "_down", "_across")

    joined = salt_and_replicate(left, "_down", "_across").join(
        salt_and_replicate(right, "_across", "_down"), [*on, "_down", "_across"]
    )
    return joined.drop("_down", "_across")


def top_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group with a 1-based ``position``.

    Spark pushes small window limits below the shuffle, so a skewed group sends at most ``size`` rows per task.
    For limits above that threshold, each group is first reduced to its top rows per salt bucket.
    """
    if size > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(F.hash(*df.columns), lit(fixed_partitions(df.sparkSession)))
        df = _top_n_rows(df, [*group, salt], order_by, size)
    return _top_n_rows(df, group, order_by, size)


def _top_n_rows(
    df: DataFrame,
    group: Sequence[Column | str],
    order_by: Sequence[Column | str],
    size: int,
) -> DataFrame:
    position = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= size)
