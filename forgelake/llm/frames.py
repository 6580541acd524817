"""DataFrame helpers shared by the text operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    from_json,
    lit,
    pmod,
    transform,
    xxhash64,
)

from forgelake.operators import skew
from forgelake.session import fixed_partitions

MAX_BROADCAST_ROWS = 1_000_000

BITMAP_WORDS = 1 << 20
_WORD_BITS = 64


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of a few numeric columns, unless it has too many rows.

    This avoids shuffling the texts it is joined to. A larger DataFrame falls back to an equivalent shuffle join.
    """
    return broadcast(stored) if stored.count() <= MAX_BROADCAST_ROWS else stored


def salted_join(
    df: DataFrame, counts_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``counts_df``, salting hot keys.

    ``counts_df`` is materialized and has one row per join key, with that key's row ``count`` in ``df``.
    """
    hot_keys_df = counts_df.filter(col("count") >= skew.MIN_HOT_ROWS).orderBy(
        desc("count")
    )
    hashes = tuple(
        key for (key,) in hot_keys_df.select(xxhash64(*on)).take(skew.MAX_HOT_KEYS)
    )
    return skew.HotKeys(tuple(on), hashes, fixed_partitions(df.sparkSession)).join(
        df, counts_df, how
    )


def broadcast_or_salted_join(
    df: DataFrame, counts_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``counts_df`` is small enough, and ``salted_join`` otherwise."""
    if counts_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(counts_df), list(on), how)
    return salted_join(df, counts_df, on, how)


def split_by_ids(
    df: DataFrame, own_id: Column, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into the rows whose id may be in ``ids`` and the rest.

    ``ids`` is a materialized DataFrame with a single long column. It is broadcast as a single-bit Bloom filter of at
    most ``BITMAP_WORDS`` rows. False positives in the first result increase as the bitmap fills, and with more ids
    than bits, all rows go to the first result.
    """
    if ids.count() > BITMAP_WORDS * _WORD_BITS:
        return df, df.limit(0)

    def get_bitmap_position(id_col: Column) -> tuple[Column, Column]:
        word_idx = pmod(xxhash64(id_col), lit(BITMAP_WORDS))
        return word_idx, call_function(
            "shiftleft", lit(1).cast("long"), pmod(F.hash(id_col), lit(_WORD_BITS))
        )

    word_idx, bit_mask = get_bitmap_position(ids[0])
    bitmap_df = broadcast(
        ids.groupBy(word_idx.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    word_idx, bit_mask = get_bitmap_position(own_id)
    is_bit_set = (word_idx == bitmap_df["word"]) & (
        bit_mask.bitwiseAND(bitmap_df["bits"]) != 0
    )
    return df.join(bitmap_df, is_bit_set, "left_semi"), df.join(
        bitmap_df, is_bit_set, "left_anti"
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace the struct column ``name`` with its fields, overwriting existing columns with the same names."""
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute ``struct`` once per row, and add its fields as columns."""
    name = temp_column_name(df)
    return flatten_struct(df.withColumn(name, struct), name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating the value once however often the body or its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_literal(values: list, data_type: str) -> Column:
    """Build one literal from a large list. It is sent to the JVM as JSON in one call and parsed once during planning."""
    return from_json(lit(json.dumps(values)), data_type)
