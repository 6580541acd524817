"""Compact the small files produced by hourly writes into fewer, larger files."""

from collections.abc import Collection, Iterable
from datetime import date
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    col,
    count,
    count_distinct,
    input_file_name,
    isnull,
    length,
    lit,
    pmod,
    regexp_replace,
    xxhash64,
    zeroifnull,
)

from forgelake.functions.times import utc_hour
from forgelake.operators.merge import union_by_name
from forgelake.schemas import EVENT_FACT, EVENT_RAW, JOURNALS, DayPartition, TableSpec
from forgelake.session import split_into_batches, run_concurrently
from forgelake.sources.literals import create_literal_df
from forgelake.sources.table import StoredTable
from forgelake.sources.warehouse import Warehouse

TARGET_BYTES = 128 << 20

DAYS_PER_BATCH = 30
"""Number of days rewritten per batch. Limits staging space and the work lost in a crash."""


class PartitionStats(NamedTuple):
    """File count and total size of a day or day/type partition. ``place`` holds the partition values."""

    place: tuple[str, ...]
    path: str
    files: int
    size: int

    def is_fragmented(self, target_bytes: int) -> bool:
        """Return whether the partition has multiple files averaging less than half the target size.

        This threshold ensures that compaction always reduces the file count and skips compacted partitions.
        """
        return self.files > 1 and 2 * self.size < self.files * target_bytes


def compact(
    warehouse: Warehouse,
    before: date,
    tables: Collection[TableSpec] = (EVENT_RAW, EVENT_FACT),
    target_bytes: int = TARGET_BYTES,
    days_per_wave: int = DAYS_PER_BATCH,
) -> dict[str, list[str]]:
    """Compact partitions ``before`` a date into files of about ``target_bytes``; return the rewritten days by table.

    New files are staged and verified across all columns before they replace the originals, so an interrupted run can
    be restarted without losing or duplicating rows. Later days and already compacted partitions are skipped. Each
    output file is written by its own task, regardless of partition size. The warehouse's journals are also compacted.

    Compaction writes to the tables and must not run concurrently with a load. The raw table is rejected while it has
    streaming consumers, since they would process the rewritten files as new events.
    """
    if target_bytes < 1 or not all(
        isinstance(spec.partition, DayPartition) for spec in tables
    ):
        raise ValueError(
            "a compaction needs a positive file size, and tables that are partitioned by day"
        )
    if EVENT_RAW in tables and (consumers := warehouse.followers()):
        raise ValueError(
            f"the streams {consumers} follow {EVENT_RAW.name}, and would read its rows a second time"
        )

    def compact_table(spec: TableSpec) -> tuple[str, list[str]]:
        table = warehouse.table(spec)
        table.recover()
        # Partition values for years after 9999 start with a plus sign, which sorts before any digit.
        days = [
            day
            for day in table.partitions()
            if day < before.isoformat() and not day.startswith("+")
        ]
        return spec.name, [
            day
            for batch in split_into_batches(days, days_per_wave)
            for day in _compact_days(table, batch, target_bytes)
        ]

    compacted_days = dict(
        run_concurrently(warehouse.spark, compact_table, dict.fromkeys(tables))
    )
    for journal in JOURNALS:
        warehouse.table(journal).fold()
    return compacted_days


def profile_storage(warehouse: Warehouse, tables: Iterable[TableSpec]) -> DataFrame:
    """Return row, hour and file counts, an id checksum and the total string length per table and day."""

    def select_profile_columns(spec: TableSpec) -> DataFrame:
        string_columns = [
            field.name for field in spec.schema if field.dataType.typeName() == "string"
        ]
        return warehouse.read(spec).select(
            lit(spec.name).alias("table_name"),
            col(spec.partition.column).alias("day"),
            utc_hour(spec.partition.source).alias("hour"),
            input_file_name().alias("file"),
            col(spec.key[0]).alias("id"),
            sum(
                zeroifnull(length(column)).cast("bigint") for column in string_columns
            ).alias("length"),
        )

    by_file = union_by_name(map(select_profile_columns, tables)).groupBy(
        "table_name", "day", "hour", "file"
    )
    file_stats = by_file.agg(
        count("*").alias("rows"),
        bit_xor("id").alias("ids"),
        F.sum("length").alias("length"),
    )
    return file_stats.groupBy("table_name", "day").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("hour").alias("hour_count"),
        bit_xor("ids").alias("id_xor"),
        F.sum("length").alias("text_length"),
        count_distinct("file").alias("file_count"),
    )


def _compact_days(
    table: StoredTable, days: Collection[str], target_bytes: int
) -> list[str]:
    """Compact the fragmented partitions of ``days`` and return the rewritten days.

    Merged files compress better than estimated, so a partition is compacted again if its files are still too small.
    """
    compacted: set[PartitionStats] = set()
    while fragmented := [
        stats
        for stats in _list_partitions(table, days)
        if stats.is_fragmented(target_bytes) and stats not in compacted
    ]:
        _merge_files(table, fragmented, target_bytes)
        compacted.update(fragmented)
        days = {stats.place[0] for stats in fragmented if stats.size > target_bytes}
    return sorted({stats.place[0] for stats in compacted})


def _list_partitions(table: StoredTable, days: Collection[str]) -> list[PartitionStats]:
    if not days:
        return []
    reader = table.spark.read.format("binaryFile").option("basePath", table.path)
    files_df = reader.load([table.layout.folder(table.path, day) for day in days])
    if table.layout.column not in files_df.columns:
        return []
    partition_values = array(
        *(col(column).cast("string") for column in table.layout.folder_columns)
    )
    stats_df = files_df.groupBy(
        partition_values, regexp_replace("path", "/[^/]*$", "")
    ).agg(count("*"), F.sum("length"))
    return sorted(
        PartitionStats(tuple(values), *rest) for values, *rest in stats_df.collect()
    )


def _merge_files(
    table: StoredTable, partitions: list[PartitionStats], target_bytes: int
) -> None:
    """Rewrite the partitions as larger files, merging file schemas to preserve columns added by later jobs."""
    spark = table.spark
    partition_columns = table.layout.folder_columns
    source_df = spark.read.options(basePath=table.path, mergeSchema=True).parquet(
        *(partition.path for partition in partitions)
    )
    file_counts = [-(-partition.size // target_bytes) for partition in partitions]
    *offsets, total_files = accumulate(file_counts, initial=0)
    plan_rows = [
        (*partition.place, *allocation)
        for partition, *allocation in zip(partitions, offsets, file_counts, strict=True)
    ]
    plan_df = create_literal_df(
        spark,
        plan_rows,
        "".join(f"{column} string, " for column in partition_columns)
        + "_first int, _files int",
    )
    plan_df = plan_df.withColumns(
        {
            column: col(column).cast(source_df.schema[column].dataType)
            for column in partition_columns
        }
    )
    file_index = col("_first") + pmod(F.hash(*table.spec.key), col("_files"))
    # The plan is small enough to broadcast: one row per partition in the batch.
    repartitioned_df = source_df.join(
        broadcast(plan_df), partition_columns
    ).repartitionById(total_files, file_index)
    table.rearrange(
        repartitioned_df.select(source_df.columns), partial(_verify, table, source_df)
    )


def _verify(table: StoredTable, old: DataFrame, new: DataFrame) -> None:
    def compute_checksums(df: DataFrame) -> set[tuple]:
        # xxhash64 skips nulls, so hash the null flags too. Use a sum because duplicate pairs cancel out under XOR.
        row_hash = xxhash64(*old.columns, *map(isnull, old.columns)).cast(
            "decimal(20, 0)"
        )
        checksums_df = df.groupBy(table.layout.folder_columns).agg(
            count("*"), F.sum(row_hash)
        )
        return set(
            checksums_df.withColumn(
                table.layout.column, table.layout.spelled()
            ).collect()
        )

    old_checksums, new_checksums = run_concurrently(
        table.spark, compute_checksums, [old, new]
    )
    if mismatched_days := sorted({row[0] for row in old_checksums ^ new_checksums}):
        raise RuntimeError(
            f"the merged files of {table.spec.name} differ on {mismatched_days}; the old ones were kept"
        )
