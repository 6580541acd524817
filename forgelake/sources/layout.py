"""Mapping of table rows to partition folders."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from forgelake.functions.events import type_partition_key
from forgelake.functions.times import utc_day
from forgelake.schemas import TYPE_KEY, DayPartition, RangePartition, TableSpec
from forgelake.sources import files
from forgelake.sources.literals import create_literal_df

# Unpartitioned tables store all rows in a single partition with a placeholder date.
_UNDATED_PARTITION = DayPartition("undated", "")
_PLACEHOLDER_DAY = "1970-01-01"


class PartitionLayout:
    """Hive-style layout with one folder per value of ``column``, optionally subpartitioned by type."""

    def __init__(self, spec: TableSpec):
        self._spec = spec
        self._partition = spec.partition or _UNDATED_PARTITION
        self._by_range = isinstance(spec.partition, RangePartition)
        self.column = self._partition.column
        self.nominal_partition = "0" if self._by_range else _PLACEHOLDER_DAY
        self.fields = [
            StructField(self.column, LongType() if self._by_range else DateType())
        ]
        if spec.split_by_type:
            self.fields.append(StructField(TYPE_KEY, StringType()))
        self.folder_columns = [field.name for field in self.fields]

    @property
    def visible_columns(self) -> list[str]:
        return [
            *self._spec.columns,
            *(self.folder_columns if self._spec.partition else []),
        ]

    @property
    def rows_can_move(self) -> bool:
        """Whether a key can be in any partition, because the partition value is not derived from the key."""
        return (
            self._spec.partition is not None
            and self._partition.source not in self._spec.key
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the partition columns to ``df``."""
        partition = self._partition
        if partition is _UNDATED_PARTITION:
            value = lit(_PLACEHOLDER_DAY).cast("date")
        elif self._by_range:
            value = pmod(
                floor(col(partition.source) / partition.width), lit(partition.folders)
            )
        elif self._spec.schema[partition.source].dataType == DateType():
            value = col(partition.source)
        else:
            value = utc_day(partition.source)
        out_df = df.withColumn(self.column, value)
        return (
            out_df.withColumn(TYPE_KEY, type_partition_key(col("type")))
            if self._spec.split_by_type
            else out_df
        )

    def balanced(self, df: DataFrame) -> DataFrame:
        """Add a rebalance hint for partitioned tables to avoid small files and split skewed partitions across tasks."""
        return (
            df
            if self._partition is _UNDATED_PARTITION
            else df.hint("rebalance", *self.folder_columns)
        )

    def spelled(self) -> Column:
        """Return the partition value as the string used in its folder name."""
        return col(self.column).cast("string").alias(self.column)

    def folder(self, root: str, partition: str) -> str:
        return files.join_path(root, f"{self.column}={partition}")

    def leaf(self, root: str, partition: str) -> str:
        """Return the leaf folder for a partition's empty placeholder file."""
        return files.join_path(
            self.folder(root, partition),
            *(f"{column}=none" for column in self.folder_columns[1:]),
        )

    def partitions(self, spark: SparkSession, root: str) -> list[str]:
        prefix = f"{self.column}="
        return [
            name.removeprefix(prefix)
            for name in files.names(spark, root)
            if name.startswith(prefix)
        ]

    def read(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read all rows under ``root``, or list and read only the given ``partitions``, which must exist."""
        if partitions is None:
            return spark.read.schema(schema).parquet(root)
        if not partitions:
            return create_literal_df(spark, [], schema)
        folders = [self.folder(root, partition) for partition in sorted(partitions)]
        return spark.read.schema(schema).option("basePath", root).parquet(*folders)
