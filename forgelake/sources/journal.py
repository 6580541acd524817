"""A small merge-on-read table that stays readable during updates."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct, zeroifnull
from pyspark.sql.types import LongType, StructField, StructType

from forgelake.sources import files
from forgelake.sources.table import StoredTable

ENTRY_COLUMN = "entry"


class Journal(StoredTable):
    """A table that is updated by appending new row versions, so updates never delete files a query is reading.

    Each append writes one file and sets ``entry``, its sequence number, to the number of existing files. Reads
    return the row with the highest ``entry`` for each key.
    """

    def append(self, df: DataFrame) -> None:
        """Upsert rows by appending them. Keys must be unique within ``df``."""
        self.recover()
        versioned_df = self._storable(df).withColumn(
            ENTRY_COLUMN, lit(self._file_count()).cast("bigint")
        )
        self._writer(versioned_df).mode("append").parquet(self.path)

    def fold(self) -> None:
        """Compact the journal into one file with the latest row per key. Concurrent queries may need a retry."""
        self.recover()
        if self._file_count() > 1:
            self.overwrite(self.read())

    def relation(self, first_day: date | None = None) -> str:
        latest = f"max_by(struct({', '.join(self.spec.columns)}), zeroifnull({ENTRY_COLUMN})) AS latest"
        return f"(SELECT latest.* FROM (SELECT {latest} FROM {super().relation()} GROUP BY {', '.join(self.spec.key)}))"

    def _file_count(self) -> int:
        folder = self.layout.folder(self.path, self.layout.nominal_partition)
        return sum(
            name.endswith(".parquet") for name in files.names(self.spark, folder)
        )

    def _file_schema(self) -> StructType:
        return StructType([*self.spec.schema, StructField(ENTRY_COLUMN, LongType())])

    def _stored_rows(self, partitions: Collection[str] | None) -> DataFrame:
        latest = max_by(
            struct(*self.spec.columns, self.layout.column), zeroifnull(ENTRY_COLUMN)
        ).alias("latest")
        latest_df = super()._stored_rows(partitions).groupBy(*self.spec.key).agg(latest)
        return latest_df.select("latest.*", lit(0).cast("bigint").alias(ENTRY_COLUMN))

    def _storable(self, df: DataFrame) -> DataFrame:
        return (
            super()
            ._storable(df)
            .withColumn(ENTRY_COLUMN, lit(0).cast("bigint"))
            .coalesce(1)
        )
