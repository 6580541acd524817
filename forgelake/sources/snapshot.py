"""A read-only export of a warehouse."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from forgelake.functions.hour_names import parse_hour_file_name
from forgelake.schemas import ARCHIVE_FILES, ARCHIVE_LINES, TableSpec
from forgelake.session import configure
from forgelake.sources import files


class TableSource(Protocol):
    """A source of declared tables for reports: either a live warehouse or a snapshot."""

    spark: SparkSession

    def read(self, spec: TableSpec) -> DataFrame: ...


class Snapshot:
    """A folder with one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(
            files.join_path(self.folder, f"{spec.name}.parquet")
        )

    def hour_files(self) -> DataFrame:
        """Return the hour file listing with an ``archive_hour`` column."""
        return _filter_hour_files(self.read(ARCHIVE_FILES))

    def hour_lines(self) -> DataFrame:
        """Return the lines of the hour files, with the same position columns as ``Landing.lines``."""
        return _filter_hour_files(self.read(ARCHIVE_LINES)).withColumn(
            "line_order", col("line_no")
        )


def _filter_hour_files(df: DataFrame) -> DataFrame:
    return df.withColumn("archive_hour", parse_hour_file_name(col("file_name"))).filter(
        isnotnull("archive_hour")
    )
