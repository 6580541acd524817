"""Readers for the landing zone, which holds one gzipped JSON Lines file per UTC hour."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    monotonically_increasing_id,
    octet_length,
)

from forgelake.functions.hour_names import HOUR_FILE_SUFFIX, parse_hour_file_name
from forgelake.functions.times import as_utc
from forgelake.session import run_concurrently
from forgelake.sources import files
from forgelake.sources.damage import read_skipping_corrupt_files
from forgelake.sources.literals import create_literal_df

LINE_POSITION_COLUMNS = ("archive_hour", "line_order")
"""Columns that uniquely identify a line and sort lines by hour, then by position in the file."""

# Minimum compressed bytes per task. Smaller tasks are not worth the overhead.
BYTES_PER_TASK = 1 << 20

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LINE_SCHEMA = "archive_hour timestamp, line_order bigint, line string"

# Length of ISIZE, the little-endian uncompressed size at the end of a gzip file.
_SIZE_BYTES = 4
# Up to this many trailing bytes may hold no data: the gzip trailer and the empty flush blocks before it.
_TAIL_BYTES = 64


@dataclass(frozen=True)
class HourFile:
    """Metadata for an hour file. Its ``size`` and modification time distinguish a replacement with the same name."""

    hour: datetime
    name: str
    size: int
    landed_at: datetime


def collect_hour_files(listing_df: DataFrame) -> list[HourFile]:
    """Collect a listing's hour files to the driver, oldest first. The result is bounded by the number of hours."""
    rows = listing_df.filter(isnotnull("hour")).toArrow().to_pylist()
    hour_files = (
        HourFile(
            as_utc(row["hour"]), row["name"], row["size"], as_utc(row["landed_at"])
        )
        for row in rows
    )
    return sorted(hour_files, key=lambda file: file.hour)


def delivered_bytes() -> Column:
    """Return an aggregate expression for the total size of the lines read, for use with ``Landing.damage``."""
    return F.sum("line_bytes").alias("delivered_bytes")


def _describe_hour_files(files_df: DataFrame) -> DataFrame:
    name = col("_metadata.file_name")
    metadata_df = files_df.select(
        parse_hour_file_name(name), name, "length", "modificationTime"
    )
    return metadata_df.toDF("hour", "name", "size", "landed_at")


class Landing:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def hour_files(self, hours: Collection[datetime] | None = None) -> list[HourFile]:
        """The files that have landed for ``hours``, or for any hour. A file of zero bytes has not landed."""
        if hours is not None and not hours:
            return []
        listing_df = _describe_hour_files(
            self.spark.read.format("binaryFile").load(self.folder)
        )
        if hours is None:
            return collect_hour_files(listing_df)
        target_hours = set(hours)
        candidates = collect_hour_files(
            listing_df.filter(col("hour").between(min(target_hours), max(target_hours)))
        )
        return [file for file in candidates if file.hour in target_hours]

    def arrivals(self) -> DataFrame:
        """Return a stream with one row per newly landed hour file, for use with ``collect_hour_files``."""
        reader = self.spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
        # The default maxFileAge ignores files over a week older than the newest, which could skip backfilled files.
        reader = reader.options(
            pathGlobFilter=f"*{HOUR_FILE_SUFFIX}", maxFileAge="36500d"
        )
        return _describe_hour_files(reader.load(self.folder))

    def lines(self, hour_files: Sequence[HourFile]) -> DataFrame:
        """Read every line of the files as ``archive_hour``, ``line_order``, ``line`` and ``line_bytes``.

        A corrupt file does not fail the read; it yields the lines before the corruption. Callers should therefore
        materialize their output and check ``damage`` before using it.

        Gzip is not splittable, so a single task reads each file and numbers its lines consecutively.
        The numbering is stable across task retries, which read the same files in the same order.

        Lines from disproportionately large files are then repartitioned to reduce skew,
        because parsing costs far more than decompression.
        """
        total_bytes = sum(file.size for file in hour_files)
        target_task_bytes = max(
            total_bytes // self.spark.sparkContext.defaultParallelism, BYTES_PER_TASK
        )
        large_files = [file for file in hour_files if file.size > 2 * target_task_bytes]
        lines_df = self._numbered_lines(
            [file for file in hour_files if file not in large_files]
        )
        if large_files:
            num_partitions = sum(file.size for file in large_files) // target_task_bytes
            lines_df = lines_df.unionByName(
                self._numbered_lines(large_files).repartition(
                    num_partitions, "line_order"
                )
            )
        return lines_df.withColumn("line_bytes", octet_length("line") + 1)

    def damage(
        self, hour_files: Sequence[HourFile], bytes_read: Mapping[datetime, int]
    ) -> dict[datetime, str]:
        """Return an error message for each hour whose file was not fully read by ``lines``.

        ``bytes_read`` maps each hour to its ``delivered_bytes``. If that matches the size in the gzip trailer, the file
        was fully read and is not decompressed again. The other files are re-read in strict mode: they are corrupt,
        empty or multi-member gzip files.

        A checksum error also shows up as a size mismatch, because the lines in the same read buffer are lost. Files
        whose last buffer may contain no lines (about one in a thousand) are therefore re-read as well.
        """
        buffer_size = files.get_read_buffer_size(self.spark)

        def passes_size_check(file: HourFile) -> bool:
            if 0 < file.size % buffer_size <= _TAIL_BYTES:
                return False
            trailer = files.read_last_bytes(
                self.spark, files.join_path(self.folder, file.name), _SIZE_BYTES
            )
            size_diff = (
                bytes_read.get(file.hour, 0) - int.from_bytes(trailer, "little")
            ) % (1 << 8 * _SIZE_BYTES)
            # Allow one extra byte: the count includes a trailing newline that the last line may lack.
            return file.hour in bytes_read and size_diff <= 1

        def get_uncompressed_sizes(batch: Sequence[HourFile]) -> list[tuple[str, int]]:
            lines_by_file = self._text(batch, strict=True).groupBy(
                "_metadata.file_name"
            )
            return lines_by_file.agg(F.sum(octet_length("value") + 1)).collect()

        results = run_concurrently(self.spark, passes_size_check, hour_files)
        unverified = {
            f"/{file.name}": file
            for file, passed in zip(hour_files, results, strict=True)
            if not passed
        }
        size_batches, failures = read_skipping_corrupt_files(
            self.spark, unverified, get_uncompressed_sizes
        )
        sizes = dict(name_and_size for batch in size_batches for name_and_size in batch)
        mismatched = [
            file
            for file in unverified.values()
            if sizes.get(file.name) != bytes_read.get(file.hour)
        ]
        reasons = (
            dict.fromkeys(mismatched, "it changed, or the read was interrupted")
            | failures
        )
        return {
            file.hour: f"{file.name} cannot be read to its end: {reason}"
            for file, reason in reasons.items()
        }

    def _numbered_lines(self, hour_files: Sequence[HourFile]) -> DataFrame:
        if not hour_files:
            return create_literal_df(self.spark, [], _LINE_SCHEMA)
        return self._text(hour_files, strict=False).select(
            parse_hour_file_name(col("_metadata.file_name")).alias("archive_hour"),
            monotonically_increasing_id().alias("line_order"),
            col("value").alias("line"),
        )

    def _text(self, hour_files: Sequence[HourFile], strict: bool) -> DataFrame:
        reader = self.spark.read.options(
            lineSep="\n", ignoreCorruptFiles=not strict, ignoreMissingFiles=False
        )
        return reader.text(
            [files.join_path(self.folder, file.name) for file in hour_files]
        )
