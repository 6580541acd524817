"""Read and write WARC files (ISO 28500).

A records DataFrame has two columns: ``head``, the version line and header fields as text, and ``block``, the content
as bytes. Reads and writes both use Spark's text data source, so they work on any file system, stream records
instead of loading whole files, and tolerate executor loss.
"""

import gzip
import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
)

from forgelake.llm.tasks import ship_package
from forgelake.sources import files
from forgelake.sources.damage import read_skipping_corrupt_files
from forgelake.sources.literals import create_literal_df

BLANK_LINE = b"\r\n\r\n"
BATCH_BYTES = 4 << 20

_MAGIC = b"WARC/"
_RECORD_DELIMITER = BLANK_LINE + _MAGIC
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\nContent-Length:[ \t]*(\d{1,18})[ \t]*(?:\r|$)", re.IGNORECASE
)
_RECORD_DDL = "file string, error string, head string, block binary"
_READ_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "error": pa.string(),
        "head": pa.string(),
        "block": pa.binary(),
    }
)

# A gzip member ends with its uncompressed size in little-endian order, so up to this size its last byte is zero.
_MAX_GZIP_MEMBER_BYTES = (1 << 24) - 1


def header_field(name: str) -> Column:
    """Return the value of the first header field called ``name`` (case-insensitive), or null if missing or empty."""
    return nullif(
        regexp_extract("head", rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def read_records(
    spark: SparkSession, path: str, max_block_bytes: int = 1 << 30
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files into one row per record: ``file``, ``error``, ``head`` and ``block``.

    A record with an invalid header or a mismatched length becomes a row with an ``error``, and parsing resumes at
    the next record. The same applies to a record that declares more than ``max_block_bytes``, which a task would have
    to buffer in order to validate. Empty files produce no rows. A truncated gzip file produces the records before the
    truncation plus one error row; to detect truncation, compressed files are eagerly decompressed once. Spark splits
    large uncompressed files at apparent record boundaries; if a split falls inside a nested WARC file, the
    enclosing record is reported as corrupt.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for file, file_chunks in groupby(chunks, itemgetter(0)):
            records = _parse_records(map(itemgetter(1), file_chunks), max_block_bytes)
            yield from to_record_batches(
                ((file, *record) for record in records), _READ_SCHEMA
            )

    def read_chunks(paths: str | list[str], strict: bool) -> DataFrame:
        return spark.read.option("ignoreCorruptFiles", not strict).text(
            paths, lineSep=_RECORD_DELIMITER.decode()
        )

    def validate_gzip_files(uris: Sequence[str]) -> None:
        read_chunks([*map(unquote, uris)], strict=True).select().write.format(
            "noop"
        ).mode("append").save()

    def parse_chunks(df: DataFrame) -> DataFrame:
        return df.select("_metadata.file_path", col("value").cast("binary")).mapInArrow(
            parse_batches, _RECORD_DDL
        )

    ship_package(spark)
    chunks_df = read_chunks(path, strict=True)
    uris = chunks_df.inputFiles()
    _, failures = read_skipping_corrupt_files(
        spark, {uri: uri for uri in uris if uri.endswith(".gz")}, validate_gzip_files
    )
    if not failures:
        return parse_chunks(chunks_df)
    errors_df = create_literal_df(
        spark,
        [(file, f"cut off: {reason}", None, b"") for file, reason in failures.items()],
        _RECORD_DDL,
    )
    recovered_df = parse_chunks(
        read_chunks([*map(unquote, failures)], strict=False)
    ).union(errors_df)
    valid_paths = [unquote(uri) for uri in uris if uri not in failures]
    return (
        parse_chunks(read_chunks(valid_paths, strict=True)).union(recovered_df)
        if valid_paths
        else recovered_df
    )


def write_records(
    records: DataFrame, output_dir: str, compression_level: int = 6
) -> None:
    """Write records with a non-null ``head`` to ``.warc.gz`` files in a new directory, one file per partition.

    Each record is compressed separately, so other tools can read it by offset. Null blocks are written as empty.
    """

    def compress(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_gzip(content.as_py(), compression_level)[:-1] for content in contents],
            pa.binary(),
        )

    spark = records.sparkSession
    ship_package(spark)
    blank_line = lit(BLANK_LINE)
    content = concat(
        col("head").cast("binary"), blank_line, coalesce("block", lit(b"")), blank_line
    )
    compressed_df = records.filter(isnotnull("head")).select(
        arrow_udf(compress, "binary")(content).cast("string")
    )
    # The text writer appends a separator to each row, which restores the trailing zero byte stripped by compress().
    compressed_df.write.text(output_dir, compression="none", lineSep="\0")
    file_system, output_path = files.resolve_hadoop_path(spark, output_dir)
    for entry in file_system.listStatus(output_path):
        name = entry.getPath().getName()
        archive_path = output_path.suffix(f"/{name.removesuffix('.txt')}.warc.gz")
        if name.endswith(".txt") and not file_system.rename(
            entry.getPath(), archive_path
        ):
            raise OSError(f"could not rename {name} in {output_dir}")


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches. The last two fields of each row must be its head and block."""
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += len(row[-2] or "") + len(row[-1])
        if pending_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*pending, strict=True)), schema=schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending, strict=True)), schema=schema)


def _gzip(content: bytes, level: int) -> bytes:
    starts = range(0, len(content), _MAX_GZIP_MEMBER_BYTES)
    return b"".join(
        gzip.compress(content[start : start + _MAX_GZIP_MEMBER_BYTES], level, mtime=0)
        for start in starts
    )


def _parse_records(
    chunks: Iterator[bytes], max_block_bytes: int
) -> Iterator[tuple[str | None, str | None, bytes]]:
    """Yield ``(error, head, block)`` per record from a file's delimited chunks. A block may span several chunks."""
    pushback: deque[bytes] = deque()

    def next_chunk() -> bytes | None:
        return pushback.popleft() if pushback else next(chunks, None)

    for chunk in iter(next_chunk, None):
        if not chunk.strip():
            continue
        first_chunk = chunk if chunk.startswith(_MAGIC) else _MAGIC + chunk
        head, _, rest = first_chunk.partition(BLANK_LINE)
        length_match = _VERSION.match(head) and _CONTENT_LENGTH.search(head)
        if not length_match:
            yield "no valid header", None, first_chunk
            continue
        if int(length_match[1]) > max_block_bytes:
            yield "too long", head.decode(errors="replace"), rest
            continue
        block_start = len(head) + len(BLANK_LINE)
        block_end = block_start + int(length_match[1])
        size = len(first_chunk)
        extra_chunks = []
        while size < block_end and (extra_chunk := next_chunk()) is not None:
            extra_chunks.append(extra_chunk)
            size += len(_RECORD_DELIMITER) + len(extra_chunk)
        record = _RECORD_DELIMITER.join([first_chunk, *extra_chunks])
        if size >= block_end and not record[block_end:].strip():
            yield None, head.decode(errors="replace"), record[block_start:block_end]
        else:
            pushback.extendleft(reversed(extra_chunks))
            yield "wrong length", head.decode(errors="replace"), rest
