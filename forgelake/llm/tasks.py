"""Utilities for running NumPy and Arrow code inside Spark tasks."""

import io
from collections.abc import Callable, Iterable
from pathlib import Path
from threading import Lock
from typing import Iterator
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from forgelake.llm.arrays import chunk_by_size
from forgelake.sources import files
from forgelake.sources.scratch import Scratch

SLICE_BYTES = 1 << 20

BATCH_BYTES = 2 << 20
"""Arrow batch size limit. Executors retain their largest batch buffers off-heap, and Spark defaults to 64 MB each."""

# Fixed overhead added to each row's text size, so that the byte limit also bounds the row count of a slice.
_ROW_BYTES = 128
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors as a zip in the shared scratch directory, and cap the Arrow batch size.

    The upload is skipped if the package was loaded from an archive (e.g. ``--py-files``), as executors already have it.
    A batch size that is already configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    with _ship_lock:
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not _PACKAGE_DIR.is_dir()
        ):
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        file_system, zip_path = files.resolve_hadoop_path(
            spark, Scratch(spark).path(f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip")
        )
        stream = file_system.create(zip_path)
        stream.write(zip_buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(
            file_system.makeQualified(zip_path).toUri().toString()
        )
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of up to ``max_bytes`` plus at most one more text. Texts are never split."""
    return chunk_by_size(_sizes(texts), max_bytes)


def rebatch_texts(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Regroup texts into batches of up to ``max_bytes`` plus at most one text, replacing nulls with empty strings."""
    pending, remaining_bytes = [], max_bytes
    for texts in batches:
        while len(texts):
            cumulative_bytes = np.cumsum(_sizes(texts))
            last_index = min(
                np.searchsorted(cumulative_bytes, remaining_bytes), len(texts) - 1
            )
            pending.append(texts[: last_index + 1].fill_null(""))
            texts = texts[last_index + 1 :]
            remaining_bytes = remaining_bytes - cumulative_bytes[last_index]
            if remaining_bytes <= 0:
                batch = pa.concat_arrays(pending)
                pending = []
                remaining_bytes = max_bytes
                yield batch
    if pending:
        yield pa.concat_arrays(pending)


def release_memory() -> None:
    """Release unused Arrow memory to the operating system, since later stages reuse the Python worker."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in size-bounded batches with nulls as empty strings."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, rebatch_texts(batches, max_bytes))
        release_memory()

    ship_package(spark)
    # Mark the UDF as nondeterministic so that Catalyst does not copy it into a later filter and evaluate it twice.
    return arrow_udf(map_batches, return_type).asNondeterministic()("text")


def _sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(_ROW_BYTES)
