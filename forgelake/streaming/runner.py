"""Sources and triggers shared by the streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forgelake.schemas import TableSpec
from forgelake.session import SHUFFLE_PARTITIONS, fixed_partitions
from forgelake.sources.scratch import Scratch
from forgelake.sources.warehouse import Warehouse

BYTES_PER_BATCH = 256 << 30
"""Maximum batch size when processing a backlog, which bounds the work repeated after a restart."""


def read_table_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they appear anywhere under ``folder``. Files must never be rewritten."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": bytes_per_batch}
    return spark.readStream.schema(spec.schema).options(**options).parquet(str(folder))


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int, Scratch], None],
    warehouse: Warehouse,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start the job ``name``, or resume it from its checkpoint in the warehouse.

    ``apply`` gets each batch's rows, its id, and scratch space that ends with the batch.
    """

    def process_with_scratch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            process_batch(batch_df, batch_id, scratch)

    writer = (
        stream_df.writeStream.foreachBatch(process_with_scratch)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .option("checkpointLocation", warehouse.checkpoint_location(name))
    )
    with _default_shuffle_partitions(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _default_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the session's shuffle partition count if it is unset. A query copies the value at startup."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS, fixed_partitions(spark))
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)
