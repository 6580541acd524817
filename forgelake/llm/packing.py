"""Build training sequences with power-of-two lengths, so that none needs padding or crosses a document boundary.

Implements Pouransari et al., "Dataset Decomposition" (2024): each document is split by the binary decomposition
of its length, and chunks of equal length form a bucket from which a trainer samples its batches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    col,
    lit,
    pmod,
    row_number,
    shiftleft,
    xxhash64,
)

from forgelake.llm.arrays import to_binary_array, sizes_to_offsets
from forgelake.llm.tasks import release_memory, ship_package, slice_by_bytes
from forgelake.llm.token_ids import WordEncoder

# A sequence id packs the bucket, a hash-based lane and the row number within that lane. Bit widths of the last two:
_LANE_BITS, _NUMBER_BITS = 24, 32

# Each distinct word is encoded once per slice, so larger slices save more work on repeated words.
_SLICE_BYTES = 3 << 20


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Convert documents to bucketed sequences by running ``decompose_documents``, then ``assign_length_buckets``."""
    return assign_length_buckets(
        decompose_documents(documents, tokenizer_file, end_id, max_length)
    )


def decompose_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the tokens into chunks with power-of-two lengths.

    Each document yields as many ``max_length`` chunks as fit, then one chunk per set bit of the remaining length,
    longest first. Output rows have ``doc_id``, the chunk's ``start`` and ``length``, the document's ``doc_tokens``,
    and ``ids`` as little-endian uint32 values. ``tokenizer_file`` is a ``tokenizers`` JSON file at any path that
    Spark can read.

    A null or empty text yields one chunk containing only ``end_id``. Duplicate rows and rows with a null id are
    processed like any other. Texts are never truncated, and memory use is proportional to their length; a very long
    word or a special token does not raise the cost of the rest of the text. Empty input produces no rows, and other
    columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        spark.read.text(tokenizer_file, wholetext=True).first().value
    )

    def decompose_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json.value)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                encoded = encoder.encode(batch["text"][row_slice].fill_null(""))
                yield _pieces(batch["doc_id"][row_slice], encoded, end_id, max_length)
        del encoder
        release_memory()

    texts = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        decompose_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_length_buckets(chunks: DataFrame) -> DataFrame:
    """Assign each chunk to its own sequence in a length bucket, where ``length == 2 ** bucket``.

    Adds ``bucket``, a unique ``sequence_id`` and the chunk's ``offset`` in the sequence, which is always 0. Sorting
    by id groups the sequences by bucket, in pseudorandom order within each. Ids are not consecutive and do not depend
    on the input partitioning. Each bucket is spread across all tasks, so large buckets do not cause skew.
    """
    bucket = bit_count(col("length") - 1)
    lane = pmod(xxhash64(*chunks.columns), lit(1 << _LANE_BITS))
    row_index = (
        row_number().over(Window.partitionBy("length", lane).orderBy(*chunks.columns))
        - 1
    )
    sequence_id = (
        shiftleft(shiftleft(bucket.cast("long"), _LANE_BITS) + lane, _NUMBER_BITS)
        + row_index
    )
    return chunks.withColumns(
        {"sequence_id": sequence_id, "offset": lit(0).cast("long"), "bucket": bucket}
    )


def _pieces(
    doc_ids: pa.Array, encoded: list[np.ndarray], end_id: int, max_length: int
) -> pa.RecordBatch:
    end_token = np.array([end_id], np.int32)
    ids = np.concatenate(
        [part for text_ids in encoded for part in (text_ids, end_token)]
    ).astype("<u4", copy=False)
    doc_tokens = np.array([len(text_ids) + 1 for text_ids in encoded])
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_tokens[:, None] // bucket_lengths
    chunk_counts[:, 1:] &= 1
    lengths = np.repeat(np.tile(bucket_lengths, len(encoded)), chunk_counts.ravel())
    doc_indices = np.repeat(np.arange(len(encoded)), chunk_counts.sum(axis=1))
    offsets = sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - sizes_to_offsets(doc_tokens)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(ids, offsets).cast(pa.binary()),
        }
    )
