"""Sample documents from a corpus to match a target distribution, such as the texts of a downstream task.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The corpus and target
are modeled by their counts of hashed word n-grams. A document's weight is the mean log ratio of its features, looked
up in one array, and Gumbel top-k selection samples without replacement. All values are fixed-point integers in
thousandths, so results do not depend on summation order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)

from forgelake.llm.arrays import sizes_to_offsets
from forgelake.llm.frames import broadcast_if_small, with_struct_fields
from forgelake.llm.hashed_ngrams import ngram_checksums
from forgelake.llm.selection import rank_first_k
from forgelake.llm.tasks import SLICE_BYTES, map_texts, rebatch_texts, ship_package
from forgelake.sources.scratch import materialize

SCALE = 1000

MAX_BUCKETS = 1 << 20
"""The driver collects one count per bucket and dataset, and one log ratio per bucket is sent to every task."""


@dataclass(frozen=True)
class ImportanceModel:
    """Hashed n-gram model whose ``gains`` hold each bucket's log ratio of target to corpus probability.

    A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A text's features
    are all its n-grams of 1 to ``max_words`` words, joined by one space. A feature's bucket is its CRC-32 modulo
    the number of buckets.
    """

    gains: tuple[int, ...]
    max_words: int = 2

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        target: DataFrame,
        buckets: int = 10_000,
        max_words: int = 2,
    ) -> Self:
        """Fit the model on feature counts over the full ``text`` of both datasets, with add-one smoothing.

        Null and empty texts have no features, duplicate rows are counted individually, and either dataset may be empty.
        """
        if not 0 < buckets <= MAX_BUCKETS or max_words < 1:
            raise ValueError(
                f"buckets must be from 1 to {MAX_BUCKETS}, and max_words positive"
            )

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(buckets, np.int64)
            for texts in rebatch_texts(
                (batch["text"] for batch in batches), SLICE_BYTES
            ):
                for checksums, _ in ngram_checksums(texts, max_words):
                    counts += np.bincount(checksums % buckets, minlength=buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        def compute_smoothed_counts(df: DataFrame) -> list[int]:
            ship_package(df.sparkSession)
            partial_counts_df = df.select("text").mapInArrow(
                count_features, "bucket long, count long"
            )
            counts = dict(partial_counts_df.groupBy("bucket").sum("count").collect())
            return [counts.get(bucket, 0) + 1 for bucket in range(buckets)]

        corpus_counts = compute_smoothed_counts(corpus)
        target_counts = compute_smoothed_counts(target)
        corpus_total = float(sum(corpus_counts))
        target_total = float(sum(target_counts))
        ratios = (
            target_count * corpus_total / (corpus_count * target_total)
            for corpus_count, target_count in zip(
                corpus_counts, target_counts, strict=True
            )
        )
        return cls(
            tuple(math.floor(SCALE * math.log(ratio)) for ratio in ratios), max_words
        )

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight``: the mean log ratio, rounded down, or 0 without features."""
        log_ratios = np.array(self.gains, np.int32)
        max_words = self.max_words

        def compute_weights(texts: pa.Array) -> pa.Array:
            ngram_counts, totals = [], 0
            for checksums, offsets in ngram_checksums(texts, max_words):
                ngram_counts.append(np.diff(offsets))
                totals += np.diff(
                    sizes_to_offsets(log_ratios.take(checksums % len(log_ratios)))[
                        offsets
                    ]
                )
            fields = [
                ngram_counts[0],
                sum(ngram_counts),
                totals // np.maximum(sum(ngram_counts), 1),
            ]
            return pa.StructArray.from_arrays(
                fields, ["n_words", "n_features", "weight"]
            )

        weights = map_texts(
            documents.sparkSession,
            compute_weights,
            "n_words long, n_features long, weight long",
        )
        return with_struct_fields(documents, weights)

    def draw(
        self, documents: DataFrame, percent: int, min_words: int = 1, seed: int = 0
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_features``, ``weight``, noisy ``score``, and ``rank`` if it is sampled.

        Of the rows with at least ``min_words`` words, the top ``percent`` by score are sampled, rounded down.
        The noise depends only on the ``seed`` and the id, so sampling is deterministic. Ties go to the smaller
        id. Duplicate rows are ranked individually and get consecutive ranks. A row with a null id has no score and
        is excluded from sampling. Empty input returns no rows, and other columns are ignored.
        """
        if not 0 <= percent <= 100:
            raise ValueError("percent must be from 0 to 100")
        weighted_df = self.weigh(
            documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
        )
        scored_df = weighted_df.drop("text").withColumn(
            "score", col("weight") + _gumbel_noise(seed)
        )
        sort_key = when(col("n_words") >= min_words, -col("score"))
        materialized_df = materialize(
            scored_df.withColumns(
                {"descent": sort_key, "row": monotonically_increasing_id()}
            )
        )
        sample_size = (
            percent * materialized_df.filter(isnotnull("descent")).count() // 100
        )
        ranked_df = rank_first_k(
            materialized_df, ["descent", "doc_id", "row"], sample_size
        )
        return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")

    def resample(
        self, documents: DataFrame, percent: int, min_words: int = 1, seed: int = 0
    ) -> DataFrame:
        """Return the documents whose ``doc_id`` is sampled, unchanged."""
        sampled_ids_df = (
            self.draw(documents, percent, min_words, seed)
            .filter(isnotnull("rank"))
            .select("doc_id")
        )
        sampled_df = documents.select("doc_id", struct("*").alias("row")).join(
            broadcast_if_small(sampled_ids_df), "doc_id", "semi"
        )
        return sampled_df.select("row.*")


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-SCALE * log(-log(uniform)))
