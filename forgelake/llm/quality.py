"""Document quality classifier: a small MLP over word vectors trained on the full corpus and pooled per document."""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from forgelake.llm.arrays import from_list_array, matrix_to_list_array
from forgelake.llm.network import MLPClassifier
from forgelake.llm.tasks import map_texts
from forgelake.llm.word_vectors import WordVectors


@dataclass(frozen=True)
class QualityModel:
    words: Broadcast[WordVectors]
    network: MLPClassifier

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_labelled_rows: int = 20_000
    ) -> Self:
        """Train word vectors on all ``documents``, and the classifier on at most ``max_labelled_rows`` of them.

        ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1; rows are sampled by a hash of the id. Labels with a
        null in either column or no matching document are ignored. Multiple labels for one id are averaged, and
        documents are deduplicated. With no labels, or only one class, all scores are equal.
        """
        spark = documents.sparkSession
        texts = documents.select("doc_id", "text")
        vectors = spark.sparkContext.broadcast(WordVectors.learn(texts))
        sample_key = xxhash64("doc_id")
        targets = (
            labels.groupBy("doc_id")
            .agg(avg(col("quality").cast("double")).alias("target"))
            .dropna()
        )
        sampled_targets = (
            targets.join(texts, "doc_id", "left_semi")
            .orderBy(sample_key)
            .limit(max_labelled_rows)
        )
        features = map_texts(
            spark,
            lambda batch: matrix_to_list_array(vectors.value.pool(batch)),
            "array<float>",
        )
        sample = (
            texts.join(broadcast(sampled_targets), "doc_id")
            .select(
                xxhash64("doc_id", "text").alias("draw"),
                "target",
                features.alias("features"),
            )
            .dropDuplicates(["draw"])
            .orderBy("draw")
            .limit(max_labelled_rows)
            .toArrow()
        )
        feature_matrix = from_list_array(sample["features"])[0].reshape(
            len(sample), vectors.value.pooled_width
        )
        return cls(
            vectors, MLPClassifier.fit(feature_matrix, sample["target"].to_numpy())
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, using the full ``text`` as the only input.

        Null text is treated as empty. Identical texts get identical scores, and all rows are kept, even duplicates.
        """
        vectors, network = self.words, self.network

        def score_batch(texts: pa.Array) -> pa.Array:
            # Round for determinism: the last digits of a matrix product depend on the other rows in the batch.
            return pa.array(network.probabilities(vectors.value.pool(texts)).round(9))

        return documents.withColumn(
            "score", map_texts(documents.sparkSession, score_batch, "double")
        )
