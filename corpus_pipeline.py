"""Build training sequences from raw documents: language filtering, line and document dedup, decontamination, packing.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Every stage except the last preserves its input columns, including extra ones, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from forgelake.llm.corpus import END_OF_DOCUMENT, default_tokenizer_file, read_table
from forgelake.llm.decontamination import decontaminate, drop_residual_contamination
from forgelake.llm.language_id import LanguageModel
from forgelake.llm.line_dedup import deduplicate_lines
from forgelake.llm.near_duplicates import NearDuplicateDetector
from forgelake.llm.packing import pack_documents
from forgelake.session import build_session
from forgelake.sources.scratch import IterationState


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and drop documents unlikely to be in any of those languages.

    Null texts, texts without letters and texts tied between two languages are dropped. Texts are never truncated,
    and duplicate rows are kept or dropped together. With no training examples, all texts containing a letter are kept.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line spans, drop documents left empty as a result, and recompute ``n_chars`` if present.

    The first occurrence is kept, ordered by id with nulls last. Null and empty texts pass through unchanged, texts
    are scanned in full, and identical rows count as one document.
    """
    deduped_df = deduplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, and deduplicate identical rows.

    Texts are compared in full. Null texts and texts without words never match, and rows with null ids are kept.
    """
    return NearDuplicateDetector().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, a passage from one, or a residual fragment of either.

    Line deduplication may have truncated a match, so each document's original text is also checked.
    Null and empty texts are kept, texts are scanned in full, and duplicate rows are kept or dropped together.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return drop_residual_contamination(
        decontaminate(docs, benchmark_df),
        read_table(spark, sf_dir, "documents"),
        benchmark_df,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row of token ``ids`` per training sequence.

    A null or empty text yields only the end-of-document token, long texts span as many sequences as needed, and
    duplicate rows are packed once per occurrence.
    """
    return pack_documents(docs, default_tokenizer_file(), END_OF_DOCUMENT)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is checkpointed to the shared folder, replacing the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        docs = state.save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the sequences, with one subfolder per length"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.partitionBy(
        "length"
    ).parquet(args.output)


if __name__ == "__main__":
    main()
