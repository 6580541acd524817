"""Queries that apply the text operators to the full tables in a corpus directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_or,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from forgelake.llm import packing
from forgelake.llm.byte_pairs import BytePairCodec
from forgelake.llm.corpus import (
    END_OF_DOCUMENT,
    RANKS_NAME,
    default_tokenizer_file,
    read_table,
)
from forgelake.llm.decontamination import find_contamination
from forgelake.llm.filter_audit import audit_filters
from forgelake.llm.importance import ImportanceModel
from forgelake.llm.language_id import LanguageModel
from forgelake.llm.line_dedup import remove_repeated_lines
from forgelake.llm.near_duplicates import NearDuplicateDetector
from forgelake.llm.quality import QualityModel
from forgelake.llm.secret_scan import PATTERNS, scan_secrets
from forgelake.llm.text_filters import TextFilters
from forgelake.llm.top_k import quantize, top_k_search
from forgelake.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, filter_urls
from forgelake.sources.literals import create_literal_df

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

FILTER_LETTERS = {
    "A": "too_short",
    "B": "repetitive",
    "C": "shouting",
    "D": "has_symbol",
    "E": "is_copy",
}

# DuckDB reference queries that independently compute the same results, or the parts expressible in SQL.
_SQL_DIR = Path(__file__).with_name("sql")
NEAREST_VECTORS_SQL = (_SQL_DIR / "nearest_vectors.sql").read_text()
URL_RULINGS_SQL = (_SQL_DIR / "url_rulings.sql").read_text()
SECRET_COUNTS_SQL = (_SQL_DIR / "secret_counts.sql").read_text()
FILTER_INTERACTIONS_SQL = (_SQL_DIR / "filter_interactions.sql").read_text()
IMPORTANCE_SAMPLE_SQL = (_SQL_DIR / "importance_sample.sql").read_text()


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for every 100th one, quantized to steps of 1/1024."""
    weights = quantize(col("embedding"), 1024).alias("weights")
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", weights)
    return top_k_search(
        vectors,
        vectors.filter(col("vec_id") % 100 == 0).withColumnRenamed(
            "vec_id", "query_id"
        ),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to its host's reputation."""
    return filter_urls(
        read_table(spark, sf_dir, "pages"),
        create_literal_df(spark, URL_RULES, RULE_SCHEMA),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign each document chunk to a training sequence, replacing its token ids with a checksum."""
    documents = read_table(spark, sf_dir, "documents")
    chunks = packing.decompose_documents(
        documents, tokenizer_file or default_tokenizer_file(), END_OF_DOCUMENT
    )
    checksums = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_length_buckets(checksums)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% that are not ``held_out``."""
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    model = LanguageModel.fit(documents.filter(~col("held_out")))
    return model.identify(documents).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report each match's item, location and similarity."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_matches"),
        to_json("matches").alias("matches"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on labels that are not ``held_out``."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = QualityModel.fit(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.7).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts that share at least 80% of their word bigrams."""
    return NearDuplicateDetector(shingle_words=2).group(
        read_table(spark, sf_dir, "documents")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, and report the removed runs."""
    n_removed_lines = aggregate(
        "removed_runs.length", lit(0).cast("long"), lambda total, length: total + length
    )
    return remove_repeated_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "text",
        n_removed_lines.alias("n_removed_lines"),
        to_json("removed_runs").alias("removed_runs"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the pattern-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    pattern_kinds = [pattern.kind for pattern in PATTERNS]
    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def byte_pair_digests(
    spark: SparkSession, sf_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    codec = BytePairCodec.load(spark, ranks_file or default_tokenizer_file(RANKS_NAME))
    return codec.round_trip(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per source, the documents removed and labels lost by each of five text filters in all 120 orderings."""
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "part", coalesce("source", lit(""))
    )
    label_aggs = bool_or(col("quality") == 1).alias("good"), bool_or(
        col("toxic") == 1
    ).alias("toxic")
    labels = read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    filter_results = (
        TextFilters().judge(documents, keep=["part"]).join(labels, "doc_id", "left")
    )
    return audit_filters(
        filter_results,
        FILTER_LETTERS,
        "part",
        losses={"good_lost": "good", "toxic_lost": "toxic"},
    )


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts, and rank those selected for a 25% sample."""
    documents = read_table(spark, sf_dir, "documents")
    model = ImportanceModel.fit(documents, read_table(spark, sf_dir, "benchmark"))
    return model.draw(documents, percent=25, min_words=20, seed=7)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
