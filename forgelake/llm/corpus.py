"""Corpus reader and tokenizer settings. A corpus directory has one ``<table>.parquet`` file or directory per table."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forgelake.sources import files

TOKENIZER_NAME = "byte_bpe_50k.json"
RANKS_NAME = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(files.join_path(str(corpus_dir), f"{table_name}.parquet"))


def default_tokenizer_file(filename: str = TOKENIZER_NAME) -> str:
    """Return the URI of a vocabulary file in the local directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], filename).resolve().as_uri()
