"""Synthetic documents for testing the text operators."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forgelake.sources.literals import create_literal_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "_work",
    "bucket",
    "component",
    "host",
    "length",
    "line",
    "rank",
    "score",
    "start",
    "version",
)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def make_documents_df(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_clashing_columns(
        create_literal_df(spark, records, "doc_id long, text string")
    )


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi nu pe ra si to vu ze"
) -> list[str]:
    return ["".join(rng.choices(syllables.split(), k=4)) for _ in range(count)]


def generate_text(rng: random.Random, count: int, **options: str) -> str:
    return " ".join(words(rng, count, **options))


def connect_to_corpus(folder: str):
    """Return a DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def write_edge_case_corpus(folder: Path) -> str:
    """Write documents, labels and benchmark items with many duplicates and nulls in every nullable column."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "ÉCOLE İx $5\u00a0😀 " * 9,
        "A B " * 150,
        *(generate_text(rng, 12 * n) for n in range(25)),
    ]
    ids = list(range(-9, 70))
    sources = [None, "", "web"]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": rng.choices(texts, k=79),
            "source": rng.choices(sources, k=79),
        },
        "labels": {
            "doc_id": ids[::2],
            **{name: rng.choices([0, 1, None], k=40) for name in ("quality", "toxic")},
        },
        "benchmark": {
            "item_id": [None, 1, 1, 2],
            "text": [texts[8], texts[9], texts[9], None],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def uses_python_workers(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
