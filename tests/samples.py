"""Builders for synthetic test events, rows and hourly archive files."""

import gzip
import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forgelake.schemas import EVENT_FACT, EVENT_RAW, TableSpec
from forgelake.sources.landing import Landing
from forgelake.sources.literals import create_literal_df

START = datetime(2024, 1, 1, tzinfo=UTC)


def at(hours: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return START + timedelta(hours=hours, **more)


def line(event_id, event_type: str | None = "WatchEvent", **overrides) -> str:
    """Build a JSON archive line that is valid unless ``overrides`` introduces invalid values."""
    event = {
        "id": str(event_id),
        "type": event_type,
        "created_at": "2024-01-01T00:10:00Z",
        "actor": {"id": 10, "login": "dev10"},
        "repo": {"id": 7, "name": "org7/repo7"},
    }
    return json.dumps(event | overrides)


def table(spark: SparkSession, spec: TableSpec, records: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of ``spec``, filling omitted columns with defaults.

    IDs count from 1, required timestamps are ``START``, and required counts and strings get placeholders.
    All other columns default to null.
    """
    defaults = dict.fromkeys(
        ["created_at", "parsed_at", "archive_hour", "ingested_at", "started_at"], START
    )
    defaults |= {
        "commit_count": 0,
        "event_count": 0,
        "inserted_count": 0,
        "archive_url": "",
        "raw_event": "{}",
    }
    filled_records = (
        {"id": n, "event_id": n} | defaults | record
        for n, record in enumerate(records, 1)
    )
    return create_literal_df(
        spark,
        [tuple(map(row.get, spec.columns)) for row in filled_records],
        spec.schema.toNullable(),
    )


def make_facts_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    return table(spark, EVENT_FACT, records)


def make_raw_df(spark: SparkSession, event_type: str, payloads: list) -> DataFrame:
    raw_events = [
        line(n, event_type, payload=payload) for n, payload in enumerate(payloads, 1)
    ]
    return table(
        spark,
        EVENT_RAW,
        [{"type": event_type, "raw_event": raw_event} for raw_event in raw_events],
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(record.values()) for record in records),
        key=lambda row: [(v is None, v) for v in row],
    )


def column(df: DataFrame, name: str, by: str) -> list:
    """Collect one column as a list, ordered by the ``by`` column."""
    return df.orderBy(by).toArrow()[name].to_pylist()


def corrupt_files(paths: Iterable[Path]) -> None:
    """Overwrite files with invalid content so that reading them as Parquet fails."""
    for path in paths:
        path.write_bytes(b"no longer a Parquet file")


@contextmanager
def files_listed(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns how many files Spark listed inside the block. Call it after the block exits."""
    counter = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    counts = [counter.getCount()]
    yield lambda: counts[1] - counts[0]
    counts.append(counter.getCount())


class LandingFolder(Landing):
    def __init__(self, spark: SparkSession, path: Path):
        super().__init__(spark, str(path))
        path.mkdir()

    def put(
        self, hour: str, lines: list[str], cut_bytes: int = 0, suffix: str = ".json.gz"
    ) -> None:
        content = gzip.compress("".join(f"{text}\n" for text in lines).encode())
        Path(self.folder, hour + suffix).write_bytes(
            content[: len(content) - cut_bytes]
        )
