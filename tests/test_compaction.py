"""Tests that compaction reduces the file count, preserves rows and recovers from a crash at any step."""

import random
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from forgelake.jobs import views
from forgelake.jobs.backfill import backfill
from forgelake.jobs.compaction import compact
from forgelake.jobs.evolve import EXTENDED_FACT
from forgelake.jobs.ingest import find_retryable_hours, ingest
from forgelake.operators.manifest import HourSelection
from forgelake.schemas import EVENT_FACT, EVENT_RAW, FORK, INGEST_LOG, WATCH
from forgelake.sources.table import StoredTable
from tests.samples import at, line, rows, table

SECOND_DAY = date(2024, 1, 2)


def list_data_files(warehouse, pattern):
    return set(Path(warehouse.root).glob(f"{pattern}/**/*.parquet"))


@pytest.fixture
def fragmented(spark, warehouse):
    """Write two daily fact partitions with two files each. Only the later files use the extended schema."""
    for batch_index, spec in enumerate([EVENT_FACT, EXTENDED_FACT]):
        records = [
            {
                "id": 10 * batch_index + day,
                "created_at": at(days=day),
                "repo_owner": "added",
            }
            for day in (0, 1)
        ]
        warehouse.table(spec).append(table(spark, spec, records))
    return rows(warehouse.read(EXTENDED_FACT))


def test_compaction_merges_past_partitions_preserves_columns_and_is_idempotent(
    warehouse, fragmented
):
    second_day_files = list_data_files(warehouse, "event_fact/*-02")
    warehouse.bookmark("job", [EVENT_FACT]).advance()
    assert compact(warehouse, SECOND_DAY) == {
        "event_raw": [],
        "event_fact": ["2024-01-01"],
    }
    assert (
        len(list_data_files(warehouse, "event_fact/*-01")) == 1
        and list_data_files(warehouse, "event_fact/*-02") == second_day_files
    )
    assert rows(warehouse.read(EXTENDED_FACT)) == fragmented
    assert not warehouse.bookmark("job", [EVENT_FACT]).changed_days(EVENT_FACT)

    compacted_files = list_data_files(warehouse, "*")
    assert compact(warehouse, SECOND_DAY) == {"event_raw": [], "event_fact": []}
    assert (
        list_data_files(warehouse, "*") == compacted_files and len(compacted_files) == 3
    )


def test_large_partition_is_split_into_files_near_target_size(spark, warehouse):
    rng, target_bytes = random.Random(1), 60_000
    records = [{"actor_login": rng.randbytes(100).hex()} for _ in range(1000)]
    partition_dir = Path(warehouse.root, "event_fact", "event_date=2024-01-01")
    table(spark, EVENT_FACT, records).write.option("maxRecordsPerFile", 20).parquet(
        str(partition_dir)
    )
    rows_before = rows(warehouse.read(EVENT_FACT))
    compact(warehouse, SECOND_DAY, [EVENT_FACT], target_bytes)
    sizes = [path.stat().st_size for path in partition_dir.glob("*.parquet")]
    assert (
        len(sizes) > 2
        and max(sizes) < 1.2 * target_bytes
        and sum(sizes) >= len(sizes) * target_bytes / 2
    )
    assert rows(warehouse.read(EVENT_FACT)) == rows_before
    assert compact(warehouse, SECOND_DAY, [EVENT_FACT], target_bytes) == {
        "event_fact": []
    }


@pytest.mark.parametrize(
    "fault",
    [
        lambda df: df.filter("id > 0"),
        lambda df: df.withColumns(
            {"repo_owner": col("language"), "language": col("repo_owner")}
        ),
    ],
)
def test_original_files_are_kept_when_verification_fails(
    warehouse, fragmented, monkeypatch, fault
):
    original_rearrange = StoredTable.rearrange
    files_before = list_data_files(warehouse, "*")
    monkeypatch.setattr(
        StoredTable,
        "rearrange",
        lambda self, df, verify: original_rearrange(self, fault(df), verify),
    )
    with pytest.raises(RuntimeError, match=r"differ on \['2024-01-01'\]"):
        compact(warehouse, SECOND_DAY)
    assert list_data_files(warehouse, "*") == files_before


@pytest.mark.parametrize(
    ("step", "drops_old_files"), [("_commit", False), ("_publish", True)]
)
def test_restart_after_crash_does_not_lose_or_duplicate_rows(
    warehouse, fragmented, monkeypatch, step, drops_old_files
):
    def simulate_crash(stored_table, *_, **__):
        if drops_old_files:
            shutil.rmtree(Path(stored_table.path, "event_date=2024-01-01"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, step, simulate_crash)
        compact(warehouse, SECOND_DAY)
    compact(warehouse, SECOND_DAY)
    assert (
        rows(warehouse.read(EXTENDED_FACT)) == fragmented
        and len(list_data_files(warehouse, "event_fact/*-01")) == 1
    )


def test_ingest_backfill_and_views_work_after_compaction(spark, warehouse, landing):
    views.publish_views(warehouse, at(5))
    # The last hour contains a deliberately malformed line.
    for hour, lines in enumerate(
        [[line(1), line(2, None)], [line(3), line(4, None), line(5, FORK)], ["{cut"]]
    ):
        landing.put(f"2024-01-01-{hour}", lines)
    for hours in ([at(0)], [at(1), at(2)]):
        ingest(warehouse, landing, HourSelection(hours))
    rows_before = [
        rows(warehouse.read(spec)) for spec in (EVENT_RAW, EVENT_FACT, INGEST_LOG)
    ]
    fork_files = list_data_files(warehouse, f"event_raw/*/type_key={FORK}*")

    compact(warehouse, SECOND_DAY, days_per_wave=1)
    assert [
        rows(warehouse.read(spec)) for spec in (EVENT_RAW, EVENT_FACT, INGEST_LOG)
    ] == rows_before
    assert len(
        list_data_files(warehouse, "event_raw/*=2024*")
    ) == 3 and fork_files < list_data_files(warehouse, "event_raw")
    assert (
        len(list_data_files(warehouse, "ingest_log")) == 1
        and find_retryable_hours(warehouse, landing) == []
    )

    landing.put("2024-01-01-2", [line(1), line(6)])
    ingest(warehouse, landing, HourSelection(retry_failed=True))
    log_rows = rows(spark.table("v_ingest_hourly_status"), "status", "inserted_count")
    assert log_rows == [("success", 1), ("success", 2), ("success", 3)]
    assert rows(spark.table("v_today_event_summary"), "today_event_count") == [(6,)]
    assert rows(backfill(warehouse, [WATCH])) == [(WATCH, 3, 3, 0, 3)]


def test_rejects_invalid_arguments_and_raw_table_with_followers(warehouse):
    warehouse.add_follower("daily_kpis")
    for tables, target_bytes, expected_error in [
        ([INGEST_LOG], 1, "by day"),
        ([], 0, "positive"),
        ([EVENT_RAW], 1, "daily_kpis"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            compact(warehouse, SECOND_DAY, tables, target_bytes)
