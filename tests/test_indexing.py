"""Tests that the audit detects ids in externally written files and reindexing makes them visible to all jobs."""

from datetime import date
from pathlib import Path

import pytest

from forgelake.cli import main
from forgelake.jobs.indexing import audit_indexes, reindex
from forgelake.schemas import EVENT_FACT
from forgelake.sources.day_index import RANGES_PER_DAY
from tests.samples import at, make_facts_df, rows, corrupt_files


def make_facts_for_day(spark, day, *ids):
    return make_facts_df(
        spark, [{"id": event_id, "created_at": at(days=day)} for event_id in ids]
    )


def append_unindexed_facts(stored_table, day, *ids):
    make_facts_for_day(stored_table.spark, day, *ids).write.mode("append").parquet(
        f"{stored_table.path}/event_date={at(days=day).date()}"
    )


@pytest.fixture
def stored(spark, warehouse):
    fact_table = warehouse.table(EVENT_FACT)
    fact_table.append(
        make_facts_for_day(spark, 0, 100, 199).union(
            make_facts_for_day(spark, 1, 200, 299)
        )
    )
    return fact_table


def test_audit_reports_unindexed_ids_and_reindex_prevents_duplicates(
    spark, warehouse, stored
):
    warehouse.bookmark("job", [EVENT_FACT]).advance()
    append_unindexed_facts(stored, 0, 150, 500, 501)
    assert rows(audit_indexes(warehouse)) == [
        ("event_fact", "2024-01-01", 5, 2),
        ("event_fact", "2024-01-02", 2, 0),
    ]

    assert reindex(warehouse, [EVENT_FACT], [date(2024, 1, 1), date(2030, 1, 1)]) == {
        "event_fact": ["2024-01-01"]
    }
    assert rows(audit_indexes(warehouse), "missed_count") == [(0,), (0,)]
    assert warehouse.bookmark("job", [EVENT_FACT]).changed_days(EVENT_FACT) == {
        "2024-01-01"
    }
    stored.insert_missing(make_facts_for_day(spark, 5, 500, 502))
    assert rows(stored.read().filter("id >= 500"), "id") == [(500,), (501,), (502,)]


def test_reindex_narrows_stale_ranges_without_reading_other_partitions(spark, stored):
    stored.upsert(make_facts_for_day(spark, 1, 199))
    assert stored.index.days_with([(199, 199)]) == ["2024-01-01", "2024-01-02"]
    corrupt_files(Path(stored.path, "event_date=2024-01-02").glob("*.parquet"))
    stored.reindex(["2024-01-01"])
    assert stored.index.days_with([(199, 199)]) == ["2024-01-02"]


def test_recover_indexes_external_partition_within_range_limit_and_updates_catalog(
    spark, stored
):
    table_name = stored.catalog_tables.create("default", stored.partitions())
    ids = [block << 24 for block in range(1, 3 * RANGES_PER_DAY)]
    append_unindexed_facts(stored, 7, *ids)
    stored.recover()
    assert len(stored.index.days()["2024-01-08"].ranges) == RANGES_PER_DAY
    assert rows(spark.table(table_name).filter("event_date = '2024-01-08'"), "id") == [
        (event_id,) for event_id in ids
    ]


def test_cli_checks_reindexes_and_traces_restored_file(
    spark, warehouse, stored, capsys
):
    def run_cli(command, *args):
        return main([command, warehouse.root, *args], spark), capsys.readouterr().out

    append_unindexed_facts(stored, 1, 7)
    assert run_cli("check") == (
        1,
        "event_fact: the index misses 1 ids of 2024-01-02; run reindex\n",
    )
    assert "event_fact: 2 days surveyed" in run_cli("reindex")[1]
    exit_code, output = run_cli("trace", "--ids", "7", "8")
    assert exit_code == 0 and "|7  |loaded " in output and "|8  |unknown" in output
