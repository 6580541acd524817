"""Scheduled runs: each replays only the changed hours, and the combined result matches a full backfill."""

import os
from pathlib import Path

import pytest

from forgelake.jobs import schedule
from forgelake.jobs.backfill import backfill
from forgelake.jobs.repair import repair_facts
from forgelake.schemas import (
    DETAIL_TABLES,
    EVENT_FACT,
    EVENT_RAW,
    REFUSED_EVENTS,
    REPLAYED_HOURS,
    WATCH,
    WATCH_DETAIL,
)
from forgelake.sources.day_index import Bookmark
from forgelake.sources.journal import Journal
from forgelake.sources.table import StoredTable
from forgelake.sources.warehouse import Warehouse
from tests.samples import at, make_facts_df, line, rows, corrupt_files, table

METRIC_COLUMNS = ("archive_hour", "raw_count", "inserted", "updated", "refused")


@pytest.fixture
def run(spark, warehouse, landing):
    """Return a function that runs one scheduled load with no in-memory state from earlier runs."""

    def run_at(as_of=None):
        return rows(
            schedule.run_scheduled_load(
                Warehouse(spark, warehouse.root), landing, as_of
            ).to_frame(spark),
            *METRIC_COLUMNS,
        )

    return run_at


def make_raw_record(event_id, days, event_type=WATCH):
    event_time = at(days=days)
    raw_json = line(event_id, event_type, created_at=event_time.isoformat())
    return {
        "id": event_id,
        "type": event_type,
        "archive_hour": event_time,
        "created_at": event_time,
        "raw_event": raw_json,
    }


def test_runs_replay_new_hours_late_hours_and_hours_with_new_facts(
    spark, warehouse, landing, run
):
    history = [
        make_raw_record(1, -300),
        make_raw_record(100, -200),
        make_raw_record(101, -200),
        make_raw_record(102, -200, "MemberEvent"),
    ]
    warehouse.table(EVENT_RAW).append(table(spark, EVENT_RAW, history))
    warehouse.table(EVENT_FACT).append(make_facts_df(spark, history[:2]))
    assert run() == [(at(days=-300), 1, 1, 0, 0), (at(days=-200), 3, 1, 0, 1)]
    assert run() == []

    oldest_files = {
        path: path.read_bytes()
        for path in Path(warehouse.root).glob("*/*=2023-03-07/**/*.parquet")
    }
    assert len(oldest_files) == 3
    corrupt_files(oldest_files)
    landing.put(
        "2024-01-01-0", [line(500), line(101, created_at=at(days=-200).isoformat())]
    )
    landing.put("2020-05-05-5", [line(50, created_at="2020-05-05T05:00:00Z")])
    assert run() == [
        (at(5, days=-1336), 1, 1, 0, 0),
        (at(days=-200), 3, 1, 1, 0),
        (at(0), 1, 1, 0, 0),
    ]
    assert run() == [] and rows(warehouse.read(REFUSED_EVENTS)) == []
    for path, content in oldest_files.items():
        path.write_bytes(content)

    repair_facts(warehouse)
    assert run() == [(at(days=-200), 3, 0, 2, 0)]
    assert rows(warehouse.read(REPLAYED_HOURS), "raw_count", "fact_count") == [
        (1, 1),
        (1, 1),
        (1, 1),
        (3, 3),
    ]
    incremental_rows = rows(warehouse.read(WATCH_DETAIL).drop("parsed_at"))
    backfill(warehouse, [WATCH])
    assert (
        rows(warehouse.read(WATCH_DETAIL).drop("parsed_at")) == incremental_rows
        and len(incremental_rows) == 5
    )


def test_run_defers_files_landed_after_cutoff_and_skips_failed_hours(
    warehouse, landing, run
):
    # The line for hour 1 is deliberately malformed.
    for hour, text in enumerate([line(1), "{cut", line(2)]):
        landing.put(f"2024-01-01-{hour}", [text])
        os.utime(
            Path(landing.folder, f"2024-01-01-{hour}.json.gz"),
            (at(hour + 1).timestamp(),) * 2,
        )
    assert run(at(0)) == []
    assert run(at(2)) == [(at(0), 1, 1, 0, 0)]
    assert run(at(3)) == [(at(2), 1, 1, 0, 0)]


@pytest.mark.parametrize("job", [schedule.replay_due, backfill])
def test_replay_scans_fact_table_once_for_all_event_types(
    spark, warehouse, monkeypatch, job
):
    history = [
        make_raw_record(n, 0, event_type)
        for n, event_type in enumerate([*DETAIL_TABLES, WATCH])
    ]
    warehouse.table(EVENT_RAW).append(table(spark, EVENT_RAW, history))
    warehouse.table(EVENT_FACT).append(make_facts_df(spark, history[:-1]))
    scanned_specs = []
    original_near = StoredTable.near

    def record_scan(stored_table, ranges):
        scanned_specs.append(stored_table.spec)
        return original_near(stored_table, ranges)

    monkeypatch.setattr(StoredTable, "near", record_scan)
    job(warehouse)
    assert scanned_specs.count(EVENT_FACT) == 1
    assert [
        rows(warehouse.read(spec), "event_id") for spec in DETAIL_TABLES.values()
    ] == [[(n,)] for n in range(5)]
    assert rows(warehouse.read(REFUSED_EVENTS), "event_id", "reason") == [
        (5, "missing_fact")
    ]


@pytest.mark.parametrize(
    ("owner", "step", "spec", "left_to_do"),
    [
        (StoredTable, "append", EVENT_FACT, [(at(0), 2, 2, 0, 0)]),
        (StoredTable, "_publish", WATCH_DETAIL, [(at(0), 2, 0, 2, 0)]),
        (Journal, "append", REPLAYED_HOURS, [(at(0), 2, 0, 2, 0)]),
        (Bookmark, "advance", None, []),
    ],
)
def test_next_run_completes_interrupted_run(
    warehouse, landing, run, monkeypatch, owner, step, spec, left_to_do
):
    original = getattr(owner, step)

    def interrupt_step(target, *args):
        if getattr(target, "spec", None) is spec:
            raise KeyboardInterrupt
        original(target, *args)

    landing.put("2024-01-01-0", [line(1), line(2)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(owner, step, interrupt_step)
        run()
    assert run() == left_to_do
    assert rows(warehouse.read(WATCH_DETAIL), "event_id") == [(1,), (2,)]
