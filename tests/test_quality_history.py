"""Tests that stored data quality metrics match a full recompute and refresh only for changed days."""

import shutil
from pathlib import Path

import pytest

from forgelake.jobs import quality_history as history
from forgelake.jobs.quality_history import Recount, refresh_quality
from forgelake.operators import quality
from forgelake.schemas import (
    CORE_TABLES,
    DETAIL_TABLES,
    EVENT_FACT,
    EVENT_RAW,
    FORK,
    WATCH,
    WATCH_DETAIL,
)
from forgelake.sources.day_index import Bookmark
from forgelake.sources.snapshot import Snapshot
from forgelake.sources.working_copy import WorkingCopy
from tests.samples import at, make_facts_df, rows, corrupt_files, table


def assert_matches_full_recompute(warehouse, current=False):
    events_df = warehouse.read(EVENT_FACT)
    detail_dfs = {spec: warehouse.read(spec) for spec in DETAIL_TABLES.values()}
    expected_reports = {
        "event_hourly_quality": quality.event_hourly_quality(events_df),
        "event_field_null_rate": quality.event_field_null_rate(events_df),
        "event_detail_parse_coverage": quality.event_detail_parse_coverage(
            warehouse.read(EVENT_RAW), detail_dfs
        ),
    }
    for name, expected_df in expected_reports.items():
        report_df = history.STORED_REPORTS[name](warehouse, current)
        assert current or all("_figures/" in path for path in report_df.inputFiles())
        assert (
            report_df.dtypes == expected_df.dtypes
            and report_df.toArrow().to_pylist() == expected_df.toArrow().to_pylist()
        )


def get_check_results(warehouse, *check_names):
    metrics = rows(history.daily_history(warehouse))
    return [
        (day.day, name, total, missing)
        for day, name, total, missing in metrics
        if name in check_names
    ]


def make_event(event_id, day, archive_day=None, **overrides):
    timestamps = {
        "created_at": at(days=day),
        "archive_hour": at(days=day if archive_day is None else archive_day),
    }
    return (
        {"id": event_id, "event_id": event_id, "type": WATCH} | timestamps | overrides
    )


@pytest.fixture
def store(spark, warehouse):
    def append(spec, *records):
        warehouse.table(spec).append(table(spark, spec, list(records)))

    return append


def test_stored_snapshot_reports_match_full_recompute(spark, folder):
    warehouse = WorkingCopy(Snapshot(spark, folder), CORE_TABLES[1:], in_place=())
    refresh_quality(warehouse, days_per_wave=10)
    assert_matches_full_recompute(warehouse)


def test_empty_warehouse_has_zero_rates_and_no_history(warehouse):
    assert (
        refresh_quality(warehouse) == Recount([], [])
        and rows(history.daily_history(warehouse)) == []
    )
    assert_matches_full_recompute(warehouse)


def test_refresh_reads_and_rewrites_only_changed_partitions(warehouse, store):
    events = [
        make_event(1, 0, language=""),
        make_event(2, 0, type=FORK),
        make_event(100, 1),
        make_event(200, 2, language="Go"),
    ]
    store(EVENT_RAW, *events)
    store(EVENT_FACT, *events)
    store(WATCH_DETAIL, make_event(1, 0), make_event(2, 0))
    refresh_quality(warehouse)
    first_day_metrics = [
        (1, "fork_detail", 1, 1),
        (1, "language", 2, 1),
        (1, "watch_detail", 1, 0),
    ]
    assert (
        get_check_results(warehouse, "language", "watch_detail", "fork_detail")[:3]
        == first_day_metrics
    )
    assert refresh_quality(warehouse) == Recount([], [])

    first_day_files = set(Path(warehouse.root).glob("*/*=2024-01-01/**/*.parquet"))
    corrupt_files(path for path in first_day_files if "_figures" not in str(path))
    late_event = make_event(101, 1, archive_day=9)
    store(EVENT_RAW, late_event)
    store(EVENT_FACT, late_event)
    assert refresh_quality(warehouse) == Recount(["2024-01-02"], ["2024-01-10"])

    store(WATCH_DETAIL, make_event(200, day=30))
    assert refresh_quality(warehouse) == Recount([], ["2024-01-03"])
    later_day_metrics = [
        (2, "language", 2, 2),
        (2, "watch_detail", 2, 2),
        (3, "language", 1, 0),
        (3, "watch_detail", 1, 0),
    ]
    assert (
        get_check_results(warehouse, "language", "watch_detail", "fork_detail")
        == first_day_metrics + later_day_metrics
    )
    assert (
        set(Path(warehouse.root).glob("*/*=2024-01-01/**/*.parquet")) == first_day_files
    )


def test_current_reports_recompute_only_changed_partitions_without_writing(
    warehouse, store
):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in Path(warehouse.root).rglob("*")
        }

    events = [
        make_event(1, 0),
        make_event(100, 1),
        make_event(200, 2, language="Go"),
        make_event(300, 3),
    ]
    store(EVENT_RAW, *events)
    store(EVENT_FACT, *events)
    assert_matches_full_recompute(warehouse, current=True)
    refresh_quality(warehouse)
    store(EVENT_FACT, make_event(101, 1, language="C"))
    store(WATCH_DETAIL, make_event(200, 2))
    shutil.rmtree(Path(warehouse.root, "event_raw", "archive_date=2024-01-04"))

    mtimes_before = get_file_mtimes()
    report_df = history.daily_history(warehouse, current=True)
    source_files = [path for path in report_df.inputFiles() if "_figures/" not in path]
    assert len(source_files) == 4 and not any(
        day in path for path in source_files for day in ("2024-01-01", "2024-01-04")
    )
    assert_matches_full_recompute(warehouse, current=True)
    current_rows = rows(report_df)
    assert get_file_mtimes() == mtimes_before and current_rows != rows(
        history.daily_history(warehouse)
    )
    refresh_quality(warehouse)
    assert current_rows == rows(history.daily_history(warehouse))


def test_metrics_reflect_moved_and_purged_rows_without_double_counting_on_retry(
    spark, warehouse, store, monkeypatch
):
    store(EVENT_RAW, make_event(1, 0), make_event(2, 1))
    store(EVENT_FACT, make_event(1, 0), make_event(2, 1))
    refresh_quality(warehouse)
    warehouse.table(EVENT_FACT).upsert(
        make_facts_df(spark, [make_event(1, 1, language="C")])
    )
    shutil.rmtree(Path(warehouse.root, "event_raw", "archive_date=2024-01-02"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Bookmark, "advance", lambda _: 1 / 0)
        refresh_quality(warehouse)
    assert refresh_quality(warehouse) == Recount(
        ["2024-01-01", "2024-01-02"], ["2024-01-02"]
    )
    assert get_check_results(warehouse, "language", "watch_detail") == [
        (1, "watch_detail", 1, 1),
        (2, "language", 2, 1),
    ]
    assert_matches_full_recompute(warehouse)
