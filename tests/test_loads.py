"""Tests for incremental loads on top of a snapshot. The malformed line and truncated landing file are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forgelake.jobs.ingest import ingest
from forgelake.operators.manifest import HourSelection
from forgelake.plans import loads
from forgelake.schemas import (
    CORE_TABLES,
    EVENT_FACT,
    EVENT_RAW,
    FORK,
    INGEST_LOG,
    WATCH,
)
from forgelake.sources.snapshot import Snapshot
from forgelake.sources.working_copy import WorkingCopy
from tests.samples import LandingFolder, at, line, rows, table

DONE = (at(0), "success", 0, 0, 0)
CUT_OFF = (at(3), "failed", 0, 0, 0)
SPOILED = (at(2), "failed", 1, 0, 0)
RETRIED_OUTCOME = (at(1), "success", 2, 2, 1)


def get_outcomes(log_df):
    return rows(log_df.drop("error_message"))


def describe_after_load(describe_fn, snapshot, landing):
    warehouse = WorkingCopy(snapshot, loads.LOAD_TABLES)
    ingest(warehouse, landing, HourSelection([at(1)]))
    return describe_fn(warehouse)


def forks_by_stage(snapshot, landing):
    metrics_df = loads.serve_views(snapshot, landing, at(0), at(3), at(4))
    assert metrics_df.count() == 54
    return rows(
        metrics_df.filter(
            "view_name in ('v_forked_repos_24h', 'v_today_event_summary')"
        ).drop("view_name")
    )


# Maps each case name to a load function taking (snapshot, landing) and its expected rows.
CASES = {
    "landed_lines": (
        lambda _, landing: rows(loads.landed_lines(landing), "archive_hour", "line_no"),
        [(at(0), 1), (at(1), 1), (at(1), 3), (at(2), 1), (at(2), 2)],
    ),
    "load_range": (
        lambda *args: get_outcomes(loads.load_range(*args, at(0), at(3))),
        [DONE, RETRIED_OUTCOME, SPOILED, CUT_OFF],
    ),
    "load_last_hours": (
        lambda *args: rows(loads.load_last_hours(*args, 2, at(2.5)), "id"),
        [(2,), (3,)],
    ),
    "retry_failed_hours": (
        lambda *args: get_outcomes(loads.retry_failed_hours(*args)),
        [RETRIED_OUTCOME],
    ),
    "reload_hours": (
        lambda *args: get_outcomes(loads.reload_hours(*args, [at(0)])),
        [(at(0), "success", 1, 0, 1)],
    ),
    "reload_no_hours": (lambda *args: get_outcomes(loads.reload_hours(*args, [])), []),
    "load_with_quarantine": (
        lambda *args: rows(
            loads.load_with_quarantine(*args),
            "archive_hour",
            "rejected_count",
            "inserted_count",
        ),
        [(at(0), 0, 0), (at(1), 0, 2), (at(2), 1, 1)],
    ),
    "load_and_rank": (
        lambda *args: rows(loads.load_and_rank(*args, at(4)), "repo_id", "event_count"),
        [(7, 3)],
    ),
    "build_details": (
        lambda snapshot, landing: rows(
            loads.build_details(WorkingCopy(snapshot), landing), "event_id", "type"
        ),
        [(1, WATCH), (2, WATCH), (3, FORK)],
    ),
    "gained_events": (
        lambda *args: rows(
            describe_after_load(loads.gained_events, *args),
            "id",
            "added_raw",
            "added_fact",
        ),
        [(2, False, True), (3, True, True)],
    ),
    "facts_with_origin": (
        lambda *args: rows(
            describe_after_load(loads.facts_with_origin, *args), "id", "archive_hour"
        ),
        [(1, None), (2, at(1)), (3, at(1))],
    ),
    "serve_views": (
        forks_by_stage,
        [
            ("loaded", 0, 0, None),
            ("loaded", 1, 3, at(minutes=10)),
            ("published", 0, 0, None),
            ("published", 1, 1, at(0)),
            ("replayed", 1, 2, at(minutes=10)),
            ("replayed", 1, 3, at(minutes=10)),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases on a snapshot where hour 0 is loaded (raw JSON purged) and hour 1 failed after one raw row."""
    root = tmp_path_factory.mktemp("loads")
    records_by_table = {
        INGEST_LOG: [
            {"status": "success"},
            {"status": "failed", "archive_hour": at(1)},
        ],
        EVENT_RAW: [{"id": 2, "archive_hour": at(1)}],
        EVENT_FACT: [{"id": 1, "repo_id": 7, "repo_name": "org7/repo7"}],
    }
    for spec in CORE_TABLES:
        table(spark, spec, records_by_table.get(spec, [])).write.parquet(
            str(root / f"{spec.name}.parquet")
        )
    landing = LandingFolder(spark, root / "landing")
    landing.put("2024-01-01-0", [line(1)])
    landing.put("2024-01-01-1", [line(2), "", line(3, FORK)])
    landing.put("2024-01-01-2", [line(4), "{cut"])
    landing.put("2024-01-01-3", [line(5)], cut_bytes=4)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(load_fn, Snapshot(spark, root), landing)
            for name, (load_fn, _) in reversed(CASES.items())
        }


@pytest.mark.parametrize("case", CASES)
def test_load_returns_expected_rows(results, case):
    assert results[case].result() == CASES[case][1]
