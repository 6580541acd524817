"""Published views must always match a fresh computation and persist across Spark sessions."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from forgelake import schemas
from forgelake.jobs import views
from forgelake.jobs.backfill import backfill
from forgelake.jobs.ingest import ingest
from forgelake.operators import dashboard, quality
from forgelake.operators.manifest import HourSelection
from forgelake.plans.defaults import DASHBOARD_TIME
from forgelake.session import run_concurrently
from forgelake.sources.snapshot import Snapshot
from forgelake.sources.working_copy import WorkingCopy
from tests.samples import at, make_facts_df, files_listed, line, rows


def recompute_views(source, as_of):
    events, log, raw = map(
        source.read, (schemas.EVENT_FACT, schemas.INGEST_LOG, schemas.EVENT_RAW)
    )
    details = {spec: source.read(spec) for spec in schemas.DETAIL_TABLES.values()}
    pushes, watches, forks, issues, pull_requests = details.values()
    return {
        "v_today_actor_repo_summary": dashboard.today_actor_repo_summary(events, as_of),
        "v_today_event_summary": dashboard.today_event_summary(events, as_of),
        "v_top_active_repos_24h": dashboard.top_active_repos(events, as_of),
        "v_top_active_developers_24h": dashboard.top_active_developers(events, as_of),
        "v_top_starred_repos_24h": dashboard.top_starred_repos(events, as_of),
        "v_latest_events": dashboard.latest_events(events),
        "v_event_type_distribution_24h": dashboard.event_type_distribution(
            events, as_of
        ),
        "v_event_hourly_trend_24h": dashboard.event_hourly_trend(events, as_of),
        "v_push_active_repos_24h": dashboard.push_active_repos(pushes, as_of),
        "v_starred_repos_detail_24h": dashboard.starred_repos_detail(watches, as_of),
        "v_forked_repos_24h": dashboard.forked_repos(forks, as_of),
        "v_issue_active_repos_24h": dashboard.issue_active_repos(issues, as_of),
        "v_pull_request_active_repos_24h": dashboard.pull_request_active_repos(
            pull_requests, as_of
        ),
        "v_event_detail_parse_coverage": quality.event_detail_parse_coverage(
            raw, details
        ),
        "v_ingest_hourly_status": quality.ingest_hourly_status(log),
        "v_failed_ingest_hours": quality.failed_ingest_hours(log),
        "v_event_hourly_quality": quality.event_hourly_quality(events),
        "v_event_field_null_rate": quality.event_field_null_rate(events),
    }


def assert_views_up_to_date(source, view_names, as_of):
    """Assert that each view is non-empty and matches its operator's columns, types, rows and row order."""
    expected = recompute_views(source, as_of)
    assert sorted(view_names) == sorted(expected)

    def assert_view_matches(name):
        view = source.spark.table(name)
        assert view.dtypes == expected[name].dtypes, name
        assert (
            view.toArrow().to_pylist() == expected[name].toArrow().to_pylist() != []
        ), name

    run_concurrently(source.spark, assert_view_matches, view_names)


def test_views_match_operators_regardless_of_session_time_zone(spark, folder, settings):
    settings({"spark.sql.session.timeZone": "America/St_Johns"})
    snapshot = Snapshot(spark, folder)
    assert_views_up_to_date(
        snapshot, views.register_temp_views(snapshot, DASHBOARD_TIME), DASHBOARD_TIME
    )


def test_views_reflect_ingest_and_backfill_and_persist_across_sessions(
    spark, warehouse, landing
):
    assert not views.open_warehouse(
        spark.newSession(), warehouse.root
    ).spark.catalog.tableExists("v_latest_events")
    view_names = views.publish_views(warehouse, at(1), database="published")
    assert (
        rows(spark.table("v_ingest_hourly_status"))
        == rows(spark.table("published.v_forked_repos_24h"))
        == []
    )

    payload = {"action": "started"}
    landing.put(
        "2024-01-01-0",
        [
            line(n, event_type, payload=payload)
            for n, event_type in enumerate(schemas.DETAIL_TABLES)
        ],
    )
    ingest(warehouse, landing, HourSelection(start=at(0), end=at(1)))
    backfill(warehouse)
    assert_views_up_to_date(warehouse, view_names, at(1))

    expected = [(7, "org7/repo7", 1, 1, at(minutes=10))]
    assert rows(spark.newSession().table("published.v_forked_repos_24h")) == expected
    assert (
        rows(
            views.open_warehouse(spark.newSession(), warehouse.root).spark.table(
                "v_forked_repos_24h"
            )
        )
        == expected
    )


@pytest.mark.parametrize("as_of", [at(days=39), None])
def test_recent_event_views_prune_old_partitions_and_reflect_later_writes(
    spark, warehouse, as_of
):
    def append_facts(first_id, *day_offsets):
        records = [
            {"id": n, "created_at": now + timedelta(days=day)}
            for n, day in enumerate(day_offsets, first_id)
        ]
        warehouse.table(schemas.EVENT_FACT).append(make_facts_df(spark, records))

    def assert_view_counts(expected_count, max_files_listed):
        for prefix in ("", "by_day."):
            with files_listed(spark) as count_listed_files:
                assert rows(
                    spark.table(f"{prefix}v_event_type_distribution_24h"), "event_count"
                ) == [(expected_count,)]
                assert spark.table(f"{prefix}v_latest_events").count() == 200
            assert 0 < count_listed_files() <= max_files_listed

    now = as_of or datetime.now(UTC)
    append_facts(1, *range(-30, -2), *[0] * 200)
    views.publish_views(warehouse, as_of, database="by_day")
    assert_view_counts(200, max_files_listed=4)
    append_facts(1000, -40, 0, 1, 3000)
    assert_view_counts(203, max_files_listed=16)
    assert (
        spark.table("by_day.event_fact").count()
        == spark.table("event_fact").count()
        == 232
    )


def test_views_discover_partition_written_by_another_process(spark, warehouse):
    views.register_temp_views(warehouse, at(days=9))
    partition_dir = Path(warehouse.root, "event_fact", "event_date=2024-01-10")
    make_facts_df(spark, [{"created_at": at(days=9)}]).write.parquet(str(partition_dir))
    assert rows(spark.table("v_today_event_summary"), "today_event_count") == [(1,)]


def test_working_copy_views_include_snapshot_and_appended_rows(spark, tmp_path):
    make_facts_df(spark, [{}]).write.parquet(str(tmp_path / "event_fact.parquet"))
    working_copy = WorkingCopy(Snapshot(spark, tmp_path), [schemas.EVENT_FACT])
    views.register_temp_views(working_copy)
    working_copy.table(schemas.EVENT_FACT).append(make_facts_df(spark, [{"id": 2}]))
    assert rows(spark.table("v_latest_events"), "id") == [(1,), (2,)]
