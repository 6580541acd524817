"""Edge case tests for dashboard time windows, rankings and data quality metrics."""

from forgelake.operators import dashboard, quality
from forgelake.schemas import EVENT_FACT, PULL_REQUEST_DETAIL, WATCH, WATCH_DETAIL
from tests.samples import at, make_facts_df, rows, table


def make_facts_at_times(spark, *timestamps):
    return make_facts_df(
        spark,
        [
            {"created_at": ts, "repo_id": 1, "actor_id": n}
            for n, ts in enumerate(timestamps)
        ],
    )


def test_24_hour_window_has_inclusive_start_and_no_upper_bound(spark):
    events_df = make_facts_at_times(spark, at(6), at(6, microseconds=-1), at(31))
    assert rows(
        dashboard.event_hourly_trend(events_df, at(30)), "event_hour", "event_count"
    ) == [(at(6), 1), (at(31), 1)]


def test_today_starts_at_dashboard_midnight_regardless_of_session_timezone(
    spark, settings
):
    settings({"spark.sql.session.timeZone": "America/St_Johns"})
    events_df = make_facts_at_times(spark, at(16, seconds=-1), at(16), at(20))
    assert rows(dashboard.today_event_summary(events_df, at(16))) == [
        (2, at(16), at(20))
    ]
    assert rows(dashboard.today_actor_repo_summary(events_df, at(15))) == [(3, 1)]


def test_empty_table_returns_zero_totals(spark):
    empty_df = make_facts_df(spark, [])
    assert rows(dashboard.today_actor_repo_summary(empty_df)) == [(0, 0)]
    assert rows(dashboard.today_event_summary(empty_df)) == [(0, None, None)]
    assert (
        rows(
            quality.event_field_null_rate(empty_df),
            "null_count",
            "total_count",
            "null_rate",
        )
        == [(0, 0, 0.0)] * 10
    )


def test_renamed_repo_appears_once_per_name_with_deterministic_tie_breaking(spark):
    events_df = make_facts_df(
        spark,
        [{"repo_id": 1, "repo_name": name} for name in (None, "b", "B")]
        + [{"repo_id": 2}, {}],
    )
    ranking = dashboard.top_active_repos(events_df, at(1), size=3).collect()
    assert [(row.repo_id, row.repo_name) for row in ranking] == [
        (1, "B"),
        (1, "b"),
        (1, None),
    ]


def test_only_detail_ranking_includes_stars_with_null_repo(spark):
    stars = [
        {"type": WATCH, "action": action, "actor_id": 1}
        for action in ("started", "started", "Started")
    ]
    assert rows(dashboard.top_starred_repos(make_facts_df(spark, stars), at(1))) == []
    assert rows(
        dashboard.starred_repos_detail(table(spark, WATCH_DETAIL, stars), at(1))
    ) == [(None, None, 2, 1, at(0))]


def test_pull_request_metrics_count_events(spark):
    events = [
        {"action": "closed", "merged": True},
        {"action": "reopened", "merged": True},
        {"action": "closed"},
    ]
    ranking_df = dashboard.pull_request_active_repos(
        table(spark, PULL_REQUEST_DETAIL, events), at(1)
    )
    assert rows(
        ranking_df,
        "pull_request_event_count",
        "opened_count",
        "closed_count",
        "merged_count",
    ) == [(3, 0, 2, 2)]


def test_null_rate_rounds_half_up(spark):
    null_rates_df = quality.event_field_null_rate(
        make_facts_df(spark, [{}] * 57 + [{"action": ""}] * 743)
    )
    assert rows(null_rates_df.filter("field_name = 'action'")) == [
        ("action", 57, 800, 0.0713)
    ]


def test_counts_each_constraint_violation_type(spark):
    tables = {
        EVENT_FACT: make_facts_df(
            spark, [{"id": 1}, {"id": 1}, {"id": 1, "created_at": None}]
        ),
        WATCH_DETAIL: table(
            spark, WATCH_DETAIL, [{}, {"created_at": None, "parsed_at": None}]
        ),
    }
    batches = {WATCH_DETAIL: table(spark, WATCH_DETAIL, [{"event_id": 2}])}
    assert rows(quality.constraint_violations(tables, batches)) == [
        ("event_fact", "duplicate_key", 2),
        ("event_fact", "null_required", 1),
        ("watch_detail", "duplicate_key", 1),
        ("watch_detail", "missing_fact", 2),
        ("watch_detail", "null_required", 1),
    ]
