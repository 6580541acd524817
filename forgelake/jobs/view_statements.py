"""SQL definitions of the metric and quality views.

A DataFrame-backed view is bound to the files that existed at creation and cannot be persisted in a catalog, whereas
Spark re-resolves a SQL view on every query. Each statement returns the same rows as the function of the same name in
``operators.dashboard`` or ``operators.quality``, regardless of the session time zone.
"""

from datetime import datetime, timedelta

from forgelake.functions.times import DASHBOARD_ZONE, DAY, HOUR, as_utc
from forgelake.operators.dashboard import LEADERBOARD_SIZE, FEED_COLUMNS, FEED_SIZE
from forgelake.operators.load_log import COUNTERS, FAILED
from forgelake.operators.quality import DESCRIPTIVE_COLUMNS
from forgelake.schemas import DETAIL_TABLES, WATCH

_ROWS, _NEWEST = "count(*)", "max(created_at)"
_DEVELOPERS = "count(DISTINCT actor_id)"
_REPOS = "count(DISTINCT repo_id)"
_ACTIVITY_METRICS = {
    "event_count": _ROWS,
    "developer_count": _DEVELOPERS,
    "repo_count": _REPOS,
}
_ACTION_METRICS = {
    f"{action}_count": f"count_if(action = '{action}')"
    for action in ("opened", "closed")
}


def build_view_statements(
    as_of: datetime | None = None,
    recent_prefix: str = "",
    use_recent_feed: bool = False,
) -> dict[str, str]:
    """Return each view's SQL statement, keyed by view name. Without ``as_of``, time windows are relative to query time.

    Views of today or the last 24 hours read the tables prefixed with ``recent_prefix``, which may omit older days.
    Set ``use_recent_feed`` to have the feed do the same when the recent days are known to have enough rows.
    """
    now = f"timestamp '{as_utc(as_of).isoformat()}'" if as_of else "current_timestamp()"
    local_midnight = _period_start_sql(
        DAY, f"from_utc_timestamp({now}, '{DASHBOARD_ZONE}')"
    )
    today_filter = _since_filter_sql(
        f"to_utc_timestamp({local_midnight}, '{DASHBOARD_ZONE}')"
    )
    last_24h_filter = _since_filter_sql(
        f"timestamp_micros(unix_micros({now}) - {_to_micros(DAY)})"
    )
    feed_query = _feed_sql(
        f"{recent_prefix}event_fact" if use_recent_feed else _latest_facts_sql(now)
    )
    statements = (
        _build_summary_views(recent_prefix, today_filter, last_24h_filter)
        | _build_leaderboard_views(recent_prefix, last_24h_filter)
        | {"latest_events": feed_query}
        | _build_quality_views()
    )
    return {f"v_{name}": statement for name, statement in statements.items()}


def _build_summary_views(
    recent_prefix: str, today_filter: str, last_24h_filter: str
) -> dict[str, str]:
    def build_today_query(**metrics: str) -> str:
        return f"SELECT {_select_list_sql(metrics)} FROM {recent_prefix}event_fact WHERE {today_filter}"

    def build_activity_query(group_by: str, order_by: str) -> str:
        return f"SELECT {group_by}, {_select_list_sql(_ACTIVITY_METRICS)} FROM {recent_prefix}event_fact WHERE {last_24h_filter} GROUP BY ALL ORDER BY {order_by}"

    return {
        "today_actor_repo_summary": build_today_query(
            today_developer_count=_DEVELOPERS, today_repo_count=_REPOS
        ),
        "today_event_summary": build_today_query(
            today_event_count=_ROWS,
            first_event_at="min(created_at)",
            latest_event_at=_NEWEST,
        ),
        "event_type_distribution_24h": build_activity_query(
            "type", "event_count DESC, type NULLS LAST"
        ),
        "event_hourly_trend_24h": build_activity_query(
            f"{_period_start_sql(HOUR)} AS event_hour", "event_hour"
        ),
    }


def _build_leaderboard_views(
    recent_prefix: str, last_24h_filter: str
) -> dict[str, str]:
    def build_leaderboard_query(
        table: str,
        predicate: str,
        rank_by: str,
        entity_columns: str = "repo_id repo_name",
        **metrics: str,
    ) -> str:
        """Build a top-N query. Ties are broken by the last metric (the latest timestamp), then the entity columns."""
        sort_keys = [f"{name} DESC" for name in (*rank_by.split(), [*metrics][-1])]
        order_by = ", ".join(
            [*sort_keys, *(f"{column} NULLS LAST" for column in entity_columns.split())]
        )
        select_list = ", ".join([*entity_columns.split(), _select_list_sql(metrics)])
        base_query = f"SELECT {select_list} FROM {recent_prefix}{table} WHERE {last_24h_filter} AND {predicate}"
        return f"{base_query} GROUP BY ALL ORDER BY {order_by} LIMIT {LEADERBOARD_SIZE}"

    star_metrics = {
        "star_count": _ROWS,
        "starring_developer_count": _DEVELOPERS,
        "latest_star_at": _NEWEST,
    }
    return {
        "top_active_repos_24h": build_leaderboard_query(
            "event_fact",
            "isnotnull(repo_id)",
            "event_count active_developer_count",
            event_count=_ROWS,
            active_developer_count=_DEVELOPERS,
            latest_event_at=_NEWEST,
        ),
        "top_active_developers_24h": build_leaderboard_query(
            "event_fact",
            "isnotnull(actor_id)",
            "event_count touched_repo_count",
            "actor_id actor_login",
            event_count=_ROWS,
            touched_repo_count=_REPOS,
            latest_event_at=_NEWEST,
        ),
        "top_starred_repos_24h": build_leaderboard_query(
            "event_fact",
            f"type = '{WATCH}' AND action = 'started' AND isnotnull(repo_id)",
            "star_count",
            **star_metrics,
        ),
        "starred_repos_detail_24h": build_leaderboard_query(
            "watch_detail", "action = 'started'", "star_count", **star_metrics
        ),
        "push_active_repos_24h": build_leaderboard_query(
            "push_detail",
            "true",
            "commit_count push_event_count",
            push_event_count=_ROWS,
            commit_count="zeroifnull(sum(commit_count))",
            developer_count=_DEVELOPERS,
            latest_push_at=_NEWEST,
        ),
        "forked_repos_24h": build_leaderboard_query(
            "fork_detail",
            "true",
            "fork_count",
            fork_count=_ROWS,
            forking_developer_count=_DEVELOPERS,
            latest_fork_at=_NEWEST,
        ),
        "issue_active_repos_24h": build_leaderboard_query(
            "issues_detail",
            "true",
            "issue_event_count opened_count",
            issue_event_count=_ROWS,
            **_ACTION_METRICS,
            developer_count=_DEVELOPERS,
            latest_issue_event_at=_NEWEST,
        ),
        "pull_request_active_repos_24h": build_leaderboard_query(
            "pull_request_detail",
            "true",
            "pull_request_event_count opened_count",
            pull_request_event_count=_ROWS,
            **_ACTION_METRICS,
            merged_count="count_if(merged)",
            developer_count=_DEVELOPERS,
            latest_pull_request_event_at=_NEWEST,
        ),
    }


def _feed_sql(from_clause: str) -> str:
    return f"SELECT {', '.join(FEED_COLUMNS)} FROM {from_clause} ORDER BY created_at DESC, id DESC LIMIT {FEED_SIZE}"


def _latest_facts_sql(now: str) -> str:
    """Build the feed's source clause, which scans only the last three days unless they have too few events."""
    recent_days_filter = f"event_date > date_sub({_utc_day_sql(now)}, 3)"
    needs_full_scan = (
        f"(SELECT count(*) < {FEED_SIZE} FROM event_fact WHERE {recent_days_filter})"
    )
    return f"event_fact WHERE {recent_days_filter} OR {needs_full_scan}"


def _build_quality_views() -> dict[str, str]:
    def build_ingest_log_query(predicate: str, *columns: str) -> str:
        return f"SELECT archive_hour, archive_url, {', '.join(columns)} FROM ingest_log WHERE {predicate} ORDER BY 1 DESC"

    timestamp_columns = ["started_at", "finished_at"]
    duration = (
        "(unix_micros(finished_at) - unix_micros(started_at)) / 1e6 AS duration_seconds"
    )
    hourly_columns = {
        "event_hour": _period_start_sql(HOUR),
        "event_count": _ROWS,
        "distinct_event_count": "count(DISTINCT id)",
    }
    missing_counts = {
        f"missing_{column}_count": f"count_if(isnull({column}))"
        for column in ("actor_id", "repo_id", "type")
    }
    null_counts = {
        column: f"count_if(isnull({column}))" for column in DESCRIPTIVE_COLUMNS
    }
    detail_tables = [spec.name for spec in DETAIL_TABLES.values()]
    detail_counts = {
        f"{table}_count": f"count_if(holder = '{table}')" for table in detail_tables
    }
    detail_ids_query = " UNION ALL ".join(
        f"SELECT event_id AS id, '{table}' AS holder FROM {table}"
        for table in detail_tables
    )
    return {
        "ingest_hourly_status": build_ingest_log_query(
            "true", "status", *COUNTERS, *timestamp_columns, duration, "error_message"
        ),
        "failed_ingest_hours": build_ingest_log_query(
            f"status = '{FAILED}'", *COUNTERS, "error_message", *timestamp_columns
        ),
        "event_hourly_quality": f"""
            SELECT {_select_list_sql(hourly_columns | _ACTIVITY_METRICS | missing_counts)} FROM event_fact GROUP BY ALL ORDER BY 1 DESC""",
        "event_field_null_rate": f"""
            SELECT field_name, null_count, total_count,
                   ((null_count * 20000 + total_count) div (2 * greatest(total_count, 1))) / 10000 AS null_rate
            FROM (SELECT {_select_list_sql({"total_count": _ROWS} | null_counts)} FROM event_fact)
            UNPIVOT (null_count FOR field_name IN ({", ".join(null_counts)}))
            ORDER BY 4 DESC, 1""",
        "event_detail_parse_coverage": f"""
            WITH replayable AS (SELECT id, type FROM event_raw WHERE type IN {tuple(DETAIL_TABLES)})
            SELECT type, {_select_list_sql({"raw_event_count": "count_if(isnull(holder))"} | detail_counts)}
            FROM (SELECT type, NULL AS holder FROM replayable
                  UNION ALL SELECT type, holder FROM replayable JOIN ({detail_ids_query}) USING (id))
            GROUP BY ALL ORDER BY 2 DESC, 1""",
    }


def _select_list_sql(expressions: dict[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {alias}" for alias, expression in expressions.items()
    )


def _since_filter_sql(start: str) -> str:
    return f"created_at >= {start} AND event_date >= {_utc_day_sql(start)}"


def _utc_day_sql(timestamp: str) -> str:
    return f"date_from_unix_date(floor(unix_seconds({timestamp}) / 86400))"


def _period_start_sql(interval: timedelta, timestamp: str = "created_at") -> str:
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {_to_micros(interval)}))"


def _to_micros(interval: timedelta) -> int:
    return interval // timedelta(microseconds=1)
