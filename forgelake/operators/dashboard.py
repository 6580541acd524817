"""Dashboard queries: today's totals, leaderboards for the last 24 hours, and the latest events.

If ``as_of`` is omitted, the current time is used each time a result is evaluated. Leaderboards group by both
id and name, so a renamed repository or developer appears once per name.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count_if, desc, zeroifnull

from forgelake.functions.events import (
    developer_count,
    has_action,
    is_star,
    all_not_null,
    repo_count,
    row_count,
)
from forgelake.functions.times import DASHBOARD_ZONE, DAY, utc_hour
from forgelake.operators.periods import (
    filter_latest_partitions,
    filter_recent,
    filter_today,
)

LEADERBOARD_SIZE = 100
FEED_SIZE = 200
FEED_COLUMNS = "id type action actor_id actor_login repo_id repo_name org_id org_login language created_at".split()

_REPO_COLUMNS = ("repo_id", "repo_name")
_DEVELOPER_COLUMNS = ("actor_id", "actor_login")


def _leaderboard(
    df: DataFrame,
    group_keys: Sequence[str],
    metrics: Sequence[Column],
    sort_columns: Sequence[str],
    size: int,
) -> DataFrame:
    """Return the top ``size`` groups, breaking ties deterministically by ``group_keys``.

    Runs as a map-side partial aggregation followed by a per-task top-N.
    """
    sort_order = [*map(desc, sort_columns), *map(asc_nulls_last, group_keys)]
    return df.groupBy(*group_keys).agg(*metrics).orderBy(*sort_order).limit(size)


def _latest_event_time(alias: str) -> Column:
    return F.max("created_at").alias(alias)


def _action_count(action: str) -> Column:
    return count_if(has_action(action)).alias(f"{action}_count")


def today_actor_repo_summary(
    facts: DataFrame, as_of: datetime | None = None, zone: str = DASHBOARD_ZONE
) -> DataFrame:
    """Count the developers and repositories active since midnight in ``zone``."""
    return filter_today(facts, as_of, zone).agg(
        developer_count("today_developer_count"), repo_count("today_repo_count")
    )


def today_event_summary(
    facts: DataFrame, as_of: datetime | None = None, zone: str = DASHBOARD_ZONE
) -> DataFrame:
    """Return the event count and the first and latest event timestamps since midnight in ``zone``."""
    return filter_today(facts, as_of, zone).agg(
        row_count("today_event_count"),
        F.min("created_at").alias("first_event_at"),
        _latest_event_time("latest_event_at"),
    )


def top_active_repos(
    facts: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DAY,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top repositories by event count."""
    return _leaderboard(
        filter_recent(facts, as_of, lookback).filter(all_not_null("repo_id")),
        _REPO_COLUMNS,
        [
            row_count(),
            developer_count("active_developer_count"),
            _latest_event_time("latest_event_at"),
        ],
        ["event_count", "active_developer_count", "latest_event_at"],
        size,
    )


def top_active_developers(
    facts: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DAY,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top accounts by event count, including bots."""
    return _leaderboard(
        filter_recent(facts, as_of, lookback).filter(all_not_null("actor_id")),
        _DEVELOPER_COLUMNS,
        [
            row_count(),
            repo_count("touched_repo_count"),
            _latest_event_time("latest_event_at"),
        ],
        ["event_count", "touched_repo_count", "latest_event_at"],
        size,
    )


def _star_leaderboard(stars: DataFrame, size: int) -> DataFrame:
    metrics = [
        row_count("star_count"),
        developer_count("starring_developer_count"),
        _latest_event_time("latest_star_at"),
    ]
    return _leaderboard(
        stars, _REPO_COLUMNS, metrics, ["star_count", "latest_star_at"], size
    )


def top_starred_repos(
    facts: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DAY,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top repositories by star count from the fact table. Repeated stars are not deduplicated."""
    return _star_leaderboard(
        filter_recent(facts, as_of, lookback).filter(
            is_star() & all_not_null("repo_id")
        ),
        size,
    )


def starred_repos_detail(
    watches: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DAY,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top repositories by star count from the watch detail table, including the null repository group."""
    return _star_leaderboard(
        filter_recent(watches, as_of, lookback).filter(has_action("started")), size
    )


def latest_events(facts: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Return the latest ``size`` events across the full history."""
    return (
        filter_latest_partitions(facts, size)
        .select(FEED_COLUMNS)
        .orderBy(desc("created_at"), desc("id"))
        .limit(size)
    )


def event_type_distribution(
    facts: DataFrame, as_of: datetime | None = None, lookback: timedelta = DAY
) -> DataFrame:
    """Count events, developers and repositories per event type. Null types form their own group."""
    counts_by_type = (
        filter_recent(facts, as_of, lookback)
        .groupBy("type")
        .agg(row_count(), developer_count(), repo_count())
    )
    return counts_by_type.orderBy(desc("event_count"), asc_nulls_last("type"))


def event_hourly_trend(
    facts: DataFrame, as_of: datetime | None = None, lookback: timedelta = DAY
) -> DataFrame:
    """Count events, developers and repositories per UTC hour. The first hour is usually partial."""
    grouped_by_hour = filter_recent(facts, as_of, lookback).groupBy(
        utc_hour().alias("event_hour")
    )
    return grouped_by_hour.agg(row_count(), developer_count(), repo_count()).orderBy(
        "event_hour"
    )


def push_active_repos(
    pushes: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DAY,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top repositories by pushed commit count."""
    commit_count = zeroifnull(F.sum("commit_count")).alias("commit_count")
    return _leaderboard(
        filter_recent(pushes, as_of, lookback),
        _REPO_COLUMNS,
        [
            row_count("push_event_count"),
            commit_count,
            developer_count(),
            _latest_event_time("latest_push_at"),
        ],
        ["commit_count", "push_event_count", "latest_push_at"],
        size,
    )


def forked_repos(
    forks: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DAY,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top repositories by fork count."""
    return _leaderboard(
        filter_recent(forks, as_of, lookback),
        _REPO_COLUMNS,
        [
            row_count("fork_count"),
            developer_count("forking_developer_count"),
            _latest_event_time("latest_fork_at"),
        ],
        ["fork_count", "latest_fork_at"],
        size,
    )


def issue_active_repos(
    issues: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DAY,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top repositories by issue event count. Reopen events count as neither opened nor closed."""
    metrics = [
        row_count("issue_event_count"),
        _action_count("opened"),
        _action_count("closed"),
        developer_count(),
        _latest_event_time("latest_issue_event_at"),
    ]
    sort_columns = ["issue_event_count", "opened_count", "latest_issue_event_at"]
    return _leaderboard(
        filter_recent(issues, as_of, lookback),
        _REPO_COLUMNS,
        metrics,
        sort_columns,
        size,
    )


def pull_request_active_repos(
    pull_requests: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DAY,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top repositories by pull request event count. Merged events count regardless of action."""
    metrics = [
        row_count("pull_request_event_count"),
        _action_count("opened"),
        _action_count("closed"),
        count_if("merged").alias("merged_count"),
        developer_count(),
        _latest_event_time("latest_pull_request_event_at"),
    ]
    sort_columns = [
        "pull_request_event_count",
        "opened_count",
        "latest_pull_request_event_at",
    ]
    return _leaderboard(
        filter_recent(pull_requests, as_of, lookback),
        _REPO_COLUMNS,
        metrics,
        sort_columns,
        size,
    )
