"""Plans that compute the dashboard metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgelake import schemas
from forgelake.jobs import views
from forgelake.operators import dashboard, repositories, volume
from forgelake.plans.defaults import DASHBOARD_TIME
from forgelake.sources.snapshot import Snapshot


def today_actor_repo_summary(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Count the developers and repositories active today in the dashboard's time zone."""
    return dashboard.today_actor_repo_summary(
        Snapshot(spark, folder).read(schemas.EVENT_FACT), as_of
    )


def today_event_summary(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Return today's event count with the earliest and latest event timestamps."""
    return dashboard.today_event_summary(
        Snapshot(spark, folder).read(schemas.EVENT_FACT), as_of
    )


def top_active_repos_24h(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Return the top 100 repositories by event count in the last 24 hours."""
    return dashboard.top_active_repos(
        Snapshot(spark, folder).read(schemas.EVENT_FACT), as_of
    )


def top_active_developers_24h(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Return the top 100 accounts by event count in the last 24 hours."""
    return dashboard.top_active_developers(
        Snapshot(spark, folder).read(schemas.EVENT_FACT), as_of
    )


def top_starred_repos_24h(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Return the top 100 repositories by stars in the last 24 hours, using the fact table."""
    return dashboard.top_starred_repos(
        Snapshot(spark, folder).read(schemas.EVENT_FACT), as_of
    )


def event_type_distribution_24h(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Aggregate the last 24 hours of events by type."""
    return dashboard.event_type_distribution(
        Snapshot(spark, folder).read(schemas.EVENT_FACT), as_of
    )


def event_hourly_trend_24h(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Aggregate the last 24 hours of events by hour."""
    return dashboard.event_hourly_trend(
        Snapshot(spark, folder).read(schemas.EVENT_FACT), as_of
    )


def push_active_repos_24h(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Return the top 100 repositories by commits pushed in the last 24 hours."""
    return dashboard.push_active_repos(
        Snapshot(spark, folder).read(schemas.PUSH_DETAIL), as_of
    )


def starred_repos_detail_24h(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Return the top 100 repositories by stars in the last 24 hours, using the watch detail table."""
    return dashboard.starred_repos_detail(
        Snapshot(spark, folder).read(schemas.WATCH_DETAIL), as_of
    )


def forked_repos_24h(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Return the top 100 repositories by forks in the last 24 hours."""
    return dashboard.forked_repos(
        Snapshot(spark, folder).read(schemas.FORK_DETAIL), as_of
    )


def issue_active_repos_24h(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Return the top 100 repositories by issue events in the last 24 hours."""
    return dashboard.issue_active_repos(
        Snapshot(spark, folder).read(schemas.ISSUES_DETAIL), as_of
    )


def pull_request_active_repos_24h(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Return the top 100 repositories by pull request events in the last 24 hours."""
    pull_requests = Snapshot(spark, folder).read(schemas.PULL_REQUEST_DETAIL)
    return dashboard.pull_request_active_repos(pull_requests, as_of)


def repo_scorecard_24h(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Count commits, stars, forks, issues and pull requests per active repository in the last 24 hours."""
    detail_dfs = map(Snapshot(spark, folder).read, schemas.DETAIL_TABLES.values())
    return repositories.scorecard(*detail_dfs, as_of)


def trending_repos(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Return the top 100 repositories by stargazer growth relative to the previous week."""
    return repositories.trending(
        Snapshot(spark, folder).read(schemas.EVENT_FACT), as_of
    )


def latest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed of the 200 most recent events."""
    return dashboard.latest_events(Snapshot(spark, folder).read(schemas.EVENT_FACT))


def filtered_event_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event feed for each language, event type, repository and developer filter value."""
    return volume.filtered_feeds(Snapshot(spark, folder).read(schemas.EVENT_FACT))


def publish_sql_views(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Register the tables and the 18 views in Spark SQL, and report each view's result size."""
    return views.probe_views(
        spark, views.register_temp_views(Snapshot(spark, folder), as_of)
    )
