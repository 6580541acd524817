"""Registry of analyses and models that can be run by name against a live warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from forgelake.functions.times import DAY, WEEK, resolve_now
from forgelake.jobs.summaries import ORG_SKETCHES
from forgelake.models import (
    bots,
    forecast,
    issue_kinds,
    merge_prediction,
    recommendations,
    segments,
    star_farming,
)
from forgelake.operators import (
    audit,
    commits,
    developers,
    issues,
    languages,
    network,
    pull_requests,
    repositories,
    similarity,
    sketches,
    volume,
)
from forgelake.schemas import (
    DETAIL_TABLES,
    EVENT_FACT,
    EVENT_RAW,
    FORK_DETAIL,
    ISSUES_DETAIL,
    PULL_REQUEST_DETAIL,
    PUSH_DETAIL,
    WATCH_DETAIL,
    TableSpec,
)
from forgelake.sources.snapshot import TableSource


@dataclass(frozen=True)
class Report:
    """An operator and its input tables. ``moment`` maps the current time to its timestamp argument, if it has one."""

    compute: Callable[..., DataFrame]
    tables: list[TableSpec]
    moment: Callable[[datetime], datetime] | None = None


def _now(clock: datetime) -> datetime:
    return clock


def _make_hourly_lookback(lookback: timedelta) -> Callable[[datetime], datetime]:
    return lambda clock: clock.replace(minute=0, second=0, microsecond=0) - lookback


REPORTS = {
    "ingest_lag": Report(audit.ingest_lag, [EVENT_RAW]),
    "reconciliation": Report(audit.raw_fact_reconciliation, [EVENT_RAW, EVENT_FACT]),
    "payload_fields": Report(audit.payload_field_profile, [EVENT_RAW]),
    "volume_anomalies": Report(
        volume.hourly_anomalies, [EVENT_FACT], _make_hourly_lookback(WEEK)
    ),
    "filtered_feeds": Report(volume.filtered_feeds, [EVENT_FACT]),
    "repo_scorecard": Report(
        repositories.scorecard, list(DETAIL_TABLES.values()), _now
    ),
    "trending_repos": Report(repositories.trending, [EVENT_FACT], _now),
    "star_fork_growth": Report(repositories.star_fork_growth, [EVENT_FACT]),
    "contribution_funnel": Report(
        repositories.contribution_funnel,
        [WATCH_DETAIL, FORK_DETAIL, PULL_REQUEST_DETAIL],
    ),
    "retention": Report(developers.retention, [EVENT_FACT]),
    "org_participation": Report(developers.org_participation, [EVENT_FACT]),
    "language_trend": Report(languages.daily_trend, [EVENT_FACT]),
    "top_repos_per_language": Report(languages.top_repos, [EVENT_FACT]),
    "commit_trend": Report(commits.repo_commit_trend, [PUSH_DETAIL]),
    "commit_credit": Report(commits.developer_commit_credit, [PUSH_DETAIL]),
    "contributor_concentration": Report(
        commits.contributor_concentration, [PUSH_DETAIL]
    ),
    "push_chain_breaks": Report(commits.push_chain_breaks, [PUSH_DETAIL]),
    "issue_trend": Report(issues.open_close_trend, [ISSUES_DETAIL]),
    "issue_resolution": Report(issues.resolution_times, [ISSUES_DETAIL]),
    "issue_labels": Report(issues.label_summary, [ISSUES_DETAIL]),
    "merge_efficiency": Report(pull_requests.merge_efficiency, [PULL_REQUEST_DETAIL]),
    "change_sizes": Report(pull_requests.size_profile, [PULL_REQUEST_DETAIL]),
    "fork_lineage": Report(network.fork_lineage, [FORK_DETAIL]),
    "ecosystems": Report(network.collaboration_components, [EVENT_FACT]),
    "influence": Report(network.repo_influence, [EVENT_FACT]),
    "communities": Report(network.repo_communities, [EVENT_FACT]),
    "co_starred_repos": Report(similarity.co_starred_repos, [WATCH_DETAIL]),
    "similar_repos": Report(similarity.similar_repos, [EVENT_FACT]),
    "active_counts": Report(sketches.active_counts, [EVENT_FACT]),
    "rolling_developers": Report(sketches.rolling_developers, [ORG_SKETCHES.table]),
    "heavy_hitters": Report(sketches.heavy_hitters, [EVENT_FACT]),
    "change_size_quantiles": Report(
        sketches.change_size_quantiles, [PULL_REQUEST_DETAIL]
    ),
    "merge_predictions": Report(
        merge_prediction.predict_merges,
        [PULL_REQUEST_DETAIL],
        _make_hourly_lookback(DAY),
    ),
    "issue_kinds": Report(
        issue_kinds.classify_titles, [ISSUES_DETAIL], _make_hourly_lookback(DAY)
    ),
    "volume_forecast": Report(
        forecast.forecast_hourly_events,
        [EVENT_FACT],
        _make_hourly_lookback(timedelta()),
    ),
    "bots": Report(bots.detect_bots, [EVENT_FACT], _make_hourly_lookback(WEEK)),
    "segments": Report(segments.segment_developers, [EVENT_FACT]),
    "recommendations": Report(recommendations.recommend_repos, [EVENT_FACT], _now),
    "star_farming": Report(star_farming.star_rings, [EVENT_FACT, WATCH_DETAIL]),
}


def run_report(
    source: TableSource, name: str, as_of: datetime | None = None
) -> DataFrame:
    report = REPORTS[name]
    time_args = [report.moment(resolve_now(as_of))] if report.moment else []
    return report.compute(*map(source.read, report.tables), *time_args)
