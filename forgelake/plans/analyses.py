"""Full-history analyses of repositories, developers, languages, commits, issues and the collaboration graph."""

from pyspark.sql import DataFrame, SparkSession

from forgelake import schemas
from forgelake.operators import (
    commits,
    developers,
    issues,
    languages,
    network,
    pull_requests,
    repositories,
    similarity,
    sketches,
)
from forgelake.sources.snapshot import Snapshot


def repo_star_fork_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and cumulative star and fork growth per repository."""
    return repositories.star_fork_growth(
        Snapshot(spark, folder).read(schemas.EVENT_FACT)
    )


def developer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count retained developers by days since their first activity."""
    return developers.retention(Snapshot(spark, folder).read(schemas.EVENT_FACT))


def org_participation(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise active repositories and developer participation per organisation."""
    return developers.org_participation(
        Snapshot(spark, folder).read(schemas.EVENT_FACT)
    )


def language_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily activity, share and rank per programming language."""
    return languages.daily_trend(Snapshot(spark, folder).read(schemas.EVENT_FACT))


def top_repos_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most popular repositories for each programming language."""
    return languages.top_repos(Snapshot(spark, folder).read(schemas.EVENT_FACT))


def repo_commit_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise daily pushes per repository, distinguishing new commits from re-pushed ones."""
    return commits.repo_commit_trend(Snapshot(spark, folder).read(schemas.PUSH_DETAIL))


def developer_commit_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Count deduplicated commits per developer, attributing each commit to its first pusher."""
    return commits.developer_commit_credit(
        Snapshot(spark, folder).read(schemas.PUSH_DETAIL)
    )


def repo_contributor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each repository's commits are among its top contributors."""
    return commits.contributor_concentration(
        Snapshot(spark, folder).read(schemas.PUSH_DETAIL)
    )


def push_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find pushes that do not continue from the previous push to the same branch."""
    return commits.push_chain_breaks(Snapshot(spark, folder).read(schemas.PUSH_DETAIL))


def issue_open_close_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count issues opened and closed per repository and day, with the net backlog change."""
    return issues.open_close_trend(Snapshot(spark, folder).read(schemas.ISSUES_DETAIL))


def issue_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per issue with its state, reopen count and time to first close."""
    return issues.resolution_times(Snapshot(spark, folder).read(schemas.ISSUES_DETAIL))


def issue_label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count issues, open issues and repositories per label."""
    return issues.label_summary(Snapshot(spark, folder).read(schemas.ISSUES_DETAIL))


def pull_request_merge_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise merged pull requests and time to merge per repository."""
    return pull_requests.merge_efficiency(
        Snapshot(spark, folder).read(schemas.PULL_REQUEST_DETAIL)
    )


def pull_request_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise review effort and merge outcomes by pull request size."""
    return pull_requests.size_profile(
        Snapshot(spark, folder).read(schemas.PULL_REQUEST_DETAIL)
    )


def fork_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fork's root repository, its depth and the size of its fork tree."""
    return network.fork_lineage(Snapshot(spark, folder).read(schemas.FORK_DETAIL))


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of repositories linked by shared human contributors."""
    return network.collaboration_components(
        Snapshot(spark, folder).read(schemas.EVENT_FACT)
    )


def repo_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repository's PageRank in the developer-repository graph."""
    return network.repo_influence(Snapshot(spark, folder).read(schemas.EVENT_FACT))


def repo_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of repositories that share human contributors."""
    return network.repo_communities(Snapshot(spark, folder).read(schemas.EVENT_FACT))


def co_starred_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequently co-starred repositories for each repository."""
    return similarity.co_starred_repos(
        Snapshot(spark, folder).read(schemas.WATCH_DETAIL)
    )


def approx_similar_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of repositories whose sets of human users largely overlap."""
    return similarity.similar_repos(Snapshot(spark, folder).read(schemas.EVENT_FACT))


def approx_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct developers and repositories per day and event type."""
    return sketches.active_counts(Snapshot(spark, folder).read(schemas.EVENT_FACT))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find repositories and developers that each account for at least 0.5% of all events."""
    return sketches.heavy_hitters(Snapshot(spark, folder).read(schemas.EVENT_FACT))


def approx_change_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 size of the pull requests opened each day."""
    return sketches.change_size_quantiles(
        Snapshot(spark, folder).read(schemas.PULL_REQUEST_DETAIL)
    )


def star_to_contribution_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each repository's stargazers who go on to fork it and then open a pull request."""
    funnel_tables = (
        schemas.WATCH_DETAIL,
        schemas.FORK_DETAIL,
        schemas.PULL_REQUEST_DETAIL,
    )
    return repositories.contribution_funnel(
        *map(Snapshot(spark, folder).read, funnel_tables)
    )
