"""Pull request state and metrics, derived from events that each carry a point-in-time snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    isnull,
    struct,
    try_divide,
    when,
)

from forgelake.functions.events import (
    has_action,
    all_not_null,
    latest_value,
    latest_non_null,
    row_count,
)
from forgelake.functions.times import seconds_between
from forgelake.operators.timeline import exact_percentiles
from forgelake.sources.scratch import materialize

# Exclusive upper bound on changed lines for each size class below "large".
SIZE_CLASSES = {"tiny": 10, "small": 100, "medium": 1000}


def change_size() -> Column:
    """Return lines added plus lines deleted, casting to bigint first to avoid integer overflow."""
    return col("additions").cast("bigint") + col("deletions")


def _opened_at() -> Column:
    return F.min(when(has_action("opened"), col("created_at")))


def _ever_merged() -> Column:
    return count_if("merged") > 0


def current_state(events: DataFrame) -> DataFrame:
    """Return one row per pull request with its latest state by event time."""
    last_columns = [
        col(column).alias(f"last_{column}") for column in ("action", "event_id")
    ]
    snapshot = struct("repo_id", "pull_request_state", *last_columns)
    return (
        events.filter(all_not_null("pull_request_id"))
        .groupBy("pull_request_id")
        .agg(
            latest_value(snapshot, "event_id").alias("newest"),
            F.max("created_at").alias("updated_at"),
            _opened_at().alias("opened_at"),
            _ever_merged().alias("ever_merged"),
            row_count(),
        )
        .select(
            "pull_request_id",
            "newest.*",
            "updated_at",
            "opened_at",
            "ever_merged",
            "event_count",
        )
    )


def combine_states(states: DataFrame) -> DataFrame:
    """Merge partial ``current_state`` results from disjoint sets of events into one row per pull request."""
    snapshot = struct(
        "updated_at", "last_event_id", "repo_id", "pull_request_state", "last_action"
    )
    combined = states.groupBy("pull_request_id").agg(
        F.max(snapshot).alias("newest"),
        F.min("opened_at").alias("opened_at"),
        bool_or("ever_merged").alias("ever_merged"),
        F.sum("event_count").alias("event_count"),
    )
    return combined.select("*", "newest.*").drop("newest")


def merge_efficiency(events: DataFrame) -> DataFrame:
    """Compute each repository's merge rate among merged or closed pull requests, and its time-to-merge percentiles."""
    seconds_to_merge = seconds_between(_opened_at(), F.min("merged_at"))
    pull_requests = materialize(
        events.filter(all_not_null("pull_request_id"))
        .groupBy("pull_request_id")
        .agg(
            latest_non_null("repo_id", "event_id").alias("repo_id"),
            _ever_merged().alias("is_merged"),
            (_ever_merged() | bool_or(has_action("closed"))).alias("is_decided"),
            when(_ever_merged() & (seconds_to_merge >= 0), seconds_to_merge).alias(
                "wait"
            ),
        )
        .filter(all_not_null("repo_id"))
    )
    latency = exact_percentiles(
        pull_requests,
        ["repo_id"],
        "wait",
        {"median_wait_seconds": 50, "p90_wait_seconds": 90},
    )
    return (
        pull_requests.groupBy("repo_id")
        .agg(
            row_count("pull_request_count"),
            count_if("is_decided").alias("decided_count"),
            count_if("is_merged").alias("merged_count"),
        )
        .withColumn("merge_rate", try_divide("merged_count", "decided_count"))
        .join(latency, "repo_id", "left")
    )


def size_profile(events: DataFrame) -> DataFrame:
    """Aggregate merge and review metrics by size class, using each pull request's latest event."""
    measures = struct(
        change_size().alias("size"), "merged", "changed_files", "review_comments_count"
    )
    size_class = when(isnull("size"), "unknown")
    for name, upper_bound in SIZE_CLASSES.items():
        size_class = size_class.when(col("size") < upper_bound, name)
    return (
        events.filter(all_not_null("pull_request_id"))
        .groupBy("pull_request_id")
        .agg(latest_value(measures, "event_id").alias("current"))
        .select("current.*")
        .groupBy(size_class.otherwise("large").alias("size_class"))
        .agg(
            row_count("pull_request_count"),
            count_if("merged").alias("merged_count"),
            F.sum("size").alias("changed_lines"),
            avg("changed_files").alias("mean_changed_files"),
            avg("review_comments_count").alias("mean_review_comments"),
        )
    )
