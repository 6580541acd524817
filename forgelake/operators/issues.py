"""Issue analytics derived from events. Histories may be incomplete, such as a close event with no open event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count_if,
    explode,
    isnull,
    lower,
    struct,
    transform,
    trim,
    when,
)

from forgelake.functions.events import (
    has_action,
    all_not_null,
    latest_value,
    repo_count,
    row_count,
)
from forgelake.functions.json_values import JsonValue, with_parsed_json
from forgelake.functions.times import DASHBOARD_ZONE, local_day, seconds_between
from forgelake.operators.periods import day_range_window
from forgelake.operators.skew import lookup_join


def with_label_names(issues: DataFrame) -> DataFrame:
    """Add ``label_names``: the string ``name`` of each object in ``labels``, or null if it is not a JSON array."""
    parsed, labels = with_parsed_json(issues, "labels")
    names = transform(
        labels.elements(), lambda label: JsonValue(label)["name"].strict_text()
    )
    return parsed.select(*issues.columns, array_compact(names).alias("label_names"))


def open_close_trend(issues: DataFrame, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Count issues opened, closed and reopened per repository and day, with the cumulative backlog change."""
    actions = ("opened", "closed", "reopened")
    return (
        issues.filter(all_not_null("repo_id") & col("action").isin(*actions))
        .groupBy("repo_id", local_day(zone=zone).alias("day"))
        .agg(
            *(
                count_if(has_action(action)).alias(f"{action}_count")
                for action in actions
            )
        )
        .withColumn(
            "net_change",
            col("opened_count") + col("reopened_count") - col("closed_count"),
        )
        .withColumn(
            "backlog_change", F.sum("net_change").over(day_range_window("repo_id"))
        )
    )


def resolution_times(issues: DataFrame) -> DataFrame:
    """Return one row per issue with its current state, reopen count and time from open to first close."""
    events = issues.filter(all_not_null("issue_id"))
    issue_summaries = events.groupBy("issue_id").agg(
        latest_value(
            struct("repo_id", "issue_state", "comments_count"), "event_id"
        ).alias("current"),
        F.min(when(has_action("opened"), col("created_at"))).alias("opened_at"),
        count_if(has_action("reopened")).alias("reopen_count"),
    )
    open_times = (
        events.filter(has_action("opened"))
        .groupBy("issue_id")
        .agg(F.min("created_at").alias("opened_at"))
    )
    close_events = events.filter(has_action("closed")).select(
        "issue_id", "created_at", "event_id"
    )
    first_close_times = (
        lookup_join(close_events, open_times, ["issue_id"], "left")
        .filter(isnull("opened_at") | (col("created_at") >= col("opened_at")))
        .groupBy("issue_id")
        .agg(F.min("created_at").alias("closed_at"))
    )
    seconds_to_close = seconds_between("opened_at", "closed_at").alias(
        "seconds_to_close"
    )
    return issue_summaries.join(first_close_times, "issue_id", "left").select(
        "issue_id",
        "current.*",
        "opened_at",
        "closed_at",
        seconds_to_close,
        "reopen_count",
    )


def label_summary(issues: DataFrame) -> DataFrame:
    """Count issues, open issues and repositories per case-insensitive label, using each issue's latest labels."""
    current_issues = (
        issues.filter(all_not_null("issue_id"))
        .groupBy("issue_id")
        .agg(
            latest_value(struct("repo_id", "issue_state", "labels"), "event_id").alias(
                "current"
            )
        )
        .select("current.*")
    )
    normalized_labels = array_distinct(
        transform("label_names", lambda name: lower(trim(name)))
    )
    return (
        with_label_names(current_issues)
        .withColumn("label", explode(normalized_labels))
        .filter(col("label") != "")
        .groupBy("label")
        .agg(
            row_count("issue_count"),
            count_if(col("issue_state") == "open").alias("open_count"),
            repo_count(),
        )
    )
