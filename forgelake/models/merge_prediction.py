"""Predict whether a pull request will be merged, using only the data available when it is opened."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p, struct

from forgelake.functions.events import (
    earliest_value,
    has_action,
    is_bot_login,
    all_not_null,
)
from forgelake.functions.times import timestamp_or_now
from forgelake.models.classifier import fit_predict_probability
from forgelake.operators.periods import before
from forgelake.operators.pull_requests import change_size

_DRAFT_TITLE = r"(?i)\b(wip|draft|do not merge)\b"
_KNOWN_AT_OPENING = [
    "created_at",
    "pull_request_title",
    "pull_request_author_login",
    "additions",
    "deletions",
    "changed_files",
    "commits_count",
    "requested_reviewers_count",
]


def _features() -> dict[str, Column]:
    """Build the features. Each count has a missing-value indicator, so the model can learn how to treat nulls."""
    counts = {
        name: col(name)
        for name in ("changed_files", "commits_count", "requested_reviewers_count")
    }
    counts["changed_lines"] = change_size()
    return {
        **{name: log1p(greatest(count, lit(0))) for name, count in counts.items()},
        **{f"{name}_absent": count.isNull() for name, count in counts.items()},
        "is_draft": col("pull_request_title").rlike(_DRAFT_TITLE),
        "is_from_bot": is_bot_login("pull_request_author_login"),
    }


def _labelled_pull_requests(events: DataFrame) -> DataFrame:
    """Return each pull request's first opened event, labelled with ``merged`` from its first closed event."""
    return (
        events.filter(
            all_not_null("pull_request_id") & col("action").isin("opened", "closed")
        )
        .groupBy("pull_request_id")
        .agg(
            earliest_value(
                struct(*_KNOWN_AT_OPENING), "event_id", has_action("opened")
            ).alias("opening"),
            earliest_value("merged", "event_id", has_action("closed")).alias("merged"),
        )
        .filter(all_not_null("opening"))
        .select("pull_request_id", "merged", "opening.*")
    )


def predict_merges(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the pull requests closed before ``cutoff``, and score those opened at or after it.

    ``merged`` holds the actual outcome, where known, for evaluating the predictions.
    """
    train_df = _labelled_pull_requests(before(events, timestamp_or_now(cutoff))).filter(
        all_not_null("merged")
    )
    scoring_df = _labelled_pull_requests(events).filter(
        col("created_at") >= timestamp_or_now(cutoff)
    )
    scored = fit_predict_probability(
        scoring_df, "merge_probability", train_df, "merged", _features()
    )
    return scored.select("pull_request_id", "merged", "merge_probability")
