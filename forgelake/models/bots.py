"""Detect accounts that behave like declared bots."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count_if, hypot, lit, log, sin, sqrt

from forgelake.functions.events import has_type, all_not_null, repo_count, row_count
from forgelake.functions.times import hour_of_day, timestamp_or_now, seconds_between
from forgelake.models.classifier import fit_predict_probability
from forgelake.operators.developers import declared_bots
from forgelake.operators.periods import before, filter_since
from forgelake.schemas import DETAIL_TABLES

MIN_EVENTS = 5


def _aggregate_account_activity(
    events: DataFrame, bots: DataFrame, min_events: int
) -> DataFrame:
    """Aggregate activity per account. The login is used only for the ``declared_bot`` label."""
    angle = hour_of_day() * (2 * math.pi / 24)
    return (
        events.filter(all_not_null("actor_id"))
        .groupBy("actor_id")
        .agg(
            row_count(),
            repo_count(),
            *(
                count_if(has_type(event_type)).alias(event_type)
                for event_type in DETAIL_TABLES
            ),
            hypot(avg(sin(angle)), avg(cos(angle))).alias("daily_rhythm"),
            seconds_between(F.min("created_at"), F.max("created_at")).alias(
                "active_seconds"
            ),
        )
        .filter(col("event_count") >= min_events)
        .join(bots.withColumn("declared_bot", lit(True)), "actor_id", "left")
        .fillna(False, "declared_bot")
    )


def _features() -> dict[str, Column]:
    """Build features as shares and rates, so that periods of different length are comparable.

    The square root separates zero shares from small ones, which matters because bots hardly ever star or fork.
    """
    event_count = col("event_count")
    return {
        **{
            event_type: sqrt(col(event_type) / event_count)
            for event_type in DETAIL_TABLES
        },
        "repos_per_event": col("repo_count") / event_count,
        "events_per_day": log(event_count / (1 + col("active_seconds") / 86400)),
        "daily_rhythm": col("daily_rhythm"),
    }


def detect_bots(
    facts: DataFrame, cutoff: datetime, min_training_events: int = 3
) -> DataFrame:
    """Train on activity before ``cutoff``, and score every account with at least ``MIN_EVENTS`` events since then.

    The classifier is fitted to the accounts with at least ``min_training_events`` earlier events, since features
    computed from one or two events are mostly noise. Set it to 1 to train on every account.
    """
    bots = declared_bots(facts)
    train_df = _aggregate_account_activity(
        before(facts, timestamp_or_now(cutoff)), bots, min_training_events
    )
    scoring_df = _aggregate_account_activity(
        filter_since(facts, timestamp_or_now(cutoff)), bots, MIN_EVENTS
    )
    scored = fit_predict_probability(
        scoring_df, "bot_probability", train_df, "declared_bot", _features()
    )
    return scored.select("actor_id", "event_count", "declared_bot", "bot_probability")
