"""Developer and organisation analytics: profiles, retention and participation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    row_number,
    struct,
    unix_date,
    when,
)

from forgelake.functions.events import (
    has_action,
    has_type,
    max_by_weight,
    is_bot_login,
    is_code_contribution,
    all_not_null,
    latest_non_null,
    repo_count,
    row_count,
)
from forgelake.functions.times import DASHBOARD_ZONE, local_day
from forgelake.operators.skew import HotKeys
from forgelake.schemas import MEMBER


def declared_bots(facts: DataFrame) -> DataFrame:
    """Return each distinct ``actor_id`` that has at least one event with a bot login."""
    return (
        facts.filter(is_bot_login() & all_not_null("actor_id"))
        .select("actor_id")
        .distinct()
    )


def activity_links(events: DataFrame) -> DataFrame:
    """Build the developer-repository edge list, with the event count as each edge's ``weight``."""
    return (
        events.filter(all_not_null("actor_id", "repo_id"))
        .groupBy("actor_id", "repo_id")
        .agg(row_count("weight"))
    )


def human_links(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Build the edge list for ``events``, excluding accounts identified as bots in ``facts``."""
    return HotKeys.find(events, ["actor_id"]).join(
        activity_links(events), declared_bots(facts), "left_anti"
    )


def _active_days(facts: DataFrame, zone: str) -> DataFrame:
    """Deduplicate by developer and day, which bounds each developer's window partition by the number of days."""
    return (
        facts.filter(all_not_null("actor_id"))
        .select("actor_id", local_day(zone=zone).alias("day"))
        .distinct()
    )


def profiles(facts: DataFrame, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Build an all-time profile per account: event and repository counts, most frequent event type and streaks."""
    events = facts.filter(all_not_null("actor_id"))
    timestamped_login = when(
        all_not_null("actor_login"), struct("created_at", "id", "actor_login")
    )
    stats_by_type = events.groupBy("actor_id", "type").agg(
        row_count("events"),
        F.max(timestamped_login).alias("last_login"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("latest_at"),
    )
    totals = stats_by_type.groupBy("actor_id").agg(
        F.max("last_login")["actor_login"].alias("actor_login"),
        F.sum("events").alias("event_count"),
        max_by_weight("type", "events").alias("top_type"),
        (F.max(when(all_not_null("type"), col("events"))) / F.sum("events")).alias(
            "top_type_share"
        ),
        F.min("first_at").alias("first_event_at"),
        F.max("latest_at").alias("latest_event_at"),
    )
    # Gaps and islands: the day minus its row number is constant across consecutive days.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("actor_id").orderBy("day")
    )
    streaks = (
        _active_days(facts, zone)
        .withColumn("streak", streak_id)
        .groupBy("actor_id", "streak")
        .agg(row_count("days"))
        .groupBy("actor_id")
        .agg(
            F.sum("days").alias("active_day_count"),
            F.max("days").alias("longest_streak"),
        )
    )
    repo_counts = events.groupBy("actor_id").agg(repo_count())
    return (
        totals.join(repo_counts, "actor_id")
        .join(streaks, "actor_id")
        .select(
            *[
                "actor_id",
                "actor_login",
                "event_count",
                "repo_count",
                "top_type",
                "top_type_share",
            ],
            *[
                "active_day_count",
                "longest_streak",
                "first_event_at",
                "latest_event_at",
            ],
        )
    )


def retention(facts: DataFrame, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Compute daily cohort retention, grouping developers by their first active day."""
    cohort_size = F.max("active_count").over(Window.partitionBy("cohort_day"))
    return (
        _active_days(facts, zone)
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("actor_id")))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(row_count("active_count"))
        .select(
            "cohort_day", "day_offset", cohort_size.alias("cohort_size"), "active_count"
        )
        .withColumn("retention_rate", col("active_count") / col("cohort_size"))
    )


def org_participation(facts: DataFrame) -> DataFrame:
    """Summarise repository activity and developer participation per organisation."""
    events = facts.filter(all_not_null("org_id"))
    added_member_id = when(has_type(MEMBER) & has_action("added"), col("member_id"))
    totals = events.groupBy("org_id").agg(
        latest_non_null("org_login").alias("org_login"),
        row_count(),
        count_distinct(added_member_id).alias("added_member_count"),
    )
    repo_stats = (
        events.groupBy("org_id", "repo_id")
        .agg(row_count("events"))
        .groupBy("org_id")
        .agg(
            count("repo_id").alias("repo_count"),
            max_by_weight("repo_id", "events").alias("top_repo_id"),
        )
    )
    is_developer = all_not_null("actor_id")
    developer_stats = (
        events.groupBy("org_id", "actor_id")
        .agg(
            bool_or(is_code_contribution()).alias("codes"),
            (F.min("repo_id") < F.max("repo_id")).alias("roams"),
        )
        .groupBy("org_id")
        .agg(
            count("actor_id").alias("developer_count"),
            count_if(is_developer & col("codes")).alias("contributor_count"),
            count_if(is_developer & col("roams")).alias("multi_repo_developer_count"),
        )
    )
    return (
        totals.join(repo_stats, "org_id")
        .join(developer_stats, "org_id")
        .select(
            *[
                "org_id",
                "org_login",
                "event_count",
                "repo_count",
                "developer_count",
                "contributor_count",
            ],
            *["multi_repo_developer_count", "added_member_count", "top_repo_id"],
        )
    )
