"""Repository metrics over time: daily activity, name history, growth, trends and the star-to-contribution funnel."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from forgelake.functions.events import (
    developer_count,
    has_action,
    has_type,
    is_star,
    all_not_null,
    latest_non_null,
    row_count,
)
from forgelake.functions.times import (
    DASHBOARD_ZONE,
    DAY,
    WEEK,
    timestamp_or_now,
    local_day,
    add_interval,
)
from forgelake.operators.dashboard import LEADERBOARD_SIZE
from forgelake.operators.merge import union_by_name
from forgelake.operators.periods import day_range_window, filter_recent
from forgelake.operators.skew import HotKeys, lookup_join
from forgelake.operators.timeline import Timeline
from forgelake.schemas import FORK, ISSUES, PULL_REQUEST, PUSH
from forgelake.sources.scratch import materialize


def daily_summary(facts: DataFrame, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Aggregate activity into one wide row per repository and day, using the repository's latest name that day."""
    return (
        facts.filter(all_not_null("repo_id"))
        .groupBy("repo_id", local_day(zone=zone).alias("day"))
        .agg(
            latest_non_null("repo_name").alias("repo_name"),
            row_count(),
            developer_count(),
            count_if(has_type(PUSH)).alias("push_count"),
            count_if(has_type(FORK)).alias("fork_count"),
            count_if(has_type(ISSUES)).alias("issue_event_count"),
            count_if(has_type(PULL_REQUEST)).alias("pull_request_event_count"),
            count_if(is_star()).alias("star_count"),
        )
    )


def scorecard(
    pushes: DataFrame,
    watches: DataFrame,
    forks: DataFrame,
    issues: DataFrame,
    pull_requests: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Summarize the last 24 hours of all five detail tables per repository in a single aggregation."""

    def select_measures(df: DataFrame, **measures: Column) -> DataFrame:
        recent = filter_recent(df, as_of).filter(all_not_null("repo_id"))
        return recent.withColumns(measures).select("repo_id", "actor_id", *measures)

    opened = has_action("opened")
    activity = union_by_name(
        [
            select_measures(pushes, commits=col("commit_count")),
            select_measures(watches, is_star=has_action("started")),
            select_measures(forks, is_fork=lit(True)),
            select_measures(issues, opens_issue=opened),
            select_measures(
                pull_requests,
                opens_pull=opened,
                merged_id=when(col("merged"), col("pull_request_id")),
            ),
        ]
    )
    return activity.groupBy("repo_id").agg(
        zeroifnull(F.sum("commits")).alias("commit_count"),
        count_if("is_star").alias("star_count"),
        count_if("is_fork").alias("fork_count"),
        count_if("opens_issue").alias("issues_opened"),
        count_if("opens_pull").alias("pull_requests_opened"),
        count_distinct("merged_id").alias("pull_requests_merged"),
        developer_count(),
    )


def name_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of repository names, with one version per run of events under the same name.

    Few repositories are ever renamed, and only their events are sorted.
    """
    events = facts.filter(all_not_null("repo_id", "repo_name")).select(
        "repo_id", "repo_name", "created_at", "id"
    )
    repos = materialize(
        events.groupBy("repo_id", "repo_name")
        .agg(F.min("created_at").alias("first_at"), row_count("events"))
        .groupBy("repo_id")
        .agg(
            row_count("names"),
            F.min("repo_name").alias("repo_name"),
            F.min("first_at").alias("valid_from"),
            F.sum("events").alias("event_count"),
        )
    )
    hot_keys = HotKeys.find(events, ["repo_id"])
    renamed_repo_events = hot_keys.join(
        events, materialize(repos.filter("names > 1").select("repo_id")), "left_semi"
    )
    never_renamed = (
        repos.filter("names = 1").drop("names").withColumn("version", lit(1))
    )
    return union_by_name(
        [_name_intervals(renamed_repo_events, hot_keys), never_renamed]
    )


def _name_intervals(events: DataFrame, hot_keys: HotKeys) -> DataFrame:
    name_changed = ~col("repo_name").eqNullSafe(col("previous_name"))
    versions = (
        Timeline.of(events, ["repo_id"], ["created_at", "id"], hot_keys)
        .with_previous("previous_name", col("repo_name"))
        .with_running_total("version", name_changed.cast("int"))
        .rows.groupBy(
            "repo_id", col("version").cast("int").alias("version"), "repo_name"
        )
        .agg(F.min("created_at").alias("valid_from"), row_count())
    )
    # Explode each version so its valid_from also sets the previous version's valid_to. A self-join would compute
    # the versions twice, and a window would put all versions of a frequently renamed repository in one partition.
    is_own_version = col("addressee") == col("version")
    return (
        versions.withColumn("addressee", explode(array("version", col("version") - 1)))
        .filter(col("addressee") > 0)
        .groupBy("repo_id", "addressee")
        .agg(
            F.max(when(is_own_version, col("repo_name"))).alias("repo_name"),
            F.max(when(is_own_version, col("valid_from"))).alias("valid_from"),
            F.max(when(~is_own_version, col("valid_from"))).alias("valid_to"),
            F.max(when(is_own_version, col("event_count"))).alias("event_count"),
        )
        .withColumnRenamed("addressee", "version")
    )


def star_fork_growth(facts: DataFrame, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Count stars and forks per repository and day, with running totals and the day-over-day change in stars."""
    daily = (
        facts.filter(all_not_null("repo_id") & (is_star() | has_type(FORK)))
        .groupBy("repo_id", local_day(zone=zone).alias("day"))
        .agg(
            count_if(is_star()).alias("star_count"),
            count_if(has_type(FORK)).alias("fork_count"),
        )
    )
    star_sum = F.sum("star_count")
    return daily.withColumns(
        {
            "star_total": star_sum.over(day_range_window("repo_id")),
            "fork_total": F.sum("fork_count").over(day_range_window("repo_id")),
            "stars_7d": star_sum.over(day_range_window("repo_id", -6)),
            "star_change": col("star_count")
            - zeroifnull(star_sum.over(day_range_window("repo_id", -1, -1))),
        }
    )


def trending(
    facts: DataFrame, as_of: datetime | None = None, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank repositories by how far new stargazers in the last 24 hours exceed the previous week's daily average.

    Only a developer's first star on a repository counts, so repeated starring cannot inflate the ranking.
    """
    start = add_interval(timestamp_or_now(as_of), -DAY)
    starred_at = col("starred_at")
    scaled_gain = 7 * col("recent_stars") - col("earlier_stars")
    rank_key = struct(
        (-scaled_gain).alias("loss"), (-col("recent_stars")).alias("fewer"), "repo_id"
    )
    leaderboard = (
        facts.filter(is_star() & all_not_null("repo_id", "actor_id"))
        .groupBy("repo_id", "actor_id")
        .agg(F.min("created_at").alias("starred_at"))
        .filter(starred_at >= add_interval(start, -WEEK))
        .groupBy("repo_id")
        .agg(
            count_if(starred_at >= start).alias("recent_stars"),
            count_if(starred_at < start).alias("earlier_stars"),
        )
        .filter(scaled_gain > 0)
        .orderBy(rank_key)
        .limit(size)
        .agg(
            sort_array(
                collect_list(
                    struct(rank_key, "repo_id", "recent_stars", "earlier_stars")
                )
            ).alias("rows")
        )
    )
    entries = leaderboard.select(posexplode("rows").alias("place", "entry")).select(
        "place", "entry.*"
    )
    position = (col("place") + 1).alias("position")
    return entries.select(
        "repo_id",
        position,
        "recent_stars",
        "earlier_stars",
        (scaled_gain / 7).alias("gain"),
    )


def contribution_funnel(
    watches: DataFrame, forks: DataFrame, pull_requests: DataFrame
) -> DataFrame:
    """Count developers per repository at each funnel stage: starred, then forked, then opened a pull request."""
    keys = ["repo_id", "actor_id"]
    starred = watches.filter(has_action("started") & all_not_null(*keys)).groupBy(keys)
    starred = starred.agg(F.min("created_at").alias("starred_at"))
    forked = (
        lookup_join(
            forks.filter(all_not_null(*keys)).select(*keys, "created_at", "event_id"),
            starred,
            keys,
        )
        .filter(col("created_at") >= col("starred_at"))
        .groupBy(keys)
        .agg(F.min("created_at").alias("forked_at"))
    )
    opened = pull_requests.filter(has_action("opened") & all_not_null(*keys)).groupBy(
        keys
    )
    opened = opened.agg(F.max("created_at").alias("last_opened_at"))
    return (
        union_by_name([starred, forked.join(opened, keys, "left")])
        .groupBy("repo_id")
        .agg(
            count("starred_at").alias("starred_count"),
            count("forked_at").alias("forked_count"),
            count_if(col("last_opened_at") >= col("forked_at")).alias(
                "contributed_count"
            ),
        )
    )
