"""Push and commit metrics. The same commit is often pushed again, to another branch or a fork."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    least,
    max_by,
    struct,
    zeroifnull,
)

from forgelake.functions.events import earliest_value, all_not_null, row_count
from forgelake.functions.times import DASHBOARD_ZONE, local_day
from forgelake.operators.timeline import Timeline


def _explode_commit_shas(pushes: DataFrame) -> DataFrame:
    """Explode each push into one row per commit ``sha``."""
    return (
        pushes.withColumn("sha", explode("commit_shas"))
        .filter(all_not_null("sha"))
        .drop("commit_shas")
    )


def repo_commit_trend(pushes: DataFrame, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Count pushes and commits per repository and day, separating commits new to the repository from re-pushed ones."""
    pushes_with_day = pushes.filter(all_not_null("repo_id")).withColumn(
        "day", local_day(zone=zone)
    )
    push_stats = pushes_with_day.groupBy("repo_id", "day").agg(
        row_count("push_count"),
        F.sum("commit_count").alias("commit_count"),
        count_distinct("ref").alias("branch_count"),
    )
    # After deduplication, a commit has at most one row per day, however often it was pushed.
    commit_stats = (
        _explode_commit_shas(pushes_with_day)
        .select("repo_id", "sha", "day")
        .distinct()
        .withColumn(
            "is_new",
            col("day") == F.min("day").over(Window.partitionBy("repo_id", "sha")),
        )
        .groupBy("repo_id", "day")
        .agg(
            row_count("unique_commit_count"),
            count_if("is_new").alias("new_commit_count"),
        )
    )
    return push_stats.join(commit_stats, ["repo_id", "day"], "left").fillna(0)


def developer_commit_credit(pushes: DataFrame) -> DataFrame:
    """Count the commits each developer pushed, those they pushed first, and how many of those reached other repos."""
    commits = _explode_commit_shas(pushes)
    pushed_counts = commits.groupBy("actor_id").agg(
        count_distinct("sha").alias("pushed_commit_count")
    )
    credited_counts = (
        commits.groupBy("sha")
        .agg(
            earliest_value("actor_id", "event_id").alias("actor_id"),
            (F.min("repo_id") < F.max("repo_id")).alias("has_spread"),
        )
        .groupBy("actor_id")
        .agg(
            row_count("credited_commit_count"),
            count_if("has_spread").alias("spread_commit_count"),
        )
    )
    developers = (
        pushes.filter(all_not_null("actor_id"))
        .groupBy("actor_id")
        .agg(row_count("push_count"))
    )
    return (
        developers.join(pushed_counts, "actor_id", "left")
        .join(credited_counts, "actor_id", "left")
        .fillna(0)
    )


def contributor_concentration(pushes: DataFrame) -> DataFrame:
    """Return each repository's top contributor share and the fewest developers who account for half its commits.

    Developers with equal totals form one tier. A repository with n commits has fewer than sqrt(2n) tiers,
    so window partitions stay small even for the largest repositories.
    """
    tiers = (
        pushes.filter(all_not_null("repo_id", "actor_id") & (col("commit_count") > 0))
        .groupBy("repo_id", "actor_id")
        .agg(F.sum("commit_count").alias("each"))
        .groupBy("repo_id", "each")
        .agg(
            row_count("developers"),
            F.sum("each").alias("commits"),
            F.min("actor_id").alias("first_actor_id"),
        )
    )
    repo_window = Window.partitionBy("repo_id")
    higher_tiers_window = repo_window.orderBy(desc("each")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # The shortfall to half of the commits is doubled, so that it stays an integer when the total is odd.
    shortfall = F.sum("commits").over(repo_window) - 2 * zeroifnull(
        F.sum("commits").over(higher_tiers_window)
    )
    developers_needed = expr("(greatest(shortfall, 0) + 2 * each - 1) div (2 * each)")
    return (
        tiers.withColumn("shortfall", shortfall)
        .groupBy("repo_id")
        .agg(
            F.sum("developers").alias("contributor_count"),
            F.sum("commits").alias("commit_count"),
            max_by("first_actor_id", "each").alias("top_actor_id"),
            (F.max("each") / F.sum("commits")).alias("top_share"),
            F.sum(least(developers_needed, "developers")).alias("core_size"),
        )
    )


def push_chain_breaks(pushes: DataFrame) -> DataFrame:
    """Find pushes whose ``before`` is not the branch's previous ``head``, indicating missing events or a new branch."""
    columns = ["event_id", "repo_id", "ref", "created_at", "before"]
    branch_pushes = pushes.filter(all_not_null("repo_id", "ref")).select(
        *columns, "head"
    )
    return (
        Timeline.of(branch_pushes, ["repo_id", "ref"], ["created_at", "event_id"])
        .with_previous("previous", struct("event_id", "head"))
        .rows.filter(col("before") != col("previous.head"))
        .select(
            *columns,
            col("previous.event_id").alias("previous_event_id"),
            col("previous.head").alias("previous_head"),
        )
    )
