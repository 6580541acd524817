"""Detect groups of accounts that star the same repositories at the same time."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, greatest, xxhash64

from forgelake.functions.events import has_action, is_star, all_not_null, row_count
from forgelake.functions.times import (
    DAY,
    seconds_between,
    add_interval,
    truncate_timestamp,
)
from forgelake.operators.graph import BipartiteGraph
from forgelake.operators.skew import HotKeys, lookup_join
from forgelake.sources.scratch import Scratch, materialize

LABEL_PROPAGATION_ITERATIONS = 5

# A surge is at least this many stars in a window, and at least this multiple of the repository's baseline.
SURGE_STARS = 5
SURGE_FACTOR = 5

# Minimum (group size, targets per account) pairs. These rarely occur by chance, especially with a high star share.
FARM_SIZE_THRESHOLDS = [(3, 3), (10, 2)]
FARM_SHARE = 0.5


def star_rings(
    facts: DataFrame, watches: DataFrame, window: timedelta = DAY
) -> DataFrame:
    """Return one row per account that stars in lockstep with others, with its group's detection metrics.

    A *burst* is a repository and a time window with stars from several accounts. Accounts are clustered by
    the bursts they take part in, without pairwise comparison. A repository is a group's *target* if, within one
    window, at least half of the group starred it or the group caused a surge on it. The group's members are the
    accounts that starred two or more targets.

    ``lockstep_share`` is the fraction of the account's stars that went to the targets, and ``target_star_share``
    the fraction of the targets' stars that came from the group, which measures how much it distorts their ranking.
    ``is_farm`` flags the groups whose size and shares are unlikely to occur by chance.
    """
    with Scratch(facts.sparkSession) as scratch:
        stars = materialize(_first_stars(facts, watches))
        links = scratch.table(_burst_links(stars, window))
        with BipartiteGraph(
            links.select("actor_id", "burst", "weight"), "actor_id", "burst"
        ) as graph:
            clusters = graph.propagate_labels("burst", LABEL_PROPAGATION_ITERATIONS)
        clustered_links = scratch.table(lookup_join(links, clusters, ["actor_id"]))
        lockstep_stars = materialize(
            _lockstep_stars(clustered_links, clusters, scratch)
        )

    members = lockstep_stars.groupBy("label", "actor_id").agg(
        row_count("lockstep_star_count"),
        F.min("starred_at").alias("first_star_at"),
        F.max("starred_at").alias("last_star_at"),
    )
    groups = members.groupBy("label").agg(
        F.min("actor_id").alias("group_id"), row_count("group_size")
    )
    target_stats = (
        lockstep_stars.groupBy("label", "repo_id", "audience")
        .agg(row_count("stars"))
        .groupBy("label")
        .agg(
            row_count("target_repo_count"),
            avg(col("stars") / col("audience")).alias("target_star_share"),
        )
    )
    group_stats = groups.filter(col("group_size") > 1).join(target_stats, "label")
    lockstep_share = col("lockstep_star_count") / col("star_count")
    size_checks = [
        (col("group_size") >= min_size) & (col("lockstep_star_count") >= min_repos)
        for min_size, min_repos in FARM_SIZE_THRESHOLDS
    ]
    is_farm = reduce(or_, size_checks) & (
        greatest(lockstep_share, "target_star_share") >= FARM_SHARE
    )
    return (
        HotKeys.find(lockstep_stars, ["label"])
        .join(members, group_stats)
        .join(stars.groupBy("actor_id").agg(row_count("star_count")), "actor_id")
        .select(
            *[
                "group_id",
                "actor_id",
                "group_size",
                "target_repo_count",
                "target_star_share",
            ],
            *[
                "lockstep_star_count",
                lockstep_share.alias("lockstep_share"),
                "first_star_at",
                "last_star_at",
            ],
            is_farm.alias("is_farm"),
        )
    )


def _first_stars(facts: DataFrame, watches: DataFrame) -> DataFrame:
    """Return each account's first star on each repository, reading both tables since either may be missing it."""
    columns = ["actor_id", "repo_id", "created_at"]
    stars = (
        facts.filter(is_star())
        .select(columns)
        .unionByName(watches.filter(has_action("started")).select(columns))
    )
    key_cols = ["actor_id", "repo_id"]
    return (
        stars.filter(all_not_null(*key_cols))
        .groupBy(key_cols)
        .agg(F.min("created_at").alias("starred_at"))
    )


def _burst_links(stars: DataFrame, window: timedelta) -> DataFrame:
    """Link accounts to bursts. Windows overlap by half, so that a short burst spanning a boundary is not missed.

    A burst is weighted by its share of the repository's stars, so normal traffic on a popular repository
    does not cluster unrelated accounts.
    """
    offset_start = add_interval(
        truncate_timestamp(add_interval("starred_at", -window / 2), window), window / 2
    )
    windowed = stars.withColumn(
        "window_start",
        explode(array(truncate_timestamp("starred_at", window), offset_start)),
    )
    history_seconds = (
        stars.agg(seconds_between(F.min("starred_at"), F.max("starred_at"))).first()[0]
        or 0
    )
    accounts = col("accounts")
    audience = col("audience")
    burst_cols = {
        "burst": xxhash64("repo_id", "window_start"),
        "weight": accounts / audience,
        "usual": (audience - accounts)
        / max(history_seconds / window.total_seconds() - 1, 1),
    }
    bursts = (
        windowed.groupBy("repo_id", "window_start")
        .agg(row_count("accounts"))
        .filter(accounts > 1)
        .join(stars.groupBy("repo_id").agg(row_count("audience")), "repo_id")
        .withColumns(burst_cols)
    )
    return lookup_join(windowed, bursts, ["repo_id", "window_start"]).drop(
        "window_start", "accounts"
    )


def _lockstep_stars(
    clustered_links: DataFrame, clusters: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each account's stars on its cluster's targets, keeping only accounts with at least two such stars."""
    cluster_sizes = clusters.groupBy("label").agg(row_count("cluster_size"))
    account_count = col("turnout")
    burst_counts = (
        clustered_links.groupBy("label", "burst", "usual")
        .agg(row_count("turnout"))
        .filter(account_count > 1)
    )
    is_majority = 2 * account_count >= col("cluster_size")
    is_surge = (account_count >= SURGE_STARS) & (
        account_count >= SURGE_FACTOR * col("usual")
    )
    targets = (
        HotKeys.find(clustered_links, ["label"])
        .join(burst_counts, cluster_sizes)
        .filter(is_majority | is_surge)
    )
    stars = lookup_join(clustered_links, targets, ["label", "burst"], "left_semi")
    stars = scratch.table(
        stars.select(
            "label", "actor_id", "repo_id", "audience", "starred_at"
        ).distinct()
    )
    multi_target_accounts = stars.groupBy("actor_id").count().filter(col("count") > 1)
    return lookup_join(stars, multi_target_accounts, ["actor_id"], "left_semi")
