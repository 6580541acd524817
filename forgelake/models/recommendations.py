"""Recommend repositories that a developer has not interacted with, based on their community's activity."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
)

from forgelake.functions.events import row_count
from forgelake.functions.times import timestamp_or_now
from forgelake.operators.developers import activity_links
from forgelake.operators.graph import BipartiteGraph
from forgelake.operators.periods import before
from forgelake.operators.skew import lookup_join, top_per_group
from forgelake.operators.timeline import Timeline
from forgelake.sources.scratch import Scratch, materialize

LABEL_PROPAGATION_ITERATIONS = 7

NICHE_AUDIENCE_SIZE = 5
"""Repositories with a smaller audience are a weak preference signal, so community detection downweights them."""

SMOOTHING_PSEUDOCOUNT = 3
"""Added to every community's size to shrink the noisy scores of very small communities."""

POPULARITY_WEIGHT = 0.3

# Identifies a ranking: either a community's, by label, or the general one.
_RANKING_KEY = ["is_general", "label"]


def recommend_repos(
    facts: DataFrame, cutoff: datetime | None = None, size: int = 10
) -> DataFrame:
    """Return the top ``size`` unseen repositories for every developer with events before ``cutoff``.

    Developers are clustered by where they were active. A repository's ``score`` is the share of the
    developer's community that is active in it, plus a smaller term for its share among all developers.
    The result is exact without scoring every pair: for a developer active in n repositories, the top
    recommendations are among the first n + ``size`` entries of their community's ranking or the general one.
    """
    links = materialize(activity_links(before(facts, timestamp_or_now(cutoff))))
    developers = links.groupBy("actor_id").agg(row_count("known_repos"))
    popularity = POPULARITY_WEIGHT * count("*") / max(developers.count(), 1)
    repos = links.groupBy("repo_id").agg(
        row_count("audience"), popularity.alias("popularity")
    )

    with Scratch(facts.sparkSession) as scratch:
        enriched_links = scratch.table(lookup_join(links, repos, ["repo_id"]))
        communities = _detect_communities(enriched_links)
        rankings = _rank_repos(enriched_links, repos, communities)

    members = developers.join(communities, "actor_id").withColumn(
        "is_general", lit(False)
    )
    # Split rankings into pages of ``size`` entries, so that fetching the top n + size is an equi-join.
    pages = explode(sequence(lit(0), ceil(col("known_repos") / size))).alias("page")
    page_requests = members.unionByName(_with_general_ranking_key(developers)).select(
        "actor_id", *_RANKING_KEY, pages
    )
    entries = rankings.select(
        *_RANKING_KEY, floor((col("rank") - 1) / size).alias("page"), "repo_id", "score"
    )
    candidates = (
        lookup_join(page_requests, entries, [*_RANKING_KEY, "page"])
        .groupBy("actor_id", "repo_id")
        .agg(F.max("score").alias("score"))
        .join(links, ["actor_id", "repo_id"], "left_anti")
    )
    recommendations = top_per_group(
        candidates, ["actor_id"], [desc("score"), "repo_id"], size
    )
    return recommendations.select("actor_id", "position", "repo_id", "score")


def _with_general_ranking_key(df: DataFrame) -> DataFrame:
    return df.withColumns({"is_general": lit(True), "label": lit(0)})


def _detect_communities(links: DataFrame) -> DataFrame:
    """Assign each developer a community ``label``. Repeated activity in a niche repository has the highest weight."""
    shrinkage = least(col("audience") / NICHE_AUDIENCE_SIZE, lit(1.0)) ** 6
    weight = (shrinkage * sqrt(col("weight") / col("audience"))).alias("weight")
    with BipartiteGraph(
        links.select("actor_id", "repo_id", weight), "actor_id", "repo_id"
    ) as graph:
        return graph.propagate_labels("repo_id", LABEL_PROPAGATION_ITERATIONS)


def _rank_repos(
    links: DataFrame, repos: DataFrame, communities: DataFrame
) -> DataFrame:
    """Compute each repository's ``score`` and ``rank`` per ranking. No ranking has to fit into a single task."""
    community_sizes = communities.groupBy("label").agg(row_count("members"))
    members = lookup_join(communities, community_sizes, ["label"])
    score = count("*") / (col("members") + SMOOTHING_PSEUDOCOUNT) + col("popularity")
    community_scores = (
        lookup_join(links, members, ["actor_id"])
        .groupBy("label", "members", "repo_id", "popularity")
        .agg(score.alias("score"))
        .select(lit(False).alias("is_general"), "label", "repo_id", "score")
    )
    general_scores = _with_general_ranking_key(
        repos.select("repo_id", col("popularity").alias("score"))
    )
    all_scores = materialize(
        community_scores.unionByName(general_scores).withColumn(
            "descending", -col("score")
        )
    )
    return (
        Timeline.of(all_scores, _RANKING_KEY, ["descending", "repo_id"])
        .with_running_total("rank", lit(1))
        .rows
    )
