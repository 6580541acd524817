"""Developer-repository graph analytics: fork lineage, connected components, community detection and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from forgelake.functions.events import earliest_value, is_code_contribution, row_count
from forgelake.operators.developers import activity_links, human_links
from forgelake.operators.graph import BipartiteGraph, connected_components, find_roots
from forgelake.operators.skew import lookup_join
from forgelake.schemas import FORK, WATCH
from forgelake.sources.scratch import Scratch, materialize


def fork_lineage(forks: DataFrame) -> DataFrame:
    """Resolve each fork transitively to its root repository and count the forks under that root.

    If a fork has multiple fork events, the earliest one determines its parent.
    """
    parents = (
        forks.filter(col("repo_id") != col("forkee_id"))
        .groupBy(col("forkee_id").alias("node"))
        .agg(earliest_value("repo_id", "event_id").alias("parent"))
    )
    lineage = find_roots(parents)
    family_sizes = lineage.groupBy("root").agg(row_count("family_size"))
    return lookup_join(lineage, family_sizes, ["root"], "left").select(
        col("node").alias("forkee_id"),
        col("parent").alias("parent_id"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
        "family_size",
    )


def collaboration_components(facts: DataFrame) -> DataFrame:
    """Find connected components of repositories linked by shared human code contributors.

    Each developer is represented by an anchor, their repository with the lowest id. Linking their other
    repositories to it yields the same components as linking all pairs, with one edge per developer-repository link.
    """
    with Scratch(facts.sparkSession) as scratch:
        links = scratch.table(
            human_links(facts.filter(is_code_contribution()), facts).drop("weight")
        )
        anchors = links.groupBy("actor_id").agg(F.min("repo_id").alias("anchor_id"))
        edges = scratch.table(
            lookup_join(links, anchors, ["actor_id"]).select("repo_id", "anchor_id")
        )
        components = connected_components(edges).withColumnRenamed("node", "repo_id")
        repos = materialize(
            edges.groupBy("repo_id")
            .agg(count_if(col("repo_id") == col("anchor_id")).alias("anchored"))
            .join(components, "repo_id", "left")
            .select(
                "repo_id",
                coalesce("component", "repo_id").alias("component_id"),
                "anchored",
            )
        )
    sizes = repos.groupBy("component_id").agg(
        row_count("repo_count"), F.sum("anchored").alias("developer_count")
    )
    return lookup_join(repos, sizes, ["component_id"]).select("repo_id", *sizes.columns)


def repo_influence(facts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute repository PageRank over developer links. Edges are unweighted, so event volume cannot inflate rank."""
    with Scratch(facts.sparkSession) as scratch:
        links = scratch.table(activity_links(facts).drop("weight"))
        with BipartiteGraph(links, "actor_id", "repo_id") as graph:
            return graph.pagerank("repo_id", iterations).withColumnRenamed(
                "degree", "developer_count"
            )


def repo_communities(facts: DataFrame, iterations: int = 10) -> DataFrame:
    """Cluster repositories by shared human contributors. Stars and forks only signal interest and are excluded."""
    with Scratch(facts.sparkSession) as scratch:
        links = scratch.table(
            human_links(facts.filter(~col("type").isin(WATCH, FORK)), facts)
        )
        with BipartiteGraph(links, "actor_id", "repo_id") as graph:
            repos = graph.propagate_labels("repo_id", 2 * iterations).withColumnRenamed(
                "label", "community_id"
            )
    sizes = repos.groupBy("community_id").agg(row_count("community_size"))
    return lookup_join(repos, sizes, ["community_id"]).select(
        "repo_id", "community_id", "community_size"
    )
