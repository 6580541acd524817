"""Iterative graph algorithms on DataFrames.

State is checkpointed to shared storage, so at most a few iterations are recomputed after losing an executor.
"""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from forgelake.functions.events import max_by_weight, all_not_null, row_count
from forgelake.operators.skew import HotKeys
from forgelake.session import fixed_partitions, run_concurrently
from forgelake.sources.scratch import IterationState

CHECKPOINT_INTERVAL = 4


class BipartiteGraph:
    """A bipartite graph of distinct edges that supports message passing between its two sides.

    Edges are cached once per direction, partitioned and sorted by sender with hot keys salted, so each iteration
    shuffles only node values and partially aggregated messages. ``links`` should already be materialised. Use
    the graph as a context manager to unpersist the cached edges on exit.
    """

    def __init__(self, links: DataFrame, left: str, right: str):
        self.links = links
        self._opposite = {left: right, right: left}
        hot_keys_per_side = run_concurrently(
            links.sparkSession, lambda side: HotKeys.find(links, [side]), [left, right]
        )
        self._hubs = dict(zip([left, right], hot_keys_per_side, strict=True))
        self._outgoing = {
            side: hot_keys.scatter(links)
            .repartition(fixed_partitions(links.sparkSession), *hot_keys.join_columns)
            .sortWithinPartitions(hot_keys.join_columns)
            .persist()
            for side, hot_keys in self._hubs.items()
        }

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for links in self._outgoing.values():
            links.unpersist()

    def pagerank(self, side: str, iterations: int, damping: float = 0.85) -> DataFrame:
        """Compute the ``degree`` and PageRank ``score`` of each node on ``side``, treating edges as undirected.

        One side's scores depend only on the other side's previous scores, so each iteration computes only
        the side that contributes to the final result.
        """
        other_side = self._opposite[side]
        node_count = sum(
            self.links.agg(count_distinct(side), count_distinct(other_side)).first()
        )
        uniform_score = 1 / max(node_count, 1)
        start_side = other_side if iterations % 2 else side
        initial_scores = self.links.groupBy(start_side).agg(
            row_count("degree"), lit(uniform_score).alias("score")
        )

        def aggregate_scores(messages: DataFrame, receiver: str) -> DataFrame:
            score = (1 - damping) * uniform_score + damping * F.sum(
                col("score") / col("degree")
            )
            return messages.groupBy(receiver).agg(
                row_count("degree"), score.alias("score")
            )

        return self._alternate(initial_scores, start_side, aggregate_scores, iterations)

    def propagate_labels(self, side: str, iterations: int) -> DataFrame:
        """Run label propagation, initialising each node on ``side`` with its own id.

        Each node takes the ``label`` with the highest total edge ``weight``, or the smallest label on a tie.
        The result holds the nodes of ``side`` if ``iterations`` is even, otherwise those of the opposite side.
        """

        def aggregate_labels(messages: DataFrame, receiver: str) -> DataFrame:
            label_weights = messages.groupBy(receiver, "label").agg(
                F.sum("weight").alias("votes")
            )
            return label_weights.groupBy(receiver).agg(
                max_by_weight("label", "votes").alias("label")
            )

        return self._alternate(
            self.links.select(side).distinct().withColumn("label", col(side)),
            side,
            aggregate_labels,
            iterations,
        )

    def _alternate(
        self,
        node_values: DataFrame,
        sender: str,
        aggregate: Callable[[DataFrame, str], DataFrame],
        iterations: int,
    ) -> DataFrame:
        if iterations < 1:
            raise ValueError("at least one iteration is needed")
        state = IterationState()
        for iteration in range(1, iterations + 1):
            hot_keys = self._hubs[sender]
            messages = self._outgoing[sender].join(
                hot_keys.replicate(node_values).hint("merge"), hot_keys.join_columns
            )
            sender = self._opposite[sender]
            node_values = aggregate(messages, sender)
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                node_values = state.save(node_values)
        return node_values


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected two-column edge list to the smallest node in its ``component``.

    The smallest node of each component has no output row. Implements the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never
    grows, and a long chain converges in a roughly logarithmic number of iterations.
    """
    state = IterationState()
    node, parent = col("node"), col("parent")
    directed_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("parent")
    )
    edges = state.save(
        directed_edges.filter(node != parent).distinct().withColumn("moved", lit(True))
    )

    def get_min_parents(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("parent").alias("smallest"))

    while not edges.filter("moved").isEmpty():
        hot_parents, hot_nodes = run_concurrently(
            edges.sparkSession,
            lambda column, df=edges: HotKeys.find(df, [column]),
            ["parent", "node"],
        )
        # Large-star: repoint each edge to its parent's smallest parent.
        large_star_edges = hot_parents.join(
            edges, get_min_parents(edges).withColumnRenamed("node", "parent"), "left"
        ).select(
            "node",
            coalesce("smallest", "parent").alias("parent"),
            all_not_null("smallest").alias("moved"),
        )
        # Small-star: connect each node and its other parents to its smallest parent.
        needs_reparenting = parent != col("smallest")
        edges = state.save(
            hot_nodes.join(large_star_edges, get_min_parents(large_star_edges))
            .groupBy(
                when(needs_reparenting, parent).otherwise(node).alias("node"),
                col("smallest").alias("parent"),
            )
            .agg(bool_or(col("moved") | needs_reparenting).alias("moved"))
        )
    return edges.select("node", parent.alias("component"))


def find_roots(parents: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root`` and ``depth`` to a table with one ``parent`` per node.

    A root is an ancestor with no row of its own. Both columns are null for nodes that lead into a cycle.
    Pointer jumping doubles the distance covered in each iteration, so depth d takes about log2(d) iterations.
    """
    state = IterationState()
    initial_columns = {
        "ancestor": col("parent"),
        "depth": lit(1).cast("bigint"),
        "rooted": lit(False),
    }
    pointers = state.save(parents.withColumns(initial_columns))
    is_resolved = col("rooted")
    previous_unresolved_count = None
    # If an iteration resolves no nodes, all remaining nodes are in a cycle or descend from one.
    while (unresolved_count := pointers.filter(~is_resolved).count()) not in (
        0,
        previous_unresolved_count,
    ):
        previous_unresolved_count = unresolved_count
        unresolved = pointers.filter(~is_resolved)
        ancestor_lookup = pointers.select(
            col("node").alias("ancestor"), struct(*initial_columns).alias("next")
        )
        updates = {
            "ancestor": coalesce("next.ancestor", "ancestor"),
            "depth": col("depth") + zeroifnull("next.depth"),
            "rooted": coalesce("next.rooted", lit(True)),
        }
        updated_pointers = (
            HotKeys.find(unresolved, ["ancestor"])
            .join(unresolved, ancestor_lookup, "left")
            .withColumns(updates)
            .drop("next")
        )
        pointers = state.save(
            pointers.filter(is_resolved).unionByName(updated_pointers)
        )
    return pointers.select(
        *parents.columns,
        when(is_resolved, col("ancestor")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
    )
