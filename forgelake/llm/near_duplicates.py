"""Cluster near-duplicate documents using SuperMinHash LSH banding, exact verification and union-find.

Documents that match in a band share a *bucket*. Document pairs are never enumerated. Instead, the shingle sets are
partitioned into *tiles* of bounded size, in each of which union-find verifies only documents not yet connected:

1. Documents with identical sets are linked to the first of them, which becomes their representative.
2. Every document is compared with its *pivot* (the ``home`` column): the member of its largest bucket with the
   largest total bucket size. The pivot is the centre of its cluster, so this connects most clusters, however many
   tiles they span.
3. Components that still share a bucket are compared in a second round of tiles. An oversized bucket, such as one
   caused by a common passage, is first replaced with finer buckets by prefix filtering, which loses no links.
4. The trees of all tiles are merged by distributed connected components.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    every,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from forgelake.llm.arrays import from_list_array, matrix_to_list_array, to_list_array
from forgelake.llm.frames import (
    broadcast_if_small,
    broadcast_or_salted_join,
    salted_join,
    with_struct_fields,
)
from forgelake.llm.superminhash import band_keys, shingle_sets, compute_signatures
from forgelake.llm.tasks import map_texts
from forgelake.llm.union_find import cluster_similar_sets
from forgelake.operators.graph import connected_components
from forgelake.sources.scratch import Scratch, materialize

_FINGERPRINT_COLUMNS = ["set_high", "set_low"]

# A document's weight is its shingle count plus this overhead, which also bounds the number of documents per tile.
_BASE_WEIGHT = 500

# A block's documents are numbered in lanes of this size, so any subset of a lane fits in one 64-bit mask.
_LANE_SIZE = 64


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose sets of ``shingle_words``-word shingles reach a Jaccard similarity of ``min_percent``.

    A pair with similarity s matches in none of the ``bands`` of ``band_slots`` slots with a probability of about
    (1 - s ** band_slots) ** bands; by default 5 in a million at 0.8, and 6 in a billion at 0.85. Every link is
    verified against the full sets. ``block_weight`` and ``crowd`` only affect how the work is partitioned.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_slots: int = 6
    block_weight: int = 200_000
    crowd: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_slots) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingles and bands need a positive size, and min_percent must be from 1 to 100"
            )

    def group(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` per row.

        A document is kept if it has that smallest id. Texts that are null or have no words are never linked.
        Nor is a row with a null id; it gets a null component and is kept. Rows that share an id count as one document
        with the links of all their texts. An empty table returns no rows, and other columns are ignored.
        """
        texts = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
        with Scratch(documents.sparkSession) as scratch:
            sketches = scratch.table(self._sketch(texts))
            eligible = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
            exact_groups = eligible.groupBy(_FINGERPRINT_COLUMNS).agg(
                F.min("doc_id").alias("first"), count("*").alias("count")
            )
            joined = broadcast_or_salted_join(
                eligible,
                scratch.table(exact_groups.filter(col("count") > 1)),
                _FINGERPRINT_COLUMNS,
                "left",
            )
            is_exact_duplicate = col("doc_id") != coalesce("first", "doc_id")
            edges = joined.filter(is_exact_duplicate).select("doc_id", "first")
            edges = edges.union(
                self._similar(texts, joined.filter(~is_exact_duplicate), scratch)
            )
            grouped = _with_component(sketches, connected_components(edges))
            is_kept = col("doc_id").eqNullSafe(col("component")).alias("kept")
            return materialize(
                grouped.select(
                    "doc_id",
                    "n_shingles",
                    col("component").alias("component_id"),
                    is_kept,
                )
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return one unchanged row per cluster, plus all rows with a null id."""
        groups = self.group(documents)
        id_stats = groups.groupBy("doc_id").agg(
            count("*").alias("rows"), every("kept").alias("kept")
        )
        affected = materialize(id_stats.filter(~col("kept") | (col("rows") > 1)))
        unaffected = documents.join(
            broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
        )
        repeated_ids = broadcast_if_small(affected.filter("kept").select("doc_id"))
        repeated = documents.select("doc_id", struct("*").alias("row")).join(
            repeated_ids, "doc_id", "left_semi"
        )
        deduped = (
            repeated.groupBy("doc_id")
            .agg(min_by("row", xxhash64("row.text")).alias("row"))
            .select("row.*")
        )
        return deduped.unionByName(unaffected)

    def _sketch(self, texts: DataFrame) -> DataFrame:
        def sketch_batch(batch: pa.Array) -> pa.Array:
            shingles, offsets = shingle_sets(batch, self.shingle_words)
            digests = b"".join(
                xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            )
            buckets = band_keys(
                compute_signatures(shingles, offsets, self.bands * self.band_slots),
                self.bands,
            )
            fields = [
                np.diff(offsets),
                *np.frombuffer(digests, np.int64).reshape(-1, 2).T,
                matrix_to_list_array(buckets),
            ]
            return pa.StructArray.from_arrays(
                fields, ["n_shingles", *_FINGERPRINT_COLUMNS, "buckets"]
            )

        schema = "n_shingles long, set_high long, set_low long, buckets array<long>"
        return with_struct_fields(
            texts, map_texts(texts.sparkSession, sketch_batch, schema)
        ).drop("text")

    def _sets(self, texts: DataFrame) -> DataFrame:
        def shingle_batch(batch: pa.Array) -> pa.Array:
            shingles, offsets = shingle_sets(batch, self.shingle_words)
            return to_list_array(shingles.view(np.int64), offsets)

        return texts.select(
            "doc_id",
            map_texts(texts.sparkSession, shingle_batch, "array<long>").alias(
                "shingles"
            ),
        )

    def _similar(
        self, texts: DataFrame, sketches: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return edges (id pairs) that connect all similar documents sharing a bucket."""
        weight = (col("n_shingles") + _BASE_WEIGHT).alias("weight")
        bucketed = sketches.select("doc_id", weight, explode("buckets").alias("bucket"))
        sizes = scratch.table(
            bucketed.groupBy("bucket").count().filter(col("count") > 1)
        )
        centrality = F.sum("count").over(Window.partitionBy("doc_id"))
        members = scratch.table(
            broadcast_or_salted_join(bucketed, sizes, ["bucket"]).withColumn(
                "centrality", centrality
            )
        )
        blocks = self._blocks(_assign_primary_buckets(members, scratch), scratch)
        sets = scratch.table(
            self._sets(
                texts.join(
                    broadcast_if_small(blocks.select("doc_id")), "doc_id", "left_semi"
                )
            )
        )

        doc_and_pivot = explode(array("doc_id", "home")).alias("doc_id")
        tile_docs = blocks.select(
            col("block").alias("tile"), "home", doc_and_pivot
        ).distinct()
        tile_docs = tile_docs.withColumns(
            {"component": col("doc_id"), "leads": col("doc_id") == col("home")}
        )
        components = scratch.table(self._verify(tile_docs, sets))
        assignments = scratch.table(
            _with_component(blocks.select("doc_id", "weight", "block"), components)
        )
        unresolved = _find_unresolved_members(
            members.select("bucket", "doc_id").join(assignments, "doc_id"), scratch
        )

        is_oversized = col("outsiders") > self.crowd
        if not unresolved.filter(is_oversized).isEmpty():
            docs_to_rebucket = assignments.join(
                unresolved.filter(is_oversized), "doc_id", "left_semi"
            )
            prefixes = self._prefix_buckets(
                docs_to_rebucket.join(sets, "doc_id"), scratch
            )
            rebucketed = scratch.table(prefixes.join(assignments, "doc_id"))
            unresolved = unresolved.filter(~is_oversized).unionByName(
                _find_unresolved_members(rebucketed, scratch)
            )
        if unresolved.isEmpty():
            return components
        return components.union(self._verify(self._meetings(unresolved, scratch), sets))

    def _blocks(self, documents: DataFrame, scratch: Scratch) -> DataFrame:
        """Add a ``block`` id per ``home``, salting groups that exceed ``block_weight`` into several blocks."""
        documents = scratch.table(documents)
        split_counts = documents.groupBy("home").agg(
            ceil(F.sum("weight") / self.block_weight).alias("parts")
        )
        oversized = scratch.table(split_counts.filter(col("parts") > 1))
        block = xxhash64("home", pmod(xxhash64("doc_id"), "parts"))
        return documents.join(broadcast_if_small(oversized), "home", "left").withColumn(
            "block", block
        )

    def _meetings(self, unresolved: DataFrame, scratch: Scratch) -> DataFrame:
        """Assign a document to the tiles pairing its block with each block that has another component in its buckets.

        Members of a large component are put in separate blocks from the non-members in their buckets, so they are
        replicated once per block of non-members rather than once per non-member.
        """
        group_key = xxhash64("majority", col("component") == col("majority"))
        block_key = F.max(struct("count", group_key.alias("side")))["side"]
        docs = unresolved.groupBy("doc_id", "component").agg(
            block_key.alias("home"), F.max("weight").alias("weight")
        )
        index = (
            row_number().over(
                Window.partitionBy("block").orderBy("component", "doc_id")
            )
            - 1
        )
        bit = call_function("shiftleft", lit(1).cast("long"), index % _LANE_SIZE)
        indexed = self._blocks(docs, scratch).withColumns(
            {"lane": floor(index / _LANE_SIZE), "bit": bit}
        )
        indexed = scratch.table(
            indexed.select("doc_id", "component", "block", "lane", "bit")
        )
        candidates = _build_candidate_pairs(
            unresolved.select("bucket", "doc_id").join(indexed, "doc_id"), scratch
        )
        tile_docs = indexed.join(candidates, ["block", "lane"]).filter(
            col("visitors").bitwiseAND(col("bit")) != 0
        )
        tile = xxhash64(least("block", "other"), greatest("block", "other"))
        return tile_docs.select(
            tile.alias("tile"), "doc_id", "component", lit(False).alias("leads")
        )

    def _prefix_buckets(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Bucket documents by prefix shingle, so any two similar documents in different components share a bucket.

        With shingles ordered rarest first, the first one that two sets share precedes the rest of their overlap. So a
        document can skip the bucket of any shingle with too few after it (Xiao et al., "Efficient Similarity Joins for
        Near Duplicate Detection", 2008). Common passages sort last and create no buckets. Shingles are counted
        across all documents, and each count is sent to a block once, however many of its documents have the shingle.
        """

        def select_prefixes(block: pa.Table, stats: pa.Table) -> pa.Table:
            stats = stats.sort_by([("holders", "descending"), ("bucket", "ascending")])
            shingles, offsets = from_list_array(block["shingles"])
            sizes = np.diff(offsets).astype(np.int64)
            ranks = (
                pc.index_in(pa.array(shingles), stats["bucket"].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            doc_indices = np.repeat(np.arange(len(sizes)), sizes)[ranks >= 0]
            ranks = ranks[ranks >= 0]
            ranks = ranks[np.lexsort((ranks, doc_indices))]
            overlap = (
                np.arange(len(doc_indices))
                - np.searchsorted(doc_indices, doc_indices)
                + 1
            )
            union = (
                sizes[doc_indices]
                + np.maximum(stats["smallest"].to_numpy()[ranks], overlap)
                - overlap
            )
            in_prefix = 100 * overlap >= self.min_percent * union
            columns = [
                stats["bucket"].take(ranks[in_prefix]),
                block["doc_id"].take(doc_indices[in_prefix]),
            ]
            return pa.table(columns, ["bucket", "doc_id"])

        sets = sets.select("block", "doc_id", "component", "shingles").repartition(
            "block"
        )
        exploded = sets.withColumn("size", size("shingles")).withColumn(
            "bucket", explode("shingles")
        )
        aggs = (
            count("*").alias("holders"),
            F.min("size").alias("smallest"),
            _single_value_or_null("component").alias("sole"),
        )
        block_stats = scratch.table(exploded.groupBy("block", "bucket").agg(*aggs))
        stats = block_stats.groupBy("bucket").agg(
            F.sum("holders").alias("holders"),
            F.min("smallest").alias("smallest"),
            _single_value_or_null("sole").alias("sole"),
        )
        shared = block_stats.select("block", "bucket").join(
            scratch.table(stats.filter(isnull("sole"))), "bucket"
        )
        return (
            sets.groupBy("block")
            .cogroup(shared.groupBy("block"))
            .applyInArrow(select_prefixes, "bucket long, doc_id long")
        )

    def _verify(self, tile_docs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return each component merged in a ``tile`` as ``node``, with its new root. ``leads`` rows remain roots."""

        def cluster_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("leads", "descending")])
            merged = cluster_similar_sets(
                tile["component"].to_numpy(),
                *from_list_array(tile["shingles"]),
                self.min_percent,
            )
            return pa.table(list(merged), ["node", "component"])

        tiles = (
            tile_docs.join(sets, "doc_id")
            .select("tile", "leads", "component", "shingles")
            .groupBy("tile")
        )
        return tiles.applyInArrow(cluster_tile, "node long, component long")


def _single_value_or_null(column: str) -> Column:
    """Aggregate to the value shared by all rows of a group, or null if they differ or any is null."""
    return when(
        every(isnotnull(column)) & (F.min(column) == F.max(column)), F.min(column)
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _assign_primary_buckets(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each document's ``weight`` and pivot (``home``), looking up only its largest bucket."""
    pivot = F.max(struct("centrality", "doc_id"))["doc_id"]
    pivots = scratch.table(
        members.groupBy("bucket").agg(pivot.alias("home"), count("*").alias("count"))
    )
    largest_bucket = F.max(struct("count", "bucket"))["bucket"]
    documents = members.groupBy("doc_id").agg(
        largest_bucket.alias("bucket"), F.max("weight").alias("weight")
    )
    return broadcast_or_salted_join(documents, pivots, ["bucket"]).drop(
        "bucket", "count"
    )


def _find_unresolved_members(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of buckets that span multiple components and multiple blocks.

    Each row gets its bucket's ``count``, largest component (``majority``) and number of other members (``outsiders``).
    """
    counts = members.groupBy("bucket", "component").agg(
        count("*").alias("share"), _single_value_or_null("block").alias("block")
    )
    bucket_stats = counts.groupBy("bucket").agg(
        F.sum("share").alias("count"),
        (F.sum("share") - F.max("share")).alias("outsiders"),
        F.max(struct("share", "component"))["component"].alias("majority"),
        isnotnull(_single_value_or_null("block")).alias("have_met"),
    )
    unresolved_buckets = scratch.table(
        bucket_stats.filter((col("outsiders") > 0) & ~col("have_met"))
    )
    return scratch.table(salted_join(members, unresolved_buckets, ["bucket"]))


def _build_candidate_pairs(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a ``visitors`` bitmask of the documents per ``block`` and ``lane`` that share a bucket with ``other``.

    Lanes are paired with blocks rather than documents, and all buckets that two blocks share are ORed into one mask.
    A bucket does not pair a lane with a block if their members of it all belong to the same component.
    """
    lanes = members.groupBy("bucket", "block", "lane")
    lanes = scratch.table(
        lanes.agg(
            bit_or("bit").alias("party"),
            _single_value_or_null("component").alias("sole"),
        )
    )
    blocks = lanes.groupBy("bucket", col("block").alias("other")).agg(
        _single_value_or_null("sole").alias("host")
    )
    pairs = lanes.join(blocks, "bucket").filter(
        coalesce(col("sole") != col("host"), lit(True))
    )
    return pairs.groupBy("block", "lane", "other").agg(
        bit_or("party").alias("visitors")
    )
