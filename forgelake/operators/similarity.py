"""Repository similarity by audience overlap.

Pairing all repositories of every account is quadratic for the most active accounts. Both searches use prefix
filtering instead (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007): two sets with k members in common
still share one after dropping the k - 1 most active members of either. Those members generate no candidate pairs
and are only looked up to verify pairs that could still qualify, so the results are exact.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from forgelake.functions.events import has_action, row_count
from forgelake.operators.developers import activity_links, human_links
from forgelake.operators.skew import HotKeys, lookup_join, tiled_join, top_per_group
from forgelake.operators.timeline import Timeline
from forgelake.sources.scratch import Scratch, materialize

MIN_SHARED_STARGAZERS = 2

_PAIR = ["repo_id", "audience", "other_repo_id", "other_audience"]


def co_starred_repos(
    watches: DataFrame, size: int = 10, prolific_above: int = 256
) -> DataFrame:
    """Return the top ``size`` matches for each repository by shared stargazers, requiring at least two.

    Only accounts with at most ``prolific_above`` stars enter the self-join, which bounds the number of pairs per
    star. A repository's prolific stargazers are hashed into its ``signature`` and processed once per distinct
    signature. The threshold only shifts work between the two paths and never changes the result.
    """
    order_by = [desc("shared_count"), "other_repo_id"]
    is_prolific = col("reach") > prolific_above
    with Scratch(watches.sparkSession) as scratch:
        stars = _memberships(
            activity_links(watches.filter(has_action("started"))),
            MIN_SHARED_STARGAZERS,
            scratch,
        )
        pairs = _pairs_by_stargazer(stars.filter(~is_prolific))
        if stars.filter(is_prolific).isEmpty():
            pairs = _symmetrize_pairs(pairs)
        else:
            repos, members = _compute_signatures(stars.filter(is_prolific), scratch)
            totals = _symmetrize_pairs(
                _add_prolific_stargazer_counts(
                    scratch.table(pairs), repos, members, scratch
                )
            )
            top_pairs = scratch.table(
                top_per_group(totals, ["repo_id"], order_by, size)
            )
            # When both paths find a pair, take the max: the stargazer path has the full count.
            pairs = (
                top_pairs.drop("position")
                .unionByName(
                    _pairs_by_signature(repos, members, top_pairs, size, scratch)
                )
                .groupBy(_PAIR)
                .agg(F.max("shared_count").alias("shared_count"))
            )
        ranked = top_per_group(pairs, ["repo_id"], order_by, size)
        overlap = _jaccard(col("shared_count")).alias("overlap")
        return materialize(
            ranked.select(
                "repo_id", "position", "other_repo_id", "shared_count", overlap
            )
        )


def _pairs_by_stargazer(stars: DataFrame) -> DataFrame:
    """Self-join on stargazer to compute ``shared_count`` for each repository pair, with the lower id first."""
    stars = stars.filter(col("reach") > 1).drop("reach")
    matches = stars.join(_with_other_prefix(stars), "actor_id").filter(
        col("repo_id") < col("other_repo_id")
    )
    return matches.groupBy(_PAIR).agg(row_count("shared_count"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    directions = stack(lit(2), *_PAIR, *_PAIR[2:], *_PAIR[:2]).alias(*_PAIR)
    return pairs.filter(col("shared_count") >= MIN_SHARED_STARGAZERS).select(
        directions, "shared_count"
    )


def _compute_signatures(
    stars: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each repository's ``signature`` (a 96-bit hash of its ``width`` accounts) and each signature's members."""
    signature = bit_xor(xxhash64("actor_id")).cast("decimal(19)") * (1 << 32) + bit_xor(
        F.hash("actor_id")
    )
    repos = scratch.table(
        stars.groupBy("repo_id", "audience").agg(
            signature.alias("signature"), row_count("width")
        )
    )
    representatives = repos.groupBy("signature", "width").agg(
        F.min("repo_id").alias("repo_id")
    )
    members = lookup_join(stars, representatives, ["repo_id"]).select(
        "signature", "width", "actor_id", "reach"
    )
    return repos, _rank_members(scratch.table(members), "signature", scratch)


def _add_prolific_stargazer_counts(
    pairs: DataFrame, repos: DataFrame, members: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add shared prolific stargazers to each pair's count, computing the overlap once per pair of signatures."""
    signatures = repos.select("repo_id", struct("width", "signature").alias("signed"))
    pairs = pairs.join(signatures, "repo_id", "left").join(
        _with_other_prefix(signatures), "other_repo_id", "left"
    )
    has_signatures = isnotnull("signed") & isnotnull("other_signed")
    smaller, larger = (
        when(has_signatures, fn("signed", "other_signed")) for fn in (least, greatest)
    )
    keys = {"signature": smaller["signature"], "other_signature": larger["signature"]}
    pairs = scratch.table(
        pairs.withColumns(keys | {"unchecked": smaller["width"]}).drop(
            "signed", "other_signed"
        )
    )
    signature_pairs = (
        pairs.select(*keys, "unchecked")
        .dropna()
        .distinct()
        .withColumn("counted", lit(0))
    )
    shared_counts = _count_shared(
        signature_pairs, members, "signature", scratch
    ).select(*keys, "shared")
    total = col("shared_count") + zeroifnull("shared")
    return lookup_join(pairs, shared_counts, list(keys), "left").select(
        *_PAIR, total.alias("shared_count")
    )


def _pairs_by_signature(
    repos: DataFrame,
    members: DataFrame,
    top_pairs: DataFrame,
    size: int,
    scratch: Scratch,
) -> DataFrame:
    """Find pairs that could displace a repository's ``top_pairs`` based on prolific stargazers alone.

    Repositories with the same signature are interchangeable here, so only the lowest ids per signature can be
    selected. A candidate's overlap must reach the count at rank ``size``, and the signature's full width if more
    than ``size`` repositories share that signature.
    """
    cutoffs = top_pairs.filter(col("position") == size).select(
        "repo_id", "shared_count"
    )
    min_cutoff = F.min(coalesce("shared_count", lit(MIN_SHARED_STARGAZERS)))
    min_overlap = greatest(min_cutoff, when(count("*") > size, F.max("width"))).alias(
        "needed"
    )
    thresholds = (
        repos.join(cutoffs, "repo_id", "left").groupBy("signature").agg(min_overlap)
    )
    prefixes = scratch.table(
        lookup_join(members, thresholds, ["signature"]).filter(
            col("place") >= col("needed")
        )
    )
    candidates = (
        tiled_join(prefixes, _with_other_prefix(members), ["actor_id"])
        .filter(col("other_width") >= col("needed"))
        .groupBy("signature", "other_signature", (col("needed") - 1).alias("unchecked"))
        .agg(row_count("counted"), (F.min("other_place") - 1).alias("other_unchecked"))
        .filter(col("counted") + col("other_unchecked") > col("unchecked"))
    )
    matches = _count_shared(candidates, members, "signature", scratch).filter(
        col("shared") > col("unchecked")
    )
    candidate_repos = _with_other_prefix(
        top_per_group(repos, ["signature"], ["repo_id"], size + 1)
    )
    matched_repos = lookup_join(
        scratch.table(matches), candidate_repos, ["other_signature"]
    )
    top_matches = top_per_group(
        matched_repos, ["signature"], [desc("shared"), "other_repo_id"], size + 1
    )
    pairs = lookup_join(repos, top_matches, ["signature"]).filter(
        col("repo_id") != col("other_repo_id")
    )
    return pairs.select(*_PAIR, col("shared").alias("shared_count"))


def similar_repos(
    facts: DataFrame, threshold: float = 0.3, min_audience: int = 5
) -> DataFrame:
    """Return all repository pairs whose human audiences have a Jaccard ``similarity`` of at least ``threshold``.

    The smaller audience must share a larger fraction of its developers, so prefix filtering skips more of it.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    audience = col("audience")
    other_audience = col("other_audience")
    num_skipped = floor((2 * numerator * audience - 1) / (numerator + denominator))
    other_num_skipped = floor((numerator * other_audience - 1) / denominator)

    def meets_threshold(shared_count: Column) -> Column:
        return (
            shared_count * denominator
            >= (audience + other_audience - shared_count) * numerator
        )

    with Scratch(facts.sparkSession) as scratch:
        members = _rank_members(
            _memberships(human_links(facts, facts), min_audience, scratch),
            "repo_id",
            scratch,
        )
        smaller_prefixes = members.filter(
            (col("place") > num_skipped) & (col("reach") > 1)
        )
        larger_prefixes = _with_other_prefix(members).filter(
            col("other_place") > other_num_skipped
        )
        # Uncounted shared developers rank above every counted one, and one side's prefix filter skips all of them.
        max_uncounted = least(
            "unchecked", "other_unchecked", greatest(num_skipped, other_num_skipped)
        )
        candidates = (
            tiled_join(smaller_prefixes, larger_prefixes, ["actor_id"])
            .filter(array(audience, "repo_id") < array(other_audience, "other_repo_id"))
            .filter(meets_threshold(audience))
            .groupBy(_PAIR)
            .agg(
                row_count("counted"),
                (F.min("place") - 1).alias("unchecked"),
                (F.min("other_place") - 1).alias("other_unchecked"),
            )
            .filter(meets_threshold(col("counted") + max_uncounted))
        )
        similar_pairs = _count_shared(candidates, members, "repo_id", scratch).filter(
            meets_threshold(col("shared"))
        )
        id_columns = ["repo_id", "other_repo_id"]
        sorted_ids = least(*id_columns).alias(id_columns[0]), greatest(
            *id_columns
        ).alias(id_columns[1])
        return materialize(
            similar_pairs.select(
                *sorted_ids, _jaccard(col("shared")).alias("similarity")
            )
        )


def _jaccard(shared_count: Column) -> Column:
    return shared_count / (col("audience") + col("other_audience") - shared_count)


def _memberships(links: DataFrame, min_audience: int, scratch: Scratch) -> DataFrame:
    """Keep links to repositories that meet ``min_audience``, adding each account's degree among them as ``reach``."""
    links = scratch.table(links.select("repo_id", "actor_id"))
    audiences = (
        links.groupBy("repo_id")
        .agg(row_count("audience"))
        .filter(col("audience") >= min_audience)
    )
    eligible_links = lookup_join(links, audiences, ["repo_id"])
    actor_degrees = eligible_links.groupBy("actor_id").agg(row_count("reach"))
    return scratch.table(
        HotKeys.find(links, ["actor_id"]).join(eligible_links, actor_degrees)
    )


def _rank_members(members: DataFrame, owner: str, scratch: Scratch) -> DataFrame:
    """Add ``place``, each account's 1-based rank within ``owner`` by descending ``reach``, with ties broken by id."""
    timeline = Timeline.of(
        members.withColumn("descending", -col("reach")),
        [owner],
        ["descending", "actor_id"],
    )
    return scratch.table(
        timeline.with_running_total("place", lit(1)).rows.drop("descending")
    )


def _count_shared(
    pairs: DataFrame, members: DataFrame, owner: str, scratch: Scratch
) -> DataFrame:
    """Add ``shared``: the accounts already ``counted``, plus matches among the left side's top ``unchecked`` ranks."""
    pairs = scratch.table(pairs)
    keys = [owner, f"other_{owner}"]
    unverified_pairs = pairs.filter(col("unchecked") > 0).select(*keys, "unchecked")
    match_counts = (
        tiled_join(
            unverified_pairs, members.select(owner, "actor_id", "place"), [owner]
        )
        .filter(col("place") <= col("unchecked"))
        .join(_with_other_prefix(members), [keys[1], "actor_id"], "left_semi")
        .groupBy(keys)
        .agg(row_count("found"))
    )
    return pairs.join(match_counts, keys, "left").withColumn(
        "shared", col("counted") + zeroifnull("found")
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(
            column if column == "actor_id" else f"other_{column}"
            for column in df.columns
        )
    )
