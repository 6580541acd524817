"""Allow or block pages by URL rules, falling back to the host's link graph reputation when no rule matches.

Trust propagates forward along links from allowed hosts (Gyöngyi et al., "Combating Web Spam with TrustRank",
2004). Distrust propagates backward along links from blocked hosts (Krishnan and Raj, "Web Spam Detection with
Anti-Trust Rank", 2006).

Both are divided among a host's neighbours, so each member of a large link farm gets almost no distrust from its hub.
The same iterations therefore also compute two scores that are averaged at the receiver: *exposure*, the extent to
which a host's outlinks lead to blocked hosts, and *endorsement*, the extent to which its inlinks come from allowed
hosts. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    stack,
    startswith,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from forgelake.operators.skew import HotKeys, lookup_join
from forgelake.session import fixed_partitions
from forgelake.sources.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

CHECKPOINT_INTERVAL = 5

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""<[aA]\s(?i)(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    threshold: float = 0.25,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) using ``rules`` (``RULE_SCHEMA``).

    Returns ``page_id``, ``host``, ``path``, the applied ``rule``, the ``verdict``, the host's ``trust`` and
    ``distrust``, and ``decided_by``, which is ``rule``, ``distrust``, ``exposure`` or null. Scores propagate only
    over links found in the pages, never between hosts that merely share a domain.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence, and blocking rules
    win ties. A page with no matching rule is blocked if its host's distrust exceeds its trust by more than
    ``threshold``. Each host is seeded with the fractions of its pages that rules allow and block, so that scores do
    not shrink as the crawl grows: a fully blocked host contributes a distrust of 1. An unmatched page is also blocked
    if its host's exposure exceeds both its endorsement and its trust by more than ``threshold``. A host that links
    only to a fully blocked host has an exposure of ``damping``, regardless of how many other hosts do the same.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Null or empty HTML has no
    links, and long HTML is never truncated. Duplicate pages and null ids are treated like any other row. A rule
    with a null host or verdict is ignored, and a null path matches every path. If ``rules`` is empty, all pages are
    allowed; if ``pages`` is empty, so is the result. Other columns are ignored.
    """
    parsed_df = pages.select(
        "page_id",
        _ascii_lower(_url_part(1)).alias("host"),
        _url_part(2).alias("path"),
        "html",
    )
    has_host = col("host") != ""
    urls_df = parsed_df.drop("html")
    hot_hosts = HotKeys.find(urls_df, ["host"])
    matching_rules = F.filter("rules", lambda rule: startswith("path", rule["path"]))
    best_rule = array_max(matching_rules)
    with Scratch(pages.sparkSession) as scratch:
        hosts_df = scratch.table(urls_df.filter(has_host).select("host").distinct())
        host_rules_df = scratch.table(_rules_by_host(hosts_df, rules))
        seed_fractions = [
            (count_if(best_rule["verdict"] == verdict) / count("*")).alias(score_name)
            for verdict, score_name in ((ALLOW, "trust"), (BLOCK, "distrust"))
        ]
        seeds_df = (
            hot_hosts.join(urls_df, host_rules_df).groupBy("host").agg(*seed_fractions)
        )
        reputation_df = propagate_reputation(
            _extract_links(parsed_df.filter(has_host)), seeds_df, damping, iterations
        )
        lookup_df = materialize(
            reputation_df.join(hosts_df, "host", "left_semi").join(
                host_rules_df, "host", "full"
            )
        )
    trust = zeroifnull("trust")
    distrust = zeroifnull("distrust")
    net_exposure = zeroifnull("exposure") - greatest("endorsement", trust)
    block_reason = when(distrust - trust > threshold, "distrust").when(
        net_exposure > threshold, "exposure"
    )
    reputation_verdict = when(block_reason.isNull(), ALLOW).otherwise(BLOCK)
    return hot_hosts.join(urls_df, lookup_df, "left").select(
        "page_id",
        "host",
        "path",
        best_rule["name"].alias("rule"),
        coalesce(best_rule["verdict"], reputation_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
        when(best_rule.isNotNull(), "rule").otherwise(block_reason).alias("decided_by"),
    )


def propagate_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Propagate the ``trust`` and ``distrust`` of each seed ``host`` over ``links`` (``source``, ``target``).

    Both are personalised PageRank scores, computed in the same iterations. Links are deduplicated. Dangling nodes
    retain their score, so the seed totals are preserved. Unreachable hosts are omitted from the result.

    A host's ``exposure`` is ``damping`` times the mean, over the hosts that it links to, of their exposure or their
    seeded distrust, whichever is larger. Its ``endorsement`` is the same for trust, over the hosts that link to it.
    """
    spark = links.sparkSession
    node_keys = ["trusting", "host"]
    score_contrib = damping * col("score") / col("ways")
    mean_contrib = damping * greatest("mean", "seed") / col("senders")
    with Scratch(spark) as scratch:
        unpivoted = stack(lit(2), lit(True), "trust", lit(False), "distrust").alias(
            "trusting", "score"
        )
        initial_df = scratch.table(
            seeds.select("host", unpivoted).filter(col("score") > 0)
        )
        scores_df = initial_df.withColumns({"mean": lit(0.0), "seed": col("score")})
        restart_df = scores_df.withColumn("score", (1 - damping) * col("score"))
        edges_df = scratch.table(
            _propagation_edges(links, initial_df.select(node_keys), scratch)
        )
        hot_keys = HotKeys.find(edges_df, node_keys)
        # Partition and sort the edges once, so that each iteration shuffles only scores and pre-aggregated messages.
        edges_df = hot_keys.scatter(edges_df).repartition(
            fixed_partitions(spark), *hot_keys.join_columns
        )
        edges_df = edges_df.sortWithinPartitions(hot_keys.join_columns).persist()
        try:
            for iteration in range(1, iterations + 1):
                scored_edges_df = edges_df.join(
                    hot_keys.replicate(scores_df), hot_keys.join_columns
                )
                contribs = (
                    score_contrib.alias("score"),
                    mean_contrib.alias("mean"),
                    lit(0.0).alias("seed"),
                )
                messages_df = scored_edges_df.select(
                    "trusting", col("receiver").alias("host"), *contribs
                )
                sums = (F.sum(name).alias(name) for name in ("score", "mean", "seed"))
                scores_df = (
                    messages_df.unionByName(restart_df).groupBy(node_keys).agg(*sums)
                )
                if iteration % CHECKPOINT_INTERVAL == 0:
                    scores_df = scratch.table(scores_df)
            totals = [
                F.round(
                    F.sum(when(condition, zeroifnull(value_column)).otherwise(0.0)), 12
                ).alias(name)
                for value_column, names in (
                    ("score", ("trust", "distrust")),
                    ("mean", ("endorsement", "exposure")),
                )
                for condition, name in zip(
                    (col("trusting"), ~col("trusting")), names, strict=True
                )
            ]
            return materialize(scores_df.groupBy("host").agg(*totals))
        finally:
            edges_df.unpersist()


def _propagation_edges(
    links: DataFrame, seed_nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build the edges along which each ``host`` propagates trust or distrust to a ``receiver``.

    ``ways`` is the host's out-degree, over which its score is split evenly. ``senders`` is the receiver's in-degree.
    """
    node_keys = seed_nodes.columns
    directions = stack(
        lit(2), lit(True), "source", "target", lit(False), "target", "source"
    )
    cross_host_df = links.select("source", "target").filter(
        col("source") != col("target")
    )
    edges_df = scratch.table(
        cross_host_df.distinct().select(directions.alias(*node_keys, "receiver"))
    )
    degrees_df = scratch.table(
        edges_df.groupBy(node_keys).agg(count("*").alias("ways"))
    ).withColumn("senders", col("ways"))
    nodes_df = seed_nodes.unionByName(
        degrees_df.select((~col("trusting")).alias("trusting"), "host")
    ).distinct()
    self_loops_df = nodes_df.join(degrees_df, node_keys, "left_anti").withColumns(
        {"receiver": col("host"), "ways": lit(1)}
    )
    # Trust and distrust propagate in opposite directions, so a host's in-degree for one is its out-degree for the other.
    in_degrees_df = degrees_df.select(
        (~col("trusting")).alias("trusting"), col("host").alias("receiver"), "senders"
    )
    outgoing_df = scratch.table(
        lookup_join(edges_df, degrees_df.drop("senders"), node_keys)
    )
    weighted_edges_df = lookup_join(
        outgoing_df, in_degrees_df, ["trusting", "receiver"]
    )
    return weighted_edges_df.unionByName(self_loops_df, allowMissingColumns=True)


def _extract_links(pages: DataFrame) -> DataFrame:
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    links_df = pages.select(
        col("host").alias("source"), explode(targets).alias("target")
    )
    return links_df.withColumn("target", _ascii_lower(col("target")))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, as structs that sort by precedence."""
    domain = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    name = concat(domain, path)
    rule = struct(
        length(name).alias("length"), "verdict", name.alias("name"), path.alias("path")
    )
    rules = rules.dropna(subset=["host", "verdict"]).select(
        domain.alias("domain"), rule.alias("rule")
    )
    invalid_count_expr = count_if(~col("rule.verdict").isin(ALLOW, BLOCK))
    max_labels, invalid_count = rules.agg(
        F.max(size(split("domain", r"\."))), invalid_count_expr
    ).first()
    if invalid_count:
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    domains = array(
        *(
            substring_index("host", ".", -num_labels)
            for num_labels in range(1, (max_labels or 1) + 1)
        )
    )
    host_domains_df = hosts.select(
        "host", explode(array_distinct(domains)).alias("domain")
    )
    return (
        lookup_join(host_domains_df, rules, ["domain"])
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )


def _url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
