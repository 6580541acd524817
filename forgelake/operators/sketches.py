"""Approximate aggregations using bounded-size, mergeable sketches, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
)

from forgelake.functions.events import has_action, all_not_null, row_count
from forgelake.functions.times import DASHBOARD_ZONE, local_day
from forgelake.operators.periods import day_range_window
from forgelake.operators.pull_requests import change_size

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14

# Number of counters in a frequent-items sketch. The count error is below 3.5 / 16,384 of the total row count.
TRACKED_ITEMS = 10_000
MERGE_BUCKETS = 64

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

ENTITY_KINDS = {"repo": "repo_id", "developer": "actor_id"}


def _distinct_sketch(column: str) -> Column:
    return hll_sketch_agg(column, HLL_PRECISION)


def active_counts(facts: DataFrame, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Estimate distinct developers and repositories per day and event type, shuffling sketches instead of IDs."""
    return facts.groupBy(local_day(zone=zone).alias("day"), "type").agg(
        row_count(),
        hll_sketch_estimate(_distinct_sketch("actor_id")).alias("developer_estimate"),
        hll_sketch_estimate(_distinct_sketch("repo_id")).alias("repo_estimate"),
    )


def org_daily_sketches(facts: DataFrame, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Build a HyperLogLog sketch of ``developers`` per organisation and day."""
    return (
        facts.filter(all_not_null("org_id", "actor_id"))
        .groupBy("org_id", local_day(zone=zone).alias("day"))
        .agg(_distinct_sketch("actor_id").alias("developers"))
    )


def rolling_developers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time distinct developers per organisation and day from the daily sketches."""
    merged_sketch = hll_union_agg("developers")
    return sketches.select(
        "org_id",
        "day",
        hll_sketch_estimate("developers").alias("daily_estimate"),
        hll_sketch_estimate(merged_sketch.over(day_range_window("org_id", -6))).alias(
            "weekly_estimate"
        ),
        hll_sketch_estimate(merged_sketch.over(day_range_window("org_id"))).alias(
            "total_estimate"
        ),
    )


def heavy_hitters(facts: DataFrame, share: float = 0.005) -> DataFrame:
    """Find repositories and developers with at least ``share`` of all events in a single pass.

    There are no false negatives. False positives are below the threshold by less than 0.1% of all events.
    """
    threshold = share - 0.0005
    if threshold < 0.0005:
        raise ValueError("the sketch cannot resolve a share below 0.1%")

    # At most 1 / threshold entities can reach the threshold; the extra slots allow for null IDs.
    top_k = int(1 / threshold) + 2
    sketch_aggs = [
        expr(f"approx_top_k_accumulate({col}, {TRACKED_ITEMS})").alias(kind)
        for kind, col in ENTITY_KINDS.items()
    ]
    most_frequent = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_ITEMS}), {top_k})"
    )
    # Merge the per-partition sketches in two stages so that no single task receives all of them.
    return (
        facts.withColumn("lane", spark_partition_id() % MERGE_BUCKETS)
        .groupBy("lane")
        .agg(row_count(), *sketch_aggs)
        .unpivot("event_count", list(ENTITY_KINDS), "kind", "sketch")
        .groupBy("kind")
        .agg(
            F.sum("event_count").alias("event_count"),
            most_frequent.alias("most_frequent"),
        )
        .select("kind", "event_count", inline("most_frequent"))
        .filter(
            all_not_null("item") & (F.col("count") >= F.col("event_count") * threshold)
        )
        .select(
            "kind",
            F.col("item").alias("entity_id"),
            F.col("count").alias("event_estimate"),
        )
    )


def change_size_quantiles(
    pull_requests: DataFrame, zone: str = DASHBOARD_ZONE
) -> DataFrame:
    """Estimate the p50, p90 and p99 of lines changed in the pull requests opened each day."""
    quantiles = {"p50_size": 0.5, "p90_size": 0.9, "p99_size": 0.99}
    sizes = percentile_approx(
        change_size(), list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        pull_requests.filter(
            has_action("opened") & all_not_null("additions", "deletions")
        )
        .groupBy(local_day(zone=zone).alias("day"))
        .agg(
            row_count("opened_count"),
            *(sizes[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
