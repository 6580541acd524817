"""Compare sketch estimates with exact values on inputs too large for the sketches to retain every item."""

import bisect

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, timestamp_seconds, when

from forgelake.operators import sketches
from forgelake.schemas import PULL_REQUEST_DETAIL
from tests.samples import START, make_facts_df, rows, table

DAYS, PER_DAY, NEW_PER_DAY = 10, 30_000, 10_000


@pytest.fixture
def crowd(spark):
    """Return events for 30,000 developers per day, of whom 10,000 are new."""
    day = expr(f"id div {PER_DAY}")
    return spark.range(DAYS * PER_DAY).select(
        timestamp_seconds(int(START.timestamp()) + day * 86400).alias("created_at"),
        (day * NEW_PER_DAY + col("id") % PER_DAY).alias("actor_id"),
        lit(None).cast("bigint").alias("repo_id"),
        lit(1).alias("org_id"),
        lit(None).cast("string").alias("type"),
    )


def near(value):
    return pytest.approx(value, rel=0.03)


def test_active_counts_are_within_tolerance_and_zero_for_null_ids(crowd):
    result = rows(
        sketches.active_counts(crowd),
        "type",
        "event_count",
        "developer_estimate",
        "repo_estimate",
    )
    assert result == [(None, PER_DAY, near(PER_DAY), 0)] * DAYS


def test_rolling_counts_deduplicate_returning_developers(crowd):
    daily_sketches = sketches.org_daily_sketches(crowd)
    assert daily_sketches.agg(F.max(length("developers"))).first()[0] < 17_000
    assert [row[2:] for row in rows(sketches.rolling_developers(daily_sketches))] == [
        (
            near(PER_DAY),
            near(PER_DAY + min(day, 6) * NEW_PER_DAY),
            near(PER_DAY + day * NEW_PER_DAY),
        )
        for day in range(DAYS)
    ]


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    total = 400_000
    bucket = col("id") % 1000
    repo_id = (
        when(bucket < 300, -1)
        .when(bucket < 305, -2)
        .when(bucket < 308, -3)
        .when(bucket > 400, col("id"))
    )
    events = spark.range(total).select(
        repo_id.alias("repo_id"), col("id").alias("actor_id")
    )
    assert rows(sketches.heavy_hitters(events)) == [
        ("repo", -2, pytest.approx(2_000, abs=total / 1000)),
        ("repo", -1, pytest.approx(120_000, abs=total / 1000)),
    ]


def test_heavy_hitters_handles_empty_input_and_ignores_null_ids(spark, as_if_huge):
    assert rows(sketches.heavy_hitters(make_facts_df(spark, []))) == []
    assert rows(sketches.heavy_hitters(make_facts_df(spark, [{}, {"repo_id": 1}]))) == [
        ("repo", 1, 1)
    ]


def test_size_quantiles_are_observed_values_within_rank_error(spark):
    sizes = [n * n % 100_003 for n in range(60_000)]
    opened = [{"action": "opened", "additions": size, "deletions": 0} for size in sizes]
    max_int_record = {
        "action": "opened",
        "additions": 2**31 - 1,
        "deletions": 2**31 - 1,
    }
    excluded = [
        {"action": "closed", "additions": 1, "deletions": 1},
        {"action": "opened", "additions": 1},
    ]
    events = table(spark, PULL_REQUEST_DETAIL, [*opened, max_int_record, *excluded])
    [(_, count, *estimates)] = rows(sketches.change_size_quantiles(events))
    sizes.sort()
    assert count == len(sizes) + 1
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        assert (
            estimate in sizes
            and abs(bisect.bisect(sizes, estimate) - quantile * count) <= count / 1000
        )
