"""Skew-handling operators must match a plain join or window while distributing hot keys across tasks."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, when, zeroifnull

from forgelake.operators.skew import SALT, HotKeys, lookup_join, top_per_group
from forgelake.operators.timeline import Timeline, exact_percentiles
from forgelake.sources.literals import create_literal_df
from tests.samples import rows


@pytest.fixture
def skewed(spark, as_if_huge):
    """Return a DataFrame in which key 3 has two thirds of the rows and long runs of null values."""
    rng = random.Random(1)
    keys = [3] * 400 + [rng.randrange(40) for _ in range(200)]
    values = [
        rng.randrange(50) if n in (5, 6, 330) or (n >= 400 and n % 3) else None
        for n in range(600)
    ]
    return create_literal_df(
        spark, zip(keys, range(600), values, strict=True), "key int, n int, value int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup = create_literal_df(
        spark, [(3, "a"), (3, "b"), (4, "c"), (None, "d")], "key int, name string"
    )
    assert rows(lookup_join(skewed, lookup, ["key"], how)) == rows(
        skewed.join(lookup, "key", how)
    )


def test_hot_key_is_detected_by_sampling_and_salted(spark):
    events = spark.range(90_000).withColumn(
        "key", when(col("id") < 30_000, -1).otherwise(col("id"))
    )
    hot_keys = HotKeys.find(events, ["key"])
    max_group_size = (
        hot_keys.scatter(events)
        .groupBy("key", SALT)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert len(hot_keys.hashes) == 1 and max_group_size < 4_500


def test_timeline_matches_plain_window_when_hot_key_is_split(skewed):
    timeline = Timeline.of(skewed, ["key"], ["n"])
    assert timeline.sliced.filter("key = 3").select("_slice").distinct().count() >= 5
    result = (
        timeline.with_previous("previous", col("value"))
        .with_running_total("running", zeroifnull("previous"))
        .with_total("total", col("n"))
    )
    window = Window.partitionBy("key").orderBy("n")
    expected = (
        skewed.withColumn(
            "previous",
            last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("running", F.sum(zeroifnull("previous")).over(window))
        .withColumn("total", F.sum("n").over(Window.partitionBy("key")))
    )
    assert rows(result.rows, *expected.columns) == rows(expected)


def test_exact_percentiles_use_nearest_rank(skewed):
    samples = skewed.withColumn(
        "value", when(col("key") == 3, col("n") % 97).otherwise(col("value"))
    )
    sorted_values_by_key = {}
    for key, value in rows(samples.dropna(), "key", "value"):
        sorted_values_by_key.setdefault(key, []).append(value)
    percentiles = {"median": 50, "p95": 95, "top": 100}
    expected = [
        (
            key,
            *(
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in sorted_values_by_key.items()
    ]
    assert rows(exact_percentiles(samples, ["key"], "value", percentiles)) == expected


def test_top_per_group_is_unchanged_above_window_group_limit_threshold(
    skewed, settings
):
    expected = rows(top_per_group(skewed, ["key"], [desc("n")], 20))
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    assert rows(top_per_group(skewed, ["key"], [desc("n")], 20)) == expected
