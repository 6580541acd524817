"""Tests that the filter cube computes exact counts and keeps task size bounded as the table grows."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping

from forgelake.functions.times import local_day
from forgelake.operators import volume
from tests.samples import at, make_facts_df, rows

FILTERS = ("day", "type", "language")


def make_random_events_df(spark, count):
    random_choice = random.Random(1).choice
    values_by_column = {
        "created_at": [at(hour) for hour in (0, 15, 16, 40)],
        "type": [None, "", "PushEvent", "pushevent"],
        "language": [None, "C", "Go"],
        "actor_id": [None, *range(20)],
        "repo_id": [None, *range(50)],
    }
    return make_facts_df(
        spark,
        [
            {name: random_choice(values) for name, values in values_by_column.items()}
            for _ in range(count)
        ],
    )


@pytest.mark.parametrize("count", [0, 1, 400])
def test_filter_cube_matches_builtin_cube(spark, count):
    events_df = make_random_events_df(spark, count)
    grouping_flags = [grouping(name) == 1 for name in FILTERS]
    counts = [F.count("*"), count_distinct("actor_id"), count_distinct("repo_id")]
    expected_df = (
        events_df.withColumn("day", local_day())
        .cube(*FILTERS)
        .agg(*grouping_flags, *counts)
    )
    assert rows(volume.filter_cube(events_df)) == rows(expected_df)


def test_plan_does_not_group_by_both_rollup_cell_and_entity(spark, capsys):
    volume.filter_cube(make_random_events_df(spark, 10)).explain("formatted")
    group_keys = re.findall(r"Keys \[\d+\]: (.*)", capsys.readouterr().out)
    assert group_keys and not any(
        "all_days" in keys and "entity_id" in keys for keys in group_keys
    )


def test_shuffle_partition_count_scales_with_event_count(spark, capsys, monkeypatch):
    monkeypatch.setattr(volume, "CUBE_EVENTS_PER_TASK", 3)
    parallelism = spark.sparkContext.defaultParallelism
    for num_tasks in (2 * parallelism, 10 * parallelism):
        volume.filter_cube(make_random_events_df(spark, 3 * num_tasks)).explain()
        plan = capsys.readouterr().out
        assert re.findall(
            r"hashpartitioning\(entity_id#\w+, is_developer#\w+, (\d+)\)", plan
        ) == [str(num_tasks)]
