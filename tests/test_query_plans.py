"""Tests for the physical plan properties that the library relies on to scale."""

import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from forgelake.functions.times import DAY
from forgelake.jobs.backfill import backfill
from forgelake.jobs.views import publish_views
from forgelake.operators import dashboard, decode, details, merge, quality, volume
from forgelake.operators.periods import day_partition_filter
from forgelake.plans import steps
from forgelake.schemas import EVENT_FACT, EVENT_RAW, PULL_REQUEST, WATCH
from tests.samples import at, column, make_facts_df, rows, corrupt_files, table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored(warehouse):
    warehouse.set_up(tables=[EVENT_FACT, EVENT_RAW])
    return warehouse.read


def read_first_id(path):
    return pq.ParquetFile(path).read()["id"][0].as_py()


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


@pytest.mark.parametrize("as_of", [at(30), None])
def test_leaderboard_prunes_partitions_and_columns_and_avoids_global_sort(
    stored, plan_of, as_of
):
    plan = plan_of(dashboard.top_active_repos(stored(EVENT_FACT), as_of))
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= \d{4}-", plan)
    assert "GreaterThanOrEqual(created_at" in plan
    assert "actor_login" not in re.search("ReadSchema: .*", plan)[0]
    assert (
        count_operators(plan, "TakeOrderedAndProject") == 1
        and count_operators(plan, "Sort") == 0
    )


def test_latest_events_reads_only_recent_partitions(spark, warehouse):
    events = [{"created_at": at(days=day)} for day in (0, *[4] * 200, 5)]
    warehouse.table(EVENT_FACT).create()
    warehouse.table(EVENT_FACT).append(make_facts_df(spark, events))
    publish_views(warehouse, at(days=5))
    corrupt_files(
        Path(warehouse.root).glob("event_fact/event_date=2024-01-01/*.parquet")
    )
    assert [
        event.id
        for event in dashboard.latest_events(warehouse.read(EVENT_FACT), 2).collect()
    ] == [202, 201]
    assert [event.id for event in spark.table("v_latest_events").collect()] == list(
        range(202, 2, -1)
    )


def test_replay_prunes_partitions_of_other_event_types(spark, warehouse, plan_of):
    types = [
        WATCH,
        PULL_REQUEST,
        "watchevent",
        f"{WATCH} ",
        "",
        None,
        "a/b=" + "x" * 300,
    ]
    warehouse.table(EVENT_RAW).append(
        table(spark, EVENT_RAW, [{"type": event_type} for event_type in types])
    )
    warehouse.table(EVENT_FACT).append(make_facts_df(spark, [{}]))
    assert column(warehouse.read(EVENT_RAW), "type", by="id") == types
    assert re.search(
        r"PartitionFilters: .*type_key",
        plan_of(details.raw_replay(warehouse.read(EVENT_RAW), [WATCH])),
    )

    other_type_files = [
        path
        for path in Path(warehouse.root).glob("event_raw/*/*/*.parquet")
        if read_first_id(path) != 1
    ]
    assert len(other_type_files) == len(types) - 1
    corrupt_files(other_type_files)
    assert rows(backfill(warehouse, [WATCH])) == [(WATCH, 1, 1, 0, 1)]


def test_upsert_dry_run_scans_fact_table_once(spark, data_dir, plan_of, monkeypatch):
    plans = []
    monkeypatch.setattr(
        steps, "materialize", lambda df: plans.append(plan_of(df)) or df.limit(0)
    )
    result_df = steps.upsert_details(spark, str(data_dir / "sf0.001"))
    assert "".join([*plans, plan_of(result_df)]).count("event_fact.parquet") == 1


def test_view_without_as_of_uses_current_time_on_each_query(spark, warehouse, plan_of):
    warehouse.set_up(tables=[EVENT_FACT])
    publish_views(warehouse)
    for _ in range(2):
        queried_at = datetime.now(UTC)
        plan = plan_of(spark.sql("SELECT * FROM v_top_active_repos_24h"))
        window_start = datetime.fromisoformat(
            re.search(r"created_at#\d+ >= ([\d :.-]+)", plan)[1]
        ).replace(tzinfo=UTC)
        assert queried_at <= window_start + DAY <= datetime.now(UTC)


def test_day_and_id_range_filters_are_pushed_down(stored, plan_of):
    filtered_df = stored(EVENT_FACT).filter(
        day_partition_filter([19723], EVENT_FACT.partition)
        & merge.range_filter("id", [(1, 5), (90, 99)])
    )
    plan = plan_of(filtered_df)
    assert re.search(r"PartitionFilters: .*19723", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(id,90\)", plan)


def test_null_rates_use_single_scan(stored, plan_of):
    assert (
        count_operators(
            plan_of(quality.event_field_null_rate(stored(EVENT_FACT))), "Scan"
        )
        == 1
    )


def test_json_is_parsed_once_on_the_jvm_even_with_filters(stored, plan_of):
    lines_df = stored(EVENT_RAW).select(col("raw_event").alias("line"))
    for extracted_df in (
        decode.valid_events(lines_df),
        details.extract_valid_details(stored(EVENT_RAW), PULL_REQUEST),
    ):
        plan = plan_of(extracted_df.filter("actor_id > 0 and repo_name <> ''"))
        assert plan.count("parseJson(concat(") == 1 and "Python" not in plan


def test_feeds_apply_partial_limit_before_shuffle(stored, plan_of):
    plan = plan_of(volume.filtered_feeds(stored(EVENT_FACT)))
    assert (
        plan.count("row_number(), 200, Partial")
        == count_operators(plan, "Exchange")
        == 4
    )


def test_cube_does_not_shuffle_expanded_rows(stored, plan_of):
    plan = plan_of(volume.filter_cube(stored(EVENT_FACT)))
    shuffle_keys = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert len(shuffle_keys) == 3 and not any(
        "all_days" in keys and "entity_id" in keys for keys in shuffle_keys
    )
