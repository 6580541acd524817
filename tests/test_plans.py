"""Compare plans with their DuckDB reference queries on a realistic snapshot and an edge-case snapshot."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from forgelake.plans import analyses, dashboard, maintenance, quality, steps
from forgelake.plans.check_sql import load_check_statements
from forgelake.schemas import CORE_TABLES
from tests.comparison import assert_same_rows, connect_to_snapshot
from tests.samples import rows

STATEMENTS = load_check_statements()
PLANS = {
    name: plan
    for module in (analyses, dashboard, maintenance, quality, steps)
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if name in STATEMENTS
}
WITH_HOT_KEY_HANDLING = [
    "backfill_fact_language",
    "ingest_lag_monitor",
    "issue_resolution_times",
    "language_daily_trend",
    "pull_request_merge_efficiency",
    "push_chain_breaks",
    "repo_name_history",
    "star_to_contribution_funnel",
]


@pytest.fixture(scope="module")
def database(folder):
    return connect_to_snapshot(folder)


@pytest.fixture(scope="module")
def finished(request, spark, folder):
    """Return futures for the selected plans by name. Plans run concurrently because small jobs mostly wait."""
    selected_plans = {
        test.callspec.params["name"]
        for test in request.session.items
        if "finished" in test.fixturenames
    }

    def run_plan(name):
        return PLANS[name](spark, folder).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_plan, name) for name in sorted(selected_plans)}


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_query(finished, database, name):
    result = finished[name].result()
    assert result.num_rows
    assert_same_rows(result, database, STATEMENTS[name])


@pytest.mark.parametrize("folder", ["odd"], indirect=True)
@pytest.mark.parametrize("name", WITH_HOT_KEY_HANDLING)
def test_plan_matches_reference_query_with_hot_key_handling(
    spark, folder, database, as_if_huge, name
):
    assert_same_rows(PLANS[name](spark, folder).toArrow(), database, STATEMENTS[name])


def test_dry_run_logs_outcomes_of_pending_files(spark, folder, database):
    log_df = steps.log_load_finished(spark, folder).drop(
        "archive_url", "error_message", "started_at", "finished_at"
    )
    assert_same_rows(
        log_df.toArrow(), database, STATEMENTS["outcomes_of_pending_files"]
    )


def test_view_row_and_column_counts_match_reference_queries(spark, folder, database):
    view_shapes = rows(dashboard.publish_sql_views(spark, folder))
    assert len(view_shapes) == 18
    for view, row_count, column_count in view_shapes:
        expected = database.sql(STATEMENTS[view.removeprefix("v_")])
        assert (row_count, column_count) == (
            len(expected.fetchall()),
            len(expected.columns),
        )


def test_repeated_warehouse_setup_imports_each_row_once(spark, folder, database):
    expected = []
    for spec in CORE_TABLES:
        for position, name in enumerate(database.sql(f"FROM {spec.name}").columns, 1):
            [(total, non_null_count)] = database.sql(
                f'SELECT count(*), count("{name}") FROM {spec.name}'
            ).fetchall()
            null_count = 0 if name in spec.defaults else total - non_null_count
            expected.append(
                (
                    spec.name,
                    name,
                    position,
                    spec.schema[name].dataType.simpleString(),
                    total,
                    null_count,
                )
            )
    assert rows(maintenance.init_warehouse(spark, folder)) == sorted(expected)
