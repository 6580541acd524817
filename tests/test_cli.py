"""Test the CLI end to end, from warehouse initialisation to queries and reports."""

import inspect

import pytest

from forgelake.cli import main
from forgelake.jobs import summaries
from forgelake.jobs.reports import REPORTS
from forgelake.schemas import FORK, FORK_DETAIL, WATCH_DETAIL
from forgelake.streaming import lifecycles, totals
from tests.samples import at, line, rows, table


def test_warehouse_workflow_end_to_end(spark, warehouse, landing, tmp_path, capsys):
    def run(command, *arguments):
        return main([command, warehouse.root, *arguments], spark)

    landing.put("2024-01-01-0", [line(1, payload={"action": "started"}), line(2, FORK)])
    assert run("init") == 0
    assert (
        run(
            "ingest", landing.folder, "--start", "2024-01-01-0", "--end", "2024-01-01-1"
        )
        == 1
    )
    assert "has not landed" in capsys.readouterr().out
    assert run("backfill") == run("check") == 0

    run(
        "sql", "SELECT repo_name FROM v_forked_repos_24h", "--as-of", "2024-01-01T05:00"
    )
    assert "org7/repo7" in capsys.readouterr().out
    run("report", "contribution_funnel", "--output", str(tmp_path / "funnel"))
    assert rows(spark.read.parquet(str(tmp_path / "funnel"))) == [(7, 1, 1, 0)]

    run("summarise", "--tables", "hourly_summary")
    run("follow", "daily_kpis")
    landing.put("2024-01-03-0", [line(3, FORK)])
    run("watch", landing.folder, "--with-details")
    assert rows(warehouse.read(FORK_DETAIL), "event_id") == [(2,), (3,)]
    run("refresh", "--from-hour", "2024-01-03-0")
    run("follow", "daily_kpis")
    run("follow", "star_then_fork")
    assert rows(
        warehouse.read(summaries.HOURLY.table), "event_hour", "event_count"
    ) == [(at(0), 1), (at(0), 2)]
    assert rows(warehouse.read(totals.DAILY_KPIS), "event_count") == [(3,)]
    assert rows(warehouse.read(lifecycles.STAR_THEN_FORK), "fork_event_id") == [
        (2,),
        (3,),
    ]

    warehouse.table(WATCH_DETAIL).adopt(table(spark, WATCH_DETAIL, [{"event_id": 99}]))
    assert run("check") == 1
    assert "watch_detail: 1 x missing_fact" in capsys.readouterr().out


def test_run_compact_and_quality_commands_maintain_warehouse(
    spark, warehouse, landing, capsys
):
    def run(command, *arguments):
        return main([command, warehouse.root, *arguments], spark)

    warehouse.set_up(tables=[FORK_DETAIL])
    for hour in (5, 0):
        landing.put(f"2024-01-01-{hour}", [line(hour, FORK)])
        assert run("run", landing.folder) == 0
    assert (
        run("compact", "--before", "2024-01-02")
        == run("quality", "--report", "event_detail_parse_coverage")
        == 0
    )
    stdout = capsys.readouterr().out
    assert "fork_detail: 1 days rewritten" in stdout and "|ForkEvent|2 " in stdout


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["ingest", "landing", "--start", "2024-01-01-0"], "both a start and an end"),
        (["ingest", "landing", "--hours", "noon"], "YYYY-MM-DD-H"),
        (["backfill", "--types", "MemberEvent"], "invalid choice"),
        (["check"], "no warehouse"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, warehouse, capsys, arguments, complaint
):
    with pytest.raises(SystemExit, match="2"):
        main([arguments[0], warehouse.root, *arguments[1:]], spark)
    assert complaint in capsys.readouterr().err


def test_report_tables_and_timestamp_match_compute_signature():
    for name, report in REPORTS.items():
        annotations = [
            str(parameter.annotation)
            for parameter in inspect.signature(report.compute).parameters.values()
        ]
        assert sum("DataFrame" in annotation for annotation in annotations) == len(
            report.tables
        ), name
        assert any(
            "datetime.datetime" in annotation for annotation in annotations
        ) == bool(report.moment), name
