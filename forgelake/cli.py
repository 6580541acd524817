"""The command line: ``python -m forgelake <command> <warehouse> ...``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from forgelake.functions.hour_names import parse_hour
from forgelake.jobs import (
    compaction,
    evolve,
    indexing,
    quality_history,
    summaries,
    views,
)
from forgelake.jobs.backfill import backfill
from forgelake.jobs.bootstrap import bootstrap_warehouse
from forgelake.jobs.ingest import ingest, ingest_permissive
from forgelake.jobs.repair import repair_facts
from forgelake.jobs.reports import REPORTS, run_report
from forgelake.jobs.schedule import run_scheduled_load
from forgelake.jobs.trace import trace_events
from forgelake.operators.manifest import HourSelection, hour_manifest
from forgelake.operators.quality import constraint_violations
from forgelake.schemas import (
    ARCHIVE_LINES,
    CORE_TABLES,
    DETAIL_TABLES,
    INGEST_LOG,
    LIVE_EVENTS,
)
from forgelake.session import build_session
from forgelake.sources import files
from forgelake.sources.landing import Landing
from forgelake.sources.literals import create_literal_df
from forgelake.sources.snapshot import Snapshot
from forgelake.sources.warehouse import Warehouse
from forgelake.streaming.catalog import STREAMS, start_warehouse_stream
from forgelake.streaming.live_feed import stream_served_events
from forgelake.streaming.loading import stream_ingest
from forgelake.streaming.runner import read_table_stream

MAX_DISPLAY_ROWS = 200
PARTITIONED_TABLES = {spec.name: spec for spec in CORE_TABLES if spec.partition}
INDEXED_TABLES = {spec.name: spec for spec in indexing.INDEXED_TABLES}

Command = Callable[[Warehouse, Namespace], int | None]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit status is 1 if it found something wrong, and 2 for unusable arguments."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.run is _ingest:
        try:
            options.selection = HourSelection(
                options.hours,
                options.start,
                options.end,
                options.last,
                options.retry_failed,
            )
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    warehouse = Warehouse(spark or build_session(), options.warehouse)
    if options.run not in (_init, _bootstrap) and not warehouse.exists():
        parser.error(
            f"there is no warehouse at {options.warehouse}; create one with init"
        )
    if "landing" in options and not files.exists(warehouse.spark, options.landing):
        parser.error(f"there is no landing folder at {options.landing}")
    return options.run(warehouse, options) or 0


def _init(warehouse: Warehouse, options: Namespace) -> None:
    """Create the tables that are absent."""
    warehouse.set_up(
        Snapshot(warehouse.spark, options.adopt) if options.adopt else None
    )


def _ingest(warehouse: Warehouse, options: Namespace) -> int:
    """Load hour files, by default that of the last completed hour."""
    if options.dry_run:
        manifest = hour_manifest(
            warehouse.read(INGEST_LOG),
            options.selection,
            options.landing,
            options.force,
        )
        _write_or_show(manifest.orderBy("archive_hour"))
        return 0
    report = ingest(
        warehouse,
        Landing(warehouse.spark, options.landing),
        options.selection,
        options.force,
    )
    _write_or_show(
        report.to_frame(warehouse.spark).drop(
            "archive_url", "started_at", "finished_at"
        )
    )
    return 1 if report.failed else 0


def _bootstrap(warehouse: Warehouse, options: Namespace) -> int:
    """Create the tables, then load and replay everything that has landed."""
    return (
        1
        if bootstrap_warehouse(
            warehouse, Landing(warehouse.spark, options.landing)
        ).failed
        else 0
    )


def _run(warehouse: Warehouse, options: Namespace) -> int:
    """Load whatever has landed, and replay the hours that this or any other job has changed."""
    report = run_scheduled_load(
        warehouse, Landing(warehouse.spark, options.landing), options.clock
    )
    _write_or_show(report.to_frame(warehouse.spark).drop("id_digest", "replayed_at"))
    return 1 if report.load.failed else 0


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Merge the small files of past days into large ones."""
    tables = [PARTITIONED_TABLES[name] for name in options.tables]
    for name, days in compaction.compact(
        warehouse, options.before, tables, options.target_mb << 20
    ).items():
        print(f"{name}: {len(days)} days rewritten")


def _quality(warehouse: Warehouse, options: Namespace) -> None:
    """Count the changed days again, and answer a quality report from the stored figures."""
    if not options.read_only:
        quality_history.refresh_quality(warehouse)
    _write_or_show(
        quality_history.STORED_REPORTS[options.report](
            warehouse, current=options.read_only
        ),
        options.output,
    )


def _salvage(warehouse: Warehouse, options: Namespace) -> None:
    """Load the valid lines of hour files, and move the invalid ones to the reject table."""
    _write_or_show(
        ingest_permissive(
            warehouse, Landing(warehouse.spark, options.landing), options.hours
        )
    )


def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Replay raw events into the detail tables."""
    _write_or_show(backfill(warehouse, options.types, options.limit, options.from_hour))


def _repair(warehouse: Warehouse, options: Namespace) -> None:
    """Restore lost facts and missing values from the raw JSON."""
    _write_or_show(
        repair_facts(warehouse, options.from_hour).groupBy("outcome").count()
    )


def _evolve(warehouse: Warehouse, options: Namespace) -> None:
    """Add the derived columns to the fact table, or fill in its missing languages."""
    {"columns": evolve.enrich_facts, "languages": evolve.fill_languages}[options.what](
        warehouse
    )


def _summarise(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild stored summary tables."""
    for name in options.tables:
        summaries.build_summary(warehouse, summaries.SUMMARIES[name])


def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Correct the hourly and daily summaries for recently loaded hours."""
    summaries.refresh_summaries(warehouse, options.from_hour)


def _check(warehouse: Warehouse, _options: Namespace) -> int:
    """Check keys, required columns, that every detail row has its fact, and that the indexes find every id."""
    counts = constraint_violations({spec: warehouse.read(spec) for spec in CORE_TABLES})
    broken = counts.filter("violation_count > 0").collect()
    for table_name, rule, count in broken:
        print(f"{table_name}: {count} x {rule}")
    missed = indexing.audit_indexes(warehouse).filter("missed_count > 0").collect()
    for table_name, day, _, count in sorted(missed):
        print(f"{table_name}: the index misses {count} ids of {day}; run reindex")
    return 1 if broken or missed else 0


def _reindex(warehouse: Warehouse, options: Namespace) -> None:
    """Index days anew after another tool has changed their files."""
    tables = [INDEXED_TABLES[name] for name in dict.fromkeys(options.tables)]
    for name, days in indexing.reindex(warehouse, tables, options.days).items():
        print(f"{name}: {len(days)} days surveyed")


def _trace(warehouse: Warehouse, options: Namespace) -> None:
    """Look up events by id, and say how far each has come."""
    if options.ids_from:
        wanted = warehouse.spark.read.parquet(options.ids_from)
    else:
        wanted = create_literal_df(
            warehouse.spark, [(event_id,) for event_id in options.ids], "id bigint"
        )
    _write_or_show(trace_events(warehouse, wanted), options.output)


def _publish(warehouse: Warehouse, options: Namespace) -> None:
    """Publish the tables and views for later sessions."""
    views.publish_views(warehouse, options.as_of, options.database)


def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run a SQL statement over the tables and views."""
    views.register_temp_views(warehouse, options.as_of)
    _write_or_show(warehouse.spark.sql(options.statement), options.output)


def _report(warehouse: Warehouse, options: Namespace) -> None:
    """Run an analysis or a model."""
    _write_or_show(run_report(warehouse, options.name, options.as_of), options.output)


def _watch(warehouse: Warehouse, options: Namespace) -> None:
    """Load hour files as they land."""
    landing = Landing(warehouse.spark, options.landing)
    stream_ingest(
        warehouse, landing, options.every, options.with_details
    ).awaitTermination()


def _follow(warehouse: Warehouse, options: Namespace) -> None:
    """Keep a table current with the events that are loaded."""
    start_warehouse_stream(warehouse, options.name, options.every).awaitTermination()


def _serve(warehouse: Warehouse, options: Namespace) -> None:
    """Merge polled live events and archive lines into one serving table."""
    polls = read_table_stream(warehouse.spark, options.polls, LIVE_EVENTS)
    lines = read_table_stream(warehouse.spark, options.lines, ARCHIVE_LINES)
    stream_served_events(warehouse, polls, lines, options.every).awaitTermination()


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="forgelake", description="Hours are UTC, written as YYYY-MM-DD-H."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command) -> ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.add_argument("warehouse", help="the warehouse folder")
        subparser.set_defaults(run=run)
        return subparser

    command(_init).add_argument(
        "--adopt", metavar="SNAPSHOT", help="also take over the rows of this snapshot"
    )

    scheduled = command(_run)
    load = command(_ingest)
    salvage = command(_salvage)
    watch = command(_watch)
    for subparser in (scheduled, load, salvage, watch, command(_bootstrap)):
        subparser.add_argument("landing", help="the folder with the hour files")
    scheduled.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="leave files that landed later",
    )
    load.add_argument("--hours", nargs="+", default=(), metavar="HOUR")
    load.add_argument("--start", metavar="HOUR", help="the first hour of a range")
    load.add_argument("--end", metavar="HOUR", help="the last hour of that range")
    load.add_argument(
        "--last", type=int, default=0, metavar="N", help="the latest N completed hours"
    )
    load.add_argument(
        "--retry-failed",
        action="store_true",
        help="the hours that are logged as failed",
    )
    load.add_argument(
        "--force", action="store_true", help="include hours that are logged as done"
    )
    load.add_argument(
        "--dry-run",
        action="store_true",
        help="only show the hours and whether they are pending",
    )
    watch.add_argument(
        "--with-details",
        action="store_true",
        help="also keep the detail tables current",
    )
    salvage.add_argument(
        "--hours",
        nargs="+",
        type=parse_hour,
        metavar="HOUR",
        help="default: all landed",
    )

    replay = command(_backfill)
    replay.add_argument(
        "--types", nargs="+", choices=DETAIL_TABLES, help="default: all five"
    )
    replay.add_argument(
        "--limit", type=int, metavar="N", help="only the N oldest events"
    )
    for subparser in (replay, command(_repair)):
        subparser.add_argument(
            "--from-hour",
            type=parse_hour,
            metavar="HOUR",
            help="skip earlier archive hours",
        )

    command(_evolve).add_argument("what", choices=["columns", "languages"])
    command(_summarise).add_argument(
        "--tables", nargs="+", choices=summaries.SUMMARIES, default=summaries.SUMMARIES
    )
    command(_refresh).add_argument(
        "--from-hour", type=parse_hour, required=True, metavar="HOUR"
    )
    command(_check)

    compact = command(_compact)
    quality = command(_quality)
    compact.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        metavar="DAY",
        help="only earlier days",
    )
    compact.add_argument(
        "--tables", nargs="+", choices=PARTITIONED_TABLES, default=PARTITIONED_TABLES
    )
    compact.add_argument(
        "--target-mb", type=int, default=compaction.TARGET_BYTES >> 20, metavar="N"
    )
    quality.add_argument(
        "--report", choices=quality_history.STORED_REPORTS, default="daily_history"
    )
    quality.add_argument(
        "--read-only",
        action="store_true",
        help="count the changed days without storing them",
    )

    reindex = command(_reindex)
    trace = command(_trace)
    reindex.add_argument(
        "--tables", nargs="+", choices=INDEXED_TABLES, default=INDEXED_TABLES
    )
    reindex.add_argument(
        "--days", nargs="+", type=date.fromisoformat, metavar="DAY", help="default: all"
    )
    wanted = trace.add_mutually_exclusive_group(required=True)
    wanted.add_argument("--ids", nargs="+", type=int, metavar="ID")
    wanted.add_argument(
        "--ids-from", metavar="PARQUET", help="a table of any size with the column id"
    )

    publish = command(_publish)
    sql = command(_sql)
    report = command(_report)
    publish.add_argument(
        "--database", help="also store the views in this database of the catalog"
    )
    sql.add_argument("statement")
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    for subparser in (publish, sql, report):
        subparser.add_argument(
            "--as-of", type=datetime.fromisoformat, metavar="TIME", help="default: now"
        )
    for subparser in (sql, report, quality, trace):
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write Parquet to this new folder, print nothing",
        )

    follow, serve = command(_follow), command(_serve)
    serve.add_argument(
        "polls", help="the folder in which Parquet files of polled events appear"
    )
    serve.add_argument(
        "lines", help="the folder in which Parquet files of archive lines appear"
    )
    follow.add_argument("name", choices=STREAMS)
    for subparser in (watch, follow, serve):
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, such as "1 minute"; default: once',
        )
    return parser
