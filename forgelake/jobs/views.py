"""Publish the tables and the metric and quality views to SQL users.

Warehouse views list the underlying files on every query, so they reflect completed writes from any process without
a refresh. Views of today and the last 24 hours list only recent partitions, so their cost does not
grow with history.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, count, lit, zeroifnull

from forgelake.functions.times import DAY, as_utc, resolve_now, utc_day
from forgelake.jobs.view_statements import build_view_statements
from forgelake.operators.dashboard import FEED_SIZE
from forgelake.operators.merge import conform_to_schema
from forgelake.schemas import BY_EVENT_DATE, CORE_TABLES, TableSpec
from forgelake.session import run_concurrently
from forgelake.sources.catalog import READER_SETTINGS
from forgelake.sources.literals import create_literal_df
from forgelake.sources.snapshot import Snapshot
from forgelake.sources.warehouse import Warehouse

PUBLICATION = TableSpec("view_publication", "as_of timestamp", key=("as_of",))
"""Single-row table written on publish: the timestamp the views are pinned to, or null if they use query time."""

RECENT_PREFIX = "recent_"
"""Prefix of the views that restrict tables partitioned by event date to the day before publication onward."""


def publish_views(
    warehouse: Warehouse, as_of: datetime | None = None, database: str | None = None
) -> list[str]:
    """Register the eight tables and all views for SQL queries, replacing existing ones, and return the view names.

    The publication is recorded in the warehouse, so ``open_warehouse`` registers the views in later sessions. If
    ``database`` is given, they are also persisted there in the session catalog for all clients of the metastore.
    Event date partitions are then registered in the catalog and maintained by every writer sharing that metastore.
    Clients that have not opened the warehouse must apply ``READER_SETTINGS``, or Spark uses cached file listings.
    """
    spark = warehouse.spark
    view_names = register_temp_views(warehouse, as_of)
    warehouse.table(PUBLICATION).rebuild(
        create_literal_df(spark, [(as_of and as_utc(as_of),)], PUBLICATION.schema)
    )
    if database:
        # A persistent view resolves table names against the database that was current when it was created.
        session = spark.newSession()
        session.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
        )
        session.catalog.setCurrentDatabase(database)
        _create_all_views(session, warehouse, as_of, database)
    return view_names


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at ``root`` and register its views in the session if they have been published."""
    warehouse = Warehouse(spark, root)
    for publication in warehouse.read(PUBLICATION).toArrow().to_pylist():
        register_temp_views(warehouse, publication["as_of"])
    return warehouse


def register_temp_views(
    source: Warehouse | Snapshot, as_of: datetime | None = None
) -> list[str]:
    """Register the tables and views as temporary views in the source's session, and return the view names."""
    if isinstance(source, Warehouse):
        for key, value in READER_SETTINGS.items():
            source.spark.conf.set(key, value)
        return _create_all_views(source.spark, source, as_of, None)
    for spec in CORE_TABLES:
        partition_columns = (
            {spec.partition.column: utc_day(spec.partition.source)}
            if spec.partition
            else {}
        )
        conform_to_schema(source.read(spec), spec).withColumns(
            partition_columns
        ).createOrReplaceTempView(spec.name)
    statements = build_view_statements(as_of)
    _create_views(source.spark, "TEMPORARY VIEW", statements)
    return list(statements)


def probe_views(spark: SparkSession, view_names: list[str]) -> DataFrame:
    """Query each view by name and return its row and column counts."""
    return _query_views(
        spark,
        view_names,
        lambda view_df: (view_df.count(), len(view_df.columns)),
        "row_count bigint, column_count int",
    )


def collect_view_metrics(spark: SparkSession, view_names: list[str]) -> DataFrame:
    """Return each view's current row count, sum of all count columns, and latest event or hour timestamp."""

    def compute_metrics(view_df: DataFrame) -> tuple:
        count_sums = [
            zeroifnull(F.sum(column))
            for column in view_df.columns
            if column.endswith("_count")
        ]
        dtypes = view_df.drop("started_at", "finished_at").dtypes
        max_timestamps = array(
            *(F.max(column) for column, dtype in dtypes if dtype == "timestamp")
        ).cast("array<timestamp>")
        (row,) = (
            view_df.agg(count("*"), sum(count_sums, lit(0)), array_max(max_timestamps))
            .toArrow()
            .to_pylist()
        )
        return tuple(row.values())

    return _query_views(
        spark,
        view_names,
        compute_metrics,
        "row_count bigint, count_total bigint, newest_at timestamp",
    )


def _query_views(
    spark: SparkSession,
    view_names: list[str],
    query_fn: Callable[[DataFrame], tuple],
    schema: str,
) -> DataFrame:
    results = run_concurrently(
        spark, lambda name: (name, *query_fn(spark.table(name))), view_names
    )
    return create_literal_df(spark, results, f"view_name string, {schema}")


def _create_all_views(
    spark: SparkSession,
    warehouse: Warehouse,
    as_of: datetime | None,
    database: str | None,
) -> list[str]:
    """Create the table, metric and quality views, and return the metric and quality view names.

    Time only advances and facts are never deleted, so recent partitions that are sufficient for a view remain so.
    """
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    start_date = (resolve_now(as_of) - DAY).date()
    table_queries = {}
    for spec in CORE_TABLES:
        table = warehouse.table(spec)
        is_date_partitioned = spec.partition == BY_EVENT_DATE
        table.create()
        if is_date_partitioned and database:
            table_queries[spec.name] = _build_select(
                spec, table.catalog_tables.create(database, table.partitions())
            )
            table_queries[RECENT_PREFIX + spec.name] = (
                f"{table_queries[spec.name]} WHERE {spec.partition.column} >= date '{start_date}'"
            )
        else:
            table_queries[spec.name] = _build_select(spec, table.relation())
            if is_date_partitioned:
                table_queries[RECENT_PREFIX + spec.name] = _build_select(
                    spec, table.relation(start_date)
                )
    _create_views(spark, view_type, table_queries)
    use_recent_feed = (
        len(spark.table(f"{RECENT_PREFIX}event_fact").select().take(FEED_SIZE))
        == FEED_SIZE
    )
    statements = build_view_statements(as_of, RECENT_PREFIX, use_recent_feed)
    _create_views(spark, view_type, statements)
    return list(statements)


def _build_select(spec: TableSpec, relation: str) -> str:
    default_exprs = {
        column: f"coalesce({column}, {value!r}) AS {column}"
        for column, value in spec.defaults.items()
    }
    columns = [*spec.columns, *([spec.partition.column] if spec.partition else [])]
    return f"SELECT {', '.join(default_exprs.get(column, column) for column in columns)} FROM {relation}"


def _create_views(
    spark: SparkSession, view_type: str, statements: dict[str, str]
) -> None:
    ddl_statements = [
        f"CREATE OR REPLACE {view_type} {name} AS {statement}"
        for name, statement in statements.items()
    ]
    run_concurrently(spark, spark.sql, ddl_statements)
