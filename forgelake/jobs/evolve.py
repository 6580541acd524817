"""Schema evolution and backfills for the fact table: derived columns and missing languages."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, instr, isnull, substring_index, when

from forgelake.functions.events import all_not_null
from forgelake.functions.times import utc_hour
from forgelake.operators import languages, merge
from forgelake.operators.periods import collect_partition_days, day_partition_filter
from forgelake.schemas import EVENT_FACT, EVENT_RAW
from forgelake.sources.snapshot import Snapshot
from forgelake.sources.warehouse import Warehouse

EXTENDED_FACT = replace(
    EVENT_FACT,
    ddl=f"""{EVENT_FACT.ddl}, event_hour timestamp, repo_owner string, is_org_repo boolean,
            ingested_at timestamp, language_source string""",
)
"""The fact table with its added columns, which are null for rows loaded since the last backfill."""


def with_derived_columns(facts: DataFrame, raw: DataFrame) -> DataFrame:
    """Populate the derived columns of extended facts, keeping ``ingested_at`` if the raw row has been purged."""
    owner = when(instr("repo_name", "/") > 1, substring_index("repo_name", "/", 1))
    derived_columns = {
        "event_hour": utc_hour(),
        "repo_owner": owner,
        "is_org_repo": all_not_null("org_id"),
        "ingested_at": coalesce("raw_ingested_at", "ingested_at"),
    }
    ingestion_times = raw.select("id", col("ingested_at").alias("raw_ingested_at"))
    return (
        facts.join(ingestion_times, "id", "left")
        .withColumns(derived_columns)
        .drop("raw_ingested_at")
    )


def enrich_facts(warehouse: Warehouse) -> None:
    """Backfill the event hour, repository owner, organisation flag and ingestion time for all facts.

    Only day partitions with unenriched rows are rewritten, so this is cheap to run after each load.
    """
    table = warehouse.table(EXTENDED_FACT)
    table.recover()
    if days := collect_partition_days(
        table.read().filter(isnull("event_hour")), EXTENDED_FACT.partition
    ):
        facts = table.read().filter(day_partition_filter(days, EXTENDED_FACT.partition))
        raw = warehouse.table(EVENT_RAW).near(merge.id_ranges(facts))
        table.overwrite(with_derived_columns(facts, raw))


def fill_languages(warehouse: Warehouse) -> None:
    """Backfill missing languages across the fact table, leaving all other values unchanged."""
    table = warehouse.table(EXTENDED_FACT)
    table.recover()
    table.overwrite(languages.fill_language(table.read(), warehouse.read(EVENT_RAW)))


def copy_with_schema_change(
    source: Snapshot,
    target: Warehouse,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to a snapshot's facts, write them to a new fact table and return that table."""
    table = target.table(EXTENDED_FACT)
    if table.exists():
        raise FileExistsError(
            f"{table.path} already exists; change it in place instead"
        )
    table.append(
        transform(
            merge.conform_to_schema(source.read(EVENT_FACT), EXTENDED_FACT),
            source.read(EVENT_RAW),
        )
    )
    return table.read()
