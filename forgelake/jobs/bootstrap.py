"""Run the initial load of a new warehouse from the landing zone."""

from forgelake.jobs.backfill import backfill, find_unprocessed_events
from forgelake.jobs.ingest import LoadReport, ingest
from forgelake.operators.manifest import HourSelection
from forgelake.sources.landing import Landing
from forgelake.sources.warehouse import Warehouse


def bootstrap_warehouse(warehouse: Warehouse, landing: Landing) -> LoadReport:
    """Create the tables, ingest all hourly files, replay the events, and verify that none are left unprocessed."""
    warehouse.set_up()
    hours = [file.hour for file in landing.hour_files()]
    report = (
        ingest(warehouse, landing, HourSelection(hours)) if hours else LoadReport([])
    )
    backfill(warehouse)
    if unprocessed_count := find_unprocessed_events(warehouse).count():
        raise RuntimeError(
            f"{unprocessed_count} raw events were neither replayed nor refused"
        )
    return report
