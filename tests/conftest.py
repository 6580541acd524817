import os
from pathlib import Path

import pytest

from forgelake.operators import skew
from forgelake.session import build_session
from forgelake.sources.warehouse import Warehouse
from tests.odd_snapshot import EdgeCaseSnapshot
from tests.samples import LandingFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, spark, data_dir, tmp_path_factory) -> str:
    """Return a snapshot path, parametrized over a realistic snapshot and an edge-case one."""
    if request.param == "odd":
        return EdgeCaseSnapshot(seed=1).write(tmp_path_factory.mktemp("odd"))
    return str(data_dir / request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "the warehouse")


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "the landing")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(settings, monkeypatch):
    """Force large-scale code paths on small inputs: no auto-broadcast, no partition coalescing, salted hot keys."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 4)
    monkeypatch.setattr(skew, "PAIRS_PER_TILE", 25)
