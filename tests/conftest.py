import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import NOW, make_edge_case_tables
from tests.support import write_tables
from wardlake.operators import sizing
from wardlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


@pytest.fixture
def small_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the sizing thresholds so a few kilobytes span several tasks and a key with 100 rows is a hot key."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)
    monkeypatch.setattr(sizing, "SHARE_ROWS", 50)


@pytest.fixture(scope="session")
def hot_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a skewed dataset: 6,000 metrics for one measure (80% from one hospital) and three leaderboard requests."""
    hospitals = [
        {
            "facility_id": f"H{n:05d}",
            "facility_name": f"N{n}",
            "state": ("CA", "TX")[n % 2],
            "updated_at": NOW,
        }
        for n in range(37)
    ]
    base_metric = {"measure_id": "M", "collected_at": NOW, "period_end": NOW.date()}
    metrics = [
        base_metric
        | {
            "metric_id": n,
            "facility_id": f"H{0 if n % 5 else n % 38:05d}",
            "score": n % 7,
        }
        for n in range(6000)
    ]
    base_request = {"requested_at": NOW, "route": "top", "measure_id": "m"}
    requests = [
        base_request | {"request_id": n, "state": state}
        for n, state in enumerate([None, "CA", "TX"])
    ]
    data_dir = tmp_path_factory.mktemp("hot")
    return write_tables(
        data_dir, hospitals=hospitals, visit_metrics=metrics, api_requests=requests
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dirs(sample_dir: str, odd_dir: str, empty_dir: str) -> dict[str, str]:
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}
