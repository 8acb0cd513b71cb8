"""End-to-end CLI tests, from warehouse setup to published files."""

import json
import re

import pytest

from tests.support import write_landing_file, read_table_rows
from wardlake import cli
from wardlake.functions.times import utc_now
from wardlake.schemas import SOURCE_PAGES


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit status and parsed JSON Lines output."""

    def run(*args) -> tuple[int, list[dict]]:
        status = cli.main([str(arg) for arg in args], spark)
        return status, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run


def test_warehouse_setup_load_query_publish_and_restore(command, odd_dir, tmp_path):
    warehouse = tmp_path / "warehouse"
    landing = tmp_path / "landing"
    status, tables = command("setup", warehouse, odd_dir)
    assert (status, len(tables)) == (0, 3)
    before_load = utc_now()

    write_landing_file(
        landing,
        SOURCE_PAGES,
        [
            page
            for page in read_table_rows(odd_dir, SOURCE_PAGES)
            if page["pull_id"] <= 2
        ],
    )
    status, runs = command("load", warehouse, landing)
    assert (status, [run["status"] for run in runs]) == (1, ["SUCCESS", "FAILED"])
    assert command("load", warehouse, landing) == (0, [])

    assert command("repair", warehouse) == command("compact", warehouse) == (0, [])
    status, [page] = command("ask", warehouse, "list", "limit=2")
    assert (status, page["total"], len(page["data"])) == (
        0,
        runs[-1]["hospital_rows"],
        2,
    )
    assert command("ask", warehouse, "detail", "facility_id=999999")[0] == 1
    statement = "SELECT pull_id FROM run_reports JOIN etl_operations USING (log_id, status) WHERE status = ?"
    assert command("sql", warehouse, statement, "FAILED") == (0, [{"pull_id": 2}])

    assert command("publish", warehouse, tmp_path / "site") == (0, [])
    assert len(list(tmp_path.glob("site/*/_SUCCESS"))) == 5

    assert command(
        "restore", warehouse, tmp_path / "copy", before_load.isoformat()
    ) == (0, [])
    _, [restored] = command(
        "sql", tmp_path / "copy", "SELECT count(*) AS stored_rows FROM etl_log"
    )
    assert [restored["stored_rows"]] == [
        table["stored_rows"] for table in tables if table["table_name"] == "etl_log"
    ]


def test_next_load_ingests_fetched_pull(command, tmp_path, monkeypatch):
    # Stub the source with a single record that serves as both a hospital and a measure.
    record = {
        "facility_id": "123456",
        "facility_name": "Test Clinic",
        "measure_id": "M",
    }
    body = json.dumps({"results": [record], "count": 1})
    monkeypatch.setattr(
        cli, "HttpService", lambda urls: lambda dataset, offset, limit: (200, body)
    )

    status, downloads = command(
        "fetch", tmp_path / "landing", "--hospitals-url=a", "--metrics-url=b"
    )
    assert (status, [download["outcome"] for download in downloads]) == (
        0,
        ["complete", "complete"],
    )
    status, [run] = command("load", tmp_path / "warehouse", tmp_path / "landing")
    assert (status, run["log_id"], run["hospital_rows"], run["metric_rows"]) == (
        0,
        1,
        1,
        1,
    )


def test_lists_all_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == cli.all_jobs().keys()
