"""Tests for query service parameters and consistency between individual responses and batch results."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error
from tests.support import collect_rows, run_sql, read_table_rows
from wardlake.definitions import definition_sql
from wardlake.jobs import all_jobs
from wardlake.plans.service.parameters import LIMITS, OFFSETS
from wardlake.plans.service.responses import QueryService
from wardlake.plans.service.statements import sql_with_parameters
from wardlake.schemas import API_REQUESTS, HOSPITALS, VISIT_METRICS
from wardlake.sources.tables import read_tables


@pytest.fixture(scope="module")
def service(spark, odd_dir):
    return QueryService(*read_tables(spark, odd_dir, HOSPITALS, VISIT_METRICS))


@pytest.mark.parametrize(
    ("sent", "limit", "offset"),
    [
        (None, 20, 0),
        ("x", 20, 0),
        ("1.5", 20, 0),
        (" +7 ", 7, 7),
        (-3, 1, 0),
        ("9" * 5000, 500, 1_000_000),
    ],
    ids=["absent", "junk", "fraction", "padded", "negative", "huge"],
)
def test_pagination_parameters_are_clamped(sent, limit, offset):
    assert (LIMITS["list"].apply(sent), OFFSETS["list"].apply(sent)) == (limit, offset)


@pytest.mark.parametrize(
    ("route", "parameters", "status"),
    [
        ("list", {"rating": "4.5"}, 400),
        ("list", {"rating": ""}, 400),
        ("list", {"state": "XX", "emergency": "maybe", "rating": "9" * 30}, 200),
        ("detail", {}, 400),
        ("detail", {"facility_id": "ab1234"}, 400),
        ("detail", {"facility_id": "999999"}, 404),
        ("detail", {"facility_id": "\t700100 "}, 200),
        ("history", {"facility_id": "700100", "measure_id": "no-dashes"}, 400),
        ("history", {"facility_id": "999999", "measure_id": "no-dashes"}, 400),
        ("history", {"facility_id": "999999"}, 404),
        ("history", {"facility_id": "H00039", "measure_id": " "}, 200),
        ("top", {}, 400),
        ("top", {"measure_id": "X' OR '1'='1"}, 400),
        ("top", {"measure_id": "RETURN_30_LUNG", "state": "AS"}, 400),
        ("export", {"state": "California"}, 400),
        ("summary", {}, 200),
        ("admin", {}, 404),
    ],
)
def test_returns_expected_status_code(service, route, parameters, status):
    response = service.respond(route, parameters)
    assert response.status == status
    assert ("error" in json.loads(str(response))) == (status != 200)


def test_internal_error_details_are_logged_but_not_exposed_to_client(service, caplog):
    failing_df = service.hospitals.withColumn(
        "city", raise_error("the disk is gone").cast("string")
    )
    response = QueryService(failing_df, service.metrics).respond(
        "detail", {"facility_id": "700100"}
    )
    assert (
        str(response)
        == '{"error": "INTERNAL_ERROR", "message": "An unexpected error occurred.", "status": 500}'
    )
    assert "the disk is gone" in caplog.text


def test_request_cleans_up_staged_tables(spark, service):
    def list_staged_paths() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*"))

    paths_before = list_staged_paths()
    assert service.respond("export", {}).body["data"]
    assert list_staged_paths() == paths_before


def logged_requests(
    odd_dir: str, definition_name: str
) -> list[tuple[dict, list[dict]]]:
    """Return (parameters, expected rows) for up to eight logged requests, using the named SQL definition."""
    expected_rows = run_sql(definition_sql(definition_name), odd_dir)
    requests = {
        request["request_id"]: request
        for request in read_table_rows(odd_dir, API_REQUESTS)
    }
    return [
        (
            {
                name.removeprefix("page_"): value
                for name, value in requests[request_id].items()
            },
            sorted(
                (row for row in expected_rows if row["request_id"] == request_id),
                key=lambda row: row.get("row_no"),
            ),
        )
        for request_id in sorted({row["request_id"] for row in expected_rows})[:8]
    ]


@pytest.mark.parametrize(("route", "items"), [("history", "metrics"), ("top", "data")])
def test_ranked_response_matches_batch_result(service, odd_dir, route, items):
    for parameters, expected_rows in logged_requests(odd_dir, f"api_{route}_answers"):
        scores = [
            row["Score"] for row in service.respond(route, parameters).body[items]
        ]
        assert scores == [
            None if row["score"] is None else str(row["score"]) for row in expected_rows
        ]


def test_bound_parameters_prevent_sql_injection(spark, odd_dir):
    # Synthetic SQL injection payload.
    payload = "x' OR 1=1; DROP TABLE hospitals --"
    statement = (
        "SELECT count(*) AS found, ? AS echo FROM hospitals WHERE facility_name = ?"
    )
    assert collect_rows(
        sql_with_parameters(spark, odd_dir, statement, [payload, payload])
    ) == [{"found": 0, "echo": payload}]
    assert collect_rows(
        sql_with_parameters(spark, odd_dir, "SELECT count(*) AS n FROM etl_log", [])
    ) == [{"n": 40}]
