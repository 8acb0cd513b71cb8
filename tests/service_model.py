"""Python reference implementation of the query service. Each request sorts and filters the tables independently."""

import json
from datetime import timedelta

from tests import model
from tests.support import run_sql, read_table_rows
from wardlake.definitions import definition_sql
from wardlake.schemas import API_REQUESTS, ETL_LOG

ROUTE_COLUMNS = {
    "list": "facility_id facility_name address city state zip_code phone hospital_type emergency_services "
    "overall_rating latitude longitude",
    "history": "measure_id measure_name score number_of_patients number_returned compared_to_national period_start "
    "period_end collected_at",
    "top": "facility_id facility_name state city score compared_to_national number_of_patients period_end",
    "export": "facility_id facility_name state city hospital_type emergency_services overall_rating measure_id "
    "measure_name score compared_to_national number_of_patients period_start period_end",
}
ROUTE_COLUMNS["detail"] = f"{ROUTE_COLUMNS['list']} updated_at"


def rate_limited_requests(data_dir: str) -> list[dict]:
    """Return the validated requests for known routes, setting status 429 on those over the rate limit."""
    accepted = {
        row["request_id"]: row["accepted"]
        for row in model.apply_rate_limit(read_table_rows(data_dir, API_REQUESTS))
    }
    validated = (
        row
        for row in run_sql(definition_sql("validated_requests"), data_dir)
        if row["route"] in model.ROUTES
    )
    return [
        row if accepted[row["request_id"]] else row | {"status": 429}
        for row in validated
    ]


def error_response(request: dict) -> dict:
    route = request["route"]
    status = request["status"]
    if status == 429:
        code = "RATE_LIMITED"
        message = "Too many requests. Try again later."
    elif status == 404:
        code = "NOT_FOUND"
        message = f"Hospital '{request['facility_id']}' not found."
    elif route == "list":
        code = "INVALID_PARAM"
        message = "'rating' must be an integer 1-5"
    elif route in ("detail", "history") and not request["facility_ok"]:
        code = "INVALID_PARAM"
        message = "facility_id must be 6-10 alphanumeric characters"
    elif route != "export" and not request["measure_ok"]:
        code = "INVALID_PARAM"
        message = "measure_id must be 1-50 alphanumeric/underscore characters"
    else:
        code = "INVALID_PARAM"
        message = f"Invalid state code: '{request['state'][:2]}'"
    return {"error": code, "message": message, "status": status}


def active_periods(data_dir: str) -> list[dict]:
    db_request_ids = {
        row["request_id"]
        for row in rate_limited_requests(data_dir)
        if row["status"] in (200, 404)
    }
    intervals = [
        (
            row["requested_at"],
            "request",
            row["requested_at"]
            + timedelta(milliseconds=max(row["duration_ms"] or 0, 0)),
        )
        for row in model.deduplicate_requests(read_table_rows(data_dir, API_REQUESTS))
        if row["request_id"] in db_request_ids
    ]
    intervals += [
        (run["run_start"], "load", run["run_end"] or run["run_start"])
        for run in read_table_rows(data_dir, ETL_LOG)
    ]
    periods = []
    for start, kind, end in sorted(intervals):
        if not periods or start >= periods[-1]["paused_at"]:
            periods.append(
                {
                    "resumed_at": start,
                    "paused_at": start,
                    "requests": 0,
                    "runs": 0,
                    "woken_by": kind,
                }
            )
        periods[-1]["paused_at"] = max(
            periods[-1]["paused_at"], max(start, end) + timedelta(minutes=15)
        )
        periods[-1]["runs" if kind == "load" else "requests"] += 1
    return periods
