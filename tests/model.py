"""Row-by-row Python reference implementation of the rules that are hard to express in SQL."""

import json
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import numpy as np

from wardlake.schemas import SOURCE_FIELDS

OVERFLOW = object()
RESULT_COLUMNS = [
    "measure_name",
    "score",
    "number_of_patients",
    "number_returned",
    "compared_to_national",
    "period_start",
]
ROUTES = {"list", "detail", "history", "summary", "top", "export"}


def text(value: str | None, max_length: int) -> str | None:
    trimmed = (value or "").strip()
    return None if trimmed in {"", "N/A", "Not Available"} else trimmed[:max_length]


def number(
    value: str | None,
    step: str,
    rounding: str,
    min_value: int | str,
    max_value: int | str,
):
    """Parse a decimal and round it to `step`. Return None if it is not numeric, or OVERFLOW if it is out of range."""
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?",
        (value or "").strip(),
        re.ASCII | re.IGNORECASE,
    ):
        return None
    parsed = Decimal(value.strip())
    if not -(10**12) < parsed < 10**12:
        return OVERFLOW
    rounded = parsed.quantize(Decimal(step), rounding) + 0
    return rounded if Decimal(min_value) <= rounded <= Decimal(max_value) else OVERFLOW


def whole(value: str | None):
    truncated = number(value, "1", ROUND_DOWN, -(2**31), 2**31 - 1)
    return int(truncated) if isinstance(truncated, Decimal) else truncated


def parse_date(value: str | None) -> date | None:
    for pattern in (
        r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})",
        r"(?P<y>\d{4})-(?P<m>\d\d?)-(?P<d>\d\d?)",
    ):
        if parts := re.fullmatch(pattern, (value or "").strip(), re.ASCII):
            try:
                return date(*(int(parts[name]) for name in "ymd"))
            except ValueError:
                return None
    return None


def label(phrase: str | None) -> str | None:
    rules = [
        ("fewer|better|lower", "Better"),
        ("no different", "Same"),
        ("more|worse|higher", "Worse"),
        ("average|same", "Same"),
        ("not available|too small|not applicable", "Not Available"),
    ]
    return next(
        (name for pattern, name in rules if re.search(pattern, (phrase or "").lower())),
        None,
    )


def _validate_values(
    values: dict, missing_reason: str | None
) -> tuple[dict, str | None]:
    reason = missing_reason or ("overflow" if OVERFLOW in values.values() else None)
    return {
        column: None if value is OVERFLOW else value for column, value in values.items()
    }, reason


def clean_hospital(raw: dict) -> tuple[dict, str | None]:
    """Return the cleaned hospital record and its reject reason, if any."""
    flag = (text(raw["emergency_services"], 1) or "").upper()
    rating = whole(raw["hospital_overall_rating"])
    values = {
        "facility_id": text(raw["facility_id"], 10),
        "facility_name": text(raw["facility_name"], 200),
        "address": text(raw["address"], 200),
        "city": text(raw["citytown"] or raw["city"], 100),
        "state": (text(raw["state"], 2) or "").upper() or None,
        "zip_code": text(raw["zip_code"], 10),
        "phone": text(raw["telephone_number"] or raw["phone"], 20),
        "hospital_type": text(raw["hospital_type"], 100),
        "emergency_services": flag if flag in {"Y", "N"} else None,
        "overall_rating": rating if rating in range(1, 6) else None,
        "latitude": number(
            raw["lat"], "0.000001", ROUND_HALF_UP, "-999.999999", "999.999999"
        ),
        "longitude": number(
            raw["lng"], "0.000001", ROUND_HALF_UP, "-999.999999", "999.999999"
        ),
    }
    missing_reason = (
        "no_key"
        if not values["facility_id"]
        else None if values["facility_name"] else "no_name"
    )
    return _validate_values(values, missing_reason)


def clean_metric(raw: dict) -> tuple[dict, str | None]:
    """Return the cleaned metric record and its reject reason, if any."""
    number_returned = (
        raw["number_of_patients_returned"]
        if raw["number_returned"] is None
        else raw["number_returned"]
    )
    values = {
        "facility_id": text(raw["facility_id"], 10),
        "measure_id": (text(raw["measure_id"], 50) or "").upper() or None,
        "measure_name": text(raw["measure_name"], 300),
        "score": number(raw["score"], "0.01", ROUND_HALF_UP, "-999999.99", "999999.99"),
        "number_of_patients": whole(raw["number_of_patients"]),
        "number_returned": whole(number_returned),
        "compared_to_national": label(raw["compared_to_national"]),
        "period_start": parse_date(raw["start_date"]),
        "period_end": parse_date(raw["end_date"]),
    }
    return _validate_values(
        values, None if values["facility_id"] and values["measure_id"] else "no_key"
    )


def sort_records(records: list[dict]) -> list[dict]:
    return sorted(
        records, key=lambda record: (record["pulled_at"], record["record_id"])
    )


class ReferenceTables:
    """In-memory hospital and metric tables that upsert one record at a time."""

    def __init__(self, hospitals: list[dict], metrics: list[dict]):
        self.hospitals = {row["facility_id"]: dict(row) for row in hospitals}
        self.metrics = [dict(row) for row in metrics]
        self._last_id = max((row["metric_id"] for row in metrics), default=0)
        self._by_key = defaultdict(list)
        for row in self.metrics:
            self._by_key[
                row["facility_id"], row["measure_id"].upper(), row["period_end"]
            ].append(row)

    def sizes(self) -> dict[str, int]:
        return {"hospital_rows": len(self.hospitals), "metric_rows": len(self.metrics)}

    def load_hospitals(self, records: list[dict]) -> int:
        merged_count = 0
        for record in sort_records(records):
            values, reason = clean_hospital(record)
            if not reason:
                self.hospitals[values["facility_id"]] = values | {
                    "updated_at": record["pulled_at"]
                }
                merged_count += 1
        return merged_count

    def load_metrics(self, records: list[dict], known: set[str] | None = None) -> int:
        merged_count = 0
        for record in sort_records(records):
            values, reason = clean_metric(record)
            if reason or values["facility_id"] not in (
                self.hospitals if known is None else known
            ):
                continue
            merged_count += 1
            key = values["facility_id"], values["measure_id"], values["period_end"]
            matches = self._by_key[key] if values["period_end"] else []
            if not matches:
                self._last_id += 1
                matches.append({"metric_id": self._last_id, **values})
                self.metrics += matches
            for row in matches:
                row.update(
                    {column: values[column] for column in RESULT_COLUMNS},
                    collected_at=record["pulled_at"],
                )
        return merged_count

    def load_orphans_last(self, hospitals: list[dict], metrics: list[dict]) -> None:
        """Load metrics, then hospitals, then replay the metrics of the newly inserted hospitals."""
        existing_ids = set(self.hospitals)
        self.load_metrics(metrics)
        self.load_hospitals(hospitals)
        self.load_metrics(metrics, known=set(self.hospitals) - existing_ids)


def parse_response(response: dict) -> tuple[list[dict], int] | None:
    """Return a response's records and declared total count, or None if the response is invalid."""
    try:
        page = json.loads(response["body"] or "")
    except ValueError:
        return None
    if (
        response["attempt"] > 3
        or response["http_status"] != 200
        or not isinstance(page, dict)
    ):
        return None
    non_null_fields = {name: value for name, value in page.items() if value is not None}
    records = non_null_fields.get("results", [])
    count = non_null_fields.get("count", 0)
    is_valid = (
        type(count) is int
        and type(records) is list
        and all(type(item) is dict for item in records)
    )
    return (records, count) if is_valid else None


def simulate_download(responses: list[dict]) -> list[dict] | None:
    """Replay a paginated download and return its records with fields as strings, or None if it failed."""
    earliest_last = sorted(
        responses,
        key=lambda response: (response["attempt"], response["response_id"]),
        reverse=True,
    )
    pages = {
        response["page_offset"]: page
        for response in earliest_last
        if (page := parse_response(response))
    }
    downloaded = []
    while len(downloaded) in pages:
        records, count = pages[len(downloaded)]
        downloaded += [
            {field: _as_text(record.get(field)) for field in SOURCE_FIELDS}
            for record in records
        ]
        if not records or len(downloaded) >= count:
            return downloaded
    return None


def _as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def run_pulls(
    tables: ReferenceTables, responses: list[dict], last_log_id: int
) -> list[dict]:
    """Load the pulls sequentially and return one report per run."""
    reports = []
    for log_id, pull_id in enumerate(
        sorted({response["pull_id"] for response in responses}), last_log_id + 1
    ):
        pull_responses = [
            response for response in responses if response["pull_id"] == pull_id
        ]
        pulled_at = min(response["fetched_at"] for response in pull_responses)
        report = {"pull_id": pull_id, "log_id": log_id, "status": "SUCCESS"}
        report |= {"hospitals_loaded": 0, "metrics_loaded": 0}
        for dataset, load in (
            ("hospitals", tables.load_hospitals),
            ("metrics", tables.load_metrics),
        ):
            records = simulate_download(
                [
                    response
                    for response in pull_responses
                    if response["dataset"] == dataset
                ]
            )
            if records is None:
                report["status"] = "FAILED"
                break
            raw_records = [
                record | {"pulled_at": pulled_at, "record_id": i}
                for i, record in enumerate(records)
            ]
            report[f"{dataset}_loaded"] = load(raw_records)
        reports.append(report | tables.sizes())
    return reports


def run_pulls_strict(
    tables: ReferenceTables, raw_hospitals: list[dict], raw_metrics: list[dict]
) -> list[dict]:
    """Load the pulls sequentially and return one report per run. A constraint violation fails its load phase."""
    reports = []
    for pulled_at in sorted(
        {record["pulled_at"] for record in raw_hospitals + raw_metrics}
    ):
        hospitals = [
            record for record in raw_hospitals if record["pulled_at"] == pulled_at
        ]
        metrics = [record for record in raw_metrics if record["pulled_at"] == pulled_at]
        report = {
            "pulled_at": pulled_at,
            "status": "FAILED",
            "hospitals_loaded": 0,
            "metrics_loaded": 0,
        }
        if any(
            reason in {"no_name", "overflow"}
            for _, reason in map(clean_hospital, hospitals)
        ):
            report["failed_phase"] = "hospitals"
        else:
            report["hospitals_loaded"] = tables.load_hospitals(hospitals)
            overflow_rows = [
                values
                for values, reason in map(clean_metric, metrics)
                if reason == "overflow"
            ]
            if any(
                values["facility_id"] in tables.hospitals for values in overflow_rows
            ):
                report["failed_phase"] = "metrics"
            else:
                report |= {
                    "status": "SUCCESS",
                    "failed_phase": None,
                    "metrics_loaded": tables.load_metrics(metrics),
                }
        reports.append(report | tables.sizes())
    return reports


def get_client_address(request: dict) -> str:
    return (request["forwarded_for"] or "").partition(",")[0].strip() or "unknown"


def deduplicate_requests(requests: list[dict]) -> list[dict]:
    by_id = {request["request_id"]: request for request in requests}
    return sorted(
        by_id.values(),
        key=lambda request: (request["requested_at"], request["request_id"]),
    )


def apply_rate_limit(requests: list[dict], max_requests: int = 60) -> list[dict]:
    """Apply a sliding-window rate limit by scanning each client's accepted requests for those in the last minute."""
    accepted_times: dict[str, list[datetime]] = defaultdict(list)
    decisions = []
    for request in deduplicate_requests(requests):
        if request["route"] in ROUTES:
            client, time = get_client_address(request), request["requested_at"]
            recent_count = sum(
                time - accepted_at <= timedelta(seconds=60)
                for accepted_at in accepted_times[client]
            )
            if recent_count < max_requests:
                accepted_times[client].append(time)
            decision = {
                "recent_accepted": recent_count,
                "accepted": recent_count < max_requests,
            }
            decisions.append(
                {
                    "request_id": request["request_id"],
                    "client": client,
                    "requested_at": time,
                }
                | decision
            )
    return decisions


def rejected_requests(requests: list[dict]) -> list[dict]:
    route_by_id = {request["request_id"]: request["route"] for request in requests}
    rejected = (
        decision for decision in apply_rate_limit(requests) if not decision["accepted"]
    )
    columns = ["request_id", "client", "requested_at"]
    return [
        {column: row[column] for column in columns}
        | {"route": route_by_id[row["request_id"]]}
        for row in rejected
    ]


def min_within_cluster_sse(values, n_clusters: int) -> float:
    """Return the minimum within-cluster sum of squared errors over all contiguous splits of the sorted values."""
    sorted_values = np.sort(np.array(values, dtype=float))
    min_sse = np.append(0.0, np.full(len(sorted_values), np.inf))
    for _ in range(n_clusters):
        prev_sse = min_sse.copy()
        for start in range(len(sorted_values)):
            segment = sorted_values[start:] - sorted_values[start]
            segment_sse = np.cumsum(segment**2) - np.cumsum(segment) ** 2 / np.arange(
                1, len(segment) + 1
            )
            min_sse[start + 1 :] = np.minimum(
                min_sse[start + 1 :], prev_sse[start] + segment_sse
            )
    return min_sse[-1]
