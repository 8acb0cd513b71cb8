"""Small tables of edge cases: nulls, ties, duplicate rows, duplicate keys and constraint violations.

All data here is synthetic, including the client addresses and the malformed pages.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NOW = datetime(2026, 7, 1)

# This local time does not exist in the test session's time zone (daylight saving gap).
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 900_000)

STORED_IDS = [
    "700100",
    "050001",
    "50001",
    "ab1234",
    " 123456",
    "",
    *(f"H{n:05d}" for n in range(40)),
    "#12345",
]
NEW_IDS = [f"N{n:05d}" for n in range(6)]
MEASURES = [
    "RETURN_30_CARDIAC",
    "return_30_cardiac",
    "RETURN_30_LUNG",
    "PILOT-2.1",
    " PADDED ",
    "",
]
PERIODS = [
    date(2024, 3, 31),
    date(2024, 6, 30),
    date(2025, 3, 31),
    date(2025, 12, 31),
    None,
]
PULL_TIMES = [NOW + timedelta(hours=hours) for hours in (0, 12, 18, 24, 36, 48)]

TEXTS = [
    "CEDAR HILL",
    "cedar hill",
    " Cedar",
    "Cédar",
    "CHILDREN'S 2ND-EAST",
    'The "Lodge", North',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#1 Clinic",
    "\xa0ÖRN  PEÑA\t",
    "Zoë \N{HOSPITAL}",
    "",
]
PLACEHOLDERS = [None, "", "N/A", " Not Available ", "not available", "\N{EM SPACE}"]
PHONES = [
    None,
    "",
    "12345",
    "(100) 555-0101",
    "100.555.0101",
    "100 555 0102",
    "100-555-0103 x1",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    pick = random.Random(seed)
    return {
        "hospitals": [_make_hospital(pick, facility_id) for facility_id in STORED_IDS],
        "visit_metrics": [
            _make_metric(pick, metric_id)
            for metric_id in pick.sample(range(1, 5000), 1200)
        ],
        "etl_log": [_make_run(pick, log_id) for log_id in range(1, 41)],
        "run_events": _with_duplicates(
            pick, [_make_run_event(pick, event_id) for event_id in range(120)]
        ),
        "raw_hospitals": _make_raw_records(
            pick, hospital_record, 160, breaks_at=PULL_TIMES[1]
        ),
        "raw_metrics": _make_raw_records(
            pick, metric_record, 500, breaks_at=PULL_TIMES[3]
        ),
        "source_pages": _with_duplicates(pick, _make_responses(pick)),
        "api_requests": _with_duplicates(
            pick, [_make_request(pick, index) for index in range(1200)]
        ),
        "db_telemetry": _with_duplicates(
            pick, [_make_sample(pick, sample_id) for sample_id in range(600)]
        ),
    }


def hospital_record(pick: random.Random, may_break: bool = True) -> dict:
    coordinates = [
        "34.0522345",
        "-0.0000005",
        ".5",
        "1e2",
        "34.5N",
        "999.9999994",
        *PLACEHOLDERS,
    ]
    overflow_values = ["999.9999995", "-1e9"] if may_break else []
    return {
        "facility_id": pick.choice(
            [*STORED_IDS[:14], *NEW_IDS, " 700100\n", "700100_SATELLITE", "N/A", None]
        ),
        "facility_name": pick.choice(
            TEXTS[:-1] + ["é" * 230] + (PLACEHOLDERS[:3] if may_break else [])
        ),
        "address": pick.choice(TEXTS + PLACEHOLDERS),
        "citytown": pick.choice(["Town", *PLACEHOLDERS]),
        "city": pick.choice(["City", None]),
        "state": pick.choice(["CA", "ca", "Texas", "c a", "NY", *PLACEHOLDERS[:3]]),
        "zip_code": pick.choice(["01234", "12345-67890", None]),
        "telephone_number": pick.choice(PHONES + PLACEHOLDERS),
        "phone": pick.choice(PHONES),
        "hospital_type": pick.choice(["Acute", *PLACEHOLDERS]),
        "emergency_services": pick.choice(["Yes", " y", "No", "maybe", *PLACEHOLDERS]),
        "hospital_overall_rating": pick.choice(
            ["1", "4.9", "3e0", "5.", "0.9", "6", "-2", "inf", None]
        ),
        "lat": pick.choice(coordinates + overflow_values),
        "lng": pick.choice(coordinates),
    }


def metric_record(pick: random.Random, may_break: bool = True) -> dict:
    counts = ["3", "412", "5.9", "-1.9", "1e2", "2147483647.9", "1,000", *PLACEHOLDERS]
    dates = [
        "03/31/2024",
        "6/30/2024",
        " 2025-3-31 ",
        "2026-03-31",
        "02/29/2025",
        "6/30/25",
        "",
        None,
    ]
    scores = [
        "12.345",
        "-12.345",
        ".5",
        "7.",
        "1e3",
        "999999.994",
        "5d",
        "nan",
        "1_000",
        *PLACEHOLDERS,
    ]
    phrases = [
        "Fewer Days",
        "More Than Average",
        "No Different, or higher",
        "SAME",
        "too small",
        "?",
    ]
    return {
        "facility_id": pick.choice(
            ["700100"] * 6 + STORED_IDS[:8] + NEW_IDS + ["\t050001", "999999", None]
        ),
        "measure_id": pick.choice(MEASURES + ["m" * 60]),
        "measure_name": pick.choice(["Returns", "n" * 320, *PLACEHOLDERS]),
        "score": pick.choice(scores + (["999999.995"] if may_break else [])),
        "number_of_patients": pick.choice(
            counts + (["2147483648"] if may_break else [])
        ),
        "number_returned": pick.choice(counts),
        "number_of_patients_returned": pick.choice(counts),
        "compared_to_national": pick.choice(phrases + PLACEHOLDERS),
        "start_date": pick.choice(dates),
        "end_date": pick.choice(dates),
    }


def _make_hospital(pick: random.Random, facility_id: str) -> dict:
    return {
        "facility_id": facility_id,
        "facility_name": TEXTS[STORED_IDS.index(facility_id) % len(TEXTS)],
        "address": pick.choice(
            [None, " ", "1 Main St", " 1 MAIN ST ", "2 Side Rd", *TEXTS]
        ),
        "city": pick.choice([None, *TEXTS]),
        "state": pick.choice(
            ["CA", "CA", "ca", "Ca ", " CA", "TX", "NY", "AS", "", 'a,"', "#1", None]
        ),
        "zip_code": pick.choice([None, "", "01234", "01234 ", "99999"]),
        "phone": pick.choice(PHONES),
        "hospital_type": pick.choice([None, "", "Acute", "ACUTE ", "Rural"]),
        "emergency_services": pick.choice(["Y", "Y", "Y", "N", "y", "", None]),
        "overall_rating": pick.choice([None, None, 0, 1, 2, 3, 4, 4, 5, 5, 10]),
        "latitude": pick.choice(
            [None, Decimal("0.000000"), Decimal("-0.000001"), Decimal("34.052200")]
        ),
        "longitude": pick.choice([None, Decimal("-118.243700")]),
        "updated_at": NOW + timedelta(days=pick.choice([-30, -1, 9])),
    }


def _make_metric(pick: random.Random, metric_id: int) -> dict:
    return {
        "metric_id": metric_id,
        "facility_id": pick.choice(
            ["700100"] * 15 + STORED_IDS[:30] + ["999999", NEW_IDS[0]]
        ),
        "collected_at": NOW
        - timedelta(days=pick.choice([-1, 3, 3, 365]), microseconds=pick.randint(0, 1)),
        "measure_id": pick.choice(MEASURES),
        "measure_name": pick.choice([None, "Returns", *TEXTS[4:9], ""]),
        "score": pick.choice(
            [None, Decimal("7.00"), Decimal(pick.randint(-200_000, 900_000)).scaleb(-2)]
        ),
        "number_of_patients": pick.choice([None, 3, 412]),
        "number_returned": pick.choice([None, 3]),
        "compared_to_national": pick.choice(
            ["Better", "Same", "Worse", "Not Available", "better", "", None]
        ),
        "period_start": pick.choice(PERIODS),
        "period_end": pick.choice(PERIODS),
    }


def _make_run(pick: random.Random, log_id: int) -> dict:
    boundary_times = [
        NOW - timedelta(days=days) for days in (0, 0.5, 3.2, 30, 365, 400)
    ]
    start = pick.choice([*boundary_times, DST_GAP_TIMESTAMP]) - timedelta(
        microseconds=pick.randint(0, 1)
    )
    return {
        "log_id": log_id,
        "run_start": start,
        "run_end": pick.choice(
            [None, start + timedelta(seconds=pick.choice([-2.5, 0.05, 1.2, 7200]))]
        ),
        "hospitals_loaded": pick.choice([None, 0, 2_000_000_000]),
        "metrics_loaded": pick.choice([None, 2_000_000_000]),
        "status": pick.choice(
            ["SUCCESS", "SUCCESS", "FAILED", "RUNNING", "success", ""]
        ),
        "error_message": pick.choice([None, "two\nlines"]),
    }


def _make_run_event(pick: random.Random, event_id: int) -> dict:
    return {
        "event_id": event_id,
        "log_id": pick.randint(30, 70),
        "event_at": NOW + timedelta(seconds=pick.choice([0.9, 2.1, 60])),
        "status": pick.choice(["RUNNING", "RUNNING", "SUCCESS", "FAILED", "failed"]),
        "hospitals_loaded": pick.choice([None, 5]),
        "metrics_loaded": pick.choice([None, 50]),
        "error_message": pick.choice([None, "", "é" * 4100]),
    }


def _make_raw_records(
    pick: random.Random, make_record, count: int, breaks_at: datetime
) -> list[dict]:
    """Generate unordered raw records. Only one pull violates constraints, so a strict load accepts the others."""
    pull_times = [pick.choice(PULL_TIMES) for _ in range(count)]
    return [
        {
            "record_id": record_id,
            "pulled_at": pulled_at,
            **make_record(pick, may_break=pulled_at == breaks_at),
        }
        for record_id, pulled_at in enumerate(pull_times)
    ]


def _make_responses(pick: random.Random) -> list[dict]:
    responses = []

    def add_response(
        pull_id: int,
        dataset: str,
        offset: int,
        attempt: int,
        status: int | None,
        body: str | None,
    ):
        # Fetch times do not always increase with pull_id.
        fetched_at = NOW + timedelta(days=pull_id % 4, seconds=pick.randint(0, 300))
        request_fields = {
            "pull_id": pull_id,
            "dataset": dataset,
            "page_offset": offset,
            "attempt": attempt,
        }
        response_fields = {
            "fetched_at": fetched_at,
            "http_status": status,
            "body": body,
        }
        responses.append(
            {"response_id": len(responses), **request_fields, **response_fields}
        )

    def make_page(dataset: str, page_size: int, count: int) -> str:
        make_record = hospital_record if dataset == "hospitals" else metric_record
        extras = [
            {},
            {"hospital_overall_rating": 3, "number_of_patients": 12},
            {"notes": [{"count": 1}]},
        ]
        return json.dumps(
            {
                "results": [
                    make_record(pick) | pick.choice(extras) for _ in range(page_size)
                ],
                "count": count,
            }
        )

    missing_downloads = {(4, "hospitals"), (9, "metrics")}
    retries_exhausted = {(2, "hospitals"), (7, "metrics")}
    for pull_id in (1, 2, 4, 5, 7, 8, 9, 11):
        for dataset, total, page_size in (("hospitals", 6, 3), ("metrics", 36, 9)):
            for offset in range(
                0, 0 if (pull_id, dataset) in missing_downloads else total, page_size
            ):
                attempt = (
                    4
                    if (pull_id, dataset) in retries_exhausted and offset
                    else pick.randint(1, 3)
                )
                for failed_attempt in range(1, attempt):
                    failures = [
                        (None, None),
                        (503, make_page(dataset, 1, 1)),
                        (200, make_page(dataset, 1, 1)[:-5]),
                    ]
                    add_response(
                        pull_id, dataset, offset, failed_attempt, *pick.choice(failures)
                    )
                add_response(
                    pull_id,
                    dataset,
                    offset,
                    attempt,
                    200,
                    make_page(dataset, page_size, total - (pull_id == 5)),
                )
                add_response(
                    pull_id,
                    dataset,
                    offset + pick.choice([0, 1]),
                    attempt,
                    200,
                    make_page(dataset, 2, total),
                )
    add_response(12, "hospitals", 0, 1, 200, "{}")
    add_response(12, "metrics", 0, 1, 200, '{"results": [], "count": 5}')
    add_response(13, "other/feed", 0, 1, 200, make_page("metrics", 2, 2))
    return responses


def _make_request(pick: random.Random, index: int) -> dict:
    integers = [
        None,
        None,
        "",
        "2",
        " +3 ",
        "0",
        "-4",
        "45",
        "9" * 25,
        "-" + "9" * 25,
        "1.5",
        "x",
    ]
    clients = ["203.0.113.7"] * 5 + [
        " 203.0.113.7\xa0, 10.0.0.1",
        "2001:DB8::1",
        "2001:db8::1",
        ",x",
        None,
    ]
    return {
        "request_id": index * 7919 % 10_007,
        "requested_at": NOW
        + timedelta(seconds=pick.randint(-25, 25) * 5, microseconds=pick.randint(0, 1)),
        "forwarded_for": pick.choice(clients),
        "route": pick.choice(
            ["list", "list", "detail", "history", "summary", "top", "export", "LIST"]
        ),
        "facility_id": pick.choice(
            [None, "", "700100", " 700100\n", "999999", *STORED_IDS[1:7], "H00039"]
        ),
        "measure_id": pick.choice([None, " ", "PADDED", "unknown", *MEASURES]),
        "state": pick.choice([None, None, "", "CA", " ca\t", "TX", "WY", "AS"]),
        "emergency": pick.choice([None, "Y", " n ", "yes", ""]),
        "rating": pick.choice([None] * 6 + ["5", "6"] + integers),
        "page_limit": pick.choice(integers),
        "page_offset": pick.choice(integers),
        "duration_ms": pick.choice(
            [None, -1, 20, 20, 299, 300, pick.randint(0, 200_000)]
        ),
    }


def _make_sample(pick: random.Random, sample_id: int) -> dict:
    base_time = pick.choice([NOW, NOW - timedelta(hours=24), DST_GAP_TIMESTAMP])
    sampled_at = base_time + timedelta(seconds=30 * pick.randint(-25, 25))
    return {
        "sample_id": sample_id,
        "resource": pick.choice(["db-a", "DB-A"]),
        "metric": pick.choice(
            [
                "cpu_percent",
                "cpu_percent",
                "connection_failed",
                "deadlock",
                "storage",
                "other",
            ]
        ),
        "sampled_at": sampled_at,
        "received_at": sampled_at
        + timedelta(minutes=pick.choice([0, 0, 10.5, 15, 180])),
        "reading": pick.choice(
            [
                0.0,
                0.0,
                5.0,
                80.0,
                99.5,
                -3.0,
                None,
                float("nan"),
                float("inf"),
                -float("inf"),
            ]
        ),
    }


def _with_duplicates(pick: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + pick.choices(rows, k=len(rows) // 5)
    pick.shuffle(rows_with_duplicates)
    return rows_with_duplicates
