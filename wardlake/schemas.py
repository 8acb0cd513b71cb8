"""Schemas and storage layouts for the warehouse tables, raw source data and operational logs.

Every read uses an explicit schema, so no job depends on schema inference. Timestamps are UTC (`timestamp_ntz`).
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from wardlake.functions.text import normalize_code
from wardlake.functions.times import HOUR, floor_time, whole_seconds


@dataclass(frozen=True)
class Layout:
    """Physical layout of a warehouse table, which provides data skipping in place of indexes.

    `partition` is the partition expression; a merge rewrites only the partitions containing its keys. `keys` are
    derived columns, materialized because filters on a function of a column cannot be pushed down. `order` sorts
    each write across and within files, so that most files can be skipped using Parquet statistics. `lookups` are
    columns outside the sort order that get a Bloom filter instead.
    """

    partition: str | None = None
    keys: dict[str, str] = field(default_factory=dict)
    order: list[str] = field(default_factory=list)
    lookups: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Table:
    """Table definition: name, columns with their Spark SQL types, and warehouse layout."""

    name: str
    types: Mapping[str, str]
    layout: Layout = field(default_factory=Layout)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def extended(self, **types: str) -> "Table":
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, types={**self.types, **types})

    def key(self, name: str, columns: Iterable[str]) -> str:
        """Return the layout key's column name if it is in `columns`, otherwise the expression that computes it."""
        return name if name in columns else self.layout.keys[name]


def column_titles(columns: Iterable[str]) -> dict[str, str]:
    """Map column names to the titles used in exports and responses, such as ``FacilityID`` and ``ZipCode``."""
    return {
        column: "".join(
            "ID" if word == "id" else word.capitalize() for word in column.split("_")
        )
        for column in columns
    }


# Values allowed by the stored tables' constraints.
RATINGS = (1, 2, 3, 4, 5)
EMERGENCY_FLAGS = ("Y", "N")
COMPARISON_LABELS = ("Better", "Same", "Worse", "Not Available")
RUN_STATUSES = ("SUCCESS", "FAILED", "RUNNING")

HOSPITALS = Table(
    "hospitals",
    {
        "facility_id": "string",
        "facility_name": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "zip_code": "string",
        "phone": "string",
        "hospital_type": "string",
        "emergency_services": "string",
        "overall_rating": "int",
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
        "updated_at": "timestamp_ntz",
    },
    Layout(
        partition="left(facility_id, 1)",
        keys={"state_key": normalize_code("state"), "name_key": "lower(facility_name)"},
        order=["state_key", "name_key", "facility_id"],
        lookups=["facility_id"],
    ),
)

VISIT_METRICS = Table(
    "visit_metrics",
    {
        "metric_id": "bigint",
        "facility_id": "string",
        "collected_at": "timestamp_ntz",
        "measure_id": "string",
        "measure_name": "string",
        "score": "decimal(8,2)",
        "number_of_patients": "int",
        "number_returned": "int",
        "compared_to_national": "string",
        "period_start": "date",
        "period_end": "date",
    },
    Layout(
        partition="trunc(period_end, 'QUARTER')",
        keys={
            "measure_key": "upper(measure_id)",
            "collected_on": "CAST(collected_at AS DATE)",
        },
        # The trailing metric_id lets a skewed facility span multiple files.
        order=["measure_key", "facility_id", "metric_id"],
    ),
)

# Only recent runs are updated, and they share a partition. The modulus caps the partition count even for sparse IDs.
RUN_LAYOUT = Layout(partition="pmod(log_id DIV 1000000, 256)", order=["log_id"])

ETL_LOG = Table(
    "etl_log",
    {
        "log_id": "bigint",
        "run_start": "timestamp_ntz",
        "run_end": "timestamp_ntz",
        "hospitals_loaded": "int",
        "metrics_loaded": "int",
        "status": "string",
        "error_message": "string",
    },
    RUN_LAYOUT,
)

STORED_TABLES = (HOSPITALS, VISIT_METRICS, ETL_LOG)

# Non-nullable columns of each stored table. The first is the primary key.
REQUIRED_COLUMNS = {
    HOSPITALS.name: ("facility_id", "facility_name", "updated_at"),
    VISIT_METRICS.name: ("metric_id", "facility_id", "collected_at", "measure_id"),
    ETL_LOG.name: ("log_id", "run_start", "status"),
}

# Maximum length of the stored string columns, in characters.
TEXT_WIDTHS = {
    "facility_id": 10,
    "facility_name": 200,
    "address": 200,
    "city": 100,
    "state": 2,
    "zip_code": 10,
    "phone": 20,
    "hospital_type": 100,
    "measure_id": 50,
    "measure_name": 300,
    "error_message": 4000,
}

# Source record fields. All arrive as strings, and any may be missing.
HOSPITAL_FIELDS = (
    "facility_id",
    "facility_name",
    "address",
    "citytown",
    "city",
    "state",
    "zip_code",
    "telephone_number",
    "phone",
    "hospital_type",
    "emergency_services",
    "hospital_overall_rating",
    "lat",
    "lng",
)
METRIC_FIELDS = (
    "facility_id",
    "measure_id",
    "measure_name",
    "score",
    "number_of_patients",
    "number_returned",
    "number_of_patients_returned",
    "compared_to_national",
    "start_date",
    "end_date",
)
SOURCE_FIELDS = tuple(dict.fromkeys(HOSPITAL_FIELDS + METRIC_FIELDS))
DATASETS = ("hospitals", "metrics")

_LANDING_COLUMNS = {"record_id": "bigint", "pulled_at": "timestamp_ntz"}
RAW_HOSPITALS = Table(
    "raw_hospitals", _LANDING_COLUMNS | dict.fromkeys(HOSPITAL_FIELDS, "string")
)
RAW_METRICS = Table(
    "raw_metrics", _LANDING_COLUMNS | dict.fromkeys(METRIC_FIELDS, "string")
)

SOURCE_PAGES = Table(
    "source_pages",
    {
        "response_id": "bigint",
        "pull_id": "bigint",
        "dataset": "string",
        "page_offset": "bigint",
        "attempt": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)

RUN_EVENTS = Table(
    "run_events",
    {
        "event_id": "bigint",
        "log_id": "bigint",
        "event_at": "timestamp_ntz",
        "status": "string",
        "hospitals_loaded": "int",
        "metrics_loaded": "int",
        "error_message": "string",
    },
)

API_REQUESTS = Table(
    "api_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "forwarded_for": "string",
        "route": "string",
        "facility_id": "string",
        "measure_id": "string",
        "state": "string",
        "emergency": "string",
        "rating": "string",
        "page_limit": "string",
        "page_offset": "string",
        "duration_ms": "int",
    },
)

DB_TELEMETRY = Table(
    "db_telemetry",
    {
        "sample_id": "bigint",
        "resource": "string",
        "metric": "string",
        "sampled_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "reading": "double",
    },
    Layout(
        partition=floor_time("sampled_at", HOUR),
        keys={"sampled_second": whole_seconds("sampled_at")},
        order=["sampled_second", "sample_id"],
    ),
)

INPUT_TABLES = (
    *STORED_TABLES,
    RAW_HOSPITALS,
    RAW_METRICS,
    SOURCE_PAGES,
    RUN_EVENTS,
    API_REQUESTS,
    DB_TELEMETRY,
)
