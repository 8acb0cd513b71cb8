"""Build the response status and JSON body for a single request. HTTP transport is left to the caller."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from http import HTTPStatus

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from wardlake.operators.staging import staging_scope
from wardlake.plans.service.hospitals import (
    filter_hospitals,
    find_hospital,
    list_hospitals,
)
from wardlake.plans.service.metrics import (
    exported_hospitals,
    page_of_export,
    rank_by_measure,
    recent_metrics,
)
from wardlake.plans.service.parameters import (
    ERROR_CODES,
    LIMITS,
    HOSPITAL_NOT_FOUND_MESSAGE,
    OFFSETS,
    RATE_LIMIT_MESSAGE,
    UNEXPECTED_ERROR_MESSAGE,
    InvalidParameter,
    UnknownHospital,
    validate_state,
    strip_parameter,
)
from wardlake.plans.views import state_view
from wardlake.schemas import column_titles

log = logging.getLogger(__name__)

Parameters = Mapping[str, str]


@dataclass(frozen=True)
class Response:
    """An HTTP status and a JSON-serializable body."""

    status: int
    body: dict

    def __str__(self) -> str:
        return json.dumps(self.body)


@dataclass(frozen=True)
class QueryService:
    """Handlers for the six routes over a snapshot of the tables. Only a page or the state summary is collected."""

    hospitals: DataFrame
    metrics: DataFrame

    def respond(
        self, route: str, parameters: Parameters, over_limit: bool = False
    ) -> Response:
        """Handle a request: 200 on success, 400 for an invalid parameter, or 404 for an unknown route or hospital.

        Return 429 if the caller's rate limiter flagged the request as `over_limit`. If a query fails, return 500
        and log the cause without exposing it to the client.
        """
        handlers = {
            "list": self._list,
            "detail": self._detail,
            "history": self._history,
            "summary": self._summary,
            "top": self._top,
            "export": self._export,
        }
        if route not in handlers:
            return _error_response(HTTPStatus.NOT_FOUND, f"there is no route {route!r}")
        if over_limit:
            return _error_response(HTTPStatus.TOO_MANY_REQUESTS, RATE_LIMIT_MESSAGE)
        try:
            with staging_scope(self.hospitals.sparkSession):
                return Response(HTTPStatus.OK, handlers[route](parameters))
        except InvalidParameter as error:
            return _error_response(HTTPStatus.BAD_REQUEST, str(error))
        except UnknownHospital as error:
            return _error_response(
                HTTPStatus.NOT_FOUND, HOSPITAL_NOT_FOUND_MESSAGE % error
            )
        except Exception:
            log.exception("a %s request failed", route)
            return _error_response(
                HTTPStatus.INTERNAL_SERVER_ERROR, UNEXPECTED_ERROR_MESSAGE
            )

    def _list(self, parameters: Parameters) -> dict:
        matches = filter_hospitals(
            self.hospitals, *map(parameters.get, ("state", "emergency", "rating"))
        )
        pagination = _parse_pagination("list", parameters)
        page = list_hospitals(matches, **pagination).collect()
        return {
            "total": page[0].total if page else matches.count(),
            **pagination,
            "data": _to_titled_rows(page),
        }

    def _detail(self, parameters: Parameters) -> dict:
        rows = find_hospital(self.hospitals, parameters.get("facility_id")).collect()
        if not rows:
            raise UnknownHospital(strip_parameter(parameters["facility_id"]))
        return _to_titled_rows(rows)[0]

    def _history(self, parameters: Parameters) -> dict:
        arguments = map(parameters.get, ("facility_id", "measure_id", "limit"))
        history = _to_titled_rows(
            recent_metrics(self.metrics, self.hospitals, *arguments).collect()
        )
        return {
            "facility_id": strip_parameter(parameters["facility_id"]),
            "count": len(history),
            "metrics": history,
        }

    def _summary(self, parameters: Parameters) -> dict:
        states = (
            state_view(self.hospitals)
            .orderBy(desc("total_hospitals"), "state")
            .collect()
        )
        return {
            "count": len(states),
            "data": [_serialize_row(state) for state in states],
        }

    def _top(self, parameters: Parameters) -> dict:
        measure_id, state, limit = map(parameters.get, ("measure_id", "state", "limit"))
        top_rows = _to_titled_rows(
            rank_by_measure(
                self.metrics, self.hospitals, measure_id, state, limit
            ).collect()
        )
        filters = {
            "measure_id": strip_parameter(measure_id),
            "state_filter": validate_state(state),
        }
        return {**filters, "count": len(top_rows), "data": top_rows}

    def _export(self, parameters: Parameters) -> dict:
        arguments = (self.metrics, self.hospitals, parameters.get("state"))
        pagination = _parse_pagination("export", parameters)
        page = page_of_export(*arguments, **pagination).collect()
        total = (
            page[0].total
            if page
            else exported_hospitals(*arguments)
            .selectExpr("coalesce(sum(size), 0)")
            .first()[0]
        )
        return {"total": total, **pagination, "data": _to_titled_rows(page)}


def _parse_pagination(route: str, parameters: Parameters) -> dict[str, int]:
    limit = LIMITS[route].apply(parameters.get("limit"))
    offset = OFFSETS[route].apply(parameters.get("offset"))
    return {"limit": limit, "offset": offset}


def _to_titled_rows(page: Sequence[Row]) -> list[dict]:
    """Convert rows to dicts keyed by column title, dropping `total` and `row_no` (implied by list order)."""
    records = [_serialize_row(row) for row in page]
    titles = column_titles(
        column
        for record in records[:1]
        for column in record
        if column not in ("row_no", "total")
    )
    return [
        {title: record[column] for column, title in titles.items()}
        for record in records
    ]


def _serialize_row(row: Row) -> dict:
    """Convert a row to a dict, serializing decimals, dates and timestamps as strings to preserve precision."""
    return {
        name: str(value) if isinstance(value, Decimal | date) else value
        for name, value in row.asDict().items()
    }


def _error_response(status: HTTPStatus, message: str) -> Response:
    return Response(
        status, {"error": ERROR_CODES[status], "message": message, "status": status}
    )
