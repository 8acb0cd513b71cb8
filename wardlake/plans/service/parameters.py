"""Query service routes and parameter validation."""

import re
from dataclasses import dataclass
from decimal import Decimal
from http import HTTPStatus

from wardlake.functions.identifiers import (
    FACILITY_ID_PATTERN,
    MEASURE_ID_PATTERN,
    STATE_CODES,
)
from wardlake.functions.parsing import INTEGER_PATTERN
from wardlake.functions.text import WHITE_SPACE

ROUTES = ("list", "detail", "history", "summary", "top", "export")

# Error codes and messages that clients depend on.
ERROR_CODES = {
    HTTPStatus.BAD_REQUEST: "INVALID_PARAM",
    HTTPStatus.NOT_FOUND: "NOT_FOUND",
    HTTPStatus.TOO_MANY_REQUESTS: "RATE_LIMITED",
    HTTPStatus.INTERNAL_SERVER_ERROR: "INTERNAL_ERROR",
}
INVALID_RATING_MESSAGE = "'rating' must be an integer 1-5"
INVALID_FACILITY_ID_MESSAGE = "facility_id must be 6-10 alphanumeric characters"
INVALID_MEASURE_ID_MESSAGE = (
    "measure_id must be 1-50 alphanumeric/underscore characters"
)
INVALID_STATE_MESSAGE = "Invalid state code: '%s'"
HOSPITAL_NOT_FOUND_MESSAGE = "Hospital '%s' not found."
RATE_LIMIT_MESSAGE = "Too many requests. Try again later."
UNEXPECTED_ERROR_MESSAGE = "An unexpected error occurred."

# An integer parameter: an int, its raw request string, or None if omitted.
IntParameter = int | str | None


class InvalidParameter(ValueError):
    """Raised when a request parameter fails validation. Maps to HTTP 400."""


class UnknownHospital(LookupError):
    """Raised when a well-formed facility id is not found. Maps to HTTP 404."""


@dataclass(frozen=True)
class Bounds:
    """The range an integer parameter is clamped to, and its default if missing or not an integer."""

    default: int | None
    low: int
    high: int

    def apply(self, value: IntParameter) -> int | None:
        text = strip_parameter(value)
        if not re.fullmatch(INTEGER_PATTERN, text):
            return self.default
        return int(min(max(Decimal(text), self.low), self.high))


# Page size and offset bounds for the routes that support them.
LIMITS = {
    "list": Bounds(default=20, low=1, high=500),
    "history": Bounds(default=10, low=1, high=200),
    "top": Bounds(default=10, low=1, high=100),
    "export": Bounds(default=1000, low=1, high=2000),
}
OFFSETS = {
    "list": Bounds(default=0, low=0, high=1_000_000),
    "export": Bounds(default=0, low=0, high=10_000_000),
}

# Ratings are stored in one byte, so clamping the minimum to this range does not change which hospitals match.
MIN_RATING = Bounds(default=None, low=-128, high=128)


def strip_parameter(value: object) -> str:
    """Return the parameter as a string without surrounding whitespace, or an empty string for None."""
    return "" if value is None else str(value).strip(WHITE_SPACE)


def validate_facility_id(value: str | None) -> str:
    """Validate the facility id and return it stripped."""
    return _validate_pattern(value, FACILITY_ID_PATTERN, INVALID_FACILITY_ID_MESSAGE)


def validate_measure_id(value: str | None) -> str:
    """Validate the measure id and return it stripped and uppercased."""
    return _validate_pattern(
        value, MEASURE_ID_PATTERN, INVALID_MEASURE_ID_MESSAGE
    ).upper()


def validate_min_rating(value: IntParameter) -> int:
    """Validate the minimum rating. Any integer is accepted and clamped to the `MIN_RATING` bounds."""
    return MIN_RATING.apply(
        _validate_pattern(value, INTEGER_PATTERN, INVALID_RATING_MESSAGE)
    )


def validate_state(
    value: str | None, valid_codes: tuple[str, ...] = STATE_CODES
) -> str | None:
    """Validate the state code and return it uppercased, or None if no state was given."""
    code = strip_parameter(value).upper()
    if code and code not in valid_codes:
        raise InvalidParameter(INVALID_STATE_MESSAGE % strip_parameter(value)[:2])
    return code or None


def _validate_pattern(value: object, pattern: str, message: str) -> str:
    if not re.fullmatch(pattern, strip_parameter(value)):
        raise InvalidParameter(message)
    return strip_parameter(value)
