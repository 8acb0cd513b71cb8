"""Expressions for validating facility ids, measure ids and state codes, and for extracting client addresses."""

from wardlake.functions.sql import matches, is_in
from wardlake.functions.text import strip

# Id formats that the query service accepts.
FACILITY_ID_PATTERN = "[A-Z0-9]{6,10}"
MEASURE_ID_PATTERN = "[A-Za-z0-9_]{1,50}"

# Postal codes that the query service accepts: the 50 US states, DC and four territories.
STATE_CODES = tuple("""
    AK AL AR AZ CA CO CT DC DE FL GA GU HI IA ID IL IN KS KY LA MA MD ME MI MN MO MP MS
    MT NC ND NE NH NJ NM NV NY OH OK OR PA PR RI SC SD TN TX UT VA VI VT WA WI WV WY
    """.split())


def is_facility_id(stripped: str) -> str:
    """Check whether a stripped string is a well-formed facility id."""
    return matches(stripped, FACILITY_ID_PATTERN)


def is_measure_id(stripped: str) -> str:
    """Check whether a stripped string is a well-formed measure id."""
    return matches(stripped, MEASURE_ID_PATTERN)


def is_state(stripped: str, codes: tuple[str, ...] = STATE_CODES) -> str:
    """Check whether a stripped string is one of the state codes, ignoring case."""
    return is_in(f"upper({stripped})", codes)


def client_address(forwarded_for: str) -> str:
    """Return the first address in an X-Forwarded-For header, or 'unknown' if it is null or blank."""
    first_address = strip(f"substring_index({forwarded_for}, ',', 1)")
    return f"CASE WHEN {first_address} <> '' THEN {first_address} ELSE 'unknown' END"
