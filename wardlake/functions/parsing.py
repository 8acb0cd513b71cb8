"""Parse numbers, dates and labels from source strings. Invalid input yields null, never an error."""

from collections.abc import Sequence

from wardlake.functions.sql import literal, matches, is_in
from wardlake.functions.text import clean_text
from wardlake.schemas import EMERGENCY_FLAGS, RATINGS

INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# One more digit on each side of the decimal point than any stored column has.
_INTEGER_DIGITS = 11
_DECIMAL_SCALE = 7

# Map phrases in the source's national comparison field to labels. The first matching rule wins.
COMPARISON_RULES = (
    ("Better", ("fewer", "better", "lower")),
    ("Same", ("no different",)),
    ("Worse", ("more", "worse", "higher")),
    ("Same", ("average", "same")),
    ("Not Available", ("not available", "too small", "not applicable")),
)

# The legacy loader's rule order, which labels "more than average" as Same.
LEGACY_COMPARISON_RULES = (
    ("Better", ("fewer", "better", "lower")),
    ("Same", ("average", "same", "no different")),
    ("Worse", ("more", "worse", "higher")),
    ("Not Available", ("not available", "too small", "not applicable")),
)


def parse_number(stripped: str) -> str:
    """Parse an ASCII decimal string of any length and exponent as ``decimal(18,7)``, or null if invalid.

    Digits past the seventh decimal place are truncated, and a value that overflows keeps its first eleven
    digits. Neither affects the result of a ``try_cast`` to a stored type, so rounding, truncation and
    overflow stay exact, which an intermediate floating-point cast would not guarantee.
    """
    precision = _INTEGER_DIGITS + _DECIMAL_SCALE
    direct_cast_pattern = (
        rf"[+-]?[0-9]{{1,{_INTEGER_DIGITS}}}(?:\.[0-9]{{0,{_DECIMAL_SCALE}}})?"
    )
    digits = f"trim(LEADING '0' FROM regexp_replace({stripped}, '[eE].*|[^0-9]', ''))"
    input_scale = rf"length(regexp_extract({stripped}, r'\.([0-9]*)', 1))"
    exponent = (
        f"coalesce(try_cast(regexp_extract({stripped}, '[eE](.*)', 1) AS DOUBLE), 0)"
    )
    n_digits = clamp(
        f"length({digits}) - {input_scale} + {exponent} + {_DECIMAL_SCALE}",
        0,
        precision,
    )
    sign = f"IF(startswith({stripped}, '-'), '-0', '0')"
    rescaled = f"concat({sign}, rpad({digits}, CAST({n_digits} AS INT), '0'), 'e-{_DECIMAL_SCALE}')"
    return (
        f"CAST(CASE WHEN {matches(stripped, direct_cast_pattern)} THEN {stripped}"
        f" WHEN {matches(stripped, _DECIMAL_PATTERN)} THEN {rescaled} END"
        f" AS DECIMAL({precision},{_DECIMAL_SCALE}))"
    )


def clamp(number: str, low: int | str, high: int | str) -> str:
    """Clamp a non-null number to the range from `low` to `high`."""
    return f"greatest({low}, least({number}, {high}))"


def parse_clamped_integer(stripped: str, low: int | str, high: int | str) -> str:
    """Parse an integer string of any size and clamp it to a range. Return null if invalid."""
    clamped = clamp(f"CAST({stripped} AS DOUBLE)", low, high)
    return f"CASE WHEN {matches(stripped, INTEGER_PATTERN)} THEN CAST({clamped} AS INT) END"


def star_rating(number: str) -> str:
    """Truncate a number to an integer star rating. Return null if it is outside the rating scale."""
    stars = f"try_cast({number} AS INT)"
    return f"CASE WHEN {is_in(stars, RATINGS)} THEN {stars} END"


def parse_date(stripped: str) -> str:
    """Parse a valid calendar date in month/day/year or year-month-day format, with a four-digit year."""
    is_month_first = matches(stripped, "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}")
    is_year_first = matches(stripped, "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
    year = f"substring_index({stripped}, '/', -1)"
    month_and_day = f"substring_index({stripped}, '/', 2)"
    reformatted = f"concat({year}, '-', replace({month_and_day}, '/', '-'))"
    return f"try_cast(CASE WHEN {is_month_first} THEN {reformatted} WHEN {is_year_first} THEN {stripped} END AS DATE)"


def emergency_flag(stripped: str) -> str:
    """Parse a 'Y' or 'N' flag from the first letter. Placeholders and other values yield null."""
    first_letter = f"upper({clean_text(stripped, 1)})"
    return f"CASE WHEN {is_in(first_letter, EMERGENCY_FLAGS)} THEN {first_letter} END"


def comparison_label(
    column: str, rules: Sequence[tuple[str, Sequence[str]]] = COMPARISON_RULES
) -> str:
    """Return the label of the first rule with a phrase that occurs in the string, ignoring case."""
    branches = []
    for label, phrases in rules:
        condition = " OR ".join(
            f"contains(lower({column}), {literal(phrase)})" for phrase in phrases
        )
        branches.append(f"WHEN {condition} THEN {literal(label)}")
    return f"CASE {' '.join(branches)} END"
