"""Expressions for trimming, cleaning and formatting strings."""

from wardlake.functions.sql import literal, is_in

# Every code point with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that the source uses for missing values.
PLACEHOLDERS = ("", "N/A", "Not Available")

_CASED_LETTERS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def strip(column: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    # Fast path: most strings start and end with a visible ASCII character, and checking is far cheaper than trimming.
    is_stripped = f"{column} >= '!' AND {column} < '~' AND substr(binary({column}), -1) BETWEEN X'21' AND X'7E'"
    return f"IF({is_stripped}, {column}, btrim({column}, {literal(WHITE_SPACE)}))"


def clean_text(stripped: str, max_length: int | None = None) -> str:
    """Truncate a stripped string to its stored column width, if given, and replace placeholders with null."""
    truncated = stripped
    if max_length:
        truncated = f"IF(octet_length({stripped}) > {max_length}, left({stripped}, {max_length}), {stripped})"
    return f"CASE WHEN NOT {is_in(stripped, PLACEHOLDERS)} THEN {truncated} END"


def first_non_empty(column: str, fallback_column: str) -> str:
    """Coalesce a field that the source has sent under two names, falling back if `column` is null or empty."""
    return f"CASE WHEN {column} <> '' THEN {column} ELSE {fallback_column} END"


def normalize_code(column: str) -> str:
    """Uppercase a stored code and remove trailing spaces, for display and comparison in reports."""
    return f"upper(rtrim({column}))"


def title_case(column: str) -> str:
    """Capitalise each run of cased letters, so hyphens, digits and apostrophes also act as word boundaries.

    Case mappings that introduce an uncased mark are avoided, since it would split the word on a second pass.
    """
    tokens = (
        f"regexp_extract_all({column}, r'[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+', 0)"
    )
    lowered = "concat(left(run, 1), substr(lower(replace(run, 'İ', 'i')), 2))"
    titled = rf"IF(initcap(left(run, 1)) RLIKE r'[^{_CASED_LETTERS}]', {lowered}, initcap({lowered}))"
    return f"array_join(transform({tokens}, run -> IF(octet_length(run) = length(run), initcap(run), {titled})), '')"


def phone_digits(column: str) -> str:
    """Extract the digits of a phone number. Return null unless there are exactly ten."""
    digits = f"regexp_replace({column}, '[^0-9]+', '')"
    return f"CASE WHEN length({digits}) = 10 THEN {digits} END"


def format_phone(column: str) -> str:
    """Format a ten-digit phone number as ``(XXX) XXX-XXXX``, leaving other values unchanged."""
    return f"coalesce(regexp_replace({phone_digits(column)}, '(...)(...)(....)', '($1) $2-$3'), {column})"
