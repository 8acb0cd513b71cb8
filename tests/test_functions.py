"""Unit tests for scalar SQL expressions. All malformed input is synthetic."""

import itertools
import json
import random
import sys
import unicodedata
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests import model
from tests.odd_tables import DST_GAP_TIMESTAMP
from tests.support import collect_column, collect_rows, make_df_from_tuples
from wardlake.functions import aggregates, identifiers, parsing, text, times
from wardlake.functions.json_values import to_json_compatible
from wardlake.functions.sql import literal


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a SQL expression over column `v` and maps each input to its result."""

    def evaluate_expression(expression: str, values, data_type: str = "string") -> dict:
        df = make_df_from_tuples(spark, ((value,) for value in values), v=data_type)
        return {
            row["v"]: row["result"]
            for row in collect_rows(df.selectExpr("v", f"{expression} AS result"))
        }

    return evaluate_expression


def test_whitespace_matches_unicode_property():
    separators = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if unicodedata.category(chr(code_point))[0] == "Z"
    }
    assert set(text.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_strip_removes_only_leading_and_trailing_whitespace(evaluate):
    bases = ["", "a", "a b", "~", "é", "à", "\N{ZERO WIDTH SPACE}", "\0"]
    pairs = list(itertools.product(text.WHITE_SPACE, bases))
    values = [
        *bases,
        *(space + base for space, base in pairs),
        *(base + space for space, base in pairs),
    ]
    assert evaluate(text.strip("v"), [*values, None]) == {
        value: value.strip() for value in values
    } | {None: None}


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (
            text.clean_text("v", 3),
            {
                "": None,
                "N/A": None,
                "Not Available": None,
                "n/a": "n/a",
                "abcdef": "abc",
                "éé": "éé",
                "ééé!": "ééé",
            },
        ),
        (
            text.first_non_empty("v", "'other'"),
            {None: "other", "": "other", " ": " ", "N/A": "N/A"},
        ),
        (
            text.format_phone("v"),
            {
                "100.555.0101": "(100) 555-0101",
                "1-100-555-0101": "1-100-555-0101",
                "": "",
                None: None,
            },
        ),
        (
            parsing.emergency_flag("v"),
            {"Yes": "Y", "y": "Y", "no": "N", "N/A": None, "n/a": "N", "Maybe": None},
        ),
        (
            parsing.star_rating(parsing.parse_number("v")),
            {
                "4.9": 4,
                "3e0": 3,
                "0.99": None,
                "6": None,
                "inf": None,
                "5." + "9" * 60: 5,
                "0." + "9" * 60: None,
            },
        ),
        (
            parsing.comparison_label("v"),
            {
                "More Days Than Average": "Worse",
                "no DIFFERENT, or higher": "Same",
                "Fewer, more": "Better",
                "": None,
            },
        ),
        (
            parsing.comparison_label("v", parsing.LEGACY_COMPARISON_RULES),
            {
                "More Days Than Average": "Same",
                "worse": "Worse",
                "Cases Too Small": "Not Available",
            },
        ),
        (
            parsing.parse_clamped_integer("v", 1, 500),
            {
                "+20": 20,
                "-3": 1,
                "9" * 400: 500,
                "1.0": None,
                "1e2": None,
                "": None,
                "5\n": None,
                "٣": None,
            },
        ),
        (
            identifiers.is_facility_id("v"),
            {
                "050001": True,
                "ABCDEFGHIJ": True,
                "12345": False,
                "ab1234": False,
                "050001\n": False,
                None: None,
            },
        ),
        (identifiers.is_state("v"), {"ca": True, "MP": True, "AS": False, "": False}),
        (
            identifiers.client_address("v"),
            {
                " 192.0.2.1 , 192.0.2.2": "192.0.2.1",
                ",192.0.2.2": "unknown",
                "\t": "unknown",
                None: "unknown",
            },
        ),
    ],
    ids=lambda case: "" if isinstance(case, dict) else case[:24],
)
def test_expression_returns_expected_values(evaluate, expression, expected):
    assert evaluate(expression, expected) == expected


def test_parse_date_accepts_only_valid_dates_in_supported_formats(evaluate):
    valid = dict.fromkeys(
        ["07/01/2023", "7/1/2023", "2023-07-01", "2023-7-1"], date(2023, 7, 1)
    )
    valid |= {"2/29/2024": date(2024, 2, 29), "0001-1-1": date.min}
    invalid = [
        "2/29/2023",
        "13/1/2023",
        "7/1/23",
        "2023/07/01",
        "7-1-2023",
        "2023-07-01T00:00",
        "0000-1-1",
        "2023",
        "",
    ]
    assert evaluate(
        parsing.parse_date("v"), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_number_matches_decimal_rounding_truncation_and_overflow(evaluate):
    rng = random.Random(1)

    def random_digits() -> str:
        return "".join(
            rng.choices(
                rng.choice(["0459", "9", "0", "0123456789"]),
                k=rng.choice([0, 1, 3, 6, 10, 45]),
            )
        )

    def random_exponent() -> str:
        return rng.choice(
            ["", "", "e", f"e{rng.randint(-50, 50)}", f"E+0{rng.randint(0, 9)}"]
        )

    def random_numeric_string() -> str:
        return (
            rng.choice(["", "+", "-"])
            + random_digits()
            + rng.choice(["", "."])
            + random_digits()
            + random_exponent()
        )

    values = {random_numeric_string() for _ in range(4000)}
    values |= {
        "5d",
        "nan",
        "1_000",
        "0x10",
        "1,5",
        "-2147483648.9",
        "-2147483649",
        "0e99",
        "٣",
    }
    number = parsing.parse_number("v")
    actual = evaluate(
        f"struct({number} IS NULL, try_cast({number} AS DECIMAL(8,2)), try_cast({number} AS INT))",
        values,
    )
    for value in values:
        score = model.number(value, "0.01", ROUND_HALF_UP, "-999999.99", "999999.99")
        expected = [
            None if exact is model.OVERFLOW else exact
            for exact in (score, model.whole(value))
        ]
        assert list(actual[value].values()) == [score is None, *expected], value


def test_parse_number_handles_extreme_exponents(evaluate):
    actual = evaluate(
        parsing.parse_number("v"),
        ["1e-999999999", "1e-" + "9" * 400, "0e" + "9" * 400, "-7e999999999"],
    )
    assert list(actual.values()) == [0, 0, 0, -70_000_000_000]


def test_title_case_capitalizes_after_uncased_characters(evaluate):
    rng = random.Random(2)
    values = {
        "".join(rng.choices("aZéÑöĀǆЖж '-2.\n\\中", k=rng.randint(0, 9)))
        for _ in range(500)
    }
    values.add("CHILDREN'S 2ND-EAST")
    assert evaluate(text.title_case("v"), values) == {
        value: value.title() for value in values
    }


def test_title_case_is_idempotent_for_all_cased_letters(evaluate):
    letters = [
        chr(code_point)
        for code_point in range(0x20000)
        if unicodedata.category(chr(code_point)) in ("Lu", "Ll", "Lt")
    ]
    once = evaluate(
        text.title_case("v"), [f"A{letter}B {letter}B {letter}" for letter in letters]
    )
    assert once["AİB İB İ"] == "Aib İb İ"
    assert [
        value
        for value, twice in evaluate(text.title_case("v"), once.values()).items()
        if value != twice
    ] == []


def test_time_functions_are_independent_of_session_timezone(evaluate):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    timestamps = [DST_GAP_TIMESTAMP, pre_epoch]

    def evaluate_timestamps(expression: str) -> list:
        return list(evaluate(expression, timestamps, "timestamp_ntz").values())

    assert evaluate_timestamps(times.floor_time("v", times.HOUR)) == [
        datetime(2026, 3, 8, 2),
        datetime(1969, 12, 31, 23),
    ]
    assert evaluate_timestamps(
        times.seconds_between("v", "v + INTERVAL 1.2 SECONDS")
    ) == [2, 1]
    assert evaluate_timestamps(times.local_minute("v")) == [
        "2026-03-07 18:30",
        "1969-12-31 15:59",
    ]
    assert evaluate_timestamps(times.from_instant(times.to_instant("v"))) == timestamps
    assert evaluate_timestamps(f"unix_micros({times.to_instant('v')})")[1] == -500_000


def test_to_naive_utc_converts_timezone_aware_datetime():
    assert times.to_naive_utc(
        datetime(2026, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2025, 12, 31, 23)


def test_mean_rating_rounds_half_up(evaluate):
    assert evaluate(aggregates.rounded_rating("v", "200"), [201, 623], "bigint") == {
        201: Decimal("1.01"),
        623: Decimal("3.12"),
    }


def test_literal_escapes_quotes_and_backslashes(spark):
    value = "it's a \\' \\n"
    assert collect_column(spark.range(1).selectExpr(f"{literal(value)} AS v"), "v") == [
        value
    ]


def test_to_json_compatible_handles_nested_values_and_dotted_or_duplicate_column_names(
    spark,
):
    df = spark.sql(
        """SELECT 1.50 AS `a.b`, DATE'2026-01-02' AS same, TIMESTAMP_NTZ'2026-01-02 03:04:05' AS same,
                  array(named_struct('x', 2.5), NULL) AS nested, map(DATE'2026-01-02', 0.5) AS keyed"""
    )
    converted_df = to_json_compatible(df)
    assert converted_df.columns == df.columns
    assert tuple(converted_df.first()) == (
        1.5,
        "2026-01-02",
        "2026-01-02T03:04:05",
        [(2.5,), None],
        {"2026-01-02": 0.5},
    )
