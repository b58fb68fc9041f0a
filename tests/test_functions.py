"""Tests for column expressions: dates, code parsing, monetary arithmetic and label formatting."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyfall.functions.dates import (
    first_day,
    fiscal_date,
    fiscal_month,
    fiscal_year,
    month_index,
    utc_date,
)
from tallyfall.functions.money import deduct, sum_of_ticks, to_scaled_integer
from tallyfall.functions.numbers import percent, to_millions, zero_invalid
from tallyfall.functions.text import as_text, format_label, parse_code
from tallyfall.sources.literals import create_local_dataframe
from tests.support import parse_date


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Evaluate an expression for each row, with and without ANSI mode."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in create_local_dataframe(spark, rows, schema)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_fiscal_year_starts_in_september_by_default(evaluate):
    dates = [
        parse_date("2020-08-31"),
        parse_date("2020-09-01"),
        parse_date("2020-12-31"),
        parse_date("2021-01-01"),
        None,
    ]
    assert evaluate(fiscal_year("d"), "d date", dates) == [2020, 2021, 2021, 2021, None]
    assert evaluate(fiscal_month("d"), "d date", dates) == [12, 1, 4, 5, None]
    assert evaluate(fiscal_year("d", start_month=1), "d date", dates) == [
        2020,
        2020,
        2020,
        2021,
        None,
    ]


def test_fiscal_year_rejects_invalid_start_month():
    with pytest.raises(ValueError, match="start_month"):
        fiscal_year("d", start_month=13)


def test_fiscal_date_shifts_only_autumn_dates_and_clamps_to_month_end(evaluate):
    dates = [
        parse_date("2018-10-31"),
        parse_date("2019-10-31"),
        parse_date("2019-08-31"),
    ]
    assert evaluate(fiscal_date("d"), "d date", dates) == [
        parse_date("2019-02-28"),
        parse_date("2020-02-29"),
        parse_date("2019-08-31"),
    ]


def test_month_index_round_trips_to_month_start(evaluate):
    dates = [parse_date("1969-12-31"), parse_date("2020-02-29")]
    assert evaluate(first_day(month_index("d")), "d date", dates) == [
        parse_date("1969-12"),
        parse_date("2020-02"),
    ]


def test_utc_date_ignores_session_time_zone(evaluate):
    dates = evaluate(
        utc_date(F.timestamp_micros("t")), "t bigint", [-1, 0, 86_399_999_999]
    )
    assert dates == [
        parse_date("1969-12-31"),
        parse_date("1970-01-01"),
        parse_date("1970-01-01"),
    ]


def test_parse_code_accepts_only_ascii_digits_with_optional_space_padding(evaluate):
    valid_codes = {
        "12": 12,
        " 0012 ": 12,
        "0" * 30 + "7": 7,
        "0": 0,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_codes = [
        "",
        " ",
        "+12",
        "-12",
        "12.0",
        "1e3",
        "1 2",
        "12\n",
        "\t12",
        "C-12",
        "١٢",
        str(2**63),
        "9" * 30,
        None,
    ]
    assert evaluate(parse_code("c"), "c string", valid_codes) == list(
        valid_codes.values()
    )
    assert evaluate(parse_code("c"), "c string", invalid_codes) == [None] * len(
        invalid_codes
    )


def test_scaled_integers_preserve_twenty_decimal_places_for_large_quantities(evaluate):
    rows = [
        (Decimal("0.0000000001"), Decimal("0.0000000001")),
        (Decimal("-999999999999.9999999999"), Decimal("99999.9999999999")),
        (Decimal("123456789012345.6789012345"), Decimal("12.3456789012")),
        (Decimal("-1000000000000.5"), Decimal("0.3333333333")),
    ]
    with localcontext() as context:
        context.prec = 60
        expected = [10_000 * units * price for units, price in rows]
    amount = sum_of_ticks(
        to_scaled_integer(F.col("u")) * to_scaled_integer(F.col("p")), decimals=16
    )
    assert [
        evaluate(amount, "u decimal(38,10), p decimal(15,10)", [row])[0] for row in rows
    ] == expected


def test_sum_of_ticks_rounds_only_once(evaluate):
    assert evaluate(sum_of_ticks("t"), "t decimal(38,0)", [(Decimal(4_999),)] * 4) == [
        Decimal("2E-16")
    ]


def test_deduct_rounds_once_and_returns_null_on_overflow(evaluate):
    rows = [
        (Decimal("0.0000000001"), Decimal("0.5")),
        (Decimal("-0.0000000001"), Decimal("0.5")),
        (Decimal("0.0000000001"), Decimal("0.5000000001")),
        (Decimal("1.2345678901"), Decimal("150000.0000000001")),
    ]
    expected = [
        (base - base * rate).quantize(Decimal("1e-10"), ROUND_HALF_UP)
        for base, rate in rows
    ]
    overflow_rows = [
        (Decimal("900000000000"), Decimal("-0.5")),
        (Decimal("900000000000"), Decimal("150000")),
    ]
    net = deduct(F.col("b"), F.col("b"), F.col("r"))
    assert evaluate(
        net, "b decimal(22,10), r decimal(16,10)", rows + overflow_rows
    ) == [*expected, None, None]


def test_to_millions_rounds_half_to_even(evaluate):
    amounts = [
        Decimal(50),
        Decimal(150),
        Decimal(-250),
        Decimal("50.00000000000000000001"),
    ]
    assert evaluate(to_millions("a", places=4), "a decimal(38,20)", amounts) == [
        0.0,
        0.0002,
        -0.0002,
        0.0001,
    ]


def test_undefined_ratios(evaluate):
    assert evaluate(percent("a", "b"), "a int, b int", [(1, 4), (1, 0), (None, 2)]) == [
        25.0,
        None,
        None,
    ]
    values = [1.5, None, float("nan"), float("inf"), float("-inf")]
    assert evaluate(zero_invalid("x"), "x double", values) == [1.5, 0.0, 0.0, 0.0, 0.0]


def test_formats_labels_and_decimals_as_strings(evaluate):
    labels = evaluate(
        format_label("x", "%"), "x double", [0.3, 0.125, 0.135, 12345.678, None]
    )
    assert labels == ["0.30%", "0.12%", "0.14%", "12345.68%", None]
    decimals = [Decimal(0), Decimal("-1e-10"), Decimal("12345.5")]
    formatted = evaluate(
        as_text("x", DecimalType(15, 10)), "x decimal(15,10)", decimals
    )
    assert formatted == ["0.0000000000", "-0.0000000001", "12345.5000000000"]
