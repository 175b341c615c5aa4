import math
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerprep.functions import numbers
from ledgerprep.operators.formatting import format_numbers
from tests.support.compare import assert_rows, evaluate_expression

# Synthetic values that may look numeric but must parse to null.
MALFORMED = [
    None,
    "",
    " ",
    "-",
    ".",
    "1,234.50",
    "(5)",
    "2a",
    "12d",
    "0x1p3",
    "1e",
    "\xa01",
    "١",
]


def check(spark, expression, cases: dict, arrow_type=pa.string()):
    assert (
        dict(
            zip(cases, evaluate_expression(spark, expression, list(cases), arrow_type))
        )
        == cases
    )


def test_parses_doubles(spark):
    cases = {
        " 1.5\t": 1.5,
        "1e3": 1000.0,
        "+.5": 0.5,
        "5.": 5.0,
        "-Infinity": -math.inf,
    }
    check(spark, numbers.to_double("value"), cases | dict.fromkeys(MALFORMED))
    assert math.isnan(
        evaluate_expression(spark, numbers.to_double("value"), ["NaN"])[0]
    )


def test_parses_monetary_amounts(spark):
    cases = {
        "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"),
        "0.00000049999999999999999999999999999999999999": 0,
        "5e-7": Decimal("0.000001"),
        "\n1.25E+2 ": 125,
        "9999999999999999999999.5": Decimal("9999999999999999999999.5"),
        "1e-999999999": 0,
        "0e999999999": 0,
    }
    out_of_range = [
        "1e22",
        "-10000000000000000000000",
        "1e999999999",
        "NaN",
        "Infinity",
    ]
    check(
        spark,
        numbers.to_money("value"),
        cases | dict.fromkeys(MALFORMED + out_of_range),
    )


def test_integer_parsing_truncates_without_precision_loss(spark):
    cases = {
        "002": 2,
        " -42.7 ": -42,
        "0." + "9" * 50: 0,
        "-.5": 0,
        "1.25e1": 12,
        "125E-2": 1,
        "1e-999999999999": 0,
        "0e999999999999": 0,
        "9007199254740993.0": 9007199254740993,
        "-9223372036854775808.9": -(2**63),
    }
    out_of_range = ["9223372036854775808", "1e19", "1e999999999999", "NaN", "Infinity"]
    check(
        spark,
        numbers.to_integer("value"),
        cases | dict.fromkeys(MALFORMED + out_of_range),
    )


def test_parses_accounting_notation(spark):
    cases = {
        "(1,234.50)": -1234.5,
        " $5.00 ": 5.0,
        "5.00-": -5.0,
        "5 cr": -5.0,
        "5 DR": 5.0,
    }
    unparseable = ["5,00", "1234,567", "n/a", "(-5)", "5CR", "\t5-", None]
    check(
        spark,
        numbers.parse_accounting_notation("value"),
        cases | dict.fromkeys(unparseable),
    )


def test_grouped_and_plain_float_formats_round_ties_differently(spark):
    grouped = {
        1234.5678: "1,234.57",
        0.125: "0.12",
        2.675: "2.67",
        -0.001: "-0.00",
        None: None,
    }
    plain = {
        1234.5678: "1234.57",
        0.125: "0.13",
        2.675: "2.68",
        -0.001: "-0.00",
        None: None,
    }
    check(spark, numbers.format_float("value"), grouped, pa.float64())
    check(spark, numbers.format_float("value", separators=False), plain, pa.float64())


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.decimals(-99, 99, places=3).map(float), min_size=50
    )
)
def test_grouped_format_uses_exact_binary_value(spark, values):
    formatted = evaluate_expression(
        spark, numbers.format_float("value"), values, pa.float64()
    )
    assert formatted == [f"{value:,.2f}" for value in values]


def test_padding_width_includes_sign_and_never_truncates(spark):
    cases = {
        42: "00042",
        -42: "-0042",
        1234567: "1234567",
        -(2**63): str(-(2**63)),
        None: None,
    }
    check(spark, numbers.format_integer("value", 5), cases, pa.int64())


def test_formats_only_selected_columns(spark):
    df = spark.createDataFrame(
        [("1234.5678", "42.7", 42.7), ("2a", None, None)], ["a.b", "n", "x"]
    )
    padded_df = format_numbers(
        df, ["a.b", "absent"], ["n", "x", "absent"], decimals=1, padding=5
    )
    assert_rows(padded_df, [("1,234.6", "00042", "00042"), (None, None, None)])
    unpadded_df = format_numbers(df, integer_columns=["n", "x"])
    assert_rows(unpadded_df, [("1234.5678", "42.7", "42.7"), ("2a", None, None)])
    assert format_numbers(df) is df


def test_rejects_negative_decimal_places(spark):
    with pytest.raises(ValueError, match="decimals"):
        numbers.format_float("value", -1)
