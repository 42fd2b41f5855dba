"""Test cleaning expressions on fixed cases and on random strings against a Python reference."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from starloom.functions.dates import (
    DATE_ORDERS,
    is_date,
    parse_date,
    swap_day_and_month,
    to_iso_text,
)
from starloom.functions.keys import DropPrefix, RemoveToken, to_key
from starloom.functions.numbers import to_decimal
from starloom.functions.text import ascii_lower, substring_from, remove_token
from starloom.operators.frames import literal
from starloom.specs.retail import CUST_ID, ORD_ID
from tests.support.answers import row_multiset
from tests.support.brute_force import date_of, parse_decimal, key_of
from tests.support.datasets import EDGE_CASE_DATES, EDGE_CASE_NUMBERS, PREFIXES
from tests.support.frames import create_dataframe


def evaluate_expression(spark, inputs, expression):
    """Map each input string to ``expression(text)``, evaluated through codegen as on real data."""
    df = create_dataframe(
        spark, "text string", [[text] for text in set(inputs)]
    ).repartition(1)
    return dict(
        row_multiset(df.select("text", expression(col("text")).alias("value"))).keys()
    )


def generate_random_strings(tokens, count=4000, longest=6):
    rng = Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_remove_token_removes_all_occurrences_in_one_pass(spark):
    cases = {
        "Cust_1": "1",
        "cust_1": "1",
        "Cust_Cust_1": "1",
        "1Cust_2": "12",
        "CuCust_st_3": "Cust_3",
        "Cust_": "",
        "Cust-7": "Cust-7",
        "Cu\N{LATIN SMALL LETTER LONG S}t_1": "Cu\N{LATIN SMALL LETTER LONG S}t_1",
        None: None,
    }
    assert (
        evaluate_expression(spark, cases, lambda text: remove_token(text, "Cust_"))
        == cases
    )


def test_remove_token_matches_literally_and_supports_case_sensitivity(spark):
    cases = {"a.(1": "1", "ab(1": "ab(1", "A.(1": "A.(1"}
    assert (
        evaluate_expression(spark, cases, lambda text: remove_token(text, "a.(", False))
        == cases
    )


def test_substring_from_is_capped_at_trimmed_length(spark):
    cases = {
        "Ord_12": "12",
        "Ord_12  ": "12  ",
        "Ord_1       ": "1    ",
        "Ré📦_5": "5",
        "12345": "5",
        "Ord": "",
        "      ": "",
        None: None,
    }
    assert (
        evaluate_expression(spark, cases, lambda text: substring_from(text, 5)) == cases
    )


def test_ascii_lower_lowercases_only_ascii_letters(spark):
    cases = {
        "ABC": "abc",
        "ÄB": "Äb",
        "\N{KELVIN SIGN}": "\N{KELVIN SIGN}",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, cases, ascii_lower) == cases


@pytest.mark.parametrize("field", [CUST_ID, ORD_ID], ids=lambda field: field.name)
def test_to_key_matches_python_reference(spark, field):
    tokens = ["Cust_", "CUST_", "Ord_", "Cu", "st_", "1", "42", *"0 -+.\t\x7f"]
    inputs = [
        None,
        *generate_random_strings(tokens),
        *(p + n for p in PREFIXES for n in EDGE_CASE_NUMBERS),
    ]
    keys = evaluate_expression(spark, inputs, lambda text: to_key(text, field.id_rule))
    assert keys == {text: key_of(field.name, text) for text in inputs}


def test_to_key_supports_bigint(spark):
    cases = {
        "K2147483648": 2**31,
        "k -9223372036854775808": -(2**63),
        f"K{2**63}": None,
    }
    assert (
        evaluate_expression(
            spark, cases, lambda text: to_key(text, RemoveToken("K"), "bigint")
        )
        == cases
    )


def test_to_decimal_matches_python_reference(spark):
    tokens = ["1", "0", "99", "995", "5", ".", "-", "+", "e", "E-", " ", "\t", "d"]
    edge_cases = [
        "1e-999999999",
        "0e999999999",
        "1e999999999",
        "NaN",
        "inf",
        "0." + "0" * 60 + "5",
    ]
    inputs = [
        None,
        *generate_random_strings(tokens, longest=5),
        *edge_cases,
        "-0.005",
        "99.995",
        "0" * 50 + "1.5",
    ]
    values = evaluate_expression(
        spark, inputs, lambda text: to_decimal(text, "decimal(4,2)")
    )
    assert values == {text: parse_decimal(text, 4) for text in inputs}


@pytest.mark.parametrize("order", DATE_ORDERS)
def test_parse_date_matches_python_reference(spark, order):
    rng = Random(order)
    date_parts = "1,02,12,13,29,31,49,50,00,2024,1900,0000,123,".split(",")
    time_suffixes = ["", "", "", " ", " 9:30", " 23:59:59.5"]
    time_suffixes += [" 24:00", " 1:60", " 1:00:60", " 1:2", " 1:00.5"]
    inputs = [*EDGE_CASE_DATES]
    for _ in range(6000):
        a, b, c = rng.choices(date_parts, k=3)
        delimited_date = a + rng.choice("-/.") + b + rng.choice("-/. ") + c
        inputs.append(delimited_date + rng.choice(time_suffixes))
        inputs.append(a + b + c + rng.choice(time_suffixes))
    dates = evaluate_expression(spark, inputs, lambda text: parse_date(text, order))
    assert dates == {text: date_of(text, order) for text in inputs}


def test_date_formatting_and_parsing_round_trip(spark):
    days = [date.min + timedelta(offset) for offset in range(0, 3_652_059, 997)]
    cases = {f"{day.day}/{day.month}/{day.year:04}": day.isoformat() for day in days}
    assert evaluate_expression(spark, cases, to_iso_text) == cases


def test_is_date_rejects_dates_before_1753(spark):
    cases = {
        "28-12-1990": 1,
        "1990-12-28": 1,
        "1-1-1753": 1,
        "31-12-1752": 0,
        "x": 0,
        None: 0,
    }
    assert evaluate_expression(spark, cases, is_date) == cases


def test_swap_day_and_month_returns_null_when_day_exceeds_12(spark):
    cases = {"2024-03-12": date(2024, 12, 3), "2024-03-13": None, None: None}
    assert (
        evaluate_expression(
            spark, cases, lambda text: swap_day_and_month(text.cast("date"))
        )
        == cases
    )


def test_invalid_arguments_raise_value_error(spark):
    for invalid_call in (
        lambda: substring_from(col("text"), 0),
        lambda: parse_date(col("text"), "dym"),
        lambda: RemoveToken("00"),
        lambda: DropPrefix(-1),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_sql_literal_preserves_special_characters(spark):
    text = "it's \\n \\% ${spark.master} `x` \n 📦"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
