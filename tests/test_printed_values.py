"""Tests for parsing printed dates, numbers and currencies, and for masking card numbers."""

import random
import re
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from docledger.functions.masking import mask_card_numbers
from docledger.functions.printed import parse_currency, printed_date, printed_number


def evaluate(spark, column_func, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_func(col("text"))).collect()]


def test_parses_dates(spark):
    valid_texts = [
        "2024-03-09",
        "2024-3-9",
        "03/09/2024",
        "9.3.2024",
        "mar 9, 2024",
        "09 MARCH 2024",
    ]
    invalid_texts = [
        "30.2.2024",
        "13/09/2024",
        "9.3.24",
        "Sept 9, 2024",
        "2024-03-09 10:00",
        "",
        None,
    ]
    assert evaluate(spark, printed_date, valid_texts) == [date(2024, 3, 9)] * len(
        valid_texts
    )
    assert evaluate(spark, printed_date, invalid_texts) == [None] * len(invalid_texts)


def test_parses_numbers(spark):
    cases = {
        "$1,234.50": "1234.5",
        "1.234,50 EUR": "1234.5",
        "1 234'567,5": "1234567.5",
        "1,234": "1234",
        "0.125": "125",
        "1.23456": "1.2346",
        "(3.00)": "-3",
        "3.00-": "-3",
        "No. 5.": "5",
    }
    invalid_texts = ["12 x 3", "1e3", "free", "-", "", "1" * 15, "1" * 50_000, None]
    assert evaluate(spark, printed_number, cases) == list(map(Decimal, cases.values()))
    assert evaluate(spark, printed_number, invalid_texts) == [None] * len(invalid_texts)


def test_numbers_parse_identically_with_and_without_currency(spark):
    texts = [
        "7",
        "007",
        "7.",
        "7.5",
        "7.50",
        "7.500",
        "7.5000",
        "7\n",
        "9" * 14 + ".99",
        "9" * 15,
    ]
    without_currency = evaluate(spark, printed_number, texts)
    assert without_currency == [
        7,
        7,
        7,
        7.5,
        7.5,
        7500,
        7.5,
        7,
        Decimal(texts[-2]),
        None,
    ]
    assert without_currency == evaluate(
        spark, printed_number, [f"{text} EUR" for text in texts]
    )


def test_amounts_round_trip_across_separator_styles(spark):
    rng = random.Random(1)
    amounts = [
        Decimal(rng.randrange(-(10**digits), 10**digits)) / 100
        for digits in range(1, 16)
    ] * 4
    separator_styles = [",.", ".,", " ,", "'."] * 15
    texts = [
        f"{amount:,.2f} CHF".translate(str.maketrans(",.", style))
        for amount, style in zip(amounts, separator_styles, strict=True)
    ]
    assert evaluate(spark, printed_number, texts) == amounts


def test_parses_currencies(spark):
    texts = ["Yen", "€", "chf", "local money", "ßab"]
    codes = evaluate(
        spark, lambda text: parse_currency(text, {"€": "EUR", "yen": "JPY"}), texts
    )
    assert codes == ["JPY", "EUR", "CHF", None, None]


def test_card_masking_matches_reference_implementation(spark):
    def mask_digit_sequence(match: re.Match) -> str:
        digit_count = sum(map(str.isdigit, match[0]))
        return (
            re.sub("[0-9]", "*", match[0], count=digit_count - 4)
            if digit_count >= 13
            else match[0]
        )

    # These card numbers are synthetic test data.
    rng = random.Random(2)
    texts = [
        "Visa 4111 1111 1111 1111, exp 12-26",
        "1" * 12,
        "1" * 13,
        "7" * 100_000,
        "",
    ]
    texts += [
        "".join(rng.choices("0123456789 -x", k=rng.randrange(60))) for _ in range(500)
    ]
    expected = [
        re.sub("[0-9](?:[ -]?[0-9])*", mask_digit_sequence, text) for text in texts
    ]
    assert expected[0] == "Visa **** **** **** 1111, exp 12-26"
    assert evaluate(spark, mask_card_numbers, texts) == expected
    assert evaluate(spark, mask_card_numbers, expected) == expected
