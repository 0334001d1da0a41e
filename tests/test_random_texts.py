"""Fuzz the value parsers against plain-Python references with thousands of random strings."""

import csv
import random

import pytest
from pyspark.sql.functions import col

from duetally.functions import dates, identity, money, text
from duetally.sources.text_lines import split_delimited
from tests import plain
from tests.support import make_df

WHITESPACE_CHARS = [" ", "\t", "\n", chr(0xA0), chr(0x2028)]
MONEY_TOKENS = [
    *WHITESPACE_CHARS[:4],
    "R$",
    "-",
    ",",
    ",",
    ".",
    ".",
    "0",
    "5",
    "12",
    "995",
    "x",
]
DATE_TOKENS = [
    *WHITESPACE_CHARS,
    "1/",
    "29/02/",
    "31/4/",
    "01/12/",
    "2024",
    "1900",
    "0000",
    "-02-29",
    "-12-31",
    "T",
]

PARSER_CASES = {
    "trimmed": (
        text.trimmed,
        str.strip,
        [*WHITESPACE_CHARS, "a", "é", chr(0x1F600), chr(0x200B)],
    ),
    "single_spaced": (
        text.single_spaced,
        lambda t: " ".join(t.split()),
        [*WHITESPACE_CHARS, "a", "b"],
    ),
    "amount": (money.parse_amount, plain.amount, MONEY_TOKENS),
    "fee": (money.parse_fee, plain.fee, MONEY_TOKENS),
    "date": (dates.parse_date, plain.day, DATE_TOKENS),
    "phone": (
        identity.national_phone,
        plain.phone,
        ["55", "0", "(31)", "9000", "-1111", " "],
    ),
    "fields": (
        split_delimited,
        lambda t: next(csv.reader([t], delimiter=";")),
        ['"', ";", "a"],
    ),
}


@pytest.mark.parametrize("name", PARSER_CASES)
def test_parser_matches_python_reference(spark, name):
    spark_parser, python_parser, tokens = PARSER_CASES[name]
    rng = random.Random(name)
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(20_000)}
    results = (
        make_df(spark, "v string", texts).select("v", spark_parser(col("v"))).collect()
    )
    assert [(raw, parsed) for raw, parsed in results if parsed != python_parser(raw)][
        :5
    ] == []
    assert sum(bool(parsed) for _, parsed in results) > 30
