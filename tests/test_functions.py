"""Tests for column functions that parse and format values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from duetally.errors import SpecError
from duetally.functions import dates, identity, keys, logic, money, text
from tests.support import make_df

NO_BREAK = chr(0xA0)
WIDE_SPACE = chr(0x3000)
TILDE = chr(0x303)


@pytest.fixture
def check(spark):
    """Assert that an expression over a column maps each key of a dict to its value."""

    def assert_mapping(column_fn, expected: dict, data_type: str = "string"):
        rows = (
            make_df(spark, f"v {data_type}", expected)
            .select("v", column_fn("v"))
            .collect()
        )
        assert dict(map(tuple, rows)) == expected

    return assert_mapping


def to_decimal_cases(cases: dict) -> dict:
    return {raw: expected and Decimal(expected) for raw, expected in cases.items()}


def test_trimming_handles_unicode_whitespace(check):
    check(
        text.trimmed, {f"\t{NO_BREAK}a b\r\n{WIDE_SPACE}": "a b", " ": "", None: None}
    )
    check(text.folded, {" evolução\n": "EVOLUÇÃO", None: None})
    check(text.single_spaced, {f" a \t{NO_BREAK}b\n": "a b"})


def test_removes_composed_and_decomposed_accents(check):
    check(
        text.unaccented,
        {"São João": "Sao Joao", f"Sa{TILDE}o": "Sao", "ÇÊÍ": "CEI", None: None},
    )


def test_null_tokens_are_blank_only_when_specified(check):
    check(text.is_blank, {None: True, "": True, NO_BREAK: True, "nan": False})
    check(lambda col: text.is_blank(col, "NAN"), {" NaN ": True, "none": False})


def test_first_non_empty(check):
    check(
        lambda col: text.first_non_empty(col, lit("b")), {None: "b", "": "b", "a": "a"}
    )


def test_matches_any_treats_terms_as_literals(check):
    check(
        lambda col: text.matches_any(col, ["a.c"], "contains"),
        {"xa.cx": True, "abc": False},
    )
    check(
        lambda col: text.matches_any(col, ["ab"], "prefix"),
        {"abc": True, "cab": False, None: False},
    )
    check(lambda col: text.matches_any(col, [], "suffix"), {"abc": False})
    with pytest.raises(SpecError):
        text.matches_any("v", ["a"], "fuzzy")


def test_numeric_key_pattern(check):
    valid = dict.fromkeys(["12345-01", "123-12", "1234-001"], True)
    invalid = dict.fromkeys(
        ["AB-3", "123-1", "123-12-3", "5485", "123-12\n", None], False
    )
    check(
        lambda col: text.matches_pattern(col, keys.NUMERIC_KEY_PATTERN), valid | invalid
    )


def test_long_key_does_not_cause_regex_stack_overflow(check):
    check(
        lambda col: text.matches_pattern(col, keys.HYPHENATED_KEY_PATTERN),
        {"-".join("a" * 50_000): True},
    )


def test_parses_checkbox_values(check):
    check(text.tick, {" X": True, "Sim": True, None: False, "nan": False, "não": None})


def test_parses_dates(check):
    check(
        dates.parse_date,
        {
            "31/12/2023": date(2023, 12, 31),
            "1/2/2023": date(2023, 2, 1),
            f"{NO_BREAK}2023-12-31\t": date(2023, 12, 31),
            "2024-02-29T10:00:00": date(2024, 2, 29),
            "05/11/1024 any\nthing": date(1024, 11, 5),
        },
    )
    invalid = [
        "2023-02-30",
        "2023-2-3",
        "01/02/23",
        "1/1/20201",
        "1/1/0000",
        "soon",
        "",
        None,
    ]
    check(dates.parse_date, dict.fromkeys(invalid))


def test_extracts_date_from_subject(check):
    check(
        dates.subject_date,
        {
            "ENC: Carteira DO DIA  3-10-2025, não do dia 04/10/2025": date(2025, 10, 3),
            "do dia útil, do dia 1/2/2025": date(2025, 2, 1),
            "do dia 31/02/2025": None,
            "Carteira 2025-10-03": None,
            None: None,
        },
    )


def test_days_overdue_and_buckets(check):
    expected_days = {date(2025, 10, 1): 30, date(2025, 12, 1): 0, None: None}
    check(
        lambda col: dates.days_overdue(col, date(2025, 10, 31)), expected_days, "date"
    )
    expected_buckets = {
        0: "0-30",
        30: "0-30",
        31: "31-90",
        90: "31-90",
        91: "91+",
        None: "sem_data",
    }
    check(dates.overdue_bucket, expected_buckets, "int")


def test_parses_amounts(check):
    valid = {
        "0,01": "0.01",
        "R$ 1.234,56": "1234.56",
        "1234.56": "1234.56",
        "1.234": "1.23",
        "1.234.567": "1234567",
        "-0,005": "-0.01",
        "9999999999999999,99": "9999999999999999.99",
    }
    invalid = dict.fromkeys(
        ["valor", "-", "1,2,3", "5-", "10000000000000000", "", None]
    )
    check(money.parse_amount, to_decimal_cases(valid | invalid))


def test_fees_are_truncated_and_default_to_zero(check):
    cases = {"R$ 1.433,519": "1433.51", "1.234": "1234", "12.5": "12.5", "1,2,3": "123"}
    check(
        money.parse_fee,
        to_decimal_cases(cases | dict.fromkeys(["isento", "-", "", None], "0")),
    )


def test_plain_numbers(check):
    check(
        money.plain_number,
        {" -1.5\t": "-1.5", "7": "7", "1,5": None, "1.": None, "1e3": None},
    )


def test_formats_amounts(check):
    cases = {
        Decimal("1234.50"): "1234,50",
        Decimal("-0.05"): "-0,05",
        Decimal("0.00"): "0,00",
    }
    check(money.amount_text, cases, money.MONEY_TYPE)


def test_formats_and_classifies_cpf_and_cnpj(check):
    check(
        identity.masked_document,
        {
            "111 222 333 44": "111.222.333-44",
            "11222333000144": "11.222.333/0001-44",
            " 12 3-4": "123-4",
            "NaN": "",
            None: "",
        },
    )
    document_types = {
        "111.222.333-44": "CPF",
        "11.222.333/0001-44": "CNPJ",
        "123": "OUTRO",
    }
    check(identity.document_kind, document_types)


def test_normalises_and_validates_phone_numbers(check):
    check(
        identity.national_phone,
        {
            "+55 (31) 90000-1111": "31900001111",
            "55 031 3000-1111": "3130001111",
            "(55) 90000-1111": "55900001111",
            None: "",
        },
    )
    check(identity.is_phone, {"(31) 3000-1111": True, "3000-1111": False, None: False})


def test_keys_are_never_null(check):
    check(lambda col: keys.title_key(col, lit("01")), {"\ta-B ": "a-B-01", None: "-01"})
    check(
        lambda col: keys.composite_key(col, lit("1")),
        {"são-joão_1.": "SÃOJOÃO_1-1", None: "-1"},
    )
    check(keys.column_key, {" ab.c - 01": "ABC-01", None: ""})


def test_labels_skip_null_conditions(check):
    def build_conditions(col):
        return {"big": F.col(col) > 9, "positive": F.col(col) > 0}

    first_labels = {10: "big", 1: "positive", None: "no"}
    check(
        lambda col: logic.first_matching_label(build_conditions(col), "no"),
        first_labels,
        "int",
    )
    check(
        lambda col: logic.concat_matching_labels(build_conditions(col), "+"),
        {10: "big+positive", None: ""},
        "int",
    )
