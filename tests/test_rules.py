"""Tests for validation rules and rule chains."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import length

from duetally.errors import SpecError
from duetally.operators import rules
from tests.support import make_df, sorted_tuples, values

DAY = date(2024, 1, 31)


def kept(df, rule, column="v"):
    return values(rules.filter_by_rules(df, {"only": rule}), column)


def test_missing_required_column_rejects_all_rows(spark):
    df = make_df(spark, "v string", ["a", "nan", " ", None])
    assert kept(df, rules.RequiredRule(["v"])) == ["a", "nan"]
    assert kept(df, rules.RequiredRule(["v", "absent"])) == []


def test_null_fails_include_list_and_passes_exclude_list(spark):
    df = make_df(spark, "v string", [" Aberto", "negociação", None])
    assert kept(df, rules.TermsRule("v", ["aberto"])) == [" Aberto"]
    assert kept(df, rules.TermsRule("v", ["aberto"], case_sensitive=True)) == []
    assert kept(df, rules.TermsRule("v", exclude=["NEGOCIACAO"])) == [
        " Aberto",
        "negociação",
        None,
    ]
    accent_insensitive_rule = rules.TermsRule(
        "v", exclude=["NEGOCIAÇAO"], ignore_accents=True
    )
    assert kept(df, accent_insensitive_rule) == [" Aberto", None]


def test_terms_rule_rejects_string_instead_of_list():
    with pytest.raises(SpecError, match="must be a list"):
        rules.TermsRule("v", "ABERTO")


def test_date_window_has_inclusive_bounds_and_applies_null_policy(spark):
    df = make_df(spark, "v string", ["2023-11-02", "2023-11-03", "31/12/1899", "soon"])
    min_age_rule = rules.DateWindow.of_age("v", DAY, min_days=90)
    assert kept(df, min_age_rule) == ["2023-11-02", "31/12/1899", "soon"]
    assert kept(df, rules.DateWindow.of_age("v", DAY, max_days=89)) == [
        "2023-11-03",
        "soon",
    ]
    assert kept(df, rules.DateWindow.of_years("v")) == ["2023-11-02", "2023-11-03"]


def test_amount_phone_pattern_and_custom_rules(spark):
    df = make_df(spark, "v string", ["0,01", "0", "3130001111", None])
    assert kept(df, rules.AmountRangeRule("v", 0.01, 100)) == ["0,01"]
    assert kept(df, rules.PhoneRule("v")) == ["3130001111", None]
    assert kept(df, rules.PatternRule("v", "[0-9]{3}", digits_only=True)) == ["0,01"]
    assert kept(df, rules.CustomRule("length(v) = 1")) == ["0"]
    assert kept(df, rules.CustomRule(lambda input_df: length("v") > 4)) == [
        "3130001111"
    ]


@pytest.fixture
def debts(spark):
    debt_specs = [
        ("a", 90, "open"),
        ("a", 10, "open"),
        ("b", 89, "open"),
        ("b", 200, "paid"),
    ]
    rows = [
        (n, debtor, DAY - timedelta(days), state)
        for n, (debtor, days, state) in enumerate(debt_specs, 1)
    ]
    schema = "row_id long, who string, due date, state string"
    return make_df(spark, schema, [*rows, (5, "a", None, "open")])


def test_overdue_debtor_rule_keeps_all_dated_titles_of_qualifying_debtors(debts):
    assert kept(debts, rules.OverdueDebtorRule("who", "due", DAY), "row_id") == [
        1,
        2,
        3,
        4,
    ]
    assert kept(debts, rules.OverdueDebtorRule("who", "due", DAY, 91), "row_id") == [
        3,
        4,
    ]


def test_chained_rule_evaluates_only_rows_that_passed_earlier_steps(debts):
    chain = {
        "open": rules.TermsRule("state", ["open"]),
        "late": rules.OverdueDebtorRule("who", "due", DAY),
    }
    evaluated_df = rules.evaluate_rule_chain(debts, chain)
    reasons = sorted_tuples(evaluated_df.select("row_id", rules.failed_step(chain)))
    assert reasons == [(1, None), (2, None), (3, "late"), (4, "open"), (5, "late")]
    assert sorted_tuples(rules.survivors(evaluated_df, chain)) == sorted_tuples(
        rules.filter_by_rules(debts, chain)
    )
    assert sorted_tuples(
        rules.build_funnel_report(debts, chain, ["open", "off", "late"])
    ) == [
        (0, "start", 5, 0),
        (1, "open", 4, 1),
        (2, "off", 4, 0),
        (3, "late", 2, 2),
    ]


def test_unique_rule_ignores_rejected_rows_only_when_chained(debts):
    checks = {
        "open": rules.TermsRule("state", ["open"]),
        "once": rules.UniqueRule("who"),
    }
    assert values(
        rules.survivors(rules.evaluate_rule_chain(debts, checks), checks), "row_id"
    ) == [3]
    violations_df = rules.add_rule_violations(
        debts.filter("who = 'b'"), checks, "reasons"
    )
    assert sorted_tuples(violations_df, "row_id", "reasons") == [
        (3, "once"),
        (4, "open;once"),
    ]


def test_membership_rule_never_matches_blank_values(spark):
    df = make_df(spark, "v string", ["1.1", "11", "", "none", None])
    lookup_df = make_df(spark, "documento string", ["11", "11", "", "tbd", None])
    assert kept(df, rules.MembershipRule("v", lookup_df)) == ["", "none", None]
    assert kept(
        df, rules.MembershipRule("v", lookup_df, mode="include", compare="text")
    ) == ["11"]


def test_line_break_actions(spark):
    df = make_df(
        spark, "id long, a string, b string", [(1, "x\r\ny", "p\rq"), (2, "z", None)]
    )
    assert values(rules.handle_line_breaks(df, "exclude"), "id") == [2]
    assert values(rules.handle_line_breaks(df, "flag"), "broken_columns") == ["", "a,b"]
    cleaned_df = rules.handle_line_breaks(df, "clean", ["a"])
    assert sorted_tuples(cleaned_df) == [(1, "x y", "p\rq"), (2, "z", None)]
