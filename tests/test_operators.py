"""Test joins, deduplication, ranking, overlap and grouping against known values and plain Python."""

import random
import statistics
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count

from duetally.errors import MissingInputError
from duetally.operators import (
    cleaning,
    columns,
    dedupe,
    joins,
    ordering,
    overlap,
    segments,
)
from duetally.operators.components import find_linked_groups
from tests.support import make_df, sorted_tuples, values


def test_minus_and_intersect_are_complementary_and_preserve_duplicates(spark):
    rng = random.Random(1)
    left_keys = [rng.choice([None, "", *"abcdefgh"]) for _ in range(200)]
    right_keys = [None, "", "a", "a", "b", "z"]
    left_df = make_df(spark, "chave string", left_keys)
    right_df = make_df(spark, "k string", right_keys)
    matched = Counter(key for key in left_keys if key is not None and key in right_keys)
    assert (
        Counter(values(joins.intersect(left_df, right_df, "chave", "k"), "chave"))
        == matched
    )
    unmatched_df = joins.minus(left_df, right_df, "chave", "k")
    assert Counter(values(unmatched_df, "chave")) == Counter(left_keys) - matched
    assert unmatched_df.columns == ["chave"]


def test_left_join_details_matches_native_left_join(spark):
    titles = make_df(
        spark, "chave string, t int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    payments = make_df(
        spark, "chave string, p int", [("a", 7), ("a", 7), ("c", 9), (None, 9)]
    )
    assert sorted_tuples(joins.left_join_details(titles, payments)) == sorted_tuples(
        titles.join(payments, "chave", "left")
    )


def test_add_key_aggregates_matches_window_aggregate(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id div 10) AS k")
    actual_df = joins.add_key_aggregates(df, ["k"], "id", {"size": count("*")})
    expected_df = df.selectExpr("id", "k", "count(*) OVER (PARTITION BY k)")
    assert sorted_tuples(actual_df) == sorted_tuples(expected_df)


def test_deduplication_preserves_nulls_in_selected_row(spark):
    later = date(2025, 1, 2)
    earlier = date(2025, 1, 1)
    df = make_df(
        spark,
        "k string, id long, paid date, note string",
        [
            ("a", 1, None, "x"),
            ("a", 2, earlier, "y"),
            ("a", 4, later, "z"),
            ("a", 3, later, None),
        ],
    ).repartition(3)
    assert sorted_tuples(dedupe.first_per_key(df, ["k"], ["id"])) == [
        ("a", 1, None, "x")
    ]
    latest_df = dedupe.last_per_key(
        df, ["k"], ["paid", dedupe.descending_id_key("id")], n=count("*")
    )
    assert sorted_tuples(latest_df) == [("a", 3, later, None, 4)]


def test_duplicates_are_flagged_only_among_eligible_rows(spark):
    df = make_df(
        spark,
        "id long, k string, ok boolean",
        [
            (1, "a", False),
            (2, "a", True),
            (3, "a", True),
            (4, "b", False),
            (5, "b", True),
        ],
    )
    after_first_df = dedupe.flag_duplicates_after_first(
        df, "k", "id", "copy", col("ok")
    )
    assert values(after_first_df.filter("copy"), "id") == [3]
    all_flagged_df = dedupe.flag_all_duplicates(df, "k", "id", "copy", col("ok"))
    assert values(all_flagged_df.filter("copy"), "id") == [2, 3]
    assert dedupe.flag_all_duplicates(df, "k", "id", "copy").filter("copy").count() == 5


@pytest.mark.parametrize("row_id", ["id", "xxhash64(id)", "shiftleft(id % 3, 60) + id"])
def test_add_row_number_matches_window_for_any_id_distribution(spark, row_id):
    df = spark.range(2000).selectExpr(
        f"{row_id} AS r", "if(id % 2 = 0, -1, id % 97) AS k"
    )
    expected_df = df.selectExpr(
        "r", "k", "row_number() OVER (PARTITION BY k ORDER BY r)"
    )
    assert sorted_tuples(
        ordering.add_row_number(df, ["k"], "r", "n", ranges=16)
    ) == sorted_tuples(expected_df)


@pytest.mark.parametrize(
    "cents",
    [
        [5],
        [1, 2],
        [-(10**18) + 1, 10**18 - 1],
        [7] * 40 + [-3, 10**15],
        random.Random(2).choices(range(-500, 90_000), k=301),
        random.Random(3).choices(range(40), k=300),
    ],
)
def test_median_is_exact(spark, cents):
    amounts = [Decimal(value) / 100 for value in cents]
    counts_df = make_df(spark, "v decimal(18,2), n long", Counter(amounts).items())
    assert ordering.exact_median(counts_df, "v", "n", bins=8) == statistics.median(
        amounts
    )


def test_connected_components_match_label_propagation(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 2000), 120)
    edges = [(f"c{i}", member) for i in range(119) for member in chain[i : i + 2]]
    edges += [("hub", member) for member in range(3000, 3200)] * 2
    edges += [(f"r{rng.randrange(150)}", rng.randrange(300)) for _ in range(260)]
    labels = {member: member for _, member in edges}
    while True:
        min_label_by_key = {}
        for key, member in edges:
            min_label_by_key[key] = min(
                min_label_by_key.get(key, member), labels[member]
            )
        stale = [
            (key, member)
            for key, member in edges
            if min_label_by_key[key] < labels[member]
        ]
        if not stale:
            break
        labels.update({member: min_label_by_key[key] for key, member in stale})
    actual_df = find_linked_groups(make_df(spark, "k string, m long", edges), "m", "k")
    assert sorted_tuples(actual_df) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_overlap_includes_null_keys_in_row_counts_only(spark):
    left_df = make_df(spark, "k string", ["a", "a", "b", None])
    right_df = make_df(spark, "k string", ["b", "c", "d", None, None])
    assert sorted_tuples(overlap.overlap(left_df, right_df, "l", "r")) == [
        (4, 5, 2, 3, 1, 1, 2)
    ]
    assert sorted_tuples(overlap.estimated_overlap(left_df, right_df, "l", "r")) == [
        (4, 5, 2, 3, 4, 1)
    ]
    assert sorted_tuples(overlap.find_unmatched_keys(left_df, right_df)) == [
        ("a", True),
        ("c", False),
        ("d", False),
    ]


def test_values_beyond_max_segments_go_to_overflow_segment(spark):
    df = make_df(spark, "id long, v string", enumerate([" b", None, "a", "B", "", "c"]))
    segmented_df = segments.split_by_value(df, "v", "id", "x_", max_segments=2)
    names = [segment for _, segment in sorted_tuples(segmented_df, "id", "segment")]
    assert names == [
        "x_B",
        "x_",
        segments.OVERFLOW_SEGMENT,
        "x_B",
        "x_",
        segments.OVERFLOW_SEGMENT,
    ]


def test_highest_precedence_litigation_indicator_applies_to_whole_ledger(spark):
    df = make_df(
        spark,
        "id long, cpfcnpj_cliente string, is_judicial string, tipo_fluxo string",
        [
            (1, "1", " sim", None),
            (2, "1", None, "Judicial"),
            (3, "111.222.333-44", "0", "Extra"),
        ],
    )
    litigants_df = make_df(spark, "documento string", ["11122233344", "1"])

    def get_judicial_ids(ledger_df, litigation_df=litigants_df):
        portfolio_df = segments.add_portfolio_by_precedence(ledger_df, litigation_df)
        return values(portfolio_df.filter("carteira = 'judicial'"), "id")

    assert get_judicial_ids(df) == [1]
    assert get_judicial_ids(df.drop("is_judicial")) == [2]
    assert get_judicial_ids(df.drop("is_judicial", "tipo_fluxo")) == [3]
    assert get_judicial_ids(df.drop("is_judicial", "tipo_fluxo"), None) == []


def test_key_falls_back_only_if_preferred_column_is_all_blank(spark):
    df = make_df(
        spark, "chave string, a string, b string", [(" ", "1 ", None), ("k", "2", "x")]
    )

    def build_keys(ledger_df, groups=(("z", "a"), ("b",))):
        return values(
            ledger_df.select(
                cleaning.build_key_with_fallback(ledger_df, "chave", groups).alias("k")
            ),
            "k",
        )

    assert build_keys(df) == ["", "k"]
    assert build_keys(df.filter("b IS NULL")) == ["1||"]
    with pytest.raises(MissingInputError):
        build_keys(df.drop("chave"), [("z",)])


def test_cleaning_ignores_missing_columns(spark):
    df = make_df(spark, "nome string, preco string", [(" ana ", "free")])
    roles = cleaning.ColumnRoles(
        {"preco": "valor", "x": "y"}, ["nome", "z"], amounts=["valor"]
    )
    assert cleaning.clean(df, roles).first().asDict() == {
        "nome": "ANA",
        "valor": Decimal(0),
    }


def test_creditor_date_formats_take_precedence(spark):
    df = make_df(spark, "due string", [" 02/01/2024", "20240203", "2024-02-04", "soon"])
    roles = cleaning.ColumnRoles(dates=["due"], date_formats=["MM/dd/yyyy", "yyyyMMdd"])
    expected_dates = [date(2024, 2, day) for day in (1, 3, 4)]
    assert values(cleaning.clean(df, roles), "due") == [*expected_dates, None]


def test_rename_columns_can_swap_names(spark):
    df = make_df(spark, "a int, b int, c int, d int", [(1, 2, 3, 4)])
    swapped_df = columns.rename_columns(df, {"a": "b", "b": "a", "c": "d"})
    assert swapped_df.first().asDict() == {"b": 1, "a": 2, "d": 3}
