"""Test radix tries against a dictionary, and the filter audit against sequential filtering."""

import random
import re
from bisect import bisect_right
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit, spark_partition_id, substring

from duetally.errors import SpecError
from duetally.llm import text_tries
from duetally.llm.filter_audit import (
    audit_filter_orders,
    compute_failure_masks,
    compute_custom_failure_masks,
    compute_order_costs,
)
from duetally.llm.text_tries import Node, compute_range_boundaries, with_first_ids
from tests import support
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, spam, split_words
from tests.support import to_multiset, make_df, sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def reference_canonical_ids(rows) -> list[tuple]:
    min_id_by_text = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        min_id_by_text.setdefault(text or "", doc_id)
    return [(doc_id, min_id_by_text.get(text or "")) for doc_id, text in rows]


def failures(rows) -> list[str]:
    failure_codes = []
    for (doc_id, text, *_), (_, canonical_id) in zip(
        rows, reference_canonical_ids([row[:2] for row in rows])
    ):
        text, words = text or "", split_words(text)
        failure_flags = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            any(symbol in text for symbol in "#$%&*|"),
            doc_id is not None and canonical_id < doc_id,
        )
        failure_codes.append(
            "".join(code for code, fails in zip("ABCDE", failure_flags) if fails)
        )
    return failure_codes


def letters(mask: int) -> str:
    return "".join(code for bit, code in enumerate("ABCDE") if mask >> bit & 1)


@given(st.lists(st.lists(st.sampled_from(b"\x00a\xff"), max_size=6).map(bytes)))
@settings(max_examples=200, deadline=None, database=None)
def test_trie_has_one_terminal_node_per_distinct_text(texts):
    trie = Node()
    for text in texts:
        node = trie.insert(text)
        assert node.value in (None, text)
        node.value = text
    assert sorted(trie.values()) == sorted(set(texts))


def test_trie_compresses_paths_and_branches_only_where_texts_diverge():
    trie = Node()
    for text in (b"romane", b"romanus", b"rom"):
        trie.insert(text)
    (child,) = trie.children.values()
    (grandchild,) = child.children.values()
    assert [
        n.label for n in (child, grandchild, *grandchild.children.values())
    ] == b"rom an e us".split()


def test_range_boundaries_use_longer_prefixes_only_for_dense_ranges():
    shared_prefix_keys = [
        b"the same opening " + bytes([n]) + b" and more" for n in range(100)
    ]
    other_keys = [bytes([n]) + b" something else" for n in range(100)]
    boundaries = compute_range_boundaries(
        [(key, 1) for key in shared_prefix_keys + other_keys], 8
    )
    assert [len(boundary) for boundary in boundaries] == [1, 1, 1, 1, 18, 18, 18]
    assert set(
        Counter(
            bisect_right(boundaries, key) for key in shared_prefix_keys + other_keys
        ).values()
    ) == {25}


def test_skewed_texts_and_prefixes_give_balanced_partitions_and_exact_results(
    spark, monkeypatch
):
    prefix = prose("opening", 80)
    partition_sizes = []
    original = text_tries._through_tries
    generators = (
        lambda n: prefix,
        lambda n: f"{prefix} {n % 900}",
        lambda n: prose(n % 1500, 5),
    )
    rows = [((n * 7919) % 6007, generators[n % 3](n)) for n in range(6000)]

    def record_partition_sizes(df):
        partition_sizes.append(
            [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
        )
        return original(df)

    monkeypatch.setattr(text_tries, "_through_tries", record_partition_sizes)
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert to_multiset(
            with_first_ids(documents(spark, rows)).collect()
        ) == to_multiset(reference_canonical_ids(rows))
    assert max(partition_sizes[0]) < len(rows) / 4 and 1 < sum(partition_sizes[1]) <= 16


def test_key_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    monkeypatch.setattr(text_tries, "_key", lambda: substring("text", 1, 1))
    rows = [(100 - n, f"{'ab'[n % 2]} {n % 7}") for n in range(100)]
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert to_multiset(
            with_first_ids(documents(spark, rows)).collect()
        ) == to_multiset(reference_canonical_ids(rows))


def test_each_filter_at_its_threshold(spark):
    def make_text(distinct: int, total: int) -> str:
        return " ".join(f"é{n % distinct:03}" for n in range(total)) + " "

    cases = {
        make_text(200, 200): "",
        make_text(199, 199): "A",
        make_text(100, 200): "",
        make_text(99, 200): "B",
        make_text(200, 200).replace("é", "Z", 30): "",
        make_text(200, 200).replace("é", "Z", 31): "C",
        make_text(200, 200).replace("é", "É"): "",
        make_text(200, 200) + "<|>": "D",
    }
    rows = [*enumerate(cases), (99, make_text(200, 200))]
    actual = [
        letters(mask)
        for *_, mask in sorted_tuples(compute_failure_masks(documents(spark, rows)))
    ]
    assert actual == [*cases.values(), "E"]


def test_audit_matches_sequential_filtering_in_every_order(spark):
    rng = random.Random(0)
    generators = [prose, prose, spam]
    texts = [rng.choice(generators)(n, rng.choice([50, 250, 300])) for n in range(60)]
    rows = [
        (n, rng.choice(texts), rng.choice(["aa", "bb", "", None])) for n in range(120)
    ]
    labels = [
        (n // 2, rng.choice([0, 1, None]), rng.choice([0, 0, 1])) for n in range(150)
    ]
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[index] == 1} for index in (1, 2)
    )
    filter_results = [
        (row[0], row[2] or "", codes) for row, codes in zip(rows, failures(rows))
    ]

    audit_rows, shapley = [], Counter()
    for partition in ("aa", "bb", ""):
        failure_codes = {
            doc_id: codes for doc_id, lang, codes in filter_results if lang == partition
        }
        for order in map("".join, permutations("ABCDE")):
            remaining = set(failure_codes)
            for step, code in enumerate(order, 1):
                failing = {
                    doc_id for doc_id in failure_codes if code in failure_codes[doc_id]
                }
                removed = remaining & failing
                remaining = remaining - failing
                exclusive_failures = [
                    doc_id for doc_id in failure_codes if failure_codes[doc_id] == code
                ]
                groups = (
                    remaining,
                    removed,
                    failing - removed,
                    exclusive_failures,
                    removed & quality_ids,
                    removed & toxic_ids,
                )
                audit_rows.append((partition, order, step, *map(len, groups)))
                shapley[partition, code] += len(removed)
    expected = [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in audit_rows]
    actual = audit_filter_orders(
        compute_failure_masks(documents(spark, rows)),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    assert sorted_tuples(actual) == sorted(expected)


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    masks = compute_failure_masks(
        odd_docs.withColumns({"mask": lit("mine"), "part": lit("mine")})
    )
    actual = [
        (doc_id, partition, letters(mask))
        for doc_id, partition, mask in masks.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (row[0], "", codes)
        for row, codes in zip(EDGE_CASE_ROWS, failures(EDGE_CASE_ROWS))
    )
    assert (
        audit_filter_orders(
            compute_failure_masks(no_docs), make_df(spark, LABELS_SCHEMA, [])
        ).collect()
        == []
    )


def test_audits_custom_failure_masks(spark):
    masks = make_df(
        spark, "doc_id long, part string, mask int", [(1, "p", 3), (None, "p", 2)]
    )
    labels = make_df(spark, LABELS_SCHEMA, [(1, 1, 0), (None, 1, 1)])
    assert sorted_tuples(audit_filter_orders(masks, labels, "xy").drop("part")) == [
        ("xy", 1, 1, 1, 0, 0, 1, 0, 1),
        ("xy", 2, 0, 1, 1, 1, 0, 0, 3),
        ("yx", 1, 0, 2, 0, 1, 1, 0, 3),
        ("yx", 2, 0, 0, 1, 0, 0, 0, 1),
    ]
    with pytest.raises(SpecError):
        audit_filter_orders(masks, labels, "xx")


def test_audits_custom_filters_and_computes_cost_per_order(spark):
    rows = [
        (n, "ab"[n % 2], "x" * (n % 12), None if n % 7 == 0 else n % 4)
        for n in range(30)
    ]
    docs = make_df(spark, "doc_id long, source string, text string, mask int", rows)
    masks = compute_custom_failure_masks(
        docs, {"Q": col("mask") < 2, "L": length("text") < 3}, "source"
    )
    report = audit_filter_orders(masks, make_df(spark, LABELS_SCHEMA, []), "QLE")

    failing = {
        "Q": {n for n, _, _, score in rows if score in (0, 1)},
        "L": {n for n, _, text, _ in rows if len(text) < 3},
        "E": set(range(12, 30)),
    }
    unit_costs, expected = {"Q": 10, "E": 2.5}, {}
    for order in map("".join, permutations("QLE")):
        remaining, expected[order] = set(range(30)), 0
        for code in order:
            expected[order] += len(remaining) * unit_costs.get(code, 0)
            remaining -= failing[code]
    assert dict(sorted_tuples(compute_order_costs(report, unit_costs))) == expected
