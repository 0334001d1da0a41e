"""Test exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, expr, lit

from duetally.llm.exact_dedup import (
    build_directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, ascii_lower, prose
from tests.support import to_multiset, sorted_tuples


def reference_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        ]
    return expected


def test_ignores_only_ascii_case(spark):
    rows = [
        (1, "Água X"),
        (2, "Água x"),
        (3, "água x"),
        (4, "Água x "),
        (5, "K"),
        (6, "\u212a"),
    ]
    assert sorted_tuples(
        find_exact_duplicates(documents(spark, rows)), "doc_id", "keep_id", "kept"
    ) == [
        (1, 2, False),
        *[(doc_id, doc_id, True) for doc_id in range(2, 7)],
    ]


@pytest.mark.parametrize("key_bits", [64, 2])
def test_hash_collisions_and_overflow_pages_do_not_affect_results(spark, key_bits):
    rows = [(n, prose("hot" if n % 3 == 0 else n % 170, 8)) for n in range(600)]
    rows += [(599, rows[599][1]), (None, prose("hot", 8).upper())]
    actual = find_exact_duplicates(
        documents(spark, rows), page_bytes=2000, key_bits=key_bits
    )
    assert to_multiset(actual.drop("row_key").collect()) == to_multiset(
        reference_dedup(rows)
    )


def test_hash_directory_grows_only_to_required_depth(spark):
    # All keys begin with six zero bits, and a third of the rows share one key.
    key = expr("shiftrightunsigned(xxhash64(if(id % 3 = 0, 0, id)), 6)")
    df = spark.range(1500).select(
        key.alias("key"), lit(b"x" * 36).alias("content"), col("id").alias("row_key")
    )
    directory = build_directory(df, page_bytes=20_000)
    depths = dict(sorted_tuples(directory.slots, "slot", "local_depth"))
    assert sorted(depths) == list(range(2**directory.depth))
    # Three more bits give about 125 keys per bucket; the hot key's bucket needs a fourth.
    assert (depths[max(depths)], directory.depth) == (2, 10)
    pages = directory.route(df).groupBy("bucket", "page").count()
    assert max(size for *_, size in pages.collect()) <= 200


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert to_multiset(
        find_exact_duplicates(odd_docs).drop("row_key").collect()
    ) == to_multiset(reference_dedup(EDGE_CASE_ROWS))
    assert find_exact_duplicates(no_docs).collect() == []


def test_keeps_one_row_per_text_and_preserves_columns(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert to_multiset(sorted_tuples(deduped_df, "doc_id", "text")) == to_multiset(
        set(EDGE_CASE_ROWS) - {(1, None), (None, None)}
    )
    assert set(sorted_tuples(deduped_df, "kept", "row_key")) == {("mine", "mine")}
