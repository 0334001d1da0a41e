"""Tests for patience diff alignment, and for line deduplication against a brute-force reference."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duetally.llm import line_dedup
from duetally.llm.line_dedup import drop_repeated_blocks
from duetally.llm.patience import patience_matches
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, prose
from tests.support import to_multiset, sorted_tuples

A, B, C, D, E = (prose(seed, 12) for seed in "abcde")


def run_line_dedup(spark, *texts: list[str], **options) -> list[list[str]]:
    docs = documents(spark, enumerate(map("\n".join, texts)))
    rows = sorted_tuples(drop_repeated_blocks(docs, **options), "doc_id", "text")
    return [text.split("\n") for _, text in rows]


def line_spans(lines: list[str]) -> list[tuple[range, tuple[str, ...]]]:
    spans = combinations(range(len(lines) + 1), 2)
    return [(range(start, stop), tuple(lines[start:stop])) for start, stop in spans]


def brute_force_line_dedup(texts: list[list[str]], min_chars: int) -> list[list[str]]:
    """Remove every run of lines that has at least `min_chars` characters and is in an earlier text."""
    seen, results = set(), []
    for lines in texts:
        runs = [
            (span, run)
            for span, run in line_spans(lines)
            if len("".join(run)) >= min_chars
        ]
        removed = {i for span, run in runs if run in seen for i in span}
        seen.update(run for _, run in runs)
        results.append(
            [line for i, line in enumerate(lines) if i not in removed] or [""]
        )
    return results


@given(st.text("abcdefg", max_size=14), st.text("abcdefg", max_size=14))
@settings(max_examples=300, deadline=None, database=None)
def test_alignment_is_increasing_and_maximal(left, right):
    matches = patience_matches(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    for start, stop in zip([(-1, -1), *matches], [*matches, (len(left), len(right))]):
        assert start[0] < stop[0] and start[1] < stop[1]
        assert not set(left[start[0] + 1 : stop[0]]) & set(
            right[start[1] + 1 : stop[1]]
        )


def test_unique_items_are_aligned_first():
    assert patience_matches("...X", "X...") == [(3, 0)]
    assert patience_matches("ZA..B", "A..BZ") == [(1, 0), (2, 1), (3, 2), (4, 3)]


def test_removes_short_and_blank_lines_in_duplicate_block_but_keeps_isolated_short_lines(
    spark,
):
    first = [A, "Yes.", B, "No.", C]
    second = [D, f"  {A}\r", "", "Yes.", B, E, "No."]
    assert run_line_dedup(spark, first, second, ["Yes."]) == [
        first,
        [D, E, "No."],
        ["Yes."],
    ]


def test_removes_reordered_and_repeated_blocks(spark):
    first = [A, "Yes.", B, C]
    assert run_line_dedup(spark, first, [B, C, D, A, "Yes.", E, A]) == [first, [D, E]]


def test_removes_whole_block_when_its_lines_first_appeared_separately(spark):
    line_a = "Twenty letters or so."
    line_b = "And as many again."
    single_line_docs = [[line_a], [line_b], [A], [B], ["Yes."], ["No."]]
    blocks = [[line_a, "", line_b], [A, "Yes."], ["No.", B]]
    duplicates = [[f"own {n}", *block, f"end {n}"] for n, block in enumerate(blocks)]
    assert run_line_dedup(spark, *single_line_docs, *blocks, *duplicates) == [
        *single_line_docs,
        *[[line_a, "", line_b], ["Yes."], ["No."]],
        *[[lines[0], lines[-1]] for lines in duplicates],
    ]


@pytest.mark.parametrize("rare_up_to", [0, 20])
def test_low_cardinality_lines_match_brute_force(spark, rare_up_to):
    rng = random.Random(1)
    lines = [letter * rng.choice([2, 5, 9, 14, 30]) for letter in "abcdefghij"]
    texts = [
        rng.choices(lines[: rng.randint(2, 10)], k=rng.randint(1, 20))
        for _ in range(200)
    ]
    docs = documents(spark, enumerate(map("\n".join, texts)))
    rows = drop_repeated_blocks(docs, rare_up_to=rare_up_to).orderBy("doc_id").collect()
    assert [row.text.split("\n") for row in rows] == brute_force_line_dedup(
        texts, min_chars=30
    )
    for row in rows:
        for start, count, source_id in row.removed_blocks:
            block = tuple(texts[row.doc_id][start : start + count])
            assert source_id < row.doc_id and len("".join(block)) >= 30
            assert block in {run for _, run in line_spans(texts[source_id])}


def test_removed_blocks_record_source_document(spark):
    docs = documents(spark, [(7, f"{A}\n{B}"), (8, C), (9, "\n".join([C, D, A, B]))])
    row = drop_repeated_blocks(docs).filter("doc_id = 9").first()
    assert (row.text, row.n_removed_lines, row.removed_blocks) == (
        D,
        3,
        [(0, 1, 8), (2, 2, 7)],
    )


def test_keeps_high_frequency_block_only_in_first_document(spark):
    texts = [[f"own {n}", A, B] for n in range(2000)]
    assert run_line_dedup(spark, *texts) == [
        texts[0],
        *[lines[:1] for lines in texts[1:]],
    ]


@pytest.fixture
def gathered(monkeypatch) -> list[int]:
    """Record the total number of lines that each run collects to align its document pairs."""
    original_with_common_lines = line_dedup._with_common_lines
    line_counts = []

    def with_common_lines_spy(*tables):
        pairs = original_with_common_lines(*tables)
        line_counts.append(pairs.selectExpr("sum(size(lines))").first()[0])
        return pairs

    monkeypatch.setattr(line_dedup, "_with_common_lines", with_common_lines_spy)
    return line_counts


def test_alignment_input_is_linear_when_duplicates_are_spread_across_documents(
    spark, gathered
):
    lines = [f"entry number {n} of a list that comes twice" for n in range(10_000)] * 2
    random.Random(0).shuffle(lines)
    texts = [lines[start : start + 100] for start in range(0, len(lines), 100)]
    first_doc_ids = {
        line: n for n, text in reversed([*enumerate(texts)]) for line in text
    }
    expected = [
        [line for line in text if first_doc_ids[line] == n]
        for n, text in enumerate(texts)
    ]
    assert run_line_dedup(spark, *texts) == [
        doc_lines or [""] for doc_lines in expected
    ]
    assert gathered[0] <= len(lines) / 2


@pytest.mark.parametrize("anthology_first", [True, False])
def test_pairs_with_long_document_collect_only_common_lines(
    spark, gathered, anthology_first
):
    long_doc = [prose(n, 12) for n in range(3000)]
    short_docs = [[f"own {n}", line] for n, line in enumerate(long_doc)]
    if anthology_first:
        assert run_line_dedup(spark, long_doc, *short_docs) == [
            long_doc,
            *[lines[:1] for lines in short_docs],
        ]
    else:
        assert run_line_dedup(spark, *short_docs, long_doc) == [*short_docs, [""]]
    assert gathered == [len(long_doc)]


def test_random_documents_match_brute_force(spark):
    rng, texts = random.Random(0), []
    for _ in range(120):
        lines = []
        for _ in range(rng.randint(1, 4)):
            source_lines = rng.choice(texts or [[]])
            start = rng.randrange(5)
            new_lines = [
                f"line {rng.randrange(10 ** rng.randint(1, 4))}" for _ in range(2)
            ]
            lines += source_lines[start : start + rng.randrange(6)] + new_lines
        texts.append(lines)
    expected = brute_force_line_dedup(texts, min_chars=14)
    assert (
        run_line_dedup(spark, *texts, min_chars=14, rare_up_to=4) == expected != texts
    )


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    deduplicated = drop_repeated_blocks(odd_docs)
    actual = sorted_tuples(deduplicated, "doc_id", "text", "n_removed_lines", "lines")
    assert to_multiset(actual) == to_multiset(
        (*row, 0, "mine") for row in EDGE_CASE_ROWS
    )
    assert drop_repeated_blocks(no_docs).collect() == []
    long_doc = LONG_TEXT.split("\n")
    assert run_line_dedup(spark, long_doc, [*long_doc[:600], A, *long_doc[600:]]) == [
        long_doc,
        [A],
    ]
