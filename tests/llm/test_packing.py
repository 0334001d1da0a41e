"""Tests for sequence packing: planner optimality, tokenisation into pieces, and sequence layout."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from duetally.errors import SpecError
from duetally.llm import packing_plan
from duetally.llm.packing import assemble_sequences, pack_pieces
from duetally.llm.packing_plan import (
    best_fit_decreasing,
    plan_packing,
    solve_lp_relaxation,
)
from duetally.llm.token_pieces import tokenise_into_pieces
from tests import support
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import to_multiset, make_df, sorted_tuples


def histogram(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.bincount(list(counts), list(counts.values()), capacity + 1).astype(
        np.int64
    )


def validate_and_count_sequences(counts: np.ndarray) -> int:
    """Assert that the plan places every piece exactly once and return its sequence count."""
    plan = plan_packing(counts)
    placed_counts = np.zeros_like(counts)
    for configuration, num_sequences in plan.items():
        assert num_sequences > 0 and 0 < sum(configuration) < len(counts)
        np.add.at(placed_counts, list(configuration), num_sequences)
    assert placed_counts.tolist() == counts.tolist()
    return plan.total()


def assert_gapless(packed_df, capacity: int) -> None:
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**12), min_size=1))
@settings(max_examples=100, deadline=None, database=None)
def test_plan_places_every_piece_exactly_once(counts):
    validate_and_count_sequences(histogram(30, counts))


def test_lp_finds_optimum_missed_by_best_fit_decreasing():
    # Classic worst case for best-fit decreasing: 11 sequences for every 9 in the optimum.
    counts = histogram(100, {51: 600, 27: 600, 26: 600, 23: 1200})
    assert best_fit_decreasing(Counter(), counts.tolist()).total() == 1100
    assert solve_lp_relaxation(counts) == {(51, 26, 23): 600, (27, 27, 23, 23): 300}
    assert validate_and_count_sequences(counts) == 900


def exact_lp_optimum(counts: dict[int, int], capacity: int = 4096) -> float:
    """Compute the LP optimum by running the simplex method on the dual over all configurations."""
    configurations = [((), capacity)]
    for length in counts:
        configurations = [
            ((*copies, n), remaining - n * length)
            for copies, remaining in configurations
            for n in range(remaining // length + 1)
        ]
    constraints = [
        [*copies, 1] for copies, remaining in configurations if remaining < min(counts)
    ]
    tableau = np.array([*constraints, [*(-n for n in counts.values()), 0]], float)
    while tableau[-1, col := tableau[-1, :-1].argmin()] < -1e-7:
        candidates = np.flatnonzero(tableau[:-1, col] > 1e-9)
        row = candidates[(tableau[candidates, -1] / tableau[candidates, col]).argmin()]
        pivot = tableau[row, col]
        pivot_row = tableau[row].copy()
        pivot_col = tableau[:, col].copy()
        tableau -= np.outer(pivot_col, pivot_row) / pivot
        tableau[row], tableau[:, col] = pivot_row / pivot, -pivot_col / pivot
        tableau[row, col] = 1 / pivot
    return tableau[-1, -1]


@pytest.mark.parametrize(
    ("counts", "optimum"),
    [({1200: 8000, 2200: 6000}, 6667), ({1000: 3000, 2400: 2000}, 2250)],
)
def test_near_optimal_plan_requires_dual_price_updates(monkeypatch, counts, optimum):
    assert round(exact_lp_optimum(counts)) == optimum
    assert sum(solve_lp_relaxation(histogram(4096, counts)).values()) <= 1.005 * optimum
    assert validate_and_count_sequences(histogram(4096, counts)) <= 1.005 * optimum
    monkeypatch.setattr(packing_plan, "SCHEDULE", [(128, 0)])
    assert validate_and_count_sequences(histogram(4096, counts)) > 1.1 * optimum


@pytest.mark.parametrize("seed", range(25))
def test_random_histograms_pack_within_one_percent_of_lp_optimum(seed):
    rng = random.Random(seed)
    counts = {
        rng.randint(200, 3000): rng.randint(500, 9000) for _ in range(rng.randint(2, 7))
    }
    assert (
        -1e-6
        <= validate_and_count_sequences(histogram(4096, counts))
        / exact_lp_optimum(counts)
        - 1
        <= 0.01
    )


def test_billions_of_pieces_pack_close_to_lower_bound():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 1, 100_000).astype(int).clip(1, 4096)
    )
    counts = np.bincount(lengths, minlength=4097) * 50_000
    assert (
        validate_and_count_sequences(counts) < 1.001 * (counts @ np.arange(4097)) / 4096
    )


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [
        ("word_bpe_49k.json", True),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", False),
    ],
)
def test_pieces_match_token_ids_split_at_capacity(
    odd_docs, tokenizer_dir, name, word_by_word
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 512)):
            piece_ids = ids[start : start + 512]
            expected.append((doc_id, piece, start, len(piece_ids), piece_ids.tobytes()))
    pieces_df = tokenise_into_pieces(
        odd_docs, tokenizer_dir / name, 512, 1, word_by_word
    )
    assert to_multiset(pieces_df.collect()) == to_multiset(expected)


def test_word_by_word_matches_full_text_tokenisation_with_special_characters(
    spark, tokenizer_dir
):
    rng = random.Random(0)
    path = tokenizer_dir / "word_bpe_49k.json"
    fragments = [
        *"aZs1éİ'.,=~#|< \n\xa0\u0301\u0338",
        "'ll",
        "<|endoftext|>",
        "<|EndOfText|>",
    ]
    docs_df = documents(
        spark, [(n, "".join(rng.choices(fragments, k=n % 30))) for n in range(3000)]
    )
    word_by_word_df = tokenise_into_pieces(docs_df, path, 4096, 1, word_by_word=True)
    assert sorted_tuples(word_by_word_df) == sorted_tuples(
        tokenise_into_pieces(docs_df, path, 4096, 1)
    )


def test_splits_only_documents_exceeding_capacity(spark, tokenizer_dir):
    docs_df = documents(
        spark, [(num_words, "a " * num_words) for num_words in (3, 4, 7)]
    )
    pieces_df = tokenise_into_pieces(
        docs_df, tokenizer_dir / "word_bpe_49k.json", 4, 1, word_by_word=True
    )
    assert sorted_tuples(pieces_df, "doc_id", "length") == [
        (3, 4),
        (4, 1),
        (4, 4),
        (7, 4),
        (7, 4),
    ]


def test_layout_is_gapless_and_independent_of_partitioning(spark):
    rows = [(n, 0, 7 if n % 3 == 0 else n * n % 61 + 1, "mine") for n in range(3000)]
    rows += [(None, None, 5, None), (None, None, 5, None), rows[0]]
    pieces_df = make_df(
        spark, "doc_id long, piece int, length long, offset string", rows
    )
    packed_df = pack_pieces(pieces_df, 64)
    assert to_multiset(sorted_tuples(packed_df, "doc_id", "length")) == to_multiset(
        (row[0], row[2]) for row in rows
    )
    assert_gapless(packed_df, 64)
    assert sorted_tuples(pack_pieces(pieces_df.repartition(5), 64)) == sorted_tuples(
        packed_df
    )


def test_full_length_pieces_are_balanced_across_partitions_by_token_count(spark):
    pieces_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 50 = 0, 512, 1 + id % 9) AS length"
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        loads = (
            pack_pieces(pieces_df, 512)
            .groupBy(spark_partition_id())
            .sum("length")
            .collect()
        )
    assert max(tokens for _, tokens in loads) < 0.25 * sum(
        tokens for _, tokens in loads
    )


def test_pieces_round_trip_through_assembled_sequences(spark, tokenizer_dir):
    docs_df = documents(spark, [(n, prose(n, n)) for n in range(40)])
    pieces_df = tokenise_into_pieces(
        docs_df, tokenizer_dir / "word_bpe_49k.json", 64, 1
    )
    actual = []
    for sequence in assemble_sequences(pack_pieces(pieces_df, 64)).collect():
        end_offsets = [part.offset for part in sequence.parts[1:]] + [sequence.length]
        for part, end in zip(sequence.parts, end_offsets):
            actual.append(
                (part.doc_id, part.piece, sequence.ids[4 * part.offset : 4 * end])
            )
    assert sorted(actual) == sorted_tuples(pieces_df, "doc_id", "piece", "ids")


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long"
    assert pack_pieces(make_df(spark, schema, []), 8).collect() == []
    with pytest.raises(SpecError, match="3 pieces"):
        pack_pieces(
            make_df(spark, schema, [(1, 0, length) for length in (None, 0, 8, 9)]), 8
        )
