"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from duetally.errors import SpecError
from duetally.llm import candidates, jaccard_join, prefixes
from duetally.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from duetally.llm.shingles import hash_shingle_sets, compute_overlap_sizes
from tests.llm.corpus import EDGE_CASE_ROWS, documents, ascii_lower, split_words
from tests.support import to_multiset, make_df, sorted_tuples


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_pairs(
    shingle_sets: dict[int, frozenset], threshold: float
) -> list[tuple]:
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
    )
    return [
        pair
        for pair in pairs
        if pair[3] and Fraction(*pair[2:]) >= Fraction(str(threshold))
    ]


def brute_force_groups(rows, threshold: float = 0.8, width: int = 5) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, *_ in brute_force_pairs(shingle_sets, threshold):
        merged = groups[left_id] | groups[right_id]
        groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    ]


def make_variants(seed: int, count: int = 350) -> list[tuple[int, str]]:
    """Generate texts by making small edits to earlier ones, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        if not texts or rng.random() < 0.1:
            words = [
                f"w{rng.randrange(30)}"
                for _ in range(rng.choice([1, 4, 6, 15, 50, 120]))
            ]
        else:
            words = rng.choice(texts).split()
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randrange(2)] = [
                f"W{rng.randrange(30)}"
            ] * rng.randrange(3)
        texts.append(rng.choice(" \n\t").join(words))
    return list(zip(rng.sample(range(-50, 1000), count), texts))


def collect_duplicate_groups(docs, *args) -> list[tuple]:
    return find_near_duplicate_groups(docs, *args).drop("row_key").collect()


def test_hashed_set_sizes_and_overlaps_match_word_shingles():
    texts = [text for _, text in make_variants(0, 80)] + [
        "",
        " ",
        "a",
        "A  a",
        "a a a a a a a",
    ]
    assert np.diff(hash_shingle_sets(pa.array(texts), 5)[1]).tolist() == [
        *map(len, map(shingles, texts))
    ]
    left, right = zip(*combinations(texts, 2))
    actual = zip(*compute_overlap_sizes(pa.array(left), pa.array(right), 5))
    pairs = zip(map(shingles, left), map(shingles, right))
    assert list(actual) == [(len(a & b), len(a | b)) for a, b in pairs]


def test_extends_prefix_while_savings_exceed_cost():
    assert (
        prefixes.choose_required_matches(np.array([2] * 100), 80)
        == prefixes.MAX_MATCHES
    )
    assert prefixes.choose_required_matches(np.array([2] * 23 + [9000] * 77), 80) == 3
    assert prefixes.choose_required_matches(np.array([2] * 21 + [9000] * 79), 80) == 1
    assert prefixes.choose_required_matches(np.array([5]), 1) == 1


@pytest.mark.parametrize(
    ("seed", "threshold", "width"), [(1, 0.8, 5), (2, 0.8, 5), (3, 0.55, 2)]
)
def test_groups_match_brute_force_across_blocks_and_tiles(
    spark, monkeypatch, seed, threshold, width
):
    monkeypatch.setattr(prefixes, "MIN_BLOCK_BYTES", 2000)
    monkeypatch.setattr(prefixes, "MAX_BLOCK_BYTES", 4000)
    monkeypatch.setattr(candidates, "TILE_ROWS", 7)
    rows = make_variants(seed)
    actual = collect_duplicate_groups(documents(spark, rows), threshold, width)
    assert to_multiset(actual) == to_multiset(
        brute_force_groups(rows, threshold, width)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(make_variants(4))
    min_id_by_set = {
        shingles(text): doc_id for doc_id, text in reversed(rows) if shingles(text)
    }
    distinct_sets = dict(
        sorted((doc_id, shingle_set) for shingle_set, doc_id in min_id_by_set.items())
    )
    pairs, members = find_similar_pairs(documents(spark, rows))
    assert sorted_tuples(pairs) == brute_force_pairs(distinct_sets, 0.8)
    assert sorted_tuples(members) == [
        (n, min_id_by_set.get(shingles(text), n)) for n, text in rows
    ]


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [
        (n, " ".join(words[: size + 4])) for n, size in enumerate([100, 80, 64, 51])
    ]
    assert sorted(collect_duplicate_groups(documents(spark, rows))) == [
        (0, 100, 0),
        (1, 80, 0),
        (2, 64, 0),
        (3, 51, 3),
    ]


@pytest.fixture
def verifications(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified in each pass of the join."""
    original_verified = jaccard_join._SelfJoin.verified
    counts = []

    def verified_spy(join, pairs):
        counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard_join._SelfJoin, "verified", verified_spy)
    return counts


@pytest.fixture
def useless_anchors(spark, monkeypatch):
    empty_pairs = make_df(spark, "node long, other long", [])
    monkeypatch.setattr(jaccard_join, "anchor_candidates", lambda *_: empty_pairs)


def make_near_duplicate_cluster(size: int) -> list[tuple[int, str]]:
    """Generate texts that each differ by one word from a base text, which is not included."""
    words = [f"w{n}" for n in range(150)]
    return [
        (n, " ".join([*words[: n % 150], f"v{n}", *words[n % 150 + 1 :]]))
        for n in range(size)
    ]


def test_large_cluster_needs_about_one_verification_per_document(spark, verifications):
    assert {
        group
        for *_, group in collect_duplicate_groups(
            documents(spark, make_near_duplicate_cluster(1500))
        )
    } == {0}
    assert sum(verifications) < 3 * 1500


def test_large_cluster_without_anchor_candidates_avoids_all_pairs(
    spark, verifications, useless_anchors
):
    assert {
        group
        for *_, group in collect_duplicate_groups(
            documents(spark, make_near_duplicate_cluster(1500))
        )
    } == {0}
    assert sum(verifications) < 20 * 1500


def test_multi_pass_join_matches_brute_force(
    spark, monkeypatch, verifications, useless_anchors
):
    monkeypatch.setattr(jaccard_join, "CROWDED_MEETINGS", 0)
    rows = make_variants(5)
    assert to_multiset(collect_duplicate_groups(documents(spark, rows))) == to_multiset(
        brute_force_groups(rows)
    )
    assert len(verifications) > 2


def test_dissimilar_templated_pages_are_compared_only_with_template_halves(spark):
    template = [f"w{n}" for n in range(100)]
    pages = [
        (n, " ".join([*template, *[f"p{n}.{m}" for m in range(22)]]))
        for n in range(500)
    ]
    halves = [(500, " ".join(template[:52])), (501, " ".join(template[48:]))]
    join = jaccard_join._SelfJoin.of(documents(spark, pages + halves), 0.8, 5)
    posting_lists = candidates.OpenLists.of(
        join.nodes.selectExpr("*", "node AS label"), join.threshold
    )
    max_comparisons_expr = "max(guests[0] * hosts[0] + guests[1] * hosts[1])"
    assert posting_lists.postings.selectExpr(max_comparisons_expr).first()[0] == len(
        pages
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    expected = [
        (doc_id, len(shingles(text)), doc_id) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(collect_duplicate_groups(odd_docs)) == to_multiset(expected)
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert to_multiset(sorted_tuples(deduplicated, "doc_id", "text")) == to_multiset(
        set(EDGE_CASE_ROWS)
    )
    assert collect_duplicate_groups(no_docs) == []
    with pytest.raises(SpecError):
        find_near_duplicate_groups(no_docs, threshold=0)
