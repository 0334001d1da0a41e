"""Test byte-level BPE against the pretokenisation regex and tiktoken."""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from duetally.errors import SpecError
from duetally.llm import bpe
from duetally.llm.pretokenise import Pretokeniser
from duetally.llm.ragged import unpack_binary
from duetally.llm.slice_cache import SliceCache
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset, make_df, sorted_tuples

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TRICKY_CHARACTERS = "''  \n\t\xa0\x1cstredvlmS1²é中\U0001f600."
TRICKY_TEXTS = st.lists(st.text(TRICKY_CHARACTERS, max_size=12), min_size=1)
PRETOKENISER = Pretokeniser()


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return bpe.read_ranks(tokenizer_dir / "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.Codec(ranks)


def encode_texts(codec, texts: list[str]) -> list[list[int]]:
    ids, offsets = codec.encode(pa.array(texts))
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@given(TRICKY_TEXTS)
@settings(max_examples=400, deadline=None, database=None)
def test_pretokeniser_slices_match_regex(texts):
    utf8, offsets = unpack_binary(pa.array(texts))
    boundaries = [*PRETOKENISER.slice_starts(utf8, offsets), len(utf8)]
    actual = [
        utf8[start:stop].tobytes().decode() for start, stop in pairwise(boundaries)
    ]
    assert actual == [match for text in texts for match in regex.findall(PATTERN, text)]


@given(st.one_of(TRICKY_TEXTS, st.lists(st.text(), min_size=1)))
@settings(max_examples=200, deadline=None, database=None)
def test_token_ids_match_tiktoken_on_random_texts(codec, library, texts):
    assert encode_texts(codec, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_unicode_classification_matches_tiktoken(codec, library):
    code_points = [p for p in range(0, sys.maxunicode, 11) if not 0xD800 <= p < 0xE000]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert encode_texts(codec, [text]) == [library.encode_ordinary(text)]


def test_slices_of_any_length_merge_leftmost_first(codec, library):
    units = ("a", "ab", "=", " ", "é", "123")
    texts = [unit * repeats for unit in units for repeats in (2, 21, 32, 64, 65, 999)]
    assert encode_texts(codec, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_whole_slice_matches_token_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"cd": 257}
    assert encode_texts(bpe.Codec(ranks), ["abc", "abcd"]) == [[256], [97, 98, 257]]


def test_slice_cache_reuses_results_and_respects_size_limit():
    cache_misses = []

    def double_slices(slices):
        cache_misses.extend(slices.to_pylist())
        return pa.array([value * 2 for value in slices.to_pylist()], pa.large_binary())

    cache = SliceCache(double_slices, entries=8)
    for batch in ([b"a", b"b", b"a"], [b"b", b"c" * 99], [b"c" * 99, b"a"]):
        assert cache(pa.array(batch)).to_pylist() == [value * 2 for value in batch]
    assert cache_misses == [b"a", b"b", b"c" * 99, b"c" * 99]


def test_offsets_map_tokens_to_source_text(spark, ranks):
    (row,) = bpe.encode(documents(spark, [(1, "We'll go  é!")]), ranks).collect()
    text = row.text.encode()
    tokens = [
        text[start:stop].decode() for start, stop in pairwise([*row.offsets, len(text)])
    ]
    assert tokens == ["We", "'ll", " go", " ", " é", "!"]


def test_edge_case_rows_round_trip(odd_docs, no_docs, ranks, library):
    decoded_df = bpe.decode(bpe.encode(odd_docs, ranks), ranks)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        expected.append(
            (doc_id, len(ids), ids.tobytes(), (text or "").encode(), "mine")
        )
    assert to_multiset(
        sorted_tuples(decoded_df, "doc_id", "n_tokens", "ids", "decoded", "score")
    ) == to_multiset(expected)
    assert bpe.encode(no_docs, ranks).collect() == []


def test_rejects_invalid_ranks_and_token_ids(spark, ranks, tmp_path):
    (tmp_path / "few").write_text("YQ== 0\n")
    with pytest.raises(SpecError, match="every single byte"):
        bpe.read_ranks(tmp_path / "few")
    assert sorted_tuples(
        bpe.decode(make_df(spark, "ids binary", [None]), ranks), "decoded"
    ) == [(b"",)]
    with pytest.raises(Exception, match="out of bounds"):
        bpe.decode(make_df(spark, "ids binary", [b"\xff" * 4]), ranks).collect()
