"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the format that
training data loaders memory-map.
"""

import base64
import heapq
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from duetally.errors import SpecError
from duetally.llm.batches import with_arrow_columns
from duetally.llm.documents import sanitise_text
from duetally.llm.pretokenise import Pretokeniser
from duetally.llm.ragged import lengths_to_offsets, listed, pack_binary, unpack_binary
from duetally.llm.slice_cache import SliceCache, cache_per_worker

MAX_CACHED_SLICES = 1_000_000

# Vectorised merging takes one pass per merge, so longer slices are merged individually with a heap.
MAX_VECTORISED_LENGTH = 64

_NO_MERGE = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    fields = Path(path).read_bytes().split()
    ranks = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise SpecError(f"{path} does not rank every single byte")
    return ranks


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    offsets: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Tokenise each text in full, without special tokens, adding `n_tokens` and `ids` columns.

    `offsets` adds each token's starting byte offset in the UTF-8 text, so that any token span maps
    back to its source text. `decoded` adds the bytes that the ids decode to, in the same pass.
    Null text is treated as empty and has no tokens. Rows are encoded independently regardless of
    doc_id, empty input gives empty output, and new columns replace those of the same name.
    """
    get_codec = cache_per_worker(docs.sparkSession, partial(Codec, ranks))

    def encode_batch(texts: pa.Array) -> list:
        codec = get_codec()
        ids, bounds = codec.encode(texts)
        columns = [np.diff(bounds), pack_binary(ids, bounds)]
        if offsets:
            columns.append(listed(codec.offsets(ids, bounds), bounds))
        if decoded:
            columns.append(codec.decode(ids, bounds))
        return columns

    schema_ddl = "n_tokens long, ids binary" + ", offsets array<int>" * offsets
    return with_arrow_columns(
        docs, sanitise_text(), encode_batch, schema_ddl + ", decoded binary" * decoded
    )


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `ids` into a binary `decoded` column. Null ids give empty bytes; unknown ids fail."""
    get_codec = cache_per_worker(df.sparkSession, partial(Codec, ranks))

    def decode_batch(packed_ids: pa.Array) -> list:
        return [get_codec().decode(*unpack_binary(packed_ids, "<u4"))]

    return with_arrow_columns(
        df, coalesce("ids", lit(b"")), decode_batch, "decoded binary"
    )


class Codec:
    """Encodes and decodes batches of texts. A token's rank is its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._pretokeniser = Pretokeniser()
        self._merged = SliceCache(PairMerger(ranks), MAX_CACHED_SLICES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's bounds within it."""
        utf8, text_bounds = unpack_binary(texts)
        starts = self._pretokeniser.slice_starts(utf8, text_bounds)
        ids, bounds = unpack_binary(
            self._merged(pack_binary(utf8, np.append(starts, len(utf8)))), "<u4"
        )
        return ids, bounds[np.searchsorted(starts, text_bounds)]

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each token's starting byte offset within its text."""
        _, token_bounds = unpack_binary(self._tokens)
        byte_offsets = lengths_to_offsets(np.diff(token_bounds)[ids])
        return (
            byte_offsets[:-1] - np.repeat(byte_offsets[bounds[:-1]], np.diff(bounds))
        ).astype(np.int32)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each row of token ids to bytes."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("there is an id that the ranks do not have")
        content, offsets = unpack_binary(tokens)
        return pack_binary(content, offsets[bounds])


class PairMerger:
    """Encodes pre-tokenised slices by merging the lowest-ranked adjacent pairs, leftmost first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        self._pair_ranks = np.array([*merges.values(), _NO_MERGE], np.int64)

    def __call__(self, slices: pa.Array) -> pa.Array:
        """Return each slice's packed token ids. A slice in the vocabulary maps to a single id."""
        contents = slices.to_numpy(zero_copy_only=False)
        vocab_ids = np.array(
            [self._ranks.get(content, -1) for content in contents], np.int64
        )
        is_long = np.diff(unpack_binary(slices)[1]) > MAX_VECTORISED_LENGTH
        single_idx, long_idx, short_idx = (
            np.flatnonzero(mask)
            for mask in (
                vocab_ids >= 0,
                (vocab_ids < 0) & is_long,
                (vocab_ids < 0) & ~is_long,
            )
        )
        results = [
            pack_binary(
                vocab_ids[single_idx].astype("<u4"), np.arange(len(single_idx) + 1)
            ),
            pa.array(map(self._merge_one, contents[long_idx]), pa.large_binary()),
            self._merge_in_step(slices.take(short_idx)),
        ]
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate([single_idx, long_idx, short_idx]))
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]

    def _merge_in_step(self, slices: pa.Array) -> pa.Array:
        """Apply each slice's best merge per vectorised pass, finalising slices with none left."""
        content, byte_bounds = unpack_binary(slices)
        ids = self._byte_ids[content]
        positions = np.arange(len(content))
        lengths = np.diff(byte_bounds)
        ranks = self._rank_of(ids, np.roll(ids, -1))
        ranks[byte_bounds[1:] - 1] = _NO_MERGE
        final_ids = np.full(len(content), -1)
        while len(ids):
            bounds = lengths_to_offsets(lengths)
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), bounds[:-1]
            )
            has_merge = best_merges >> 32 != _NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            final_ids[positions[~keep_mask]] = ids[~keep_mask]

            merge_idx = best_merges[has_merge] & 0xFFFFFFFF
            ids[merge_idx], ranks[merge_idx], keep_mask[merge_idx + 1] = (
                ranks[merge_idx],
                _NO_MERGE,
                False,
            )
            inner_idx = merge_idx[merge_idx + 2 < bounds[1:][has_merge]]
            ranks[inner_idx] = self._rank_of(ids[inner_idx], ids[inner_idx + 2])
            inner_idx = merge_idx[merge_idx > bounds[:-1][has_merge]]
            ranks[inner_idx - 1] = self._rank_of(ids[inner_idx - 1], ids[inner_idx])
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            positions = positions[keep_mask]
            lengths = lengths[has_merge] - 1
        return pack_binary(
            final_ids[final_ids >= 0].astype("<u4"),
            lengths_to_offsets(final_ids >= 0)[byte_bounds],
        )

    def _merge_one(self, content: bytes) -> bytes:
        """Merge a slice of any length in O(n log n) using a heap and a linked list of byte spans."""
        size = len(content)
        end_of = list(range(1, size + 2))
        start_of = list(range(-1, size))
        merge_heap = []

        def push_candidate(start: int, middle: int, end: int) -> None:
            if start >= 0 and end <= size and content[start:end] in self._ranks:
                heapq.heappush(
                    merge_heap, (self._ranks[content[start:end]], start, middle, end)
                )

        for start in range(size - 1):
            push_candidate(start, start + 1, start + 2)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if end_of[start] == middle and end_of[middle] == end:
                end_of[start], end_of[middle], start_of[end] = end, None, start
                push_candidate(start_of[start], start, end)
                push_candidate(start, end, end_of[end])
        tokens = (content[start:end] for start, end in enumerate(end_of[:size]) if end)
        return np.array([self._ranks[token] for token in tokens], "<u4").tobytes()
