"""Word shingle sets for a batch of texts: hashed for candidate search, exact for verification.

Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the shingle
width yields one shingle, and a text without words yields none.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from duetally.llm.ragged import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_start_mask,
)
from duetally.llm.words import Words, encode_ngrams

# An odd 64-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
    vocabulary, codes, starts, offsets = _build_shingle_windows(texts, width)
    vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.array([*map(xxhash.xxh3_64_intdigest, vocab_bytes), 1], np.uint64)[
        codes
    ]
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes += word_hashes[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return _distinct_per_row(hashes[starts], offsets)


def compute_overlap_sizes(
    left: pa.Array, right: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact shingle intersection and union sizes for each text pair, without hashing."""
    _, codes, starts, offsets = _build_shingle_windows(
        pa.concat_arrays([left, right]), width
    )
    shingles, offsets = _distinct_per_row(encode_ngrams(codes, width)[starts], offsets)
    pair_ids = (row_indices(offsets) % len(left)).astype(np.int64)
    packed_keys = np.sort(pair_ids << 32 | shingles)
    union_sizes = np.bincount(
        packed_keys[run_start_mask(packed_keys)] >> 32, minlength=len(left)
    )
    return np.bincount(pair_ids, minlength=len(left)) - union_sizes, union_sizes


def _build_shingle_windows(
    texts: pa.Array, width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, word codes, shingle start positions and per-text shingle offsets.

    Non-empty texts with fewer than `width` words are padded with an out-of-vocabulary code.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    pad_positions = np.repeat(words.bounds[1:], padded_counts - word_counts)
    codes = np.insert(words.codes, pad_positions, len(words.vocabulary))
    shingle_counts = np.maximum(padded_counts - width + 1, 0)
    return (
        words.vocabulary,
        codes,
        concat_ranges(lengths_to_offsets(padded_counts)[:-1], shingle_counts),
        lengths_to_offsets(shingle_counts),
    )


def _distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.append(run_start_mask(values), True)
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
