"""Collision-free integer encoding of the words and n-grams in a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duetally.llm.ragged import lengths_to_offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on space and U+0009 to U+000D, returning the non-empty words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(non_empty),
        lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `codes` indexes `vocabulary`; `bounds` holds per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and encode the words. Texts must not be null."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a unique, compact code to each distinct pair of non-negative 32-bit codes."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def encode_ngrams(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a code for each n-gram, indexed by start position. Equal codes mean equal n-grams.

    Each pass combines two shorter, possibly overlapping n-grams, up to doubling the size. Pairs
    are dictionary-encoded, so there are no hash collisions.
    """
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        codes = encode_pairs(codes[:-step], codes[step:])
        current_size += step
    return codes
