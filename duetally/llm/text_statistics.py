"""Per-document text statistics for distinguishing prose from spam, lists and repetitive text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from duetally.llm.batches import with_arrow_columns
from duetally.llm.documents import sanitise_text
from duetally.llm.ragged import row_indices, row_sums, unpack_binary
from duetally.llm.words import Words, encode_pairs, encode_ngrams

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WINDOW = 8

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
)


def measure(docs: DataFrame) -> DataFrame:
    """Add the STATISTICS columns for each text, splitting words on ASCII whitespace.

    word_chars      code points in words
    n_symbols       characters among # * $ % & | < >
    n_lines         non-blank lines
    n_dup_lines     non-blank lines that duplicate an earlier line
    n_repeat_words  words covered by a repeated 8-gram, including its first occurrence
    n_capitals      letters A-Z
    n_stutters      words identical to the previous word

    All counts are exact, and zero for null or empty text. Rows are processed independently, and
    existing columns with the same names are replaced.
    """
    return with_arrow_columns(
        docs, sanitise_text(), _counts, ", ".join(f"{name} long" for name in STATISTICS)
    )


def _counts(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    # Encode (text, word) pairs so that identical passages in different texts are not repeats.
    text_word_codes = encode_pairs(row_indices(words.bounds), words.codes)
    n_lines, n_distinct_lines = _count_lines(texts)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return row_sums(word_values, words.bounds)

    return [
        np.diff(words.bounds),
        sum_per_text(pc.utf8_length(words.vocabulary).to_numpy()[words.codes]),
        sum_per_text(_count_characters(words.vocabulary, SYMBOLS)[words.codes]),
        n_lines - n_distinct_lines,
        sum_per_text(_repeated_window_mask(text_word_codes)),
        n_lines,
        sum_per_text(_count_characters(words.vocabulary, CAPITALS)[words.codes]),
        sum_per_text(np.diff(text_word_codes, prepend=-1) == 0),
    ]


def _count_characters(strings: pa.Array, characters: bytes) -> np.ndarray:
    utf8, offsets = unpack_binary(strings)
    return row_sums(np.isin(np.arange(256), list(characters))[utf8], offsets)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    text_indices = row_indices(lines.offsets.to_numpy())[non_blank]
    codes = lines.values.dictionary_encode().indices.to_numpy()[non_blank]
    _, first_indices = np.unique(encode_pairs(text_indices, codes), return_index=True)
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        text_indices[first_indices], minlength=len(texts)
    )


def _repeated_window_mask(text_word_codes: np.ndarray) -> np.ndarray:
    """Mark the words covered by a repeated window. Windows spanning two texts are always unique."""
    windows = encode_ngrams(text_word_codes, REPEAT_WINDOW)
    repeated = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(text_word_codes), bool)
    for shift in range(REPEAT_WINDOW):
        covered[shift : shift + len(repeated)] |= repeated
    return covered
