"""Word features for language identification: Unicode script and hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duetally.llm.ragged import (
    lengths_to_offsets,
    decode_code_points,
    row_indices,
    run_start_mask,
    unpack_binary,
)

# The main Unicode blocks of each script. Letters outside these ranges share one fallback script ID.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
N_SCRIPTS = len(SCRIPT_RANGES) + 1

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17

_RANGE_STARTS, _RANGE_ENDS, _RANGE_SCRIPTS = np.array(
    sorted(
        (*span, script)
        for script, spans in enumerate(SCRIPT_RANGES.values())
        for span in spans
    )
).T

# An odd 32-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def get_script_ids(code_points: np.ndarray) -> np.ndarray:
    """Return the script ID of each letter."""
    block = np.searchsorted(_RANGE_STARTS, code_points, side="right") - 1
    return np.where(
        code_points <= _RANGE_ENDS[block], _RANGE_SCRIPTS[block], N_SCRIPTS - 1
    )


@dataclass(frozen=True)
class Spellings:
    """A batch of words as a ragged array of lowercase code points, with non-letters removed."""

    letters: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, is_letter: np.ndarray) -> "Spellings":
        """Extract each word's lowercase letters. `is_letter` is a mask indexed by code point."""
        lower = pc.utf8_lower(words)
        code_points = decode_code_points(unpack_binary(lower)[0])
        letter_mask = is_letter[code_points]
        return cls(
            code_points[letter_mask],
            lengths_to_offsets(letter_mask)[
                lengths_to_offsets(pc.utf8_length(lower).to_numpy())
            ],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of letters in each word."""
        return np.diff(self.bounds)

    def cut_by_script(self) -> tuple["Spellings", np.ndarray]:
        """Split words at script changes and return the segments with per-word offsets."""
        word_indices = row_indices(self.bounds)
        splits = np.flatnonzero(
            run_start_mask(get_script_ids(self.letters)) & ~run_start_mask(word_indices)
        )
        segment_offsets = lengths_to_offsets(
            np.bincount(word_indices[splits], minlength=len(self.lengths)) + 1
        )
        return (
            Spellings(
                self.letters, np.insert(self.bounds, word_indices[splits] + 1, splits)
            ),
            segment_offsets,
        )

    def scripts(self) -> np.ndarray:
        """Return the script ID of each word's first letter; arbitrary for words without letters."""
        return get_script_ids(np.append(self.letters, ord("a"))[self.bounds[:-1]])

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield the hashed n-grams of the space-padded words, with per-word offsets."""
        padded_offsets = lengths_to_offsets(
            np.where(self.lengths > 0, self.lengths + 2, 0)
        )
        pad_positions = np.repeat(self.bounds, 2)[1:-1][np.repeat(self.lengths > 0, 2)]
        padded = np.insert(self.letters, pad_positions, ord(" "))
        word_indices = row_indices(padded_offsets)
        hashes = np.zeros(len(padded) + 1, np.uint32)
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + padded[shift:]) * _HASH_MULTIPLIER
            within_word = word_indices[shift:] == word_indices[: len(hashes)]
            counts = np.maximum(np.diff(padded_offsets) - shift, 0)
            yield hashes[within_word] >> (32 - FEATURE_BITS), lengths_to_offsets(counts)
