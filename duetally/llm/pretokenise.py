r"""Split texts into pre-tokens for byte-level BPE without using a regular expression.

BPE merges each pre-token separately. The pre-tokens are the matches of the standard GPT-2 pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A lookup table maps each code point to a symbol, and the pattern's lookahead is handled by comparing
shifted arrays. Each symbol defines a transition function of a small finite automaton. Function
composition is associative, so a vectorised prefix scan yields the state at every position (Hillis
and Steele, 1986). A new pre-token starts wherever a symbol does not continue the current one.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duetally.llm.ragged import decode_code_points

# Input symbols. The last whitespace before other text is LAST_SPACE if it is U+0020, and LAST_BLANK
# otherwise. QUOTE_1 and QUOTE_2 are apostrophes before a contraction of one or two letters.
OTHER, LETTER, NUMBER, BLANK, LAST_SPACE, LAST_BLANK, QUOTE_1, QUOTE_2 = SYMBOLS = (
    range(8)
)

# States, named after the current pre-token. LEFT_1 and LEFT_2 count a contraction's remaining letters.
CLOSED, LETTERS, NUMBERS, OTHERS, BLANKS, SPACE, LEFT_1, LEFT_2 = STATES = range(8)

# Next state for a symbol that starts a pre-token.
_START_TRANSITIONS = {
    OTHER: OTHERS,
    LETTER: LETTERS,
    NUMBER: NUMBERS,
    BLANK: BLANKS,
    LAST_SPACE: SPACE,
    LAST_BLANK: CLOSED,
    QUOTE_1: LEFT_1,
    QUOTE_2: LEFT_2,
}

# For each state, the symbols that continue the current pre-token, mapped to the next state.
_OTHER_TRANSITIONS = dict.fromkeys((OTHER, QUOTE_1, QUOTE_2), OTHERS)
_CONTINUE_TRANSITIONS = {
    CLOSED: {},
    LETTERS: {LETTER: LETTERS},
    NUMBERS: {NUMBER: NUMBERS},
    OTHERS: _OTHER_TRANSITIONS,
    BLANKS: {BLANK: BLANKS},
    SPACE: {LETTER: LETTERS, NUMBER: NUMBERS} | _OTHER_TRANSITIONS,
    LEFT_1: {LETTER: CLOSED},
    LEFT_2: {LETTER: LEFT_1},
}

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def character_classes() -> np.ndarray:
    """Classify every code point as OTHER, LETTER, NUMBER or BLANK using Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    utf8 = code_points.tobytes().decode("utf-32-le").encode()
    offsets = np.append(_character_starts(np.frombuffer(utf8, np.uint8)), len(utf8))
    characters = pa.LargeStringArray.from_buffers(
        len(code_points), *map(pa.py_buffer, (offsets, utf8))
    )
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    classes[_WHITE_SPACE] = BLANK
    return classes


def _character_starts(utf8: np.ndarray) -> np.ndarray:
    return np.flatnonzero(utf8 & 0xC0 != 0x80)


class Pretokeniser:
    """Finds pre-token boundaries using a precomputed composition table of transition functions."""

    def __init__(self):
        self._classes = character_classes()
        inner_transitions = [
            tuple(
                _CONTINUE_TRANSITIONS[state].get(symbol, _START_TRANSITIONS[symbol])
                for state in STATES
            )
            for symbol in SYMBOLS
        ]
        # The first symbol of each text resets the state, so a whole batch can be scanned at once.
        reset_transitions = [
            (_START_TRANSITIONS[symbol],) * len(STATES) for symbol in SYMBOLS
        ]
        transitions = _composition_closure({*inner_transitions, *reset_transitions})
        transition_ids = {
            transition: index for index, transition in enumerate(transitions)
        }
        self._within = np.array(
            [transition_ids[transition] for transition in inner_transitions], np.uint16
        )
        self._first = np.array(
            [transition_ids[transition] for transition in reset_transitions], np.uint16
        )
        self._composed = np.array(
            [
                [transition_ids[_compose_transitions(f, g)] for g in transitions]
                for f in transitions
            ],
            np.uint16,
        )
        self._begins = np.array(
            [
                [symbol not in _CONTINUE_TRANSITIONS[f[CLOSED]] for symbol in SYMBOLS]
                for f in transitions
            ]
        )

    def slice_starts(self, utf8: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each pre-token in the concatenated texts."""
        char_starts = _character_starts(utf8)
        is_text_start = np.zeros(len(char_starts) + 1, bool)
        is_text_start[np.searchsorted(char_starts, offsets)] = True
        symbols = self._symbols(decode_code_points(utf8), has_next=~is_text_start[1:])

        is_token_start = is_text_start[:-1]
        transitions = self._within.take(symbols)
        transitions[is_token_start] = self._first[symbols[is_token_start]]
        is_token_start[1:] |= self._begins.take(
            self._scan(transitions)[:-1] * len(SYMBOLS) + symbols[1:]
        )
        return char_starts[is_token_start]

    def _symbols(self, code_points: np.ndarray, has_next: np.ndarray) -> np.ndarray:
        symbols = self._classes.take(code_points)
        is_blank = symbols == BLANK
        last_blanks = np.flatnonzero(is_blank[:-1] & ~is_blank[1:] & has_next[:-1])
        symbols[last_blanks] = np.where(
            code_points[last_blanks] == ord(" "), LAST_SPACE, LAST_BLANK
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for contraction in _CONTRACTIONS:
            ends = apostrophes
            for letter in contraction:
                ends = ends[has_next[ends]] + 1
                ends = ends[code_points[ends] == ord(letter)]
            symbols[ends - len(contraction)] = (
                QUOTE_1 if len(contraction) == 1 else QUOTE_2
            )
        return symbols

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, recurse, then fill in the rest."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            self._compose(transitions[:-1:2], transitions[1::2])
        )
        prefixes[2::2] = self._compose(prefixes[1:-1:2], transitions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(transitions: set[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the closure of the transition functions under composition."""
    while (
        new := {_compose_transitions(f, g) for f in transitions for g in transitions}
        - transitions
    ):
        transitions = transitions | new
    return sorted(transitions)
