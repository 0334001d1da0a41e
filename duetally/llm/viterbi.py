"""Viterbi decoding of long sequences with a constant penalty for switching labels.

The recurrence is sequential, but it quickly becomes independent of its initial state. Positions are
therefore split into blocks that are processed together as array columns, and a block is recomputed
whenever the previous block's final state changes (Maleki, Musuvathi and Mytkowicz, 2014). Scores
are integers, so the result exactly matches the sequential algorithm.
"""

import numpy as np

BLOCK_SIZE = 128


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Return a label per position, maximising each sequence's total score minus switch penalties.

    `scores` has one row per position and one column per label. `offsets` delimits the sequences.
    """
    n_positions, n_labels = scores.shape
    non_empty = np.diff(offsets) > 0
    # Switching is free at the start of a sequence, which makes it independent of the previous one.
    switch_scores = np.full(n_positions, -penalty, np.int32)
    switch_scores[offsets[:-1][non_empty]] = 0
    path_scores = _forward_pass(
        _reshape_to_blocks(scores.astype(np.int32)),
        _reshape_to_blocks(switch_scores[:, None]),
    )
    path_scores = path_scores.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]

    # A label starts a new segment wherever it trails the best path by at least the penalty.
    backpointers = np.zeros((n_labels, n_positions), np.int32)
    backpointers[:, 1:] = (path_scores[:, :-1] <= switch_scores[1:]) * np.arange(
        1, n_positions, dtype=np.int32
    )
    np.maximum.accumulate(backpointers, axis=1, out=backpointers)

    start_labels = np.full(n_positions, -1)
    starts = offsets[:-1][non_empty]
    ends = offsets[1:][non_empty]
    while len(ends):
        best_labels = path_scores[:, ends - 1].argmax(axis=0)
        ends = backpointers[best_labels, ends - 1]
        start_labels[ends] = best_labels
        starts, ends = starts[ends > starts], ends[ends > starts]
    segment_starts = np.flatnonzero(start_labels >= 0)
    return np.repeat(
        start_labels[segment_starts], np.diff(segment_starts, append=n_positions)
    )


def _reshape_to_blocks(rows: np.ndarray) -> np.ndarray:
    """Pad rows to a multiple of BLOCK_SIZE and reshape to (step within block, column, block)."""
    padded = np.pad(rows, ((0, -len(rows) % BLOCK_SIZE), (0, 0)))
    return np.ascontiguousarray(
        padded.reshape(-1, BLOCK_SIZE, rows.shape[1]).transpose(1, 2, 0)
    )


def _forward_pass(scores: np.ndarray, switch_scores: np.ndarray) -> np.ndarray:
    """Score the best path ending in each label at each position, relative to the overall best."""
    path_scores = np.zeros_like(scores)
    initial_states = np.zeros_like(scores[0])
    stale_blocks = np.arange(scores.shape[2])
    while len(stale_blocks):
        state = initial_states[:, stale_blocks]
        block_scores = scores.take(stale_blocks, axis=2)
        for step_scores, switch_score in zip(
            block_scores, switch_scores.take(stale_blocks, axis=2)
        ):
            step_scores += np.maximum(state, switch_score)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        path_scores[:, :, stale_blocks] = block_scores
        stale_blocks = (
            np.flatnonzero(
                (path_scores[-1, :, :-1] != initial_states[:, 1:]).any(axis=0)
            )
            + 1
        )
        initial_states[:, stale_blocks] = path_scores[-1][:, stale_blocks - 1]
    return path_scores
