"""Track the quote state of a CSV file using one bitmask per line.

A line's `kind` bitmask encodes its final quote state when starting outside quotes, its final state
when starting inside quotes, and whether it is empty. This module depends only on numpy and Arrow
and is pickled by value for executors.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

OPENS_QUOTE, STAYS_IN_QUOTE, IS_EMPTY = 1, 2, 4

# `records` and `ends_quoted` are indexed by initial quote state: 0 for outside, 1 for inside.
SUMMARY = (
    "split long, file long, path string, start long, length long,"
    " records array<long>, ends_quoted array<boolean>"
)


class ScanState(NamedTuple):
    """Scanner state: the current file, record counts so far, and whether a quote is open."""

    file_no: int
    earlier_records: int
    begun: int = 0
    quoted: bool = False


def scan_quote_state(
    line_flags: np.ndarray, quoted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over consecutive lines: which start a record, and which end inside quotes.

    Each line sets, toggles or preserves the quote state. The current state is therefore the last
    value set, inverted once for each toggling line since.
    """
    opens_quote = (line_flags & OPENS_QUOTE) > 0
    stays_quoted = (line_flags & STAYS_IN_QUOTE) > 0
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
    last_set_idx = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(len(line_flags)), -1)
    )
    quoted_after = (
        np.where(last_set_idx < 0, quoted, (opens_quote ^ toggle_parity)[last_set_idx])
        ^ toggle_parity
    )
    return ~np.append(quoted, quoted_after[:-1]) & (line_flags < IS_EMPTY), quoted_after


def split_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one SUMMARY row for each input split in a partition."""
    split_chunks = (
        batch[span] for batch in batches for span in _contiguous_slices(batch["split"])
    )
    for _, chunks in groupby(split_chunks, lambda chunk: chunk["split"][0].as_py()):
        record_counts, ends_quoted = [0, 0], [False, True]
        for chunk in chunks:
            for initial_state in (0, 1):
                starts_record, quoted_after = scan_quote_state(
                    chunk["kind"].to_numpy(), ends_quoted[initial_state]
                )
                record_counts[initial_state] += int(starts_record.sum())
                ends_quoted[initial_state] = bool(quoted_after[-1])
        summary = chunk.drop_columns("kind")[:1].append_column(
            "records", pa.array([record_counts])
        )
        yield summary.append_column("ends_quoted", pa.array([ends_quoted]))


def assign_record_numbers(
    batches: Iterator[tuple[pa.Array, pa.Array]], start_states: Mapping[int, tuple]
) -> Iterator[pa.Array]:
    """Yield each line's record_no and `whole` (complete record) flag from (split, kind) batches.

    start_states maps each split to its initial ScanState. Headers get their negated file number,
    and empty lines between records get 0.
    """
    current_states = {}
    for splits, line_flags in batches:
        record_numbers = np.zeros(len(splits), np.int64)
        is_complete = np.zeros(len(splits), bool)
        for span in _contiguous_slices(splits):
            split_id = splits[span.start].as_py()
            if split_id not in start_states:
                raise RuntimeError(
                    "a CSV file, or how it is split, changed while it was read"
                )
            state = current_states.get(split_id, ScanState(*start_states[split_id]))
            starts_record, quoted_after = scan_quote_state(
                line_flags[span].to_numpy(), state.quoted
            )
            records_started = state.begun + np.cumsum(starts_record)
            in_record = starts_record | np.append(state.quoted, quoted_after[:-1])
            span_numbers = np.where(
                records_started == 1,
                -state.file_no,
                state.earlier_records + records_started - 1,
            )
            record_numbers[span], is_complete[span] = (
                span_numbers * in_record,
                starts_record & ~quoted_after,
            )
            current_states[split_id] = state._replace(
                begun=int(records_started[-1]), quoted=bool(quoted_after[-1])
            )
        yield pa.StructArray.from_arrays(
            [record_numbers, is_complete], ["record_no", "whole"]
        )


def _contiguous_slices(splits: pa.Array) -> list[slice]:
    boundaries = np.flatnonzero(np.diff(splits.to_numpy())) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(splits)])
    ]
