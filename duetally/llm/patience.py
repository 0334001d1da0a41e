"""Patience diff: align two sequences on the items that occur once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def patience_matches(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Match]:
    """Return the index pairs of aligned equal items, ascending on both sides.

    Matches the longest common subsequence of anchors, then aligns the gaps between them in the
    same way.
    """
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        anchors = _longest_increasing_subsequence(
            _find_anchors(left, left_range, right, right_range)
        )
        matches += anchors
        starts = [(left_range.start - 1, right_range.start - 1), *anchors]
        stops = [*anchors, (left_range.stop, right_range.stop)]
        for (left_start, right_start), (left_stop, right_stop) in zip(starts, stops):
            if anchors and left_stop - left_start > 1 and right_stop - right_start > 1:
                gaps.append(
                    (
                        range(left_start + 1, left_stop),
                        range(right_start + 1, right_stop),
                    )
                )
    return sorted(matches)


def add_moved_matches(
    left: Sequence, right: Sequence, matches: list[Match]
) -> list[Match]:
    """Extend an alignment with the common items it omitted because they were moved or repeated.

    Each such item extends the preceding match if possible, and otherwise matches its first
    occurrence in `right`.
    """
    left_to_right = dict(matches)
    right_index = _index_occurrences(right, range(len(right)))
    for position, item in enumerate(left):
        if position not in left_to_right and (item, 1) in right_index:
            next_position = left_to_right.get(position - 1, len(right)) + 1
            extends_match = next_position < len(right) and right[next_position] == item
            left_to_right[position] = (
                next_position if extends_match else right_index[item, 1]
            )
    return sorted(left_to_right.items())


def _find_anchors(
    left: Sequence, left_range: range, right: Sequence, right_range: range
) -> list[Match]:
    """Match items unique on both sides or, if there are none, the n-th occurrences of repeats."""
    left_index = _index_occurrences(left, left_range)
    right_index = _index_occurrences(right, right_range)
    common_keys = [key for key in left_index if key in right_index]
    unique_keys = [
        (item, occurrence)
        for item, occurrence in common_keys
        if (item, 2) not in left_index and (item, 2) not in right_index
    ]
    return [(left_index[key], right_index[key]) for key in unique_keys or common_keys]


def _index_occurrences(
    items: Sequence, positions: range
) -> dict[tuple[Hashable, int], int]:
    """Map each (item, 1-based occurrence number) to its position."""
    counts, index = Counter(), {}
    for position in positions:
        counts[items[position]] += 1
        index[items[position], counts[items[position]]] = position
    return index


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing right positions, using patience sorting."""
    pile_tops, chains = [], []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        match, chain = chain
        longest.append(match)
    return longest[::-1]
