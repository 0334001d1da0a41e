"""Pure-Python reference for conversation repair: uniform-cost search over full audit strings."""

import heapq
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

WELL_FORMED = re.compile("(s?(ua)+)?")
WELL_FORMED_PREFIX = re.compile("s?(ua)*u?")


def find_violations(rows: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def min_cost_repair(rows: list[tuple]) -> tuple[int, str, tuple[str, ...]]:
    """Return (cost, audit, lines) for the minimum-cost repair of sorted (turn, role, text) rows."""
    violations = find_violations(rows)
    heap = [(0, "", 0, "", ())]
    visited = {}
    while True:
        cost, audit, index, initials, lines = heapq.heappop(heap)
        if not WELL_FORMED_PREFIX.fullmatch(initials):
            continue
        if index == len(rows) and WELL_FORMED.fullmatch(initials):
            return cost, audit, lines
        # On a cost tie, prune this audit string unless the earlier one is a prefix of it.
        best_cost, best_audit = visited.setdefault(
            (index, initials[-1:]), (cost, audit)
        )
        if best_cost < cost or not audit.startswith(best_audit):
            continue
        edits = [("I", 2, 0, role, "") for role in ("user", "assistant")]
        if index < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", index + 1, initials, lines))
            if violations[index] not in ("blank", "duplicate"):
                (_, original_role, text), penalty = (
                    rows[index],
                    violations[index] == "truncated",
                )
                edits.append(("K", penalty, 1, original_role, text))
                edits += [
                    ("R", 2 + penalty, 1, role, text) for role in ("user", "assistant")
                ]
        for op, edit_cost, consumed, role, text in edits:
            next_output = initials + (role[:1] or "?"), (*lines, f"{role}:{text}")
            heapq.heappush(
                heap, (cost + edit_cost, audit + op, index + consumed, *next_output)
            )


def report(rows: list[tuple]) -> tuple:
    """Return a conversation's (gaps, blank, duplicate, truncated, illegal, cost, audit, digest)."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = {turn for turn, _, _ in rows} - {None}
    violations = find_violations(rows)
    role_pairs = [
        previous[1][:1] + current[1][:1] for previous, current in pairwise(rows)
    ]
    cost, audit, lines = min_cost_repair(rows)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_reports(rows: list[tuple]) -> dict[int | None, tuple]:
    """Group (conv_id, turn, role, text) rows by conversation and return a report for each."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {conv_id: report(turns) for conv_id, turns in conversations.items()}
