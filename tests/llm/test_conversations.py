"""Test conversation repair against a pure-Python reference. All chat turns are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from duetally.errors import SpecError
from duetally.llm import chunk_scan
from duetally.llm.conversations import repair_edits, repair_reports, repaired_turns
from tests.llm import plain_repair
from tests.llm.corpus import LONG_TEXT
from tests.support import make_df, settings, sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("system", "user", "assistant", "tool")


def reported(turns, **options) -> dict:
    return {
        row[0]: tuple(row[1:]) for row in repair_reports(turns, **options).collect()
    }


@pytest.fixture
def doublings(monkeypatch) -> list:
    """Record each fallback to doubling, used when a scan's fix-up passes do not converge."""
    calls = []
    original = chunk_scan._exits_by_doubling
    monkeypatch.setattr(
        chunk_scan,
        "_exits_by_doubling",
        lambda *args: calls.append(1) or original(*args),
    )
    return calls


def test_repair_edits_match_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello!"),
        (1, 2, "user", "Is it far"),
        (1, 2, "user", "Is it far"),
        (1, 5, "user", "Not very. \n"),
        (1, 6, "assistant", " \t"),
        (1, 7, "user", "Thanks!"),
        (1, 8, "assistant", "Any time."),
        (1, 9, "user", "Bye."),
    ]
    edits = repair_edits(make_df(spark, TURNS_SCHEMA, rows), chunk_turns=3).orderBy(
        "place", "step"
    )
    actual = edits.select(
        "edit", "turn", "role", "text", "fault", "cost", "illegal", "gap"
    )
    assert list(map(tuple, actual.collect())) == [
        ("K", 0, "system", "Be brief.", None, 0, True, 0),
        ("I", None, "user", "", None, 2, False, 0),
        ("K", 1, "assistant", "Hello!", None, 0, False, 0),
        ("K", 2, "user", "Is it far", "truncated", 1, True, 0),
        ("D", 2, "user", "Is it far", "duplicate", 3, True, 2),
        ("R", 5, "assistant", "Not very. \n", None, 2, False, 0),
        ("D", 6, "assistant", " \t", "blank", 3, False, 0),
        ("K", 7, "user", "Thanks!", None, 0, False, 0),
        ("K", 8, "assistant", "Any time.", None, 0, False, 0),
        ("K", 9, "user", "Bye.", None, 0, False, 0),
        ("I", None, "assistant", "", None, 2, False, 0),
    ]


def test_repaired_turns_are_renumbered_and_only_valid_responses_are_trainable(spark):
    chat = [
        (3, "assistant", "Hello!"),
        (5, "user", "Far?"),
        (5, "user", "Far?"),
        (6, "assistant", "Not very."),
        (7, "user", "How far?"),
        (9, "assistant", "About"),
    ]
    rows = [(conv_id, *row) for conv_id in (1, None) for row in chat] + [
        (2, 0, "user", " ")
    ]
    expected = [
        (0, "user", "", None, False),
        (1, "assistant", "Hello!", 3, False),
        (2, "user", "Far?", 5, False),
        (3, "assistant", "Not very.", 6, True),
        (4, "user", "How far?", 7, False),
        (5, "assistant", "About", 9, False),
    ]
    actual = repaired_turns(make_df(spark, TURNS_SCHEMA, rows), chunk_turns=4)
    assert sorted_tuples(actual) == [
        (conv_id, *row) for conv_id in (1, None) for row in expected
    ]


def test_all_short_conversations_converge_without_doubling(spark, doublings):
    turn_types = [*product(ROLES, ("{}.", "{}")), ("user", "")]
    templates = [
        template
        for length in range(1, 5)
        for template in product(turn_types, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, template in enumerate(templates)
        for turn, (role, text) in enumerate(template)
    ]
    assert reported(
        make_df(spark, TURNS_SCHEMA, rows), chunk_turns=5
    ) == plain_repair.reference_reports(rows)
    assert not doublings


def test_repairs_long_conversations_across_chunks_and_partitions(spark):
    rng = random.Random(0)
    rows = [
        (conv_id, turn, role, f"{rng.randrange(900)}{rng.choice('..!?,')}")
        for conv_id, length in enumerate((700, 3, 250, 1, 64, 128))
        for turn in range(length)
        for role in [rng.choice([ROLES[1 + turn % 2]] * 9 + [*ROLES])]
        * rng.choice([0, 1, 1, 2])
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = reported(
            make_df(spark, TURNS_SCHEMA, rows).repartition(5), chunk_turns=32
        )
    assert actual == plain_repair.reference_reports(rows)


def test_long_single_role_runs_fall_back_to_doubling(spark, doublings):
    rows = [(1, turn, "user", f"{turn}.") for turn in range(41)]
    rows += [(2, 0, "user", "Again?")] * 40 + [(2, 1, "assistant", "No.")]
    assert reported(
        make_df(spark, TURNS_SCHEMA, rows), chunk_turns=4
    ) == plain_repair.reference_reports(rows)
    assert len(doublings) == 2


@pytest.mark.parametrize("forgetful", [True, False])
def test_chunk_scan_matches_sequential_automaton(spark, forgetful):
    rng = np.random.default_rng(1)
    transitions = (
        rng.integers(0, 5, (3, 5))
        if forgetful
        else rng.permuted([range(5)] * 3, axis=1)
    )
    chunks = [
        (n - 7, rng.integers(0, 3, rng.integers(0, 9)).tolist()) for n in range(12)
    ]
    state, expected = 2, []
    for chunk_id, symbols in chunks:
        expected.append((chunk_id, []))
        for symbol in symbols:
            expected[-1][1].append(symbol * 5 + state)
            state = transitions[symbol, state]
    chunks_df = make_df(spark, "chunk long, symbols array<int>", chunks)
    assert (
        sorted_tuples(chunk_scan.scan_chunk_states(chunks_df, transitions, 2))
        == expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (None, 3, "user", "Anyone?"),
        (-1, None, "assistant", "b."),
        (-1, None, "assistant", "a."),
        (-1, -5, "", "No role."),
        (2, 0, "User", LONG_TEXT),
        (2, 1, "admin", "\x00 中文 \U0001f600!\x0b"),
        (2, 2, "user", "A no-break space is visible.\xa0"),
        (2, 2**40, "assistant", LONG_TEXT),
    ]
    colliding_columns = dict.fromkeys(
        "place chunk step digest fault first own next marks".split(), lit("x")
    )
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        rows + [(3, -(2**63), "user", "a."), (3, 2**63 - 1, "a", "b.")],
    )
    actual = reported(turns.withColumns(colliding_columns))
    assert actual.pop(3)[:7] == (None, 0, 0, 0, 0, 0, "KK")
    assert actual == plain_repair.reference_reports(rows)


def test_handles_empty_input_and_rejects_invalid_chunk_size(spark):
    assert repaired_turns(make_df(spark, TURNS_SCHEMA, [])).collect() == []
    with pytest.raises(SpecError):
        repair_edits(make_df(spark, TURNS_SCHEMA, []), chunk_turns=0)


def test_skewed_conversation_is_distributed_across_partitions(spark):
    turns = spark.range(12_000, numPartitions=8).selectExpr(
        "IF(id < 6000, 0, id div 4) AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "concat(id, '.') AS text",
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_conf):
        counts = (
            repair_edits(turns, 64)
            .groupBy(spark_partition_id(), "edit")
            .count()
            .collect()
        )
    assert {row.edit for row in counts} == {"K"}
    assert max(row["count"] for row in counts) < 3000
