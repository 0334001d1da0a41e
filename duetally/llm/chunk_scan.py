"""Run a finite automaton over one long sequence whose chunks are distributed across tasks.

Each chunk starts from a speculative entry state. Fix-up passes rerun the chunks whose entry state
differs from the previous chunk's exit state, until no exit state changes (Maleki, Musuvathi and
Mytkowicz, 2014). Runs from different states usually converge within a chunk, in which case one pass
is enough.

If they never converge, each pass would resolve only one more chunk. After a few passes the chunks
are therefore run from every state, and the resulting transition maps are composed by recursive
doubling, in logarithmic time.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    lit,
    transform,
    when,
)

from duetally.llm.documents import stored
from duetally.llm.ragged import lengths_to_offsets, listed

FIX_UP_PASSES = 3


def scan_chunk_states(chunks: DataFrame, moves: np.ndarray, start: int) -> DataFrame:
    """Encode each element of `symbols` as symbol * number of states + the preceding state.

    Chunks are numbered consecutively in `chunk`, and moves[symbol, state] is the next state. The
    first chunk begins in `start`, which is also the speculative entry state for all other chunks.
    """

    @arrow_udf("int")
    def compute_exit_state(symbols: pa.Array, entries: pa.Array) -> pa.Array:
        return pa.array(_run_automaton(moves, symbols, entries)[1])

    @arrow_udf("array<int>")
    def encode_states(symbols: pa.Array, entries: pa.Array) -> pa.Array:
        return _run_automaton(moves, symbols, entries)[0]

    runs = chunks.select("chunk", "symbols", lit(start).alias("entry"))
    runs = stored(runs.withColumn("exit", compute_exit_state("symbols", "entry")))
    for _ in range(FIX_UP_PASSES):
        runs = stored(_rerun_mispredicted_chunks(runs, compute_exit_state, start))
        if runs.filter("changed").isEmpty():
            return runs.select(
                "chunk", encode_states("symbols", "entry").alias("symbols")
            )
    resolved_runs = _with_incoming_state(
        runs, _exits_by_doubling(runs, moves, start), start
    )
    return resolved_runs.select(
        "chunk", encode_states("symbols", "handed").alias("symbols")
    )


def _run_automaton(
    moves: np.ndarray, symbols: pa.Array, entries: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the state-encoded symbols and each chunk's exit state, vectorised across chunks."""
    flat_symbols = symbols.flatten().to_numpy()
    lengths = symbols.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    states = np.array(entries, np.int32)
    codes = flat_symbols * moves.shape[1]
    for step in range(lengths.max(initial=0)):
        active_chunks = np.flatnonzero(lengths > step)
        positions = offsets[active_chunks] + step
        codes[positions] += states[active_chunks]
        states[active_chunks] = moves[flat_symbols[positions], states[active_chunks]]
    return listed(codes, offsets), states


def _with_incoming_state(
    runs: DataFrame, exit_states: DataFrame, start: int
) -> DataFrame:
    incoming_states = exit_states.selectExpr("chunk + 1 AS chunk", "exit AS handed")
    return runs.join(incoming_states, "chunk", "left").fillna({"handed": start})


def _rerun_mispredicted_chunks(
    runs: DataFrame, exit_state_udf: Callable[..., Column], start: int
) -> DataFrame:
    """Rerun chunks with a mispredicted entry state, and flag those whose exit state `changed`."""
    is_mispredicted = col("handed") != col("entry")
    rerun_exit = exit_state_udf(
        when(is_mispredicted, col("symbols")).otherwise(array()), "handed"
    )
    new_exit = when(is_mispredicted, rerun_exit).otherwise(col("exit"))
    return (
        _with_incoming_state(runs, runs, start)
        .withColumn("new", new_exit)
        .selectExpr(
            "chunk",
            "symbols",
            "handed AS entry",
            "new != exit AS changed",
            "new AS exit",
        )
    )


def _exits_by_doubling(runs: DataFrame, moves: np.ndarray, start: int) -> DataFrame:
    """Compute each chunk's true exit state by composing transition maps over a doubling stride."""

    @arrow_udf("array<int>")
    def build_transition_maps(symbols: pa.Array) -> pa.Array:
        states = np.arange(moves.shape[1])
        exit_states = [
            _run_automaton(moves, symbols, np.full(len(symbols), state))[1]
            for state in states
        ]
        return listed(
            np.column_stack(exit_states).ravel(),
            np.arange(len(symbols) + 1) * len(states),
        )

    transition_maps = stored(
        runs.select("chunk", build_transition_maps("symbols").alias("exits"))
    )
    stride = 1
    while not transition_maps.filter("array_min(exits) < array_max(exits)").isEmpty():
        preceding_maps = transition_maps.selectExpr(
            f"chunk + {stride} AS chunk", "exits AS entries"
        )
        entries = coalesce("entries", array_repeat(lit(start), moves.shape[1]))
        composed = transform(entries, lambda state: col("exits")[state]).alias("exits")
        transition_maps = stored(
            transition_maps.join(preceding_maps, "chunk", "left").select(
                "chunk", composed
            )
        )
        stride *= 2
    return transition_maps.selectExpr("chunk", "exits[0] AS exit")
