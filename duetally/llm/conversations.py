"""Repair chat transcripts into an optional system turn followed by user-assistant pairs.

Rows are sorted globally and split into fixed-size chunks regardless of conversation boundaries, so
a very long conversation causes no skew. A backward Viterbi pass and a forward trace then run over
all chunks in parallel, on one small integer per row; see chunk_scan. The texts stay in a
materialised table during both passes.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    left,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    rtrim,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
)

from duetally.errors import SpecError
from duetally.functions.logic import first_matching_label, holds
from duetally.llm import turn_grammar as grammar
from duetally.llm.chunk_scan import scan_chunk_states
from duetally.llm.documents import typed_literal, stored, sanitise_text
from duetally.llm.ragged import lengths_to_offsets
from duetally.operators.ordering import add_row_number

CHUNK_TURNS = 256
FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

# monotonically_increasing_id stores the partition ID above this many bits of row number.
_SERIAL_BITS = 33

_MAX_EDITS_PER_ROW = max(map(len, grammar.EDITS))


def repair_edits(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Return the minimum-cost edits that make each conversation well formed, one row per edit.

    The input has conv_id, turn, role and text; other columns are ignored. A row's fault is the
    first that applies of: blank, duplicate (same role and text as an earlier row), truncated (no
    final . ! or ?). Blank and duplicate rows are always deleted. Cost ties are broken by the
    lexicographic order of the edit codes. Roles are matched by their first letter.

    conv_id, turn  unchanged from the input; turn is null for an insertion
    place, step    sort keys: the input row's global index and the edit's index within that row
    chunk          place divided by chunk_turns
    edit, cost     K (keep), R (change role), D (delete) or I (insert an empty turn), and its cost
    role, text     values after the edit
    fault          the input row's fault
    illegal, gap   whether the role transition to the next input row is invalid, and the number of
                   turns missing before that row

    A null role or text is treated as empty, and rows with a null conv_id form one conversation.
    Null turns sort first. Rows with the same turn are ordered by role, text prefix and then text
    digest, so repeated rows are adjacent and all but one are duplicates. Texts and conversations
    may have any length. Empty input gives empty output.
    """
    if chunk_turns < 1:
        raise SpecError("a chunk must hold at least one turn")
    indexed_turns = _index_turns(turns).withColumn(
        "chunk", expr(f"place div {chunk_turns}")
    )
    chunks = stored(_build_symbol_chunks(indexed_turns, chunk_turns))
    backward_pass = _reverse_chunks(
        scan_chunk_states(
            _reverse_chunks(chunks), grammar.BACKWARD, grammar.SPECULATIVE_VECTOR
        )
    )
    forward_pass = scan_chunk_states(
        backward_pass, grammar.FORWARD_TRANSITIONS, grammar.START
    )
    resolved_chunks = stored(chunks.drop("symbols").join(forward_pass, "chunk"))

    index_in_chunk = (col("place") % chunk_turns).cast("int")
    edits = indexed_turns.join(resolved_chunks, "chunk").select(
        *indexed_turns.columns,
        col("marks")[index_in_chunk].alias("mark"),
        posexplode(_decode_edits(col("symbols")[index_in_chunk])).alias(
            "step", "chosen"
        ),
    )
    is_input_row = col("chosen.edit") != "I"
    return edits.select(
        "conv_id",
        when(is_input_row, col("turn")).alias("turn"),
        "place",
        "step",
        "chunk",
        "chosen.edit",
        "chosen.cost",
        coalesce("chosen.role", "role").alias("role"),
        when(is_input_row, col("text")).otherwise("").alias("text"),
        when(is_input_row, col("mark.fault")).alias("fault"),
        (is_input_row & col("mark.illegal")).alias("illegal"),
        when(is_input_row, col("mark.gap")).otherwise(0).alias("gap"),
    )


def repaired_turns(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Apply repair_edits and return the conversations as conv_id, turn, role and text.

    Turns are renumbered consecutively from 0, with the original number in source_turn. `learn`
    flags the assistant turns suitable for training: unchanged, not truncated, and not directly
    preceded by an inserted turn.
    """
    repaired = (
        repair_edits(turns, chunk_turns)
        .filter("edit != 'D'")
        .selectExpr(
            "struct(conv_id) AS conversation",
            f"place * {_MAX_EDITS_PER_ROW} + step AS serial",
            "role",
            "text",
            "turn AS source_turn",
            "edit = 'K' AND step = 0 AND fault IS NULL AND startswith(role, 'a') AS learn",
        )
    )
    return add_row_number(
        stored(repaired), ["conversation"], "serial", "position"
    ).selectExpr(
        "conversation.conv_id",
        "position - 1 AS turn",
        "role",
        "text",
        "source_turn",
        "learn",
    )


def repair_reports(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Summarise repair_edits in one row per conversation.

    Reports totals for gaps (null on long overflow), each fault, invalid role transitions and cost.
    audit is the concatenated edit codes, and repaired_sha256 is the digest of the repaired
    'role:text' lines. SHA-256 cannot be parallelised, so the chunks of a long conversation are
    hashed sequentially.
    """
    line = when(col("edit") != "D", concat("role", lit(":"), "text")).alias("line")
    metrics = {
        "gaps": F.sum("gap"),
        **{fault: count_if(col("fault") == fault) for fault in FAULTS},
        "illegal": count_if("illegal"),
        "cost": F.sum("cost"),
    }
    segments = (
        repair_edits(turns, chunk_turns)
        .groupBy("chunk", "conv_id")
        .agg(
            *[aggregate.alias(name) for name, aggregate in metrics.items()],
            F.max((col("place") % chunk_turns).isin(0, chunk_turns - 1)).alias(
                "may_go_on"
            ),
            sort_array(collect_list(struct("place", "step", "edit", line))).alias(
                "steps"
            ),
        )
    )
    transcript = array_join("steps.line", "\n")
    may_span_chunks = col("may_go_on")
    summaries = segments.select(
        when(may_span_chunks, transcript).alias("transcript"),
        when(~may_span_chunks, sha2(transcript, 256)).alias("digest"),
        array_join("steps.edit", "").alias("audit"),
        *["conv_id", "chunk", *metrics],
    )
    sorted_summaries = summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "chunk"
    )
    with_digests = sorted_summaries.mapInArrow(
        _with_running_digests, summaries.drop("transcript").schema
    )
    audits = sort_array(collect_list(struct("chunk", "audit")))["audit"]
    return with_digests.groupBy("conv_id").agg(
        *[F.sum(name).try_cast("long").alias(name) for name in metrics],
        array_join(audits, "").alias("audit"),
        max_by("digest", "chunk").alias("repaired_sha256"),
    )


def _index_turns(turns: DataFrame) -> DataFrame:
    """Sort and materialise turns, adding a consecutive 0-based `place`, `digest` and text `flaw`."""
    df = turns.select(
        "conv_id",
        col("turn").cast("long"),
        sanitise_text("role").alias("role"),
        sanitise_text().alias("text"),
    )
    last_char = substring(rtrim("text", lit(WHITE_SPACE)), -1, 1)
    text_fault = first_matching_label(
        {"blank": last_char == "", "truncated": ~last_char.isin(*SENTENCE_ENDS)}
    )
    # Use the input partition ID as the last sort key, so identical rows can span range partitions.
    df = df.withColumns(
        {
            "flaw": text_fault,
            "digest": unhex(sha2("text", 256)),
            "origin": spark_partition_id(),
        }
    )
    ordered = df.orderBy(
        "conv_id", "turn", "role", left("text", lit(32)), "digest", "origin"
    )
    numbered = stored(
        ordered.drop("origin").withColumn("serial", monotonically_increasing_id())
    )

    partition_id = shiftright("serial", _SERIAL_BITS).cast("int")
    row_counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets = lengths_to_offsets(
        [row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)]
    )
    local_index = col("serial") % (1 << _SERIAL_BITS)
    global_index = (
        typed_literal(offsets.tolist(), "array<long>")[partition_id] + local_index
    )
    return numbered.withColumn("place", global_index).drop("serial")


def _build_symbol_chunks(indexed_turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Collect each chunk's row diagnostics (`marks`) and grammar `symbols` without reading text."""
    first_seen = indexed_turns.groupBy("conv_id", "role", "digest").agg(
        F.min("place").alias("first")
    )
    is_duplicate = isnull("first") & ~col("flaw").eqNullSafe("blank")
    chunk = col("chunk")
    is_chunk_start = col("place") % chunk_turns == 0
    # Replicate each chunk's first row to the previous chunk, so lead() works across the boundary.
    target_chunks = when(is_chunk_start, array(chunk, chunk - 1)).otherwise(
        array(chunk)
    )
    exploded = indexed_turns.join(
        first_seen.select("first"), col("place") == col("first"), "left"
    ).select(
        "place",
        struct("conv_id", "turn", left("role", lit(1)).alias("initial")).alias("own"),
        when(is_duplicate, "duplicate").otherwise(col("flaw")).alias("fault"),
        explode(target_chunks).alias("chunk"),
    )
    next_turn = lead("own").over(Window.partitionBy("chunk").orderBy("place"))
    paired = exploded.withColumn("next", next_turn).filter(
        f"chunk = place div {chunk_turns}"
    )

    has_next = expr("next IS NOT NULL AND next.conv_id <=> own.conv_id")
    is_illegal = has_next & ~concat("own.initial", "next.initial").isin(
        *grammar.VALID_ROLE_PAIRS
    )
    n_missing = when(has_next, expr("CAST(next.turn AS decimal(20)) - own.turn - 1"))
    diagnostics = struct(
        "fault", is_illegal.alias("illegal"), greatest(n_missing, lit(0)).alias("gap")
    )
    entry = struct(
        "place", diagnostics.alias("marks"), _symbol_index(~has_next).alias("symbols")
    )
    chunks = paired.groupBy("chunk").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return chunks.select("chunk", "entries.marks", "entries.symbols")


def _symbol_index(is_last: Column) -> Column:
    """Return a row's index in the grammar's SYMBOLS."""
    initial = col("own.initial")
    fault = col("fault")
    kind = when(fault.isin("blank", "duplicate"), "unusable")
    kind = kind.when(initial.isin(*grammar.KINDS), initial).otherwise("other")
    kind_index = array_position(lit(list(grammar.KINDS)), kind).cast("int") - 1
    return (
        4 * kind_index
        + 2 * holds(fault == "truncated").cast("int")
        + is_last.cast("int")
    )


def _reverse_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.selectExpr("-chunk AS chunk", "reverse(symbols) AS symbols")


def _decode_edits(code: Column) -> Column:
    """Look up a row's edits from the code that combines its symbol, cost vector and state."""
    plan_ids = {edits: i for i, edits in enumerate(dict.fromkeys(grammar.EDITS))}
    plans = [[edit._asdict() for edit in edits] for edits in plan_ids]
    plan_id = typed_literal([plan_ids[edits] for edits in grammar.EDITS], "array<int>")[
        code
    ]
    return typed_literal(
        plans, "array<array<struct<edit: string, role: string, cost: int>>>"
    )[plan_id]


def _with_running_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fill null digests with the conversation's running SHA-256. Segments must arrive in order."""
    current_conv_id = hasher = None
    for batch in batches:
        digests = batch["digest"].to_pylist()
        for index in np.flatnonzero(batch["digest"].is_null()):
            conv_id = batch["conv_id"][index].as_py()
            if hasher is None or conv_id != current_conv_id:
                current_conv_id = conv_id
                hasher = sha256()
                separator = ""
            if transcript := batch["transcript"][index].as_py():
                hasher.update((separator + transcript).encode())
                separator = "\n"
            digests[index] = hasher.hexdigest()
        yield batch.drop_columns("transcript").set_column(
            0, "digest", pa.array(digests, "string")
        )
