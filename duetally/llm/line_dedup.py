"""Deduplicate blocks of lines across documents, keeping the earliest occurrence.

Lines are hashed and counted across the corpus. Each document is paired with the earliest document
containing each of its rare shared lines, so the pair count is linear in the number of lines rather
than quadratic in group size. Each pair is aligned with patience diff, and common blocks, including
moved ones, are removed from the later document (the target). The earlier document is the source.

A frequent line such as "Yes." is not evidence of overlap. Frequent lines therefore produce a pair
only if their combined length is enough for a block, as with boilerplate and widely copied text.

The short lines in a block may each first occur in a different document, so a document is also
paired with the earliest document containing each of its seeds. Seeds are the shortest runs that
meet the minimum block length, one starting and one ending at each line. Every line in a block is
covered by a seed within that block, so the same lines are removed as in a comparison against all
earlier documents.

Each pair is aligned only on the lines and seeds that produced it, whose positions in both documents
are already known. A line has one source and belongs to few seeds, so the cost is linear in the
number of lines regardless of how many pairs a document is in.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    arrow_udf,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from duetally.llm.documents import row_key, stored, sanitise_text, temp_column_name
from duetally.llm.patience import patience_matches, add_moved_matches
from duetally.operators.joins import add_key_aggregates

_LINE = ["hash", "check"]
_BLOCKS = "array<struct<first_line: int, n_lines: int>>"
_BLOCKS_IN_ARROW = pa.list_(
    pa.struct({"first_line": pa.int32(), "n_lines": pa.int32()})
)
_SOURCED_BLOCKS = "array<struct<first_line: int, n_lines: int, source_id: bigint>>"

# The (rank, line hash) of each common line in one document of a pair.
_Outline = Sequence[tuple[int, int]]


def drop_repeated_blocks(
    docs: DataFrame, min_chars: int = 30, rare_up_to: int = 20
) -> DataFrame:
    """Remove duplicate blocks from each row's text and add removed_blocks and n_removed_lines.

    Lines are split on \\n and trimmed for comparison. A block is a run of lines that is consecutive
    in both documents, ignoring blank lines, and has at least min_chars characters. Documents are
    ordered by doc_id, and the first occurrence of a line is always kept. A line is rare if it
    occurs at most rare_up_to times; this affects which sources are reported, not which lines are
    removed. Each block has first_line (0-based), n_lines and source_id. Blocks may overlap.

    Null text stays null, and fully duplicated text becomes empty. Duplicates within a document or
    between rows with the same doc_id are ignored, as are rows with a null doc_id. Duplicate rows
    get identical results. Text length is unlimited, and empty input gives empty output. Other
    columns are preserved unless they share a name with a new column.
    """
    join_key = temp_column_name()
    blocks_df = find_repeated_blocks(docs, min_chars, rare_up_to)
    block = struct("first_line", "n_lines", "source_id")
    row_blocks_df = blocks_df.groupBy(col("row_key").alias(join_key)).agg(
        array_sort(collect_set(block)).cast(_SOURCED_BLOCKS).alias("removed_blocks")
    )
    joined_df = (
        docs.drop("removed_blocks")
        .withColumn(join_key, row_key())
        .join(stored(row_blocks_df), join_key, "left")
    )
    removed_indices = flatten(
        transform(
            "removed_blocks",
            lambda b: sequence(b.first_line, b.first_line + b.n_lines - 1),
        )
    )
    # Bind the lines through a single-element array so the text is split only once.
    remaining_lines = transform(
        array(split(sanitise_text(), "\n")),
        lambda lines: transform(
            array_except(sequence(lit(0), size(lines) - 1), removed_indices),
            lambda i: lines[i],
        ),
    )[0]
    is_unchanged = isnull("removed_blocks")
    return joined_df.withColumns(
        {
            "text": when(is_unchanged, col("text")).otherwise(
                array_join(remaining_lines, "\n")
            ),
            "removed_blocks": coalesce("removed_blocks", array().cast(_SOURCED_BLOCKS)),
            "n_removed_lines": when(is_unchanged, 0).otherwise(
                size(array_distinct(removed_indices))
            ),
        }
    ).drop(join_key)


def find_repeated_blocks(
    docs: DataFrame, min_chars: int = 30, rare_up_to: int = 20
) -> DataFrame:
    """Return one row per aligned block: the target's row_key, source_id, first_line and n_lines."""

    def align_pairs(pairs: pa.Array) -> pa.Array:
        blocks = [list(_find_common_blocks(pair.as_py(), min_chars)) for pair in pairs]
        return pa.array(blocks, _BLOCKS_IN_ARROW)

    shared_df = stored(_find_shared_lines(stored(_explode_lines(docs)), rare_up_to))
    pairs_df = _with_common_lines(
        shared_df, stored(_build_multiline_seeds(shared_df, min_chars)), min_chars
    )
    blocks = (
        arrow_udf(align_pairs, _BLOCKS).asNondeterministic()("lines").alias("blocks")
    )
    return pairs_df.select("row_key", "source_id", blocks).select(
        "row_key", "source_id", inline("blocks")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its document, position, 96-bit hash and length.

    `holder` identifies the document. `place` holds the line's index among non-blank lines (rank)
    and among all lines (line_no).
    """
    trimmed = transform(
        split(sanitise_text(), "\n"),
        lambda line, i: struct(
            btrim(line, lit(" \t\r\f\v")).alias("line"), i.alias("at")
        ),
    )
    non_blank = posexplode(F.filter(trimmed, lambda entry: entry.line != ""))
    doc_key = struct("doc_id", row_key().alias("row_key"))
    keyed_df = docs.filter("doc_id IS NOT NULL").select("text", doc_key.alias("holder"))
    return keyed_df.select("holder", non_blank.alias("rank", "entry")).selectExpr(
        "holder",
        "struct(rank, entry.at AS line_no) AS place",
        "xxhash64(entry.line) AS hash",
        "hash(entry.line) AS check",
        "length(entry.line) AS chars",
    )


def _find_shared_lines(lines: DataFrame, rare_up_to: int) -> DataFrame:
    """Return lines shared by multiple doc_ids, with their source. Only these can be aligned."""
    return _with_first_occurrence(lines, rare=count("*") <= rare_up_to).distinct()


def _with_first_occurrence(hashed_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Keep rows whose hash occurs in multiple doc_ids and add its first occurrence as `source`."""
    source = F.min(struct("holder.doc_id", "holder.row_key", "place.rank"))
    return add_key_aggregates(
        hashed_df,
        _LINE,
        "holder",
        {"source": source, "last_id": F.max("holder.doc_id"), **extra_aggs},
        refine=lambda agg_df: agg_df.filter("source.doc_id < last_id").drop("last_id"),
        how="inner",
    )


def _build_multiline_seeds(shared: DataFrame, min_chars: int) -> DataFrame:
    """Return the `holder`, `place`, 96-bit hash and `run` of each seed of multiple shared lines.

    Single-line seeds are omitted because the line itself already produces the same pair.
    """
    doc_window = Window.partitionBy("holder")
    max_offset = max(min_chars - 1, 0)
    lines = collect_list(struct("place", *_LINE, "chars"))
    forward_run = lines.over(
        doc_window.orderBy(expr("stop - chars")).rangeBetween(0, max_offset)
    )
    backward_run = lines.over(doc_window.orderBy("stop").rangeBetween(-max_offset, 0))
    return (
        shared.withColumn("stop", F.sum("chars").over(doc_window.orderBy("place.rank")))
        .select("holder", array(forward_run, backward_run).alias("runs"))
        .select("holder", explode(array_distinct("runs")).alias("run"))
        .filter("size(run) > 1")
        .filter("array_max(run.place.rank) - array_min(run.place.rank) + 1 = size(run)")
        .filter(
            expr("aggregate(run.chars, 0L, (total, chars) -> total + chars)")
            >= min_chars
        )
        .selectExpr(
            "*",
            "run[0].place AS place",
            "xxhash64(run.hash) AS hash",
            "hash(run.check) AS check",
        )
    )


def _with_common_lines(
    shared: DataFrame, seeds: DataFrame, min_chars: int
) -> DataFrame:
    """Return candidate pairs with the target's row_key, the source_id and their common `lines`.

    Each line has its position in the target, its hash and length, and its rank in the source.
    """
    is_later = "source.doc_id < holder.doc_id"
    single_lines_df = shared.filter(is_later).withColumn("shift", lit(0))
    seed_lines_df = (
        _with_first_occurrence(seeds)
        .filter(is_later)
        .select("holder", "source", posexplode("run").alias("shift", "line"))
        .selectExpr("holder", "source", "shift", "line.*", "true AS rare")
    )
    line = expr(
        "struct(place.rank, place.line_no, hash, chars, source.rank + shift AS theirs)"
    )
    has_overlap = bool_or("rare") | (F.sum("chars") >= min_chars)
    source_cols = expr("source.doc_id AS source_id"), expr(
        "source.row_key AS source_key"
    )
    return (
        single_lines_df.unionByName(seed_lines_df)
        .groupBy("holder.row_key", *source_cols)
        .agg(has_overlap.alias("overlap"), collect_set(line).alias("lines"))
        .filter("overlap")
    )


def _find_common_blocks(lines: list[dict], min_chars: int) -> Iterator[tuple[int, int]]:
    """Yield (first_line, n_lines) for each common block with at least min_chars characters."""
    target = sorted({(line["rank"], line["line_no"], line["hash"]) for line in lines})
    source = sorted({(line["theirs"], line["hash"]) for line in lines})
    (ranks, line_numbers, hashes), (source_ranks, source_hashes) = zip(*target), zip(
        *source
    )
    matches = add_moved_matches(
        hashes, source_hashes, patience_matches(hashes, source_hashes)
    )
    # Within a block, the match index and both ranks increase by one, so their offsets are constant.
    offsets = (
        ((ranks[i] - match_idx, source_ranks[j] - match_idx), i)
        for match_idx, (i, j) in enumerate(matches)
    )
    lengths = {line["hash"]: line["chars"] for line in lines}
    runs = (
        [i for _, i in run] for _, run in groupby(offsets, key=lambda entry: entry[0])
    )
    blocks = [run for run in runs if sum(lengths[hashes[i]] for i in run) >= min_chars]
    unmatched = set(range(len(hashes))).difference(*blocks)
    if unmatched:
        blocks += _find_unaligned_blocks(
            list(zip(ranks, hashes)), source, unmatched, lengths, min_chars
        )
    for block in blocks:
        yield line_numbers[block[0]], line_numbers[block[-1]] - line_numbers[
            block[0]
        ] + 1


def _find_unaligned_blocks(
    ours: _Outline,
    source: _Outline,
    unmatched: set[int],
    lengths: dict[int, int],
    min_chars: int,
) -> Iterator[range]:
    """Yield common blocks covering positions in the target (`ours`) that alignment left unmatched.

    Alignment matches a repeated line to only one occurrence, breaking any block that needs another.
    """
    seeds = [
        seed
        for seed in _find_document_seeds(ours, lengths, min_chars)
        if not unmatched.isdisjoint(seed[1])
    ]
    source_seeds = (
        dict(reversed(_find_document_seeds(source, lengths, min_chars)))
        if seeds
        else {}
    )
    stop = 0
    for hashes, seed in seeds:
        if hashes in source_seeds and not unmatched.isdisjoint(
            range(max(seed.start, stop), seed.stop)
        ):
            stop = seed.stop
            source_stop = source_seeds[hashes].stop
            while (
                _is_consecutive_line(ours, stop)
                and _is_consecutive_line(source, source_stop)
                and ours[stop][1] == source[source_stop][1]
            ):
                stop, source_stop = stop + 1, source_stop + 1
            yield range(seed.start, stop)


def _find_document_seeds(
    doc_lines: _Outline, lengths: dict, min_chars: int
) -> list[tuple[tuple, range]]:
    """Return the line hashes and index range of each seed in a document, in order."""
    ranks, hashes = zip(*doc_lines)
    offsets = list(accumulate((lengths[line_hash] for line_hash in hashes), initial=0))
    spans = set()
    for i in range(len(hashes)):
        spans.add((i, bisect_left(offsets, offsets[i] + min_chars, lo=i + 1)))
        spans.add(
            (bisect_right(offsets, offsets[i + 1] - min_chars, hi=i + 1) - 1, i + 1)
        )
    return [
        (hashes[start:stop], range(start, stop))
        for start, stop in sorted(spans)
        if 0 <= start
        and stop <= len(hashes)
        and ranks[stop - 1] - ranks[start] == stop - 1 - start
    ]


def _is_consecutive_line(doc_lines: _Outline, index: int) -> bool:
    """Check whether the line at `index` exists and directly follows the previous line."""
    return index < len(doc_lines) and doc_lines[index][0] == doc_lines[index - 1][0] + 1
