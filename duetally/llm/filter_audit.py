"""Report each cleaning filter's removals and false positives for every ordering of the filters.

A document's filter results do not depend on the order, so they are computed once as a bitmask. The
masks are counted per corpus subset (`part`), and every ordering is evaluated on that small
aggregate.
"""

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, inline, lit, shiftleft

from duetally.errors import SpecError
from duetally.functions.logic import holds
from duetally.llm.batches import with_arrow_columns
from duetally.llm.documents import typed_literal, sanitise_text
from duetally.llm.ragged import row_indices, row_sums, run_start_mask, unpack_binary
from duetally.llm.text_tries import with_first_ids
from duetally.llm.words import Words, encode_pairs
from duetally.operators.joins import lookup

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
BANNED_SYMBOLS = "[#$%&*|]"

# The report has one row per ordering and step: 35,280 rows per part with this many filters.
MAX_FILTERS = 7


def compute_failure_masks(docs: DataFrame, part_col: str = "lang") -> DataFrame:
    """Return doc_id, part and a bitmask of the FILTERS each text fails, lowest bit first.

    A  fewer than 200 words, split on ASCII whitespace
    B  fewer than half of the words are distinct
    C  more than 3% of the code points are A-Z
    D  contains any of # $ % & * |
    E  a row with a smaller doc_id, in any part, has identical text

    Texts of any length are evaluated in full. A null text or part is treated as empty. Each input
    row gives one output row. Rows with the same doc_id, or a null one, do not cause each other to
    fail E. Other columns are ignored. Empty input gives empty output.
    """
    texts = docs.select(
        "doc_id", sanitise_text(part_col).alias("part"), sanitise_text().alias("text")
    )
    flagged_docs = with_arrow_columns(
        texts, col("text"), _compute_text_failure_bits, "mask int"
    )
    return _with_duplicate_bit(flagged_docs, FILTERS.index("E"))


def compute_custom_failure_masks(
    docs: DataFrame, fail_conditions: Mapping[str, Column], part_col: str = "lang"
) -> DataFrame:
    """Compute masks like compute_failure_masks, from a mapping of letter to failure condition.

    Bits follow the order of the mapping, with one extra bit for duplicates, as in filter E. The
    masks of {"Q": ..., "L": ...} are therefore audited as "QLE". A null condition counts as a pass.
    """
    bits = (
        holds(condition).cast("int") * (1 << bit)
        for bit, condition in enumerate(fail_conditions.values())
    )
    mask = sum(bits, lit(0)).alias("mask")
    flagged_docs = docs.select(
        "doc_id", sanitise_text(part_col).alias("part"), "text", mask
    )
    return _with_duplicate_bit(flagged_docs, len(fail_conditions))


def _with_duplicate_bit(flagged_docs: DataFrame, bit: int) -> DataFrame:
    """Return doc_id, part and mask, setting `bit` where a smaller doc_id has the same text."""
    is_duplicate = holds(expr("first_id < doc_id")).cast("int")
    return with_first_ids(flagged_docs, ["part", "mask"]).select(
        "doc_id", "part", (col("mask") + shiftleft(is_duplicate, bit)).alias("mask")
    )


def audit_filter_orders(
    masks: DataFrame, labels: DataFrame, filters: str = FILTERS
) -> DataFrame:
    """Return document counts per part, filter_order and 1-based step.

    masks has doc_id, part and mask, with a bit for each letter of `filters`. labels has doc_id,
    quality and toxic; a document counts as good or toxic if any of its labels has 1 in that column.

    kept          remaining after this step
    removed       removed at this step
    redundant     failing this step's filter, but already removed
    unique_fails  failing only this filter
    good_lost     removed at this step and labelled good
    toxic_lost    removed at this step and labelled toxic
    shapley       this filter's removals, summed over all orderings
    """
    if not 0 < len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise SpecError(
            f"filters must be 1 to {MAX_FILTERS} different letters, not {filters!r}"
        )
    doc_labels = labels.groupBy("doc_id").agg(
        expr("any(quality = 1) AS good"), expr("any(toxic = 1) AS toxic")
    )
    mask_counts = (
        lookup(masks.select("doc_id", "part", "mask"), doc_labels, "doc_id")
        .groupBy("part", "mask")
        .agg(
            expr("count(*) AS docs"),
            *[count_if(label).alias(label) for label in ("good", "toxic")],
        )
    )
    fails_filter = "(mask & own) != 0"
    already_removed = "(mask & earlier) != 0"
    removed_at_step = f"{fails_filter} AND NOT {already_removed}"
    metrics = {
        "kept": ("docs", f"NOT ({fails_filter} OR {already_removed})"),
        "removed": ("docs", removed_at_step),
        "redundant": ("docs", f"{fails_filter} AND {already_removed}"),
        "unique_fails": ("docs", "mask = own"),
        "good_lost": ("good", removed_at_step),
        "toxic_lost": ("toxic", removed_at_step),
    }
    steps_schema = (
        "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    )
    report = (
        mask_counts.select(
            "*", inline(typed_literal(_enumerate_filter_steps(filters), steps_schema))
        )
        .groupBy("part", "filter_order", "step", "own")
        .agg(
            *[
                expr(f"sum(IF({condition}, {column}, 0)) AS {name}")
                for name, (column, condition) in metrics.items()
            ]
        )
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "own"))
    return report.withColumn("shapley", shapley).drop("own")


def compute_order_costs(report: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the total `cost` of each filter_order in a report, summed over all parts.

    Every ordering keeps the same documents, so the cheapest is the one to run. costs maps each
    filter to its cost per document processed; missing filters cost 0. Unlike ranking filters by
    individual selectivity, this accounts for filters that reject the same documents.
    """
    cost_map = typed_literal(dict(costs), "map<string, double>")
    unit_cost = coalesce(cost_map[expr("substr(filter_order, step, 1)")], lit(0.0))
    return report.groupBy("filter_order").agg(
        F.sum(expr("kept + removed") * unit_cost).alias("cost")
    )


def _enumerate_filter_steps(filters: str) -> list[dict]:
    """List every step of every ordering, with its filter's bit and the mask of earlier filters."""
    steps = []
    for order in map("".join, permutations(filters)):
        bits = [1 << filters.index(letter) for letter in order]
        steps += [
            {"filter_order": order, "step": i + 1, "own": bit, "earlier": sum(bits[:i])}
            for i, bit in enumerate(bits)
        ]
    return steps


def _compute_text_failure_bits(texts: pa.Array) -> list[np.ndarray]:
    """Compute the failure bits for the filters that depend only on the text itself."""
    words, (utf8, offsets) = Words.of(texts), unpack_binary(texts)
    n_words = np.diff(words.bounds)
    # Codes are assigned in order of appearance, so a word is new where the running maximum rises.
    running_max = np.maximum.accumulate(
        encode_pairs(row_indices(words.bounds), words.codes)
    )
    n_distinct = row_sums(run_start_mask(running_max), words.bounds)
    n_capitals = row_sums((utf8 >= ord("A")) & (utf8 <= ord("Z")), offsets)
    failures = (
        n_words < MIN_WORDS,
        100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
        100 * n_capitals
        > MAX_CAPITAL_PERCENT * np.asarray(pc.utf8_length(texts), np.int64),
        np.asarray(pc.match_substring_regex(texts, BANNED_SYMBOLS)),
    )
    return [sum(failed.astype(np.int32) << bit for bit, failed in enumerate(failures))]
