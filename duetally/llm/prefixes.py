"""Compute each document's prefix of rare shingles for a prefix-filtered similarity join.

Under a global shingle order, rarest first, two sufficiently similar sets share a shingle in their
short prefixes, and share k if each prefix is extended by k - 1 (Wang, Li and Feng, "Can We Beat
the Prefix Filtering?", 2012). A longer prefix means more posting list entries to scan but fewer
candidates to verify, so each document uses the k with the lowest estimated cost.

The order comes from corpus-wide document frequencies. Documents are hash-partitioned into blocks
of bounded size. Each block counts its shingles, sends the packed counts to the shards that own
them, and receives totals only for shingles that occur at least twice. Counts are keyed by a
truncated hash (a cell): collisions can only overestimate a frequency, and any global order still
finds every similar pair.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duetally.llm.batches import slice_by_bytes
from duetally.llm.documents import row_key, get_shuffle_partitions, sanitise_text
from duetally.llm.ragged import (
    lengths_to_offsets,
    pack_binary,
    row_sums,
    run_start_mask,
    unpack_binary,
)
from duetally.llm.shingles import hash_shingle_sets

MAX_BLOCK_BYTES = 6 << 20
MIN_BLOCK_BYTES = 128 << 10
MAX_MATCHES = 8

# Cost of verifying one shingle of a candidate, relative to scanning one posting list entry.
VERIFY_COST = 0.5

PARITY_WORDS = 8

_COUNTS = "block int, shard int, cells binary, counts binary"
_PROFILE = (
    "row_key string, doc_id long, n_shingles long, set_digest binary, text string, n_unique int,"
    " matches int, prefix array<long>, commonness double, parity array<long>"
)


def profiles(docs: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Return one profile per input row, with row_key, doc_id and n_shingles.

    The other columns are null unless enough of the row's shingles occur elsewhere to reach the
    similarity threshold:

    set_digest  hash of the shingle set, equal for identical sets
    text        document text, used to verify candidates
    n_unique    number of shingles found only in this row; they sort first but are omitted from prefix
    matches     number of prefix shingles a candidate must share
    prefix      the remaining prefix shingles, in order
    commonness  mean log frequency of the prefix, highest for the original of many variants
    parity      512-bit bitmap marking the hash buckets with an odd number of shared shingles
    """
    keyed_df = docs.select(
        row_key().alias("row_key"),
        col("doc_id").cast("long"),
        sanitise_text().alias("text"),
    )
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = min(get_shuffle_partitions(docs), total_bytes // MIN_BLOCK_BYTES + 1)
    n_blocks = n_partitions * (total_bytes // (n_partitions * MAX_BLOCK_BYTES) + 1)
    schema = StructType.fromDDL(_PROFILE)
    profiler = _Profiler(threshold, width, n_blocks, to_arrow_schema(schema))

    def repartition_and_group(df: DataFrame, key: str):
        return df.repartitionById(n_partitions, key).groupBy(key)

    keyed_df = keyed_df.withColumn("block", pmod(F.hash("row_key"), lit(n_blocks)))
    counts_df = repartition_and_group(keyed_df, "block").applyInArrow(
        lambda block: profiler.counts(block), _COUNTS
    )
    totals_df = repartition_and_group(counts_df, "shard").applyInArrow(
        _sum_shared_counts, _COUNTS
    )
    cogrouped = repartition_and_group(keyed_df, "block").cogroup(
        repartition_and_group(totals_df, "block")
    )
    return cogrouped.applyInArrow(
        lambda block, totals: profiler.profiles(block, totals), schema
    )


def choose_required_matches(frequencies: np.ndarray, min_overlap: int) -> int:
    """Return the lowest-cost number of required matches, given a set's ascending frequencies.

    The scan cost of a prefix is the total length of its posting lists. Each candidate accounts for
    one entry per required match and at least one entry of the shortest prefix, which bounds the
    number of candidates.
    """
    min_prefix_len = len(frequencies) - min_overlap + 1
    n_postings = np.cumsum(frequencies[: min_prefix_len + MAX_MATCHES - 1] - 1)[
        min_prefix_len - 1 :
    ]
    n_candidates = np.minimum(
        n_postings[0], n_postings / np.arange(1, len(n_postings) + 1)
    )
    return (
        int(np.argmin(n_postings + n_candidates * VERIFY_COST * len(frequencies))) + 1
    )


@dataclass(frozen=True)
class _Profiler:
    """Processes a block of documents in two passes: count shingles, then build profiles."""

    threshold: Fraction
    width: int
    n_shards: int
    schema: pa.Schema

    def counts(self, block: pa.Table) -> pa.Table:
        """Return one row per shard with the block's cells and their document counts."""
        cells, counts = np.unique(self._cells(self._sets(block)[0]), return_counts=True)
        shards = (cells >> np.uint64(32)).astype(np.int32)
        offsets = np.append(np.flatnonzero(run_start_mask(shards)), len(cells))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "shard": shards[offsets[:-1]],
                "cells": pack_binary(cells.astype("<u4"), offsets).cast(pa.binary()),
                "counts": pack_binary(counts.astype("<u4"), offsets).cast(pa.binary()),
            }
        )

    def profiles(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        """Build the block's profiles from the corpus-wide totals of its shared cells."""
        hashes, offsets = self._sets(block)
        frequencies = _lookup_frequencies(self._cells(hashes), totals)
        sizes = np.diff(offsets)
        n_shared = row_sums(frequencies > 1, offsets)
        can_match = (
            n_shared * self.threshold.denominator >= sizes * self.threshold.numerator
        )
        rows = (
            block.select(["row_key", "doc_id"])
            .append_column("n_shingles", [sizes])
            .to_pylist()
        )
        for index in np.flatnonzero(
            can_match & (sizes > 0) & np.asarray(block["doc_id"].is_valid())
        ):
            doc_slice = slice(offsets[index], offsets[index + 1])
            rows[index] |= self._search_terms(hashes[doc_slice], frequencies[doc_slice])
            rows[index]["text"] = block["text"][index].as_py()
        return pa.Table.from_pylist(rows, self.schema)

    def _search_terms(self, hashes: np.ndarray, frequencies: np.ndarray) -> dict:
        order = np.argsort(frequencies, kind="stable")
        ranked_hashes = hashes[order].view(np.int64)
        frequencies = frequencies[order]
        min_overlap = ceil(self.threshold * len(hashes))
        n_unique = int(np.searchsorted(frequencies, 2))
        required_matches = choose_required_matches(frequencies, min_overlap)
        max_unmatched = len(hashes) - min_overlap
        bucket_counts = np.bincount(
            ranked_hashes[n_unique:] % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
        )
        return {
            "set_digest": xxhash.xxh3_128_digest(hashes.tobytes()),
            "n_unique": n_unique,
            "matches": required_matches,
            "prefix": ranked_hashes[n_unique : max_unmatched + required_matches],
            "commonness": np.log(frequencies[: max_unmatched + 1]).mean(),
            "parity": np.packbits(bucket_counts % 2).view(np.int64),
        }

    def _sets(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        texts = block["text"].combine_chunks()
        hashes, offsets = zip(
            *(
                hash_shingle_sets(texts[batch], self.width)
                for batch in slice_by_bytes(texts)
            )
        )
        return np.concatenate(hashes), lengths_to_offsets(
            np.concatenate([*map(np.diff, offsets)])
        )

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to cells: a shard id derived from the high 32 bits, plus the low 32 bits."""
        return hashes % np.uint64(self.n_shards << 32)


def _sum_shared_counts(counts: pa.Table) -> pa.Table:
    """Return, for each block, the totals of its cells that occur in two or more documents."""
    cells, offsets = unpack_binary(counts["cells"], "<u4")
    _, inverse = np.unique(cells, return_inverse=True)
    totals = np.bincount(inverse, unpack_binary(counts["counts"], "<u4")[0])[inverse]
    is_shared = totals > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    totals = np.minimum(totals[is_shared], np.iinfo(np.uint32).max).astype("<u4")
    result = counts.select(["block", "shard"])
    result = result.append_column(
        "cells", pack_binary(cells[is_shared], offsets).cast(pa.binary())
    )
    result = result.append_column(
        "counts", pack_binary(totals, offsets).cast(pa.binary())
    )
    return result.filter(np.diff(offsets) > 0)


def _lookup_frequencies(cells: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Look up each cell's document frequency, defaulting to 1 if it is absent from `totals`."""
    low_bits, offsets = unpack_binary(totals["cells"], "<u4")
    shards = np.repeat(totals["shard"].to_numpy().astype(np.uint64), np.diff(offsets))
    cell_index = pd.Index(shards << np.uint64(32) | low_bits)
    return np.append(unpack_binary(totals["counts"], "<u4")[0], 1)[
        cell_index.get_indexer(cells)
    ]
