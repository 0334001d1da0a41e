"""Pack document pieces into fixed-capacity sequences.

The planner receives only the length histogram and allocates slots for each length. Pieces of each
length are then indexed in parallel and assigned to those slots in order.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from duetally.errors import SpecError
from duetally.llm.documents import broadcast_if_small, get_shuffle_partitions, stored
from duetally.llm.packing_plan import Configuration, plan_packing
from duetally.llm.ragged import lengths_to_offsets

# Pieces of each length are indexed in shards, sized in tokens because rows may include token IDs.
MAX_SHARD_TOKENS = 1 << 22
SHARDS_PER_TASK = 16


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows with doc_id, piece and a length from 1 to capacity.

    Pieces in a sequence are contiguous from offset 0. The result is independent of input
    partitioning. Duplicate rows and rows with null IDs each get their own slot, and empty input
    gives empty output. Raises SpecError if a length is out of range.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    histogram = _compute_length_histogram(pieces, capacity)
    slots = _Places.of(plan_packing(histogram))

    def assign_slots(indices: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            slots.at(indices.to_numpy()), ["sequence_id", "offset"]
        )

    slot_col = arrow_udf(assign_slots, "sequence_id long, offset long")("number").alias(
        "place"
    )
    return (
        _index_by_length(pieces, histogram)
        .select("row", slot_col)
        .select("row.*", "place.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence_id, with length, ids and ordered parts."""
    part_struct = struct("offset", "doc_id", "piece", "ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        array_sort(collect_list(part_struct)).alias("parts"),
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("parts"),
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_col = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_col).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise SpecError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )
    return histogram


def _index_by_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Assign each `row` a contiguous 0-based index, `number`, in ascending order of length.

    Frequent lengths are hashed across shards, each offset by the row count of the preceding shards.
    """
    lengths = np.flatnonzero(histogram)
    token_counts = histogram[lengths] * lengths
    tokens_per_shard = token_counts.sum() // (
        SHARDS_PER_TASK * get_shuffle_partitions(pieces)
    )
    n_shards = -(
        -token_counts // np.maximum(min(tokens_per_shard, MAX_SHARD_TOKENS), lengths)
    )
    lengths_df = pieces.sparkSession.createDataFrame(
        pa.table(
            {
                "length": lengths,
                "shards": n_shards,
                "shorter": lengths_to_offsets(histogram)[lengths],
            }
        )
    )
    sharded_df = (
        pieces.select(struct("*").alias("row"), "length")
        .join(broadcast_if_small(lengths_df, len(lengths)), "length")
        .withColumn("shard", pmod(xxhash64("row.doc_id", "row.piece"), "shards"))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    offsets_df = (
        sharded_df.groupBy("length", "shard", "shorter")
        .count()
        .select(
            "length",
            "shard",
            (col("shorter") + running_count - col("count")).alias("first"),
        )
    )
    sort_keys = ("row.doc_id", "row.piece", xxhash64(col("row").cast("string")))
    shard_row_number = row_number().over(
        Window.partitionBy("length", "shard").orderBy(*sort_keys)
    )
    return sharded_df.join(
        broadcast_if_small(offsets_df, n_shards.sum()), ["length", "shard"]
    ).select("row", (col("first") + shard_row_number - 1).alias("number"))


@dataclass(frozen=True)
class _Places:
    """A packing plan's slots, sorted by length and stored as one run per (configuration, length)."""

    first_number: np.ndarray
    runs: np.ndarray

    @classmethod
    def of(cls, plan: Counter[Configuration]) -> "_Places":
        runs, sequence_id = [], 0
        for configuration, n_sequences in sorted(plan.items()):
            offset = 0
            for length, slots_per_sequence in Counter(configuration).items():
                runs.append(
                    (length, sequence_id, offset, slots_per_sequence, n_sequences)
                )
                offset += length * slots_per_sequence
            sequence_id += n_sequences
        table = np.array(sorted(runs), np.int64).reshape(-1, 5)
        return cls(lengths_to_offsets(table[:, 3] * table[:, 4]), table[:, :4])

    def at(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence ID and offset for each slot index."""
        run_idx = np.searchsorted(self.first_number, indices, side="right") - 1
        length, first_sequence_id, offset, slots_per_sequence = self.runs[run_idx].T
        sequence_idx, slot_idx = np.divmod(
            indices - self.first_number[run_idx], slots_per_sequence
        )
        return first_sequence_id + sequence_idx, offset + slot_idx * length
