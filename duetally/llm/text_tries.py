"""Exact deduplication: find the minimum doc_id per text using range partitioning and radix tries.

Range boundaries are the shortest prefixes that split a sample into equal loads, so they are long
only in dense key ranges. Texts that share their first HEAD_BYTES are distributed by a hash, which
affects partitioning but never decides equality. Each partition inserts its full texts into a
compressed trie (Morrison, 1968) whose terminal nodes hold the minimum ID.

A text too frequent for one partition is salted across several. Each of them emits its terminal
node, and a second trie pass over these few hot texts resolves the global minimum ID.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    lit,
    rand,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from duetally.llm.documents import (
    broadcast_if_small,
    get_shuffle_partitions,
    stored,
    sanitise_text,
)

HEAD_BYTES = 64
SAMPLES_PER_RANGE = 40

# Per-row overhead in bytes, added to the text length when balancing partitions.
_ROW_WEIGHT = 1000


def with_first_ids(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return doc_id, the `carry` columns and first_id, the minimum doc_id with the same text.

    Texts of any length are compared in full, byte by byte, and null is treated as empty. All rows
    are returned, including duplicates, and empty input gives empty output. Null doc_ids are ignored
    when choosing first_id. The sample used for range boundaries does not affect the result.
    """
    keyed = docs.select(
        struct("doc_id", *carry).alias("row"),
        col("doc_id").cast("long").alias("id"),
        sanitise_text().cast("binary").alias("text"),
    ).withColumn("key", _key())
    ranges = get_shuffle_partitions(docs)
    local_ids = stored(
        _through_tries(
            _partition_by_range(
                keyed,
                compute_range_boundaries(_sample_weighted_keys(keyed, ranges), ranges),
            )
        )
    )

    salted_terminals = local_ids.filter("text IS NOT NULL").select(
        col("terminal").alias("row"),
        col("first_id").alias("id"),
        "text",
        _key().alias("key"),
    )
    merged = _through_tries(
        salted_terminals.withColumn("split", lit(False)).repartition("key")
    )
    global_ids = merged.selectExpr("row AS terminal", "first_id AS overall")
    return local_ids.join(
        broadcast_if_small(global_ids, salted_terminals.count()), "terminal", "left"
    ).select("row.*", coalesce("overall", "first_id").alias("first_id"))


def compute_range_boundaries(
    sample: Sequence[tuple[bytes, int]], ranges: int
) -> list[bytes]:
    """Return the sorted prefixes that split weighted keys into ranges of roughly equal weight.

    A boundary that falls between duplicates of a key is that full key, and may be repeated.
    """
    sample = sorted(sample)
    keys = [key for key, _ in sample]
    cum_weights = list(accumulate(weight for _, weight in sample))
    boundaries = []
    for range_id in range(1, ranges if len(sample) > 1 else 0):
        pos = max(bisect_right(cum_weights, cum_weights[-1] * range_id // ranges), 1)
        boundaries.append(
            keys[pos][: _common_prefix_length(keys[pos - 1], keys[pos]) + 1]
        )
    return boundaries


@dataclass(slots=True)
class Node:
    """A radix trie node. `label` holds the bytes on its incoming edge."""

    label: bytes = b""
    children: dict[int, "Node"] = field(default_factory=dict)
    value: object = None

    def insert(self, text: bytes) -> "Node":
        """Insert a text and return its terminal node, adding or splitting edges as needed."""
        node, pos = self, 0
        while pos < len(text):
            child = node.children.get(text[pos])
            if child is None:
                child = node.children[text[pos]] = Node(text[pos:])
            elif not text.startswith(child.label, pos):
                prefix_len = _common_prefix_length(
                    child.label, text[pos : pos + len(child.label)]
                )
                branch = Node(
                    child.label[:prefix_len], {child.label[prefix_len]: child}
                )
                child.label = child.label[prefix_len:]
                child = node.children[text[pos]] = branch
            node, pos = child, pos + len(child.label)
        return node

    def values(self) -> Iterator:
        """Yield the values stored in this node and its descendants."""
        stack = [self]
        while stack:
            node = stack.pop()
            stack.extend(node.children.values())
            if node.value is not None:
                yield node.value


@dataclass(slots=True)
class _TerminalNode:
    """A distinct text with its minimum ID, terminal ID (only if salted) and batch row indices."""

    text: bytes
    key: bytes
    first_id: int | None
    number: int | None
    rows: list[int] = field(default_factory=list)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _key() -> Column:
    return concat(substring("text", 1, HEAD_BYTES), unhex(F.hex(xxhash64("text"))))


def _sample_weighted_keys(rows: DataFrame, ranges: int) -> list[tuple[bytes, int]]:
    sample_size = SAMPLES_PER_RANGE * ranges
    sampled = rows.drop("key").sample(
        min(sample_size / max(rows.count(), 1), 1.0), seed=0
    )
    weighted = sampled.select(_key(), F.length("text") + _ROW_WEIGHT).orderBy(rand(0))
    return [(bytes(key), weight) for key, weight in weighted.take(2 * sample_size)]


def _partition_by_range(rows: DataFrame, boundaries: list[bytes]) -> DataFrame:
    """Range-partition rows. Boundary keys are flagged `split` and salted across adjacent ranges."""

    @arrow_udf("low int, high int")
    def get_partition_span(keys: pa.Array) -> pa.Array:
        spans = [
            (bisect_left(boundaries, key), bisect_right(boundaries, key))
            for key in keys.to_pylist()
        ]
        return pa.array(spans, pa.struct({"low": pa.int32(), "high": pa.int32()}))

    salt = "pmod(hash(id, spark_partition_id()), span.high - span.low + 1)"
    salted = rows.withColumn("span", get_partition_span("key")).selectExpr(
        *rows.columns, "span.high > span.low AS split", f"span.low + {salt} AS target"
    )
    return salted.repartitionById(len(boundaries) + 1, col("target"))


def _through_tries(rows: DataFrame) -> DataFrame:
    """Return each `row` with its partition-local first_id.

    Rows flagged `split` also get a terminal ID, and the first row of each terminal gets the text.
    """
    added_fields = StructType.fromDDL("first_id long, terminal long, text binary")
    sorted_rows = rows.sortWithinPartitions("key", asc_nulls_last("id"))
    return sorted_rows.mapInArrow(
        _assign_first_ids, StructType([rows.schema["row"], *added_fields])
    )


def _assign_first_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign first_id to rows sorted by key and ID, where a text's first row has its minimum ID.

    Only texts with a batch's last key can appear in later batches, so the trie is pruned to those.
    """
    trie = Node()
    id_counter = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        rows = zip(
            *(batch[name].to_pylist() for name in ("text", "key", "id", "split"))
        )
        first_ids, terminal_ids, salted_texts = ([None] * len(batch) for _ in range(3))
        for row_index, (text, key, doc_id, is_split) in enumerate(rows):
            node = trie.insert(text)
            if node.value is None:
                node.value = _TerminalNode(
                    text, key, doc_id, next(id_counter) if is_split else None
                )
                salted_texts[row_index] = text if is_split else None
            node.value.rows.append(row_index)
        pruned = Node()
        for terminal in trie.values():
            for row_index in terminal.rows:
                first_ids[row_index], terminal_ids[row_index] = (
                    terminal.first_id,
                    terminal.number,
                )
            if terminal.key == key:
                terminal.rows.clear()
                pruned.insert(terminal.text).value = terminal
        trie = pruned
        yield pa.record_batch(
            {
                "row": batch["row"],
                "first_id": pa.array(first_ids, pa.int64()),
                "terminal": pa.array(terminal_ids, pa.int64()),
                "text": pa.array(salted_texts, pa.binary()),
            }
        )
