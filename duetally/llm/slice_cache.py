"""Cache tokenizer output for frequently occurring words and other text slices."""

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from duetally.llm.ragged import pack_binary, unpack_binary

Tool = TypeVar("Tool")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter that calls `factory` once per Python worker rather than once per task.

    A worker retains a broadcast value while its tasks use it. If evicted, it is simply rebuilt.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Tool:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


class SliceCache:
    """Fixed-capacity cache of a vectorised function's binary results, keyed by text slice.

    Frequent slices appear early, so caching the first ones seen works about as well as eviction.
    Each hash slot holds at most one entry, verified by byte comparison. An entry is about 64 bytes.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], entries: int):
        self._compute = compute
        self._entry_at = np.zeros(4 * entries, np.int32)
        self._slices = _BinaryBuffer(entries, 12 * entries)
        self._results = _BinaryBuffer(entries, 20 * entries)

    def __call__(self, slices: pa.Array) -> pa.Array:
        """Return the result for each non-empty slice, computing only the distinct cache misses."""
        encoded = slices.cast(pa.large_binary()).dictionary_encode()
        hashes = map(
            xxhash.xxh32_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        slots = np.fromiter(hashes, np.int64) % len(self._entry_at)
        entries = self._entry_at[slots]
        is_hit = np.asarray(pc.equal(self._slices.take(entries), encoded.dictionary))
        misses = encoded.dictionary.filter(~is_hit)
        computed = self._compute(misses)
        self._keep(slots[~is_hit], misses, computed)

        results = pa.concat_arrays([self._results.take(entries[is_hit]), computed])
        result_indices = (
            np.where(is_hit, np.cumsum(is_hit), is_hit.sum() + np.cumsum(~is_hit)) - 1
        )
        return results.take(result_indices).take(encoded.indices)

    def _keep(self, slots: np.ndarray, slices: pa.Array, results: pa.Array) -> None:
        is_free = self._entry_at[slots] == 0
        slices = unpack_binary(slices.filter(is_free))
        results = unpack_binary(results.filter(is_free))
        if self._slices.has_room(*slices) and self._results.has_room(*results):
            self._results.extend(*results)
            self._entry_at[slots[is_free]] = self._slices.extend(*slices)


class _BinaryBuffer:
    """Fixed-capacity, append-only buffer of binary values. Index 0 holds an empty sentinel."""

    def __init__(self, max_entries: int, max_bytes: int):
        self._content = np.empty(max_bytes, np.uint8)
        self._bounds = np.zeros(max_entries + 2, np.int64)
        self._count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        return pack_binary(self._content, self._bounds[: self._count + 1]).take(indices)

    def has_room(self, content: np.ndarray, offsets: np.ndarray) -> bool:
        bytes_left = len(self._content) - self._bounds[self._count]
        return len(content) <= bytes_left and self._count + len(offsets) <= len(
            self._bounds
        )

    def extend(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Append values and return their indices."""
        first_index = self._count
        bytes_used = self._bounds[self._count]
        self._content[bytes_used : bytes_used + len(content)] = content
        self._bounds[first_index : first_index + len(offsets)] = bytes_used + offsets
        self._count += len(offsets) - 1
        return np.arange(first_index, self._count)
