"""Per-batch metrics and progress logging for streaming queries."""

import json
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from duetally.filesystem import FileSystem
from duetally.operators.summaries import alias_columns
from duetally.streaming.tables import AppendTable

PROGRESS_SCHEMA = (
    "batch_id long, started_at timestamp, seconds double, state_rows long, watermark timestamp,"
    " counts map<string, long>"
)


class BatchCounts:
    """Grouped counts that any foreachBatch handler can write exactly once per batch.

    The counts are committed before the batch, so they survive restarts and stay consistent with the
    batch's output tables. `template` supplies the input schema, and the counts must be additive.
    """

    def __init__(
        self, root: str, template: DataFrame, group_by: Sequence[str], **counts: Column
    ):
        self._by = list(group_by)
        self._counts = counts
        self._table = AppendTable(
            template.sparkSession, root, self._tally(template, 0, 0.0).schema
        )

    @contextmanager
    def counting(self, batch_id: int, df: DataFrame) -> Iterator[None]:
        """Time the block that processes a batch and, on success, write the counts for `df`."""
        start_time = time.monotonic()
        yield
        self._table.append(
            batch_id, self._tally(df, batch_id, time.monotonic() - start_time)
        )

    def batches(self) -> DataFrame:
        """Return one row per batch and group: batch_id, duration in seconds, group keys, counts."""
        return self._table.read()

    def totals(self) -> DataFrame:
        """Return one row per group, with its counts summed across all batches."""
        sums = [F.sum(name).alias(name) for name in self._counts]
        return self.batches().groupBy(self._by).agg(*sums)

    def _tally(self, df: DataFrame, batch_id: int, seconds: float) -> DataFrame:
        metadata = {"batch_id": lit(batch_id).cast("long"), "seconds": lit(seconds)}
        return (
            df.groupBy(self._by)
            .agg(*alias_columns(self._counts))
            .select(*alias_columns(metadata), "*")
        )


def observe_row_count(df: DataFrame, name: str) -> DataFrame:
    """Attach a named metric that reports each batch's row count in the progress log."""
    return df.observe(name, count("*").alias(name))


class ProgressLog:
    """A log of Spark's progress reports, with one JSON file per completed batch, for any sink.

    Spark reports progress after committing a batch, so a crash in between loses that batch's entry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark, folder)

    def update(self, query: StreamingQuery) -> None:
        """Write an entry for each of the query's recent batches that has not been logged yet."""
        for progress in reversed(query.recentProgress):
            if "addBatch" not in progress.durationMs:
                continue
            filename = f"{progress.batchId:010d}.json"
            if self._files.exists(f"{self._folder}/{filename}"):
                return
            observed = (row.asDict() for row in progress.observedMetrics.values())
            entry = {
                "batch_id": progress.batchId,
                "started_at": progress.timestamp,
                "seconds": progress.batchDuration / 1000,
                "state_rows": sum(
                    state.numRowsTotal for state in progress.stateOperators
                ),
                "watermark": progress.eventTime.get("watermark"),
                "counts": {
                    key: value for row in observed for key, value in row.items()
                },
            }
            self._files.create_text(self._folder, filename, json.dumps(entry))

    def read(self) -> DataFrame:
        """Return the log entries as a DataFrame with PROGRESS_SCHEMA."""
        folders = [self._folder] if self._files.exists(self._folder) else []
        return self._spark.read.schema(PROGRESS_SCHEMA).json(folders)
