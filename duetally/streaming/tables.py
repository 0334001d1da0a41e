"""Parquet tables with exactly-once micro-batch writes.

Each batch commits one version numbered by its batch ID, so a batch replayed after a restart is a
no-op. Deduplication state is stored in these tables rather than in a state store: the feeds have
unbounded lateness, so no watermark could ever evict that state.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date
from pyspark.sql.types import StructType

from duetally.filesystem import FileSystem
from duetally.functions.logic import all_of
from duetally.sinks.versions import Version, VersionedFolder


class AppendTable:
    """An append-only table with tiered compaction.

    Each batch writes one segment. Every fan_in-th batch compacts the preceding segments into its
    own, every fan_in-th compaction also includes the next tier, and so on. The number of folders
    and manifests to open therefore grows logarithmically with the number of batches.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, fan_in: int = 8
    ):
        self._spark = spark
        self._schema = schema
        self._fan_in = max(fan_in, 2)
        self._folder = VersionedFolder(spark, root)
        self._last = max(self._folder.numbers(), default=-1)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it is already committed. Batch IDs increase from 0."""
        if batch_id <= self._last:
            return
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        to_compact = [
            segment
            for segment in self._pieces(self._last)
            if segment.number > batch_id - span
        ]
        if to_compact:
            df = self._rows_of(to_compact).unionByName(df)
        version = self._folder.begin(batch_id)
        metadata = self._write(df, version.folder)
        first_batch_id = to_compact[-1].facts["since"] if to_compact else self._last + 1
        self._folder.commit(version, since=first_batch_id, **metadata)
        self._last = batch_id

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._rows_of(self._pieces(self._last))

    def _write(self, df: DataFrame, folder: str) -> dict:
        """Write a segment and return the metadata for its manifest."""
        df.write.parquet(folder)
        return {}

    def _pieces(self, batch_id: int) -> list[Version]:
        """Return the table's segments as of the given batch, newest first."""
        segments = []
        while batch_id >= 0:
            segments.append(self._folder.get(batch_id))
            batch_id = segments[-1].facts["since"] - 1
        return segments

    def _rows_of(self, segments: Sequence[Version]) -> DataFrame:
        return self._rows_in([segment.folder for segment in segments])

    def _rows_in(self, folders: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *folders, recursiveFileLookup=True
        )


class MergedTable(AppendTable):
    """A merge-on-read table with one row per key, updated by batch upserts.

    `merge` reduces rows to one per key and must be commutative and associative. Each batch can
    then write only its own merged rows, and the segments are merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ):
        super().__init__(spark, root, schema, fan_in)
        self._merge = merge

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch unless it is already committed."""
        self.append(batch_id, df)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        segments = self._pieces(self._last)
        return (
            self._merge(self._rows_of(segments))
            if len(segments) > 1
            else self._rows_of(segments)
        )

    def _write(self, df: DataFrame, folder: str) -> dict:
        return super()._write(self._merge(df), folder)


class DeduplicationStore(AppendTable):
    """Persistent deduplication state for a feed that may redeliver a row at any time.

    Only the key columns are stored (all columns by default). A duplicate has the same timestamp as
    its original, so keys are partitioned by day and each batch reads only the days it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        timestamp_column: str,
        key_columns: Sequence[str] | None = None,
        fan_in: int = 8,
    ):
        self._identity = list(key_columns or schema.names)
        self._day = coalesce(to_date(timestamp_column).cast("string"), lit("undated"))
        state_schema = StructType([schema[name] for name in self._identity]).add(
            "_day", "string"
        )
        super().__init__(spark, root, state_schema, fan_in)

    @contextmanager
    def admitted(self, batch_id: int, df: DataFrame) -> Iterator[DataFrame]:
        """Record and yield the distinct rows not seen in earlier batches, cached until exit."""
        days = [row[0] for row in df.select(self._day).distinct().collect()]
        seen_df, new_df = self.seen_before(batch_id, days), df.dropDuplicates(
            self._identity
        )
        join_condition = all_of(
            new_df[name].eqNullSafe(seen_df[name]) for name in self._identity
        )
        new_df = new_df.join(seen_df, join_condition, "left_anti").persist()
        try:
            self.append(
                batch_id, new_df.select(*self._identity, self._day.alias("_day"))
            )
            yield new_df
        finally:
            new_df.unpersist()

    def seen_before(self, batch_id: int, days: Sequence[str]) -> DataFrame:
        """Read the keys recorded before batch_id for the given days (ISO dates)."""
        segments = self._pieces(min(batch_id - 1, self._last))
        folders = (
            f"{segment.folder}/day={day}"
            for segment in segments
            for day in set(days).intersection(segment.facts["days"])
        )
        return self._rows_in(list(folders))

    def _write(self, df: DataFrame, folder: str) -> dict:
        rebalanced_df = df.withColumn("day", col("_day")).hint("rebalance", "day")
        rebalanced_df.write.parquet(folder, partitionBy="day")
        names = FileSystem(self._spark, folder).names_in(folder)
        return {
            "days": [
                name.removeprefix("day=") for name in names if name.startswith("day=")
            ]
        }
