"""Stream an input table or a folder of raw files as new files arrive."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from duetally.errors import MissingInputError
from duetally.filesystem import FileSystem
from duetally.plans.runs import Run
from duetally.session import PLAN_SETTINGS, borrowed_settings
from duetally.sources.files import WHOLE_CSV_BYTES, skip_large_file_contents
from duetally.sources.tables import stream_table
from duetally.streaming.metrics import ProgressLog, observe_row_count

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# RocksDB keeps state on executor disks instead of the heap, and changelog checkpointing uploads
# only each batch's changes.
STREAM_SETTINGS = PLAN_SETTINGS | {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

PROGRESS_EVERY_SECONDS = 5

# Estimated cost of opening a file, in bytes. This value packs about 1,000 small files into a task.
FILE_OPEN_COST = "128k"
LISTING_TASKS_PER_CORE = 2


class Feed:
    """One streaming job's source, checkpoint, progress log and output folder.

    In addition to the Run options, every streaming job accepts:

    files_per_batch: the maximum number of files per micro-batch.
    poll_every: a trigger interval, such as '5 minutes', that keeps the job running. If omitted, the
        job processes all available data and stops; a rerun with the same output_dir resumes from
        the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        source: str,
        job: str,
        files_per_batch: int | None = None,
        poll_every: str | None = None,
        **options,
    ):
        self.run = Run(spark, data_dir, **options)
        self.folder = f"{self.run.output_dir}/streams/{job}"
        self.checkpoint = f"{self.folder}/checkpoint"
        self.progress = ProgressLog(spark, f"{self.folder}/progress")
        self.rows = observe_row_count(self._follow(source, files_per_batch), "rows_in")
        self._trigger = (
            {"processingTime": poll_every} if poll_every else {"availableNow": True}
        )

    def drain(self, df: DataFrame, handler: Callable[[int, DataFrame], None]) -> None:
        """Cache each micro-batch and pass it to the handler until the query terminates."""

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                # A replayed batch may write nothing, so force evaluation to commit its state.
                batch_df.persist().count()
                handler(batch_id, batch_df)
            finally:
                batch_df.unpersist()

        self._run(df.writeStream.foreachBatch(process_cached_batch))

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Append to a table with Spark's file sink until the query terminates, then read it back."""
        path = f"{self.folder}/{table}"
        self._run(
            observe_row_count(df, "rows_out")
            .writeStream.format("parquet")
            .option("path", path)
        )
        return self.run.spark.read.schema(df.schema).parquet(path)

    def _follow(self, table: str, files_per_batch: int | None) -> DataFrame:
        return stream_table(self.run.spark, self.run.data_dir, table, files_per_batch)

    def _run(self, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(
            **self._trigger
        )
        # A query copies the session configuration when it starts.
        with borrowed_settings(self.run.spark, STREAM_SETTINGS):
            query = writer.start()
        try:
            while not query.awaitTermination(PROGRESS_EVERY_SECONDS):
                self.progress.update(query)
        finally:
            query.stop()
            self.progress.update(query)


class FolderFeed(Feed):
    """A feed that reads a folder's files recursively: path, modificationTime, length and content.

    Each file is ingested once, when first discovered and regardless of age. It must therefore be
    written atomically: write it under a name that starts with '.' or '_', then rename it. Content
    is omitted for large files; see skip_large_file_contents.

    Each task lists or reads many small files. By default, Spark starts a task per listed folder and
    per 32 files, and every task in each downstream stage adds driver overhead.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        names: str,
        job: str,
        whole_csv_bytes: int = WHOLE_CSV_BYTES,
        **options,
    ):
        self._names = names
        self._whole_csv_bytes = whole_csv_bytes
        listing_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        self._settings = {
            "spark.sql.files.openCostInBytes": FILE_OPEN_COST,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                listing_tasks
            ),
        }
        with borrowed_settings(spark, self._settings):
            super().__init__(spark, data_dir, folder, job, **options)

    def with_empty_files(self, batch_id: int, files: DataFrame) -> DataFrame:
        """Add the batch's empty files, which Spark logs in the checkpoint but never scans."""
        first = self._last_log_entry(batch_id - 1) + 1
        last = self._last_log_entry(batch_id)
        log_names = ",".join(
            f"{offset},{offset}.compact" for offset in range(first, last + 1)
        )
        reader = files.sparkSession.read.schema(
            "path string, timestamp long, batchId long"
        )
        source_log = reader.json(f"{self.checkpoint}/sources/0/{{{log_names}}}")
        path_expr = "regexp_replace(url_decode(replace(path, '+', '%2B')), '^([^/]+):///', '$1:/')"
        logged_files = source_log.filter(
            col("batchId").between(first, last)
        ).selectExpr(
            f"{path_expr} AS path",
            "timestamp_millis(timestamp) AS modificationTime",
            "0L AS length",
            "X'' AS content",
            "false AS _large",
        )
        return files.unionByName(
            logged_files.distinct().join(files, "path", "left_anti")
        )

    def _run(self, writer: DataStreamWriter) -> None:
        # A file source lists and partitions each batch using its original session's configuration.
        with borrowed_settings(self.run.spark, self._settings):
            super()._run(writer)

    def _last_log_entry(self, batch_id: int) -> int:
        if batch_id < 0:
            return -1
        fs = FileSystem(self.run.spark, self.checkpoint)
        offsets = fs.read_text(f"{self.checkpoint}/offsets/{batch_id}")
        return json.loads(offsets.splitlines()[-1])["logOffset"]

    def _follow(self, folder: str, files_per_batch: int | None) -> DataFrame:
        spark = self.run.spark
        if not FileSystem(spark, folder).exists(folder):
            raise MissingInputError(f"there is no folder {folder} to follow")
        # With the default maxFileAge, Spark would skip a file moved in with a week-old timestamp.
        reader = spark.readStream.format("binaryFile").option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        schema = "path string, modificationTime timestamp, length long, content binary"
        reader = reader.schema(schema).options(recursiveFileLookup=True)
        files = reader.load(folder, pathGlobFilter=self._names)
        return skip_large_file_contents(files, self._whole_csv_bytes)
