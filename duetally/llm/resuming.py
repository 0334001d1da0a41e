"""Run corpus stages with checkpoints, so an interrupted job resumes after its last completed stage.

Each stage commits its output to its own directory and records its source: a fingerprint of the
input files, or the previous stage's output. A checkpoint is reused only if its source still
matches, so changed inputs rerun every stage, and rerunning a stage invalidates those downstream.
"""

import logging
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duetally.llm.documents import STEP_SETTINGS
from duetally.session import borrowed_settings
from duetally.sinks.versions import VersionedFolder
from duetally.sources.tables import read_table

log = logging.getLogger(__name__)

CorpusStage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_resumable_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, CorpusStage]],
    data_dir: str,
    work_dir: str,
    side_tables: Sequence[str] = (),
) -> DataFrame:
    """Run the named stages on the documents in data_dir, skipping those checkpointed in work_dir.

    side_tables lists the other tables in data_dir that stages read. Stages are identified by name,
    so use a new work_dir after changing a stage's logic. Nothing in work_dir is ever deleted.
    """
    docs = read_table(spark, data_dir, "documents")
    source = _fingerprint(
        spark, [docs, *(read_table(spark, data_dir, n) for n in side_tables)]
    )
    for name, stage in stages:
        versions = VersionedFolder(spark, f"{work_dir}/{name}")
        version = versions.latest()
        if version and version.facts["source"] == source:
            log.info("%s: already done in %s", name, version.folder)
        else:
            output_df = stage(spark, docs, data_dir)
            version = versions.begin()
            with borrowed_settings(spark, STEP_SETTINGS):
                output_df.write.parquet(version.folder)
            versions.commit(version, source=source, schema=output_df.schema.jsonValue())
            version = versions.get(version.number)
        schema = StructType.fromJson(version.facts["schema"])
        docs = spark.read.schema(schema).parquet(version.folder)
        source = version.folder.removeprefix(f"{work_dir}/")
    return docs


def _fingerprint(spark: SparkSession, tables: Sequence[DataFrame]) -> str:
    """Hash the paths, sizes and modification times of the tables' files without opening them."""
    paths = [path for table in tables for path in table.inputFiles()]
    files = spark.read.format("binaryFile").load([unquote(path) for path in paths])
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
