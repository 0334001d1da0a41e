"""Spark session settings, shared scratch space and concurrent job submission."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from duetally.errors import SpecError

# Settings that the query plans rely on. A stage applies them temporarily if they are unset.
PLAN_SETTINGS = {
    # Split skewed join partitions even if the next join then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Handle skew in cached plans too, with a threshold of twice the median partition size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Cleaning a wide ledger can generate a method too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

DEFAULT_SETTINGS = {
    **PLAN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Most joins probe wide rows against a narrow table of keys. When the build-side partitions
    # are this small at runtime, a shuffled hash join avoids sorting the wide side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A full run generates several hundred classes, and later stages share many with earlier ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per expression costs more than running a small stage.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference counts of temporary settings across all threads, keyed by (session, setting name).
_settings_ref_counts = Counter()
_settings_lock = threading.Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get a session with the library's defaults; the master comes from spark-submit or settings."""
    merged_settings = DEFAULT_SETTINGS | (settings or {})
    return (
        SparkSession.builder.appName("duetally")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def borrowed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not explicitly configured on the session."""
    with _settings_lock:
        names = [
            n
            for n in settings
            if _settings_ref_counts[spark, n] or spark.conf.get(n, None) is None
        ]
        for name in names:
            spark.conf.set(name, settings[name])
            _settings_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for name in names:
                _settings_ref_counts[spark, name] -= 1
                if not _settings_ref_counts[spark, name]:
                    del _settings_ref_counts[spark, name]
                    spark.conf.unset(name)


@cache
def _local_scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="duetally-")


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under spark.checkpoint.dir, which every executor can access."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise SpecError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        root = _local_scratch_folder()
    return f"{root.rstrip('/')}/duetally-{uuid.uuid4().hex}"


def materialised(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet in scratch space, which survives executor loss."""
    path = create_scratch_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def exceeds_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled and the estimated size exceeds its threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        0
        <= threshold
        < int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )


def materialize_for_size_stats(rows: DataFrame) -> DataFrame:
    """Materialise rows for accurate size stats if the estimate exceeds the broadcast threshold.

    Estimates ignore the rows that filters and aggregates remove. AQE corrects them only after it
    has started to shuffle the other side of the join as well.
    """
    return materialised(rows) if exceeds_broadcast_threshold(rows) else rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
