"""Stage output handling: storage, exports, metrics and data quality checks."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from duetally.errors import CheckFailedError
from duetally.operators.joins import flag_matches
from duetally.operators.overlap import count_keys_by_side
from duetally.operators.summaries import alias_columns
from duetally.session import run_concurrently
from duetally.sinks.buckets import read_bucketed_treatment, write_bucketed_treatment
from duetally.sinks.layouts import Layout
from duetally.sinks.versions import Version
from duetally.sinks.writers import read_written_table, write_import_files, write_table

log = logging.getLogger(__name__)

MAX_ERROR_EXAMPLES = 5


class Output:
    """Queues the writes, metrics and checks of one stage and runs them concurrently.

    Without a folder, the stage is only evaluated as input to a downstream stage: its result stays
    a lazy plan, and nothing is cached, written or checked.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        byte_order_mark: bool = False,
        key_buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.byte_order_mark = byte_order_mark
        self.key_buckets = key_buckets
        self.metrics: dict[str, object] = {}
        self.layout: dict[str, object] = {"schema": None}
        self._actions: list[Callable[[], object]] = []
        self._cached: list[DataFrame] = []

    def cached(self, rows: DataFrame) -> DataFrame:
        """Cache a DataFrame for reuse until the stage ends."""
        if self.folder:
            self._cached.append(rows.persist())
        return rows

    def observed(self, rows: DataFrame, /, **counts: Column) -> DataFrame:
        """Attach an Observation that records aggregates as metrics when the rows are written.

        There must be no shuffle between the observation and the write, or task retries would
        double-count.
        """
        if not (self.folder and counts):
            return rows
        observation = Observation()
        self._actions.append(lambda: self.metrics.update(observation.get))
        return rows.observe(observation, *alias_columns(counts))

    def store(
        self, rows: DataFrame, split_by: str | None = None, **counts: Column
    ) -> DataFrame:
        """Write the stage's result as Parquet, partitioned by split_by, and read it back.

        `counts` are aggregates computed during the write and recorded as metrics.
        """
        if not self.folder:
            return rows
        write_table(self.observed(rows, **counts), f"{self.folder}/rows", split_by)
        self.layout = {"schema": rows.schema.toDDL()}
        return _rows_in(self.spark, self.folder, self.layout)

    def store_by_key(self, rows: DataFrame, **counts: Column) -> DataFrame:
        """Store cleaning results, bucketed if configured. Accepted rows must be unique by key."""
        if not self.key_buckets:
            return self.store(rows, "outcome", **counts)
        write_bucketed_treatment(rows, f"{self.folder}/rows", self.key_buckets)
        self.layout = {
            "schema": rows.schema.toNullable().toDDL(),
            "buckets": self.key_buckets,
        }
        stored = _rows_in(self.spark, self.folder, self.layout)
        self.record(stored, **counts)
        return stored

    def table(self, name: str, rows: DataFrame) -> None:
        """Write an additional Parquet table alongside the result."""
        self._actions.append(lambda: write_table(rows, f"{self.folder}/{name}"))

    def export(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout | None = None,
        split_by: str | None = None,
    ) -> None:
        """Write import files, with all columns by default, optionally partitioned by split_by."""
        path = f"{self.folder}/{name}"
        write_bom = self.byte_order_mark
        self._actions.append(
            partial(write_import_files, rows, path, layout, split_by, write_bom)
        )

    def record(self, rows: DataFrame, /, **aggregates: Column) -> None:
        """Compute aggregates over any DataFrame in one separate pass and record them as metrics."""

        def collect_metrics() -> None:
            self.metrics.update(rows.agg(*alias_columns(aggregates)).first().asDict())

        self._actions.append(collect_metrics)

    def require_none(self, violations: DataFrame, message: str) -> None:
        """Fail the stage if there are violations, showing sample values from their first column."""
        self._actions.append(lambda: _assert_no_violations(violations, message))

    def require_keys(
        self,
        keys: DataFrame,
        within: Mapping[str, DataFrame] | None = None,
        outside: Mapping[str, DataFrame] | None = None,
        unique: bool = False,
    ) -> None:
        """Fail the stage unless every key is in all `within` tables and in no `outside` table.

        All tables have a single column, and both mappings are keyed by error message. The tables
        are compared in one shuffle. If none has duplicate keys, set `unique` to use joins instead,
        which avoids shuffling bucketed tables.
        """
        within, outside = within or {}, outside or {}
        failure_conditions = {
            message: f"NOT boolean(`{message}`)" for message in within
        }
        failure_conditions |= {message: f"boolean(`{message}`)" for message in outside}

        def check_keys() -> None:
            if unique:
                key_matches = keys.toDF("key")
                for message, table in {**within, **outside}.items():
                    key_matches = flag_matches(
                        key_matches, table.toDF("key"), message, "key", unique=True
                    )
            else:
                key_matches = count_keys_by_side(
                    {"ours": keys, **within, **outside}
                ).filter("ours > 0")
            if not key_matches.filter(
                " OR ".join(failure_conditions.values())
            ).isEmpty():
                for message, condition in failure_conditions.items():
                    _assert_no_violations(key_matches.filter(condition), message)

        self._actions.append(check_keys)

    def expect_rows(self, rows: DataFrame, message: str) -> None:
        """Report an error, without failing the stage, if there are no rows."""

        def check_not_empty() -> None:
            if rows.isEmpty():
                self.report(message)

        self._actions.append(check_not_empty)

    def report(self, message: str) -> None:
        """Log an error and add it to the stage's metrics."""
        log.error(message)
        self.metrics.setdefault("errors", []).append(message)

    def finish(self) -> None:
        """Run all actions queued since the last call."""
        actions, self._actions = self._actions, []
        run_concurrently(self.spark, actions)

    def release(self) -> None:
        """Unpersist the DataFrames that the stage cached."""
        for rows in reversed(self._cached):
            rows.unpersist()


def read_stage_result(spark: SparkSession, version: Version) -> DataFrame:
    """Read a stage's stored result from a committed version."""
    return _rows_in(spark, version.folder, version.facts)


def _rows_in(spark: SparkSession, folder: str, layout: Mapping) -> DataFrame:
    if num_buckets := layout.get("buckets"):
        return read_bucketed_treatment(
            spark, f"{folder}/rows", layout["schema"], num_buckets
        )
    return read_written_table(spark, f"{folder}/rows", layout["schema"])


def _assert_no_violations(violations: DataFrame, message: str) -> None:
    column = violations.columns[0]
    if examples := violations.select(column).orderBy(column).take(MAX_ERROR_EXAMPLES):
        raise CheckFailedError(
            f"{message}: {', '.join(str(row[0]) for row in examples)}"
        )
