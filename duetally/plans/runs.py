"""Pipeline orchestration: process one day's inputs and publish each stage to an output folder."""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cache, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, when

from duetally import defaults
from duetally.errors import MissingInputError, StageFailedError, require_choice
from duetally.functions.money import MONEY_TOTAL_TYPE, total
from duetally.operators.columns import select_existing_columns
from duetally.operators.summaries import labelled
from duetally.plans.outputs import Output, read_stage_result
from duetally.plans.policy import STANDARD_POLICY, Policy
from duetally.session import (
    PLAN_SETTINGS,
    borrowed_settings,
    run_concurrently,
    materialised,
    create_scratch_folder,
)
from duetally.sinks.versions import Version, VersionedFolder
from duetally.sources.tables import conform_to_schema, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A named pipeline stage with its output folder, build function and summary amount column."""

    name: str
    folder: str
    build: Callable[["Run", Output], DataFrame]
    amount: str | None = None


def stage(
    name: str, folder: str, amount: str | None = None
) -> Callable[[Callable], Stage]:
    """Return a decorator that wraps a function taking (run, out) in a Stage."""
    return lambda build: Stage(name, folder, build, amount)


def published(spark: SparkSession, output_dir: str, *stages: Stage) -> DataFrame:
    """Read the latest published result across the given stages, by run date then commit time."""
    candidates = (
        VersionedFolder(spark, f"{output_dir}/{s.folder}").latest() for s in stages
    )
    if not (versions := list(filter(None, candidates))):
        raise MissingInputError(f"{output_dir} holds no output of {stages[-1].name}")
    latest = max(
        versions, key=lambda v: (v.facts["run_day"], v.facts.get("committed_at", ""))
    )
    return read_stage_result(spark, latest)


@cache
def _default_run_date() -> date:
    log.warning(
        "no run_day was given; days overdue are counted from %s", defaults.RUN_DAY
    )
    return defaults.RUN_DAY


class Run:
    """Shared context for a set of stages: inputs, run date and output folder.

    Every job takes these keyword arguments:

    output_dir: where to publish; defaults to a new folder under spark.checkpoint.dir.
    run_day: the as-of date used to calculate days overdue and to date returns.
    run_id: identifies the run. Restarting with the same id skips already committed stages.
    reuse_outputs: read stages that are not run from their latest published version instead of
        recomputing them from the inputs.
    tables: DataFrames or stages that override tables in the input folder.
    policy: the business settings; defaults to the standard policy.
    byte_order_mark: write a byte order mark (BOM) at the start of every CSV file.
    multiline: set to False to save a scan, but only if no CSV input field contains a line break.
    key_buckets: number of buckets for the cleaned builder and realty ledgers, by title key.
        Bucketing costs one shuffle per ledger and avoids one in every later join on the key.
        Spark uses the buckets if there are at least as many as shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        run_day: date | None = None,
        run_id: str | None = None,
        reuse_outputs: bool = False,
        tables: Mapping[str, DataFrame | Stage] | None = None,
        policy: Policy = STANDARD_POLICY,
        byte_order_mark: bool = False,
        multiline: bool = True,
        key_buckets: int | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.output_dir = str(output_dir or create_scratch_folder(spark))
        self.day = run_day or _default_run_date()
        self.policy = policy
        self.id = run_id or uuid.uuid4().hex
        self.reuse_outputs = reuse_outputs
        self.tables = dict(tables or {})
        self.multiline = multiline
        self._byte_order_mark = byte_order_mark
        self._key_buckets = key_buckets
        self._stored: dict[str, DataFrame] = {}
        self._planned: dict[str, DataFrame] = {}

    def delivered(self, name: str) -> DataFrame:
        """Return an input table with only its source columns."""
        if name not in self.tables:
            self.tables[name] = read_table(
                self.spark, self.data_dir, name, self.multiline
            )
        table = self.tables[name]
        return self.rows(table) if isinstance(table, Stage) else table

    def table(self, name: str, needs: Sequence[str] = ()) -> DataFrame:
        """Conform an input table to its schema. Fail if a required or `needs` column is missing."""
        return conform_to_schema(self.delivered(name), name, needs)

    def rows(self, stage: Stage) -> DataFrame:
        """Return a stage's stored result, falling back to a lazy plan that publishes nothing."""
        if (df := (self._planned | self._stored).get(stage.folder)) is not None:
            return df
        version = self.latest(stage.folder)
        if version and (self.reuse_outputs or self._is_own(version)):
            log.info(
                "reading %s, published for %s", version.folder, version.facts["run_day"]
            )
            df = self._stored[stage.folder] = read_stage_result(self.spark, version)
        else:
            df = self._planned[stage.folder] = stage.build(self, Output(self.spark))
        return df

    @contextmanager
    def holding(self, stage_columns: Mapping[Stage, Sequence[str]]) -> Iterator[None]:
        """Materialise the given columns of unpublished stages as scratch tables for this context.

        Lazy plans are recomputed on every use, so use this for results that several steps read.
        """
        plans = {
            stage.folder: select_existing_columns(
                self.rows(stage), *stage_columns[stage]
            )
            for stage in stage_columns
        }
        pending = [folder for folder in plans if folder not in self._stored]
        with borrowed_settings(self.spark, PLAN_SETTINGS):
            dfs = run_concurrently(
                self.spark, [partial(materialised, plans[f]) for f in pending]
            )
        self._stored.update(zip(pending, dfs))
        try:
            yield
        finally:
            for folder in pending:
                del self._stored[folder]
                self._planned.clear()

    def publish(self, stage: Stage) -> DataFrame:
        """Run a stage with all its outputs and checks, unless this run has already committed it."""
        self.publish_all([stage])
        return self.rows(stage)

    def publish_all(self, *steps: Iterable[Stage]) -> None:
        """Publish steps sequentially, each reading the stored results of earlier steps.

        Stages within a step are independent and run concurrently. They commit in order, and a
        failure prevents all later stages from committing.
        """
        for stages in steps:
            actions, previous = [], None
            for stage in stages:
                future = Future()
                actions.append(partial(self._publish_in_turn, stage, previous, future))
                previous = future
            run_concurrently(self.spark, actions)

    def _publish_in_turn(
        self, stage: Stage, previous: Future | None, future: Future
    ) -> None:
        """Build a stage, then wait for the previous stage to succeed before committing."""
        wait_for_previous = previous.result if previous else lambda: None
        try:
            version = self.latest(stage.folder)
            if version and self._is_own(version):
                log.info("%s: already published by run %s", stage.name, self.id)
                df = read_stage_result(self.spark, version)
                wait_for_previous()
            else:
                with self.output(stage.folder) as out:
                    df = stage.build(self, out)
                    out.finish()
                    wait_for_previous()
            self._stored[stage.folder] = df
            future.set_result(None)
        except Exception as error:
            future.set_exception(StageFailedError(stage.name, error))
            raise future.exception() from error
        finally:
            future.cancel()

    def output(self, folder: str) -> AbstractContextManager[Output]:
        """Open a new version of an output folder, replacing the current one only on success."""
        return self.writing(self._versions(folder))

    @contextmanager
    def writing(
        self, versions: VersionedFolder, number: int | None = None
    ) -> Iterator[Output]:
        """Yield the Output for a version (the next by default) and commit it on success."""
        version = versions.begin(number)
        metadata = {"run_id": self.id, "run_day": self.day}
        out = Output(
            self.spark, version.folder, self._byte_order_mark, self._key_buckets
        )
        try:
            with borrowed_settings(self.spark, PLAN_SETTINGS):
                yield out
                out.finish()
        except Exception as error:
            versions.abandon(version, **metadata, error=error)
            raise
        finally:
            out.release()
        metrics = dict(sorted(out.metrics.items()))
        now = datetime.now(UTC).isoformat(timespec="microseconds")
        versions.commit(
            version, **metadata, committed_at=now, metrics=metrics, **out.layout
        )
        log.info("published %s %s", version.folder, metrics)

    def latest(self, folder: str) -> Version | None:
        """Return the latest committed version of an output folder, if any."""
        return self._versions(folder).latest()

    def summary(self, stages: Iterable[Stage]) -> DataFrame:
        """Count accepted and rejected (non-null motivo) rows and sum accepted amounts per stage."""
        summaries = {}
        for stage in stages:
            df = self.rows(stage)
            is_accepted = isnull("motivo") if "motivo" in df.columns else lit(True)
            amount = (
                col(stage.amount) if stage.amount else lit(0).cast(MONEY_TOTAL_TYPE)
            )
            summaries[stage.name] = df.agg(
                count_if(is_accepted).alias("rows_out"),
                count_if(~is_accepted).alias("rows_rejected"),
                total(when(is_accepted, amount)).alias("total"),
            )
        return labelled(summaries, "stage")

    def _versions(self, folder: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.output_dir}/{folder}")

    def _is_own(self, version: Version) -> bool:
        return (version.facts["run_id"], version.facts["run_day"]) == (
            self.id,
            str(self.day),
        )


@dataclass(frozen=True)
class DailyRun:
    """A creditor's daily pipeline: extraction stages, downstream steps and stages to summarise."""

    extraction: Sequence[Stage]
    steps: Sequence[Sequence[Stage]]
    reported: Sequence[Stage]

    @property
    def stages(self) -> dict[str, Stage]:
        """All stages keyed by name, in execution order."""
        return {stage.name: stage for stage in chain(self.extraction, *self.steps)}

    def publish(
        self, run: Run, only: str | None = None, skip_extraction: bool = False
    ) -> DataFrame:
        """Publish the stages in order and summarise them.

        `only` names a single stage to run. If `only` or `skip_extraction` is set, skipped stages
        are read from their latest published version.
        """
        if only or skip_extraction:
            run.reuse_outputs = True
        if only:
            require_choice("a stage", only, self.stages)
            run.publish(self.stages[only])
            return run.summary([self.stages[only]])
        run.publish_all(() if skip_extraction else self.extraction, *self.steps)
        return run.summary(self.reported)
