"""Streaming results do not depend on batch boundaries, arrival order, repeats or restarts."""

import random
import shutil
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from duetally.errors import MissingInputError
from duetally.sinks.versions import VersionedFolder
from duetally.streaming import drops, mail, payments, quarantine
from duetally.streaming.tables import AppendTable, DeduplicationStore, MergedTable
from tests.support import to_multiset, make_df, read_manifests, settings, sorted_tuples

FEEDS = {
    drops.stream_drop_treat: "builder_drops",
    drops.stream_run_metrics: "builder_drops",
    drops.stream_new_titles: "builder_drops",
    quarantine.stream_late_quarantine: "builder_drops",
    drops.stream_first_arrival: "builder_drops",
    drops.stream_ledger_upsert: "builder_drops",
    payments.stream_payment_matches: "realty_payments",
    mail.stream_mail_ingest: "mail_files",
}

# These jobs report repeated lines, so the repeats that a test adds are part of their result.
STREAMS_COUNTING_DUPLICATES = (
    drops.stream_run_metrics,
    quarantine.stream_late_quarantine,
)


def undo_commits_of_second_batch(folder, stop: str) -> None:
    """Leave the logs of a stream into Spark's file sink as a crash around its commit would."""
    for log in ["checkpoint/commits", "titles/_spark_metadata"][
        : 1 + (stop == "before_commit")
    ]:
        (folder / log / "1").unlink()
        (folder / log / ".1.crc").unlink()


@pytest.mark.parametrize("job", FEEDS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("stop", ["before_commit", "after_commit"])
def test_shuffled_files_and_a_crash_give_the_result_of_one_batch(
    spark, tiny, tmp_path, monkeypatch, job, stop
):
    table = pq.read_table(f"{tiny}/{FEEDS[job]}.parquet")
    order = list(range(len(table)))
    if job is not mail.stream_mail_ingest:
        order += order[::3]
    random.Random(stop).shuffle(order)
    landing = tmp_path / f"in/{FEEDS[job]}.parquet"
    landing.mkdir(parents=True)
    shutil.copyfile(
        f"{tiny}/agency_titles.parquet", tmp_path / "in/agency_titles.parquet"
    )

    def land(part):
        pq.write_table(table.take(order[part::3]), landing / f"{part}.parquet")

    def run():
        return job(
            spark, str(tmp_path / "in"), output_dir=tmp_path / "out", files_per_batch=1
        )

    def crash_in_second_batch(
        versions, version, commit=VersionedFolder.commit, **facts
    ):
        if version.number == 0 or stop == "after_commit":
            commit(versions, version, **facts)
        if version.number == 1:
            raise OSError("the machine is gone")

    land(0)
    land(1)
    if job is drops.stream_new_titles:
        run()
        undo_commits_of_second_batch(tmp_path / "out/streams/new_titles", stop)
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="gone"
        ):
            patch.setattr(VersionedFolder, "commit", crash_in_second_batch)
            run()
    land(2)
    in_one_batch = job(
        spark, str(tmp_path / "in") if job in STREAMS_COUNTING_DUPLICATES else tiny
    )
    assert to_multiset(run().collect()) == to_multiset(in_one_batch.collect())


def test_a_merged_table_compacts_and_ignores_replays(spark, tmp_path):
    def add_up(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    def batch(number):
        return make_df(
            spark, "k string, n long", [("all", 1), ("all", 1), (f"only {number}", 1)]
        )

    def opened():
        return MergedTable(spark, str(tmp_path), batch(0).schema, add_up, fan_in=2)

    assert sorted_tuples(opened().read()) == []
    for number in [0, 1, 1, 2, 3, 3, 4, 5, 6]:
        opened().upsert(number, batch(number))
    assert sorted_tuples(opened().read()) == [
        ("all", 14),
        *[(f"only {n}", 1) for n in range(7)],
    ]
    assert [manifest["since"] for manifest in read_manifests(tmp_path)] == [
        0,
        0,
        2,
        0,
        4,
        4,
        6,
    ]


def test_after_fifty_batches_an_old_repeat_reads_only_its_own_day(
    spark, tmp_path, monkeypatch
):
    def batch(*ids):
        rows = [
            (n, datetime(2025, 1, 1) + timedelta(days=n % 100), "wide") for n in ids
        ]
        return make_df(spark, "id long, at timestamp_ntz, note string", rows)

    def opened():
        return DeduplicationStore(spark, str(tmp_path), batch().schema, "at", ["id"])

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        for number in range(50):
            with opened().admitted(number, batch(number)):
                pass
    read = []

    def spy(table, folders, rows_in=AppendTable._rows_in):
        read.extend(folder.rpartition("/")[2] for folder in folders)
        return rows_in(table, folders)

    monkeypatch.setattr(AppendTable, "_rows_in", spy)
    for replay in range(2):
        with opened().admitted(50, batch(3, 103, 50, 50)) as fresh:
            assert sorted_tuples(fresh, "id") == [(50,), (103,)], replay
    assert read == ["day=2025-01-04"] * 2
    assert opened().read().columns == ["id", "_day"]


def test_an_append_table_stays_a_few_pieces(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema, fan_in=3)
    for number in range(10):
        table.append(number, spark.range(number, number + 1, numPartitions=1))
    assert sorted_tuples(table.read()) == [(number,) for number in range(10)]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_a_stream_on_a_missing_table_fails_instead_of_waiting(spark, tmp_path):
    with pytest.raises(MissingInputError):
        drops.stream_drop_treat(spark, str(tmp_path))
