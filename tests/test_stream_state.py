"""Tests for bounded streaming state and persisted metrics, using hand-computed expectations."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, year

from duetally.streaming import drops
from duetally.streaming.metrics import BatchCounts, ProgressLog
from duetally.streaming.quarantine import stream_late_quarantine
from tests.support import (
    make_arrow_table,
    make_df,
    read_manifests,
    settings,
    sorted_tuples,
    write_inputs,
)


def line(row_id: int, snapshot_date: str, received_at: str, **overrides) -> dict:
    return {
        "row_id": row_id,
        "data_base": date.fromisoformat(snapshot_date),
        "received_at": datetime.fromisoformat(received_at),
        "filial": "north",
        "numero_contrato": "1",
        "parcela": "01",
        "cpfcnpj_cliente": "111",
        "vencimento": "01/01/2025",
        "valor": "10",
        "status_titulo": "EM ABERTO",
    } | overrides


@pytest.fixture
def land(spark, tmp_path):
    """Yield a helper that writes records to a new source file and resumes a job from its checkpoint."""
    landing_dir = tmp_path / "in/builder_drops.parquet"
    landing_dir.mkdir(parents=True)

    def write_file_and_run(job, *records, **options):
        file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table("builder_drops", records), landing_dir / file_name
        )
        return job(spark, str(landing_dir.parent), output_dir=tmp_path, **options)

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield write_file_and_run


def test_late_quarantine_evicts_expired_state_without_losing_records(
    spark, tmp_path, land
):
    def get_state_row_count() -> int:
        progress_df = ProgressLog(
            spark, f"{tmp_path}/streams/late_quarantine/progress"
        ).read()
        return sorted_tuples(progress_df, "batch_id", "state_rows")[-1][1]

    land(
        stream_late_quarantine,
        line(1, "2025-03-01", "2025-03-01"),
        line(
            2,
            "2025-03-01",
            "2025-03-08 00:00",
            valor="R$ 10,00",
            status_titulo=" em aberto",
        ),
        line(3, "2099-01-01", "2025-03-08 00:00", valor="?"),
    )
    assert get_state_row_count() == 2
    land(
        stream_late_quarantine,
        line(4, "2025-03-01", "2025-03-08 23:59"),
        line(5, "2025-03-01", "2025-03-08 23:59", valor="11"),
        *[line(6, "2025-03-01", "2025-03-09 00:00", aging="kept as sent")] * 2,
        line(7, "2099-01-01", "2025-06-01", valor=None),
    )
    assert get_state_row_count() == 1
    result_df = land(
        stream_late_quarantine,
        line(8, "2025-03-01", "2025-03-02", valor="11"),
        *[line(9, "2025-03-01", "2025-03-02", valor="12")] * 2,
    )
    assert sorted_tuples(result_df, year("data_base"), "late", "valor") == [
        *[(2025, False, amount) for amount in (10, 11, 12)],
        *[(2025, True, 10)] * 2,
        (2099, False, None),
    ]
    late_dir = tmp_path / "streams/late_quarantine/late"
    quarantined_df = spark.read.parquet(
        *[str(late_dir / manifest["folder"]) for manifest in read_manifests(late_dir)]
    )
    assert (
        sorted_tuples(quarantined_df, "row_id", "valor", "aging")
        == [(6, "10", "kept as sent")] * 2
    )


def test_metrics_accumulate_across_restarts_and_match_output_tables(
    spark, tmp_path, land
):
    day = "2025-03-01"
    valid = line(1, day, day)
    invalid = line(2, day, day, vencimento=" ", cpfcnpj_cliente="none")
    land(
        drops.stream_drop_treat,
        valid,
        valid,
        invalid,
        line(3, day, day, filial="south"),
    )
    resent = line(4, day, "2025-04-01"), line(5, day, "2025-04-01", vencimento=None)
    assert sorted_tuples(
        land(drops.stream_run_metrics, valid, invalid, invalid, *resent).drop(
            "data_base"
        )
    ) == [
        ("north", 8, 4, 2, 2, 2, 1, 25.0),
        ("south", 1, 0, 0, 1, 0, 0, 100.0),
    ]
    result_df = drops.stream_drop_treat(spark, f"{tmp_path}/in", output_dir=tmp_path)
    assert sorted_tuples(result_df.groupBy(isnull("motivo")).count()) == [
        (False, 2),
        (True, 3),
    ]
    progress_df = ProgressLog(spark, f"{tmp_path}/streams/drop_treat/progress").read()
    assert sorted_tuples(progress_df, "batch_id", "counts.rows_in") == [(0, 4), (1, 5)]


def test_file_sink_stream_logs_observed_metrics(spark, tmp_path, land):
    day = "2025-03-01"
    agency_dir = write_inputs(tmp_path / "a", agency_titles=[{"parcela": "1-01"}])
    tables = {
        "agency_titles": spark.read.parquet(f"{agency_dir}/agency_titles.parquet")
    }
    new_record = line(2, day, day, parcela="02")
    land(
        drops.stream_new_titles,
        line(1, day, day),
        new_record,
        new_record,
        tables=tables,
    )
    result_df = land(
        drops.stream_new_titles,
        new_record,
        line(3, day, day, parcela="02"),
        tables=tables,
    )
    assert sorted_tuples(result_df, "row_id", "chave") == [(2, "1-02"), (3, "1-02")]
    progress_df = ProgressLog(spark, f"{tmp_path}/streams/new_titles/progress").read()
    assert sorted_tuples(
        progress_df.filter("seconds > 0"), "batch_id", "state_rows", "counts"
    ) == [
        (0, 1, {"rows_in": 3, "rows_lacking": 2, "rows_out": 1}),
        (1, 2, {"rows_in": 2, "rows_lacking": 2, "rows_out": 1}),
    ]


def test_batch_counts_exclude_failed_and_replayed_batches(spark, tmp_path):
    batch_df = make_df(spark, "desk string, n long", [("a", 1), ("a", 2), (None, 5)])

    def open_batch_counts() -> BatchCounts:
        return BatchCounts(
            str(tmp_path), batch_df, ["desk"], lines=count("*"), n=F.sum("n")
        )

    for batch_id in (0, 1, 1):
        with open_batch_counts().counting(batch_id, batch_df):
            pass
    with pytest.raises(OSError), open_batch_counts().counting(2, batch_df):
        raise OSError
    assert sorted_tuples(open_batch_counts().totals()) == [("a", 4, 6), (None, 2, 10)]
    assert open_batch_counts().batches().columns == [
        "batch_id",
        "seconds",
        "desk",
        "lines",
        "n",
    ]
