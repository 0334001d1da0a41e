"""Test that each drop folder ledger is reconciled independently and exactly once (synthetic data)."""

import os
import random
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from duetally.errors import MissingInputError
from duetally.plans import builder_sql
from duetally.plans.debtor_lists_sql import portfolio_sql
from duetally.sinks.versions import VersionedFolder
from duetally.sources import large_csv
from duetally.streaming.drop_folder import OUTCOMES, stream_folder_run
from duetally.streaming.feeds import FolderFeed
from tests.support import (
    to_multiset,
    read_csv_rows,
    csv_text,
    read_manifests,
    settings,
    sorted_tuples,
    write_file,
    write_inputs,
    zipped,
)
from tests.test_mail_runs_against_sql import list_files_newest_first, stated
from tests.test_mailbox import read_ledger

RECORD_OUTCOMES_SQL = f"""
SELECT row_id, chave, CASE WHEN motivo IS NOT NULL THEN 'rejected'
        WHEN chave IN (SELECT parcela FROM ({builder_sql.BUILDER_ADDITIONS})) THEN 'added'
        WHEN chave IN (SELECT numero_doc FROM ({builder_sql.BUILDER_SETTLEMENTS})) THEN 'settled'
        ELSE 'no_action' END AS outcome,
    motivo, {portfolio_sql(1, "11")} AS added, {portfolio_sql(1)} AS settled, due, money
FROM ({builder_sql.VALIDATED_ROWS})
"""

HEADER = "CPF/CNPJ;Numero Contrato;Parcela;Vencimento;Valor;Status;Tipo\n"


def expected_outcomes(data_dir: str) -> list[tuple]:
    """Parse each valid ledger attachment in plain Python and run the builder SQL on it separately."""
    expected = []
    for file in list_files_newest_first(data_dir, "mail_files", r"base_.*\.(zip|csv)"):
        ledger = read_ledger(file)[1]
        for row in (
            stated(RECORD_OUTCOMES_SQL, data_dir, builder_ledger=ledger)
            if ledger
            else []
        ):
            columns = (
                "row_id",
                "chave",
                "outcome",
                "motivo",
                row["outcome"],
                "due",
                "money",
            )
            expected.append((file["attachment_id"], *map(row.get, columns)))
    return expected


def committed_folders(table_dir) -> list:
    return [table_dir / manifest["folder"] for manifest in read_manifests(table_dir)]


def test_processes_files_exactly_once_across_restarts_and_crash(
    spark, tiny, tmp_path, monkeypatch
):
    files = pq.read_table(f"{tiny}/mail_files.parquet").to_pylist()
    stream_dir = tmp_path / "out/streams/folder_run"

    def write_batch_and_run(batch_index: int):
        for file in files[batch_index::3]:
            path = tmp_path / f"drop/{file['attachment_id']}/{file['file_name']}"
            write_file(path, file["content"] or b"")
            os.utime(path, (0, 2 * 10**9 - batch_index * 10**8))
        options = {"id_pattern": r"/(\d+)/[^/]+$", "output_dir": tmp_path / "out"}
        return stream_folder_run(spark, tiny, f"{tmp_path}/drop", **options)

    def fail_before_imports_commit(
        folder, version, commit=VersionedFolder.commit, **metadata
    ):
        if folder.root.endswith(("imports", "rejected")):
            raise OSError("the machine is gone")
        commit(folder, version, **metadata)

    write_batch_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(VersionedFolder, "commit", fail_before_imports_commit)
        write_batch_and_run(1)
    rows = write_batch_and_run(2).collect()
    expected = expected_outcomes(tiny)
    assert to_multiset(rows) == to_multiset(expected)

    outcome_counts = Counter(row.outcome for row in rows)
    batch_metrics = [
        manifest["metrics"] for manifest in read_manifests(stream_dir / "imports")
    ]
    assert len(batch_metrics) == 3 and outcome_counts["added"]
    for outcome in OUTCOMES:
        assert (
            sum(batch[f"outcome={outcome}"] for batch in batch_metrics)
            == outcome_counts[outcome]
        )
    records = [
        record
        for folder in committed_folders(stream_dir / "imports")
        for record in read_csv_rows(folder / "additions")
    ]
    added_keys = [row.chave for row in rows if row.outcome == "added"]
    assert sorted(record["PARCELA"] for record in records) == sorted(added_keys)


def test_reconciles_files_independently_and_quarantines_invalid_files(spark, tmp_path):
    person_cpf = "11111111111"
    company_cnpj = "22222222000122"
    inputs = write_inputs(
        tmp_path,
        agency_titles=[{"parcela": "9-01", "status_titulo": "ABERTO"}],
        court_cases=[
            {
                "grupo_empresarial": "CONSTRUTORA",
                "numero_cnj": "1",
                "cpf_cnpj": company_cnpj,
            }
        ],
        blocked_docs=[{"documento": "333"}],
    )
    recent_line = f"{person_cpf};1;02;30/10/2025;20;EM ABERTO;ITBI\n"
    ledger_csv = (
        f"{HEADER}{person_cpf};1;01;01/01/2025;10;EM ABERTO;ITBI\n{recent_line}{recent_line}"
        f"{company_cnpj};9;01;01/01/2025;30;BAIXADO;ITBI\n"
        f"{company_cnpj};9;02;01/01/2025;40;EM ABERTO;ITBI\n"
        "333;3;01;01/01/2025;50;EM ABERTO;ITBI\nnan;4;01;;60;EM ABERTO;ITBI\n"
    )
    for name, content in {
        "a b+%41/BASE_1.CSV": ledger_csv,
        "base_2.zip": zipped({"l.csv": HEADER + recent_line}),
        "a b+%41/base_3.csv": "",
        "base_4.zip": zipped({"l.csv": ledger_csv})[:-30],
        "base_5.csv": "Parcela;Valor\n01;10\n",
        "notes_6.csv": ledger_csv,
        "_base_7.csv": ledger_csv,
    }.items():
        write_file(tmp_path / "drop" / name, content)

    result_df = stream_folder_run(
        spark, inputs, min_bytes=1, id_pattern=r"_(\d)\.", output_dir=tmp_path
    )
    assert sorted_tuples(result_df.drop("vencimento")) == [
        (1, 1, "1-01", "added", None, "extrajudicial", Decimal(10)),
        (1, 2, "1-02", "added", None, "extrajudicial", Decimal(20)),
        (1, 3, "1-02", "rejected", "CHAVE_DUPLICADA", None, Decimal(20)),
        (1, 4, "9-01", "settled", None, "judicial", Decimal(30)),
        (1, 5, "9-02", "added", None, "extrajudicial", Decimal(40)),
        (1, 6, "3-01", "no_action", None, None, Decimal(50)),
        (
            1,
            7,
            "4-01",
            "rejected",
            "VENCIMENTO_INVALIDO;CPF/CNPJ nulo ou vazio;",
            None,
            60,
        ),
        (2, 1, "1-02", "no_action", None, None, Decimal(20)),
    ]
    stream_dir = tmp_path / "streams/folder_run"
    (quarantine_dir,), (imports_dir,) = committed_folders(
        stream_dir / "refused"
    ), committed_folders(stream_dir / "imports")
    assert sorted_tuples(
        spark.read.parquet(str(quarantine_dir)), "file_name", "verdict"
    ) == [
        ("base_3.csv", "too_small"),
        ("base_4.zip", "unreadable"),
        ("base_5.csv", "missing_columns"),
    ]
    (settlement,) = read_csv_rows(imports_dir / "settlements/lote=judicial")
    assert (settlement["NUMERO DOC"], settlement["VALOR DA PARCELA"]) == (
        "9-01",
        "30,00",
    )
    counts = read_manifests(stream_dir / "imports")[0]["metrics"]
    assert (counts["files_ok"], counts["files_too_small"], counts["outcome=added"]) == (
        2,
        1,
        3,
    )


def test_oversized_files_are_split_or_quarantined(spark, tmp_path, monkeypatch):
    columns = HEADER.strip().split(";")
    record_numbers = range(1, 201)
    titles = [
        ["11111111111", n % 150, "01", "01/01/2025", n, "EM ABERTO", "ITBI"]
        for n in record_numbers
    ]
    multiline_csv = csv_text(
        [[*columns, "Nota"], *[[*title, 'a "b";\r\nc\n\n'] for title in titles]]
    )
    for name, content in {
        "a b+%41/[x]{y}/BASE_1.CSV": "\N{BYTE ORDER MARK}" + multiline_csv,
        "é/base_2.csv": csv_text(record[::-1] for record in [columns, *titles]),
        "base_3.csv": csv_text([columns, *titles[:3]]),
        "base_4.csv": multiline_csv.encode() + b"Jos\xe9\r\n",
        "base_5.csv": HEADER + '"' + csv_text(titles),
        "base_6.csv": csv_text(titles),
        "base_7.csv": "\n" * 5000,
        "base_8.zip": zipped(
            {"l.csv": multiline_csv, "padding": random.Random(0).randbytes(5000)}
        ),
    }.items():
        write_file(tmp_path / "drop" / name, content)

    # Lower Spark's size limits so that only base_3.csv is small enough to load whole.
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 4000)
    limits = {
        "spark.sql.sources.binaryFile.maxLength": "4000",
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.maxPartitionNum": "6",
    }
    options = {"min_bytes": 1, "id_pattern": r"_(\d)\.", "output_dir": tmp_path}
    with settings(spark, limits):
        result_df = stream_folder_run(spark, write_inputs(tmp_path), **options)
    assert sorted_tuples(
        result_df, "attachment_id", "record_no", "chave", "outcome", "valor"
    ) == [
        (file_id, n, f"{n % 150}-01", "added" if n <= 150 else "rejected", n)
        for file_id, file_record_numbers in {
            1: record_numbers,
            2: record_numbers,
            3: record_numbers[:3],
        }.items()
        for n in file_record_numbers
    ]
    (quarantine_dir,) = committed_folders(tmp_path / "streams/folder_run/refused")
    assert sorted_tuples(
        spark.read.parquet(str(quarantine_dir)), "attachment_id", "verdict", "content"
    ) == [
        (4, "unreadable", None),
        (5, "unreadable", None),
        (6, "missing_columns", None),
        (7, "missing_columns", None),
        (8, "unreadable", None),
    ]


def test_missing_folder_fails_fast(spark, tiny):
    with pytest.raises(MissingInputError, match="no folder"):
        stream_folder_run(spark, tiny)


def test_many_small_files_are_listed_and_read_with_bounded_task_count(spark, tmp_path):
    sc = spark.sparkContext
    max_tasks = 2 * sc.defaultParallelism + 2
    tracker = sc.statusTracker()
    num_files, batch_sizes = 40 * max_tasks, []
    for file_id in range(num_files):
        write_file(tmp_path / f"drop/{file_id}/base_1.csv", HEADER)

    def get_next_stage_id() -> int:
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    first_stage_id = get_next_stage_id()
    feed = FolderFeed(spark, str(tmp_path), f"{tmp_path}/drop", "base_*", "count")
    feed.drain(
        feed.rows, lambda batch_id, batch_df: batch_sizes.append(batch_df.count())
    )
    stages = filter(
        None, map(tracker.getStageInfo, range(first_stage_id, get_next_stage_id()))
    )
    assert batch_sizes == [num_files]
    assert 1 < max(stage.numTasks for stage in stages) <= max_tasks
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
