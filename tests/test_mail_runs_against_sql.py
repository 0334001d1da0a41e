"""Runs on the sample mail match the creditors' reference SQL on a ledger parsed in plain Python."""

import csv
import io
import zipfile
import zlib

import duckdb
import pyarrow.parquet as pq

from duetally.defaults import ARCHIVE_PASSWORD
from duetally.plans import builder_sql, notary_sql, raw_runs
from duetally.plans.debtor_lists_sql import BLOCKLIST_UNION
from duetally.plans.notary_files_sql import NOTARY_EXTRACT
from duetally.sources.tables import SCHEMAS
from tests.support import make_arrow_table, to_multiset, sorted_tuples
from tests.test_mailbox import named, read_ledger


def stated(sql: str, input_dir: str, **overrides: list[dict]) -> list[dict]:
    """Run the SQL in DuckDB on the tables in `input_dir`, replacing any named in `overrides`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS.keys() - overrides.keys():
            conn.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
        for name, rows in overrides.items():
            conn.register(name, make_arrow_table(name, rows))
        result = conn.execute(sql)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def list_files_newest_first(input_dir: str, table: str, pattern: str) -> list[dict]:
    files = named(pq.read_table(f"{input_dir}/{table}.parquet").to_pylist(), pattern)
    return sorted(files, key=lambda file: (file["received_at"], file["attachment_id"]))[
        ::-1
    ]


def read_raw_records(file: dict) -> list[str]:
    """Return one string per record in a notary archive's data file, or [] if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        names = {name.lower(): name for name in reversed(archive.namelist())}
        candidates = [name for name in names if name.endswith((".txt", ".csv"))]
        selected = min(
            candidates,
            key=lambda name: (name.endswith(".csv"), "cartorio" not in name, name),
        )
        text = archive.read(names[selected], ARCHIVE_PASSWORD.encode()).decode(
            "utf-8-sig"
        )
    except (zipfile.BadZipFile, zlib.error, RuntimeError, ValueError):
        return []
    lines = text.replace("\r\n", "\n").split("\n")
    if "Protocolo" in lines[0] and ";" not in lines[0]:
        return lines
    records = filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";"))
    return [
        ";".join('"' + field.replace('"', '""') + '"' for field in row)
        for row in records
    ]


def test_builder_mail_run_matches_sql(spark, small):
    ledger = [
        record
        for file in list_files_newest_first(small, "mail_files", r"base_.*\.(zip|csv)")
        for record in read_ledger(file)[1]
    ]
    actions_sql = f"""
        SELECT parcela, 'inclusao', cpfcnpj_cliente, vencimento, valor
        FROM ({builder_sql.BUILDER_ADDITIONS})
        UNION ALL SELECT numero_doc, 'baixa', cpfcnpj_cliente, dt_vencimento, valor_parcela
        FROM ({builder_sql.BUILDER_SETTLEMENTS})
    """
    blocked = stated(BLOCKLIST_UNION, small)
    expected = stated(actions_sql, small, builder_ledger=ledger, blocked_docs=blocked)
    df = raw_runs.builder_mail_run(spark, small)
    actual = sorted_tuples(
        df, "chave", "acao", "cpfcnpj_cliente", "vencimento", "valor"
    )
    assert actual and to_multiset(actual) == to_multiset(
        row.values() for row in expected
    )


def test_notary_mail_run_matches_sql(spark, small):
    files = list_files_newest_first(small, "notary_mail", r"cobranca_.*\.zip")
    lines = [
        {
            "file_id": rank,
            "line_no": line_no,
            "subject": file["subject"],
            "line_text": record,
        }
        for rank, file in enumerate(files)
        for line_no, record in enumerate(read_raw_records(file), 1)
    ]
    ledger, latest_file_by_sender = [], {}
    for row in stated(
        f"{NOTARY_EXTRACT} ORDER BY file_id, line_no", small, notary_lines=lines
    ):
        sender = files[row["file_id"]]["sender"].strip().lower()
        if latest_file_by_sender.setdefault(sender, row["file_id"]) == row["file_id"]:
            ledger.append(row | {"dataextracao": str(row["dataextracao"])})
    actions_sql = f"""
        SELECT 'inclusao', parcela, campanha, cpfcnpj_cliente, vencimento, valor,
            NULL AS dt_pagamento, NULL AS valor_recebido
        FROM ({notary_sql.NOTARY_ADDITIONS})
        UNION ALL SELECT 'codevedor', chave, NULL, cpfcnpj, dtanuencia, custas, NULL, NULL
        FROM ({notary_sql.NOTARY_CODEBTORS})
        UNION ALL SELECT if(motivo IS NULL, 'baixa', 'checagem'), numero_doc, NULL,
            cpfcnpj_cliente, dt_vencimento, valor_parcela, dt_pagamento, valor_recebido
        FROM ({notary_sql.NOTARY_SETTLEMENTS})
    """
    expected = stated(actions_sql, small, notary_ledger=ledger)
    actual = raw_runs.notary_mail_run(spark, small).collect()
    assert actual and to_multiset(actual) == to_multiset(
        row.values() for row in expected
    )
