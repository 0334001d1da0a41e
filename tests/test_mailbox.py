"""Test the mail jobs against a plain-Python reference, using sample and malformed attachments."""

import csv
import io
import re
import unicodedata
import zipfile
import zlib
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from duetally.plans import mailbox, stored_archives
from duetally.plans.notary_files import FIELD_NAMES
from duetally.streaming.mail import stream_mail_ingest
from tests.plain import amount
from tests.support import (
    to_multiset,
    read_csv_rows,
    current,
    settings,
    sorted_tuples,
    write_file,
    write_inputs,
    zipped,
)

HEADER_ALIASES = {
    "cpfcnpj_cliente": {"CPF CNPJ", "CPFCNPJ", "CPFCNPJ CLIENTE"},
    "nome_razao_social": {"NOME RAZAO SOCIAL"},
    "numero_contrato": {"NUMERO CONTRATO"},
    "parcela": {"PARCELA"},
    "vencimento": {"VENCIMENTO"},
    "valor": {"VALOR"},
    "status_titulo": {"STATUS", "STATUS TITULO"},
    "tipo_parcela": {"TIPO", "TIPO PARCELA"},
    "empreendimento": {"COLIGADA", "EMPREENDIMENTO"},
}
REQUIRED_COLUMNS = HEADER_ALIASES.keys() - {
    "nome_razao_social",
    "tipo_parcela",
    "empreendimento",
}

# Synthetic attachments, several of them deliberately malformed.
LEDGER_CSV = (
    '\n"Número\nContrato";cpf/cnpj*;CPFCNPJ;parcela;Vencimento;valor;status_titulo\r\n'
    ' 1 ;9;8;"a;""b""\r\nc";x;1,5;s;surplus\n'
    "\n"
    '2;nan\n""\n'
    + "".join(f"{n};{n**9};;{n**7};1/1/2020;{n}.005;\n" for n in range(60))
    + f"3;{'9' * 200_000}"
)
BATCH_CSV = "VALOR;CPFCNPJ CLIENTE\n1,5; 9\n7\n"
EDGE_CASE_FILES = {
    "base_plain.CSV": LEDGER_CSV.encode("utf-8-sig"),
    "BASE_second.zip": zipped(
        {"a.txt": b"\xff", "b.csv": LEDGER_CSV, "c.csv": "CPF\n9\n"}
    ),
    "base_latin.csv": LEDGER_CSV.encode("latin-1"),
    "base_cut.zip": zipped({"b.csv": LEDGER_CSV})[:-9],
    "base_no_csv.zip": zipped({"b.dat": LEDGER_CSV}),
    "base_blank.csv": b"\n" * 600,
    "base_no_rows.csv": b"CPFCNPJ;NUMERO_CONTRATO;PARCELA;VENCIMENTO;VALOR;STATUS"
    + b"\n" * 600,
    "base_null.zip": None,
    "inclusao_1.zip": zipped(
        {"EXTRAJUDICIAL.CSV": BATCH_CSV, "judicial/a.csv": BATCH_CSV, "l.csv": b"\xe3"}
    ),
    "cobranca_1.zip": zipped(
        {"cartorio.csv": "h\n1", "B.txt": 'h\n"1\n2"\n', "c.TXT": "h"}
    ),
    "cobranca_2.zip": zipped({"a.txt": "h", "z_Cartorio.txt": b"\xe3"}),
    "cobranca_3.zip": zipped({}),
    None: b"x",
}


def read_archive_members(file: dict) -> dict[str, bytes]:
    if file["content"] is None:
        return {}
    if not file["file_name"].lower().endswith(".zip"):
        return {file["file_name"]: file["content"]}
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        return {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return {}


def parse_csv(content: bytes) -> list[list[str]] | None:
    csv.field_size_limit(10**6)
    try:
        text = io.StringIO(content.decode("utf-8-sig"), newline="")
    except UnicodeDecodeError:
        return None
    return [record for record in csv.reader(text, delimiter=";") if record] or [[]]


def parse_csv_members(file: dict) -> dict[str, list[list[str]] | None]:
    return {
        n: parse_csv(data)
        for n, data in read_archive_members(file).items()
        if n.lower().endswith(".csv")
    }


def total(records: list[dict]) -> Decimal:
    return sum(amount(record["valor"]) or 0 for record in records)


def read_ledger(file: dict) -> tuple[str, list[dict]]:
    if len(file["content"] or b"") < 500:
        return "too_small", []
    table = next(iter(parse_csv_members(file).values()), None)
    if table is None:
        return "unreadable", []
    ascii_names = [
        unicodedata.normalize("NFD", h).encode("ascii", "ignore").decode()
        for h in table[0]
    ]
    names = [
        " ".join(re.sub("[*/_]", " ", name).upper().split()) for name in ascii_names
    ]
    indices = {
        c: [i for i, name in enumerate(names) if name in HEADER_ALIASES[c]][:1]
        for c in HEADER_ALIASES
    }
    if not all(indices[column] for column in REQUIRED_COLUMNS):
        return "missing_columns", []
    return "ok", [
        {
            c: "".join(record[i] for i in indices[c] if i < len(record)) or None
            for c in HEADER_ALIASES
        }
        for record in table[1:]
    ]


@pytest.fixture(scope="module")
def attachments(small):
    defaults = {
        "sender": " Odd@Example.test",
        "received_at": datetime(2025, 10, 24),
        "subject": None,
    }
    edge_cases = [
        defaults | {"attachment_id": -i, "file_name": name, "content": content}
        for i, (name, content) in enumerate(EDGE_CASE_FILES.items(), 1)
    ]
    return pq.read_table(f"{small}/mail_files.parquet").to_pylist() + edge_cases


@pytest.fixture(scope="module")
def blocked(small):
    return pq.read_table(f"{small}/blocked_docs.parquet").to_pylist() + [
        {"documento": "9."}
    ]


@pytest.fixture(scope="module")
def inputs(spark, attachments, blocked, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("in"), mail_files=attachments, blocked_docs=blocked
    )


def named(attachments, pattern: str) -> list[dict]:
    return [
        f for f in attachments if re.fullmatch(pattern, (f["file_name"] or "").lower())
    ]


@pytest.fixture(scope="module")
def ledgers(attachments):
    return [
        (file, *read_ledger(file)) for file in named(attachments, r"base_.*\.(zip|csv)")
    ]


def test_validates_deliveries_and_logs_rejections(spark, inputs, ledgers, tmp_path):
    df = mailbox.delivery_gate(spark, inputs, output_dir=tmp_path).drop("snapshot_date")
    expected = [
        (file["attachment_id"], len(file["content"] or b""), status)
        for file, status, _ in ledgers
    ]
    assert to_multiset(df.collect()) == to_multiset(expected)
    assert {status for *_, status in expected} == set(mailbox.VALIDATION_STATUSES)
    logged = read_csv_rows(current(tmp_path / "mailbox/delivery_gate"))
    assert len(logged) == sum(status != "ok" for *_, status in expected)
    assert all(record["sender"] for record in logged)


def test_ingest(spark, inputs, ledgers):
    expected = [
        (file["attachment_id"], record_no, *record.values())
        for file, _, records in ledgers
        for record_no, record in enumerate(records, 1)
    ]
    assert to_multiset(
        mailbox.mailed_ledger_ingest(spark, inputs).collect()
    ) == to_multiset(expected)


def test_validates_and_ingests_large_csvs_without_loading_whole_files(spark, tmp_path):
    header = "CPF/CNPJ;Numero Contrato;Parcela;Vencimento;Valor;Status\n"
    long, short = (
        header + "".join(f'1;{n};"0\n1";;;\n' for n in range(k)) for k in (90, 2)
    )
    for name, text in {
        "base_1.csv": long,
        "base_2.csv": short,
        "base_3.csv": long[9:],
    }.items():
        write_file(tmp_path / name, text)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "500"}):
        validation_df = mailbox.delivery_gate(spark, "", 1, str(tmp_path))
        ledger_df = mailbox.mailed_ledger_ingest(spark, "", 1, str(tmp_path))
    assert sorted_tuples(validation_df, "size_bytes", "verdict") == [
        (len(short), "ok"),
        (len(long) - 9, "missing_columns"),
        (len(long), "ok"),
    ]
    expected = sorted((n + 1, str(n), "0\n1") for n in [*range(90), *range(2)])
    assert (
        sorted_tuples(ledger_df, "record_no", "numero_contrato", "parcela") == expected
    )


def test_folder_ingest_quarantines_rejected_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    header = "CPFCNPJ;NUMERO CONTRATO;PARCELA;VENCIMENTO;VALOR;STATUS\n"
    (tmp_path / "in/base_a.zip").write_bytes(
        zipped({"l.csv": header + "1;a\rb\n" * 25_000})
    )
    (tmp_path / "in/base_b.csv").write_bytes(b"x;y\n1;2\n")
    df = mailbox.mailed_ledger_ingest(
        spark, "", min_bytes=1, folder=str(tmp_path / "in"), output_dir=tmp_path / "out"
    )
    assert sorted_tuples(df, "record_no", "numero_contrato") == [
        (n, "a\rb") for n in range(1, 25_001)
    ]
    rejected_df = spark.read.parquet(
        str(current(tmp_path / "out/mailbox/ledgers") / "refused")
    )
    assert sorted_tuples(rejected_df, "verdict", "content") == [
        ("missing_columns", b"x;y\n1;2\n")
    ]


def test_latest_delivery(spark, inputs, ledgers):
    latest_by_sender = {}
    for file, status, records in sorted(
        ledgers,
        key=lambda ledger: (ledger[0]["received_at"], ledger[0]["attachment_id"]),
    ):
        if file["received_at"] >= datetime(2025, 10, 24):
            totals = len(records), total(records)
            summary = file["attachment_id"], file["received_at"], status, *totals
            latest_by_sender[file["sender"].strip().lower()] = summary
    expected = [(sender, *summary) for sender, summary in latest_by_sender.items()]
    assert to_multiset(mailbox.latest_delivery(spark, inputs).collect()) == to_multiset(
        expected
    )


def test_streaming_ingest(spark, inputs, ledgers):
    def is_valid(record):
        document = (record["cpfcnpj_cliente"] or "").strip().upper()
        return (record["vencimento"] or "").strip() and document not in (
            "",
            "NAN",
            "NONE",
        )

    expected = []
    for file, status, records in ledgers:
        valid = list(filter(is_valid, records))
        counts = len(valid), len(records) - len(valid)
        expected.append((file["attachment_id"], status, *counts, total(valid)))
    assert to_multiset(stream_mail_ingest(spark, inputs).collect()) == to_multiset(
        expected
    )


def test_import_batches(spark, inputs, attachments):
    expected = []
    for file in named(attachments, r"inclusao_.*\.zip"):
        for name, table in parse_csv_members(file).items():
            is_judicial = (
                "judicial" in name.lower() and "extrajudicial" not in name.lower()
            )
            for record_no, record in enumerate((table or [])[1:], 1):
                row = dict(zip(table[0], record))
                record_key = file["attachment_id"], name, record_no
                text_fields = row.get("CPFCNPJ CLIENTE", ""), row.get("PARCELA", "")
                portfolio = "judicial" if is_judicial else "extrajudicial"
                expected.append(
                    (*record_key, portfolio, *text_fields, amount(row.get("VALOR")))
                )
    assert to_multiset(
        stored_archives.archive_portfolio_read(spark, inputs).collect()
    ) == to_multiset(expected)


def test_archive_member_selection(spark, inputs, attachments):
    expected = []
    for file in named(attachments, r"cobranca_.*\.zip"):
        members = read_archive_members(file)
        candidates = [name for name in members if name.lower().endswith(".txt")]
        candidates = candidates or [
            name for name in members if name.lower().endswith(".csv")
        ]
        name = min(
            candidates,
            key=lambda n: ("cartorio" not in n.lower(), n.lower()),
            default=None,
        )
        table = name and parse_csv(members[name])
        expected.append((file["attachment_id"], name, table and len(table) - 1))
    assert to_multiset(
        stored_archives.archive_member_choice(spark, inputs).collect()
    ) == to_multiset(expected)


def test_blocklist_scan(spark, inputs, attachments, blocked):
    blocklist = {re.sub(r"\D", "", row["documento"] or "") for row in blocked} - {""}
    expected = []
    for file in named(attachments, r".*\.(zip|csv)"):
        columns = []
        for header, *records in filter(None, parse_csv_members(file).values()):
            names = [re.sub(r"[\W_]", "", name.upper()) for name in header]
            indices = [
                i
                for i, n in enumerate(names)
                if re.search("^CPFCNPJ|CPFCNPJCLIENTE", n)
            ]
            for idx in (
                indices or [i for i, name in enumerate(names) if "CPF" in name]
            )[:1]:
                columns.append(
                    [re.sub(r"\D", "", "".join(r[idx : idx + 1])) for r in records]
                )
        documents = [document for column in columns for document in column]
        hits = [document for document in documents if document in blocklist]
        if columns:
            expected.append(
                (file["attachment_id"], len(documents), len(hits), len(set(hits)))
            )
    assert any(hits for *_, hits in expected)
    assert to_multiset(
        stored_archives.archive_blocklist_scan(spark, inputs).collect()
    ) == to_multiset(expected)


def test_parses_delimited_and_fixed_width_notary_archives_into_dated_ledger(
    spark, tmp_path
):
    def build_text(format_line, *lines):
        return "".join(format_line(line) + "\r\n" for line in [FIELD_NAMES, *lines])

    protest = [" 77", *[""] * 9, "Banco  X falso R$ 3,50"]
    multiline_protest = [
        " 77",
        *[""] * 3,
        '"Rua\r\nA; 1"',
        *[""] * 5,
        '"Banco\nX falso R$ 3,50"',
    ]
    delimited = build_text(";".join, ["cut", "off"], multiline_protest)
    fixed_width = build_text(
        lambda line: "".join(field.ljust(30) for field in line), ["", '"'], protest
    )
    metadata = {"file_name": "cobranca_1.zip", "subject": "Base do dia 3/10/2025"}
    texts = (delimited, fixed_width, "\n" + ";".join(protest))
    files = [metadata | {"content": zipped({"base.txt": text})} for text in texts]
    files += [files[0] | {"subject": "Base"}, metadata]
    inputs = write_inputs(tmp_path / "in", mail_files=files, notary_mail=files[1:2])
    df = stored_archives.notary_archive_ledger(
        spark, inputs, output_dir=tmp_path / "out"
    )
    assert sorted_tuples(df, "source", "attachment_id", "record_no", "endereco") == [
        ("mail_files", 1, 2, "Rua A; 1"),
        ("mail_files", 2, 2, ""),
        ("mail_files", 3, 1, ""),
        ("notary_mail", 1, 2, ""),
    ]
    assert set(
        sorted_tuples(df, "protocolo", "intimado", "custas", "credor", "dataextracao")
    ) == {("77", "False", "3,50", "Banco X", date(2025, 10, 3))}
    published_dir = current(tmp_path / "out/mailbox/notary_ledgers")
    rejected_files = read_csv_rows(published_dir / "refused_files")
    assert sorted(record["problem"] for record in rejected_files) == [
        "broken_archive",
        "no_date",
    ]
    rejected_lines = {
        record["motivo"]: record["line_text"]
        for record in read_csv_rows(published_dir / "rejected")
    }
    assert (
        rejected_lines["formato_nao_reconhecido"],
        rejected_lines["protocolo_vazio"].strip(),
    ) == ("cut;off", '"')


def test_large_delivery_is_written_by_multiple_tasks(spark, tmp_path):
    header = "CPFCNPJ;NUMERO CONTRATO;PARCELA;VENCIMENTO;VALOR;STATUS\n"
    records = "".join(f'{n**7};{n};"a\n{n**5}"\n' for n in range(1, 150_001))
    archive = {
        "file_name": "base_big.zip",
        "content": zipped({"l.csv": header + records}),
    }
    df = mailbox.mailed_ledger_ingest(
        spark, write_inputs(tmp_path, mail_files=[archive])
    )
    assert len(df.inputFiles()) > 1
    assert df.filter("record_no = numero_contrato").count() == df.count() == 150_000


def locked(name: str, plaintext: bytes, password: bytes) -> bytes:
    """Build a ZipCrypto archive with one uncompressed member; zipfile only supports decryption."""
    keys = [0x12345678, 0x23456789, 0x34567890]

    def update_keys(byte):
        keys[0] = zlib.crc32(bytes([byte]), keys[0] ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
        keys[1] = ((keys[1] + (keys[0] & 0xFF)) * 134775813 + 1) & 0xFFFFFFFF
        keys[2] = zlib.crc32(bytes([keys[1] >> 24]), keys[2] ^ 0xFFFFFFFF) ^ 0xFFFFFFFF

    for byte in password:
        update_keys(byte)
    checksum = zlib.crc32(plaintext)
    ciphertext = bytearray()
    for byte in bytes(11) + bytes([checksum >> 24]) + plaintext:
        ciphertext.append(byte ^ ((keys[2] | 2) * ((keys[2] | 2) ^ 1) >> 8) & 0xFF)
        update_keys(byte)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(name, ciphertext)
        entry = archive.getinfo(name)
        entry.flag_bits, entry.CRC, entry.file_size = 1, checksum, len(plaintext)
    return buffer.getvalue()


def test_encrypted_archive_requires_correct_password(spark, tmp_path):
    # Dummy password used only by this test.
    archive = locked("base.txt", b"h\n1\n2\n", b"open sesame")
    inputs = write_inputs(
        tmp_path, mail_files=[{"file_name": "cobranca_.zip", "content": archive}]
    )
    select_member = stored_archives.archive_member_choice
    assert sorted_tuples(select_member(spark, inputs, password="open sesame")) == [
        (1, "base.txt", 2)
    ]
    assert sorted_tuples(select_member(spark, inputs)) == [(1, None, None)]


def test_contacts_are_refreshed_for_archived_batches(spark, tmp_path):
    batch = zipped({"lote.csv": "CPFCNPJ CLIENTE\n1.1\n1.1 \n\n"})
    defaults = {
        "numero_contrato": "7",
        "vencimento": "1/1/2020",
        "tel_celular": "31 90000-1111",
    }
    inputs = write_inputs(
        tmp_path,
        mail_files=[{"file_name": "inclusao_1.zip", "content": batch}],
        builder_ledger=[
            defaults | {"parcela": doc, "cpfcnpj_cliente": doc} for doc in ("11", "22")
        ],
    )
    df = stored_archives.archived_batch_contacts(spark, inputs)
    assert sorted_tuples(df, "cpfcnpj_cliente", "telefone") == [("1.1", "31900001111")]
