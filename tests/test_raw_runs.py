"""Tests for pipeline runs that ingest mail attachments and API pages. All data is synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from duetally.errors import StageFailedError
from duetally.plans import notary, raw_runs
from duetally.plans.notary_files import FIELD_NAMES
from duetally.plans.policy import Policy
from duetally.plans.runs import Run
from duetally.plans.stored_archives import notary_archive_stage
from tests.support import (
    read_csv_rows,
    current,
    read_manifests,
    metrics,
    sorted_tuples,
    write_inputs,
    zipped,
)
from tests.test_creditors import ANA, BRUNO, CARLA, FIRM, held, held_protest
from tests.test_mailbox import locked

DUE, TEN = date(2024, 1, 1), Decimal(10)
LAWSUIT_ROWS = [
    {"grupo_empresarial": group, "numero_cnj": "7", "cpf_cnpj": FIRM}
    for group in ("CONSTRUTORA", "IMOBILIARIA")
]


def build_ledger_attachment(day: int, *titles: str) -> dict:
    header = "Numero Contrato;Parcela;CPF/CNPJ;Valor;Status;Vencimento;Tipo\n"
    text = header + "".join(f"{title};1/1/2024;ITBI\n" for title in titles)
    metadata = {"received_at": datetime(2025, 10, day, 23, 30)}
    return metadata | {"file_name": "base_x.zip", "content": zipped({"l.csv": text})}


@pytest.fixture(scope="module")
def builder_mail(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("builder"),
        mail_files=[
            build_ledger_attachment(
                20, f"1;1;{ANA};20;EM ABERTO", "1;2;nan;20;EM ABERTO"
            ),
            build_ledger_attachment(
                20, f"1;1;{ANA};30;EM ABERTO", f"1;1;{ANA};40;EM ABERTO"
            ),
            build_ledger_attachment(
                10,
                *[
                    f"1;1;{ANA};10;EM ABERTO",
                    f"1;2;{ANA};10;EM ABERTO",
                    f"2;1;{FIRM};10;BAIXADO",
                ],
                *[
                    f"3;1;{BRUNO};10;EM ABERTO",
                    f"4;1;{CARLA};10;BAIXADO",
                    "5;1;5.5;10;EM ABERTO",
                ],
            ),
            {"file_name": "base_cut.zip", "content": b"PK cut off"},
        ],
        agency_titles=[held("2-1"), held("4-1"), held("9-9", CARLA, cod_status=3)],
        blocked_docs=[{"documento": BRUNO}],
        court_cases=LAWSUIT_ROWS,
    )


def test_builder_run_keeps_latest_valid_record_and_applies_all_blocklists(
    spark, builder_mail, tmp_path
):
    options = {
        "output_dir": tmp_path,
        "policy": Policy(always_blocked=["55"]),
        "min_bytes": 1,
    }
    result_df = raw_runs.builder_mail_run(
        spark, builder_mail, byte_order_mark=True, **options
    )
    assert sorted_tuples(result_df) == [
        ("1-1", "inclusao", "extrajudicial", ANA, DUE, 30, date(2025, 10, 20), 2, 1),
        ("1-2", "inclusao", "extrajudicial", ANA, DUE, 10, date(2025, 10, 20), 3, 2),
        ("2-1", "baixa", "judicial", FIRM, DUE, 10, date(2025, 10, 20), 3, 3),
    ]
    output_dir = tmp_path / "builder_mail"
    rejected_df = spark.read.parquet(
        str(current(output_dir / "mailbox/ledgers") / "refused")
    )
    assert sorted_tuples(rejected_df, "attachment_id", "verdict") == [(4, "unreadable")]
    assert (
        metrics(output_dir / "builder/settlements")["label"]
        == "Base Construtora - 20/10/2025"
    )
    assert metrics(output_dir / "builder/treat")["duplicates"] == 3
    files = list(output_dir.glob("builder/*/*/import/lote=*/*.csv"))
    assert {file.read_bytes()[:3] for file in files} == {b"\xef\xbb\xbf"}

    def read_ledger_ids():
        ledger_df = spark.read.parquet(
            str(current(output_dir / "builder/ledger") / "rows")
        )
        return sorted_tuples(ledger_df, "row_id", "attachment_id", "record_no")

    first_run_ids = read_ledger_ids()
    assert [attachment_id for _, attachment_id, _ in first_run_ids] == [
        2,
        2,
        1,
        1,
        *[3] * 6,
    ]
    raw_runs.builder_mail_run(spark, builder_mail, **options)
    assert (len(read_manifests(output_dir / "builder/ledger")), read_ledger_ids()) == (
        2,
        first_run_ids,
    )

    options["policy"] = Policy(reference_day=date(2025, 1, 2), ledger_label="Lote 7")
    rerun_df = raw_runs.builder_mail_run(
        spark, builder_mail, skip_extraction=True, **options
    )
    assert sorted_tuples(rerun_df, "chave", "data_base")[-1] == (
        "5-1",
        date(2025, 1, 2),
    )
    assert metrics(output_dir / "builder/settlements")["label"] == "Lote 7"
    assert len(read_manifests(output_dir / "builder/ledger")) == 2


def build_protest_lines(*protests: tuple[str, str]) -> list[str]:
    records = [
        f"{protocol};;1/1/2024;;;;;{debtor};;10,00;Banco"
        for protocol, debtor in protests
    ]
    return [";".join(FIELD_NAMES), *records]


def build_protest_attachment(
    sender: str, day: int, *protests: tuple[str, str], password: bytes = b"made up"
):
    content = locked(
        "cartorio.txt", "\n".join(build_protest_lines(*protests)).encode(), password
    )
    attachment = {
        "sender": sender,
        "received_at": datetime(2025, 10, day),
        "content": content,
    }
    return attachment | {
        "file_name": "cobranca_1.zip",
        "subject": f"Base do dia {day}/10/2025",
    }


@pytest.fixture(scope="module")
def notary_mail(tmp_path_factory):
    text_file = {"file_id": 1, "subject": "do dia 5/10/2025"}
    return write_inputs(
        tmp_path_factory.mktemp("notary"),
        notary_mail=[
            build_protest_attachment("north@x.test", 10, ("10", ANA), ("40", BRUNO)),
            build_protest_attachment(" NORTH@x.test", 17, ("10", ANA), ("10", FIRM)),
            build_protest_attachment("south@x.test", 11, ("20", CARLA), ("60", BRUNO)),
            build_protest_attachment(
                "south@x.test", 18, ("30", CARLA), password=b"another"
            ),
        ],
        notary_lines=[
            text_file | {"line_no": line_no, "line_text": line}
            for line_no, line in enumerate(
                build_protest_lines(("70", ANA), ("40", ANA), ("50", ANA)), 1
            )
        ],
        agency_titles=map(held_protest, ["40", "50", "60"]),
        notary_costs=[
            {"protocolo": "40", "vr_pago_custas": "7", "vr_pago_cancelamento": "1"}
        ],
    )


def test_notary_ledger_uses_latest_usable_attachment_per_sender(
    spark, notary_mail, tmp_path
):
    result_df = raw_runs.notary_mail_run(
        spark, notary_mail, password="made up", output_dir=tmp_path
    )
    assert sorted_tuples(result_df) == [
        ("baixa", "40", None, BRUNO, DUE, TEN, date(2025, 10, 17), 8),
        ("checagem", "50", None, BRUNO, DUE, TEN, date(2025, 10, 17), None),
        ("codevedor", "10", None, ANA, DUE, TEN, None, None),
        ("inclusao", "10", "Campanha 58", "44.444.444/0001-44", DUE, TEN, None, None),
        ("inclusao", "20", "Campanha 58", "333.333.333-33", DUE, TEN, None, None),
    ]
    assert read_csv_rows(
        current(tmp_path / "notary_mail/notary/ledger") / "stale_senders"
    ) == [{"sender": "south@x.test", "newest_id": "4", "used_id": "3"}]


def test_falls_back_to_older_archives_only_when_latest_yields_no_protests(
    spark, tmp_path
):
    weekly_attachments = [
        build_protest_attachment("north@x.test", day, (f"1{day}", ANA))
        for day in (3, 10, 17, 17)
    ]
    inputs = write_inputs(
        tmp_path / "in",
        notary_mail=[
            *weekly_attachments,
            build_protest_attachment("south@x.test", 4, ("20", CARLA)),
            build_protest_attachment("SOUTH@x.test", 11, ("30", CARLA))
            | {"subject": "no day"},
            build_protest_attachment("south@x.test", 18),
            build_protest_attachment("west@x.test", 18) | {"content": None},
        ],
    )
    run = Run(spark, inputs, tmp_path / "out")
    result_df = run.publish(
        notary_archive_stage(["notary_mail"], "made up", newest_first=True)
    )
    assert sorted_tuples(result_df, "attachment_id", "protocolo") == [
        (4, "117"),
        (5, "20"),
    ]
    assert metrics(tmp_path / "out/mailbox/notary_ledgers")["archives"] == 5


def test_notary_run_builds_ledger_from_text_files(spark, notary_mail):
    result_df = raw_runs.notary_mail_run(spark, notary_mail, from_text_files=True)
    assert sorted_tuples(result_df, "acao", "chave", "dt_pagamento") == [
        ("checagem", "60", date(2025, 10, 5)),
        ("inclusao", "70", None),
    ]


def test_failure_stops_downstream_stages_and_restart_resumes(
    spark, notary_mail, tmp_path, monkeypatch
):
    def run_pipeline():
        options = {"password": "made up", "output_dir": tmp_path, "run_id": "r"}
        return raw_runs.notary_mail_run(spark, notary_mail, **options)

    def count_stage_versions():
        stages = ("ledger", "treat", "additions", "codebtors", "settlements")
        return [
            len(read_manifests(tmp_path / "notary_mail/notary" / name))
            for name in stages
        ]

    with monkeypatch.context() as patch, pytest.raises(StageFailedError) as exc_info:
        patch.setattr(notary, "find_additions", None)
        run_pipeline()
    assert (exc_info.value.stage, count_stage_versions()) == (
        "notary_additions",
        [1, 1, 0, 0, 0],
    )
    assert (run_pipeline().count(), count_stage_versions()) == (5, [1] * 5)


def build_api_page(pull_id: int, day: int, *items: tuple, **overrides) -> dict:
    defaults = {"NUM_VENDA": 100, "VENCIMENTO": "2024-01-01", "VALOR_ORIGINAL": 10.0}
    records = [
        defaults | dict(zip(("ID_PARCELA", "CPF", "TIPO_PAGTO"), item))
        for item in items
    ]
    page = {"pull_id": pull_id, "page_no": 1, "page_size": 99, "http_status": 200}
    body = json.dumps({"data": {"items": records}})
    return page | {"fetched_at": datetime(2025, 10, day), "body": body} | overrides


def test_realty_run_assigns_an_outcome_to_every_api_item(spark, tmp_path):
    barter_item = ("04", ANA, "Permuta")
    inputs = write_inputs(
        tmp_path / "in",
        realty_pages=[
            build_api_page(9, 5, ("01", ANA), ("02", ANA), ("06", f" {ANA}")),
            build_api_page(
                1, 1, ("01", FIRM), ("02", " "), ("03", ANA), ("03", None), barter_item
            ),
            build_api_page(1, 8, page_no=2, http_status=500),
            build_api_page(2, 2, ("05", ANA), (None, ANA)),
            build_api_page(3, 9, ("06", ANA), body="<html>"),
        ],
        agency_titles=[held("100-05", cod_credor=2)],
        court_cases=LAWSUIT_ROWS,
    )
    result_df = raw_runs.realty_api_run(spark, inputs, output_dir=tmp_path / "out")
    assert sorted_tuples(result_df.drop("page_no", "vencimento", "valor")) == [
        (1, 1, "100-01", "added", "judicial", FIRM),
        (1, 2, "100-02", "rejected", None, ""),
        (1, 3, "100-03", "rejected", None, ANA),
        (1, 4, "100-03", "rejected", None, None),
        (1, 5, "100-04", "excluded_kind", None, ANA),
        (2, 1, "100-05", "at_agency", None, ANA),
        (2, 2, "100-", "rejected", None, ANA),
        (9, 1, "100-01", "superseded", None, ANA),
        (9, 2, "100-02", "superseded", None, ANA),
        (9, 3, "100-06", "added", "extrajudicial", ANA),
    ]
    output_dir = tmp_path / "out/realty_api/realty"
    additions = read_csv_rows(
        current(output_dir / "additions") / "import/lote=judicial"
    )
    assert [(record["PARCELA"], record["VALOR"]) for record in additions] == [
        ("100-01", "10,00")
    ]
    assert [
        record["pull_id"]
        for record in read_csv_rows(current(output_dir / "api_extract"))
    ] == ["3"]
    assert (
        metrics(output_dir / "outcomes")["outcome=rejected"]
        == metrics(output_dir / "treat")["rows_rejected"]
    )


@pytest.mark.parametrize(
    "job",
    [raw_runs.builder_mail_run, raw_runs.notary_mail_run, raw_runs.realty_api_run],
)
def test_run_fails_on_empty_ledger(spark, tmp_path, job):
    with pytest.raises(StageFailedError, match="no ledger row is left"):
        job(spark, write_inputs(tmp_path))


def test_realty_run_requires_fetched_at_to_rank_pulls(spark, tiny):
    pages_df = spark.read.parquet(f"{tiny}/realty_pages.parquet").drop("fetched_at")
    with pytest.raises(StageFailedError, match="lacks required columns: fetched_at"):
        raw_runs.realty_api_run(spark, tiny, tables={"realty_pages": pages_df})
