"""Tests for report, split and key jobs, checking results and output files on small inputs."""

from datetime import datetime

from duetally.operators.segments import OVERFLOW_SEGMENT
from duetally.plans import branch_lists, reports, splits, title_keys, verification
from tests.support import (
    read_csv_rows,
    current,
    list_segments,
    sorted_tuples,
    write_inputs,
)
from tests.test_creditors import (
    ANA,
    BRUNO,
    CARLA,
    FIRM,
    held,
    make_protest_row,
    make_builder_row,
)


def build_drop_record(day: int, key: str, **overrides) -> dict:
    """Build a builder_drops record for the northern branch on the given day of October 2025."""
    received_at = datetime(2025, 10, day)
    metadata = {
        "filial": "N",
        "data_base": received_at.date(),
        "received_at": received_at,
    }
    return make_builder_row(key, ANA, "01/10/2025") | metadata | overrides


def test_overdue_audit_tolerates_one_day_difference(spark, tmp_path):
    records = [
        build_drop_record(11, "1-1", aging=reported_days)
        for reported_days in ("9", " 11", "-10", None)
    ]
    records += [build_drop_record(18, "1-1", aging="15", row_id=99)] * 2 + [
        build_drop_record(25, "1-1", aging="x")
    ]
    audit_df = branch_lists.overdue_audit(
        spark, write_inputs(tmp_path, builder_drops=records)
    )
    assert [row[2:] for row in sorted_tuples(audit_df)] == [
        (2, 2, 0, 1, True),
        (1, 0, 1, 2, False),
        (0, 1, 0, None, False),
    ]


def test_detects_changes_between_consecutive_deliveries(spark, tmp_path):
    records = [build_drop_record(4, key) for key in ("1-1", "1-2", "1-3", "1-5")]
    records += [
        build_drop_record(11, "1-1", valor="1000.50", status_titulo=" em aberto"),
        build_drop_record(11, "1-4"),
    ]
    records += [
        build_drop_record(11, "1-2", valor="7"),
        build_drop_record(11, "1-5", valor="7"),
    ]
    records += [build_drop_record(11, "1-5", received_at=datetime(2025, 10, 30))]
    changes_df = branch_lists.delivery_changes(
        spark, write_inputs(tmp_path, builder_drops=records)
    )
    assert sorted_tuples(changes_df, "chave", "change", "old_valor", "new_valor") == [
        ("1-2", "changed", 1000.5, 7),
        ("1-3", "removed", 1000.5, None),
        ("1-4", "added", None, 1000.5),
    ]


def test_splits_assign_each_row_to_exactly_one_segment(spark, tmp_path):
    cities = [" porto zefira", "Vila Nova", "Alto da Serra", None]
    inputs = write_inputs(
        tmp_path / "in",
        agency_titles=[
            held("1-1", campanha=name) for name in ("Rec cob", "RECUPERACAO", None)
        ],
        notary_ledger=[make_protest_row("1", ANA, cidade=city) for city in cities],
        builder_ledger=[
            make_builder_row("1-1", ANA, empreendimento=name)
            for name in ("z", "B", " Z", "A")
        ],
    )
    output_dir = tmp_path / "out"
    by_campaign_df = splits.split_by_campaign(spark, inputs, output_dir=output_dir)
    assert sorted_tuples(by_campaign_df) == [
        (1, "cobranca"),
        (2, "recuperacao"),
        (3, "outros"),
    ]
    by_city_df = splits.split_by_city(
        spark, inputs, mode="prefix", default="-", output_dir=output_dir
    )
    assert sorted_tuples(by_city_df) == [
        (1, "capital", "capital", "capital", "capital"),
        (2, "-", "vilas", "vilas", "-"),
        (3, "-", "interior", "-", "interior"),
        (4, "-", "-", "-", "-"),
    ]
    by_development_df = splits.split_by_development(
        spark, inputs, max_segments=2, output_dir=output_dir
    )
    assert sorted_tuples(by_development_df) == [
        (1, "obra_Z"),
        (2, "obra_B"),
        (3, "obra_Z"),
        (4, OVERFLOW_SEGMENT),
    ]
    assert list_segments(current(output_dir / "splits/city") / "rows") == [
        "-",
        "capital",
        "vilas",
    ]
    overflow_df = spark.read.parquet(
        f"{current(output_dir / 'splits/development')}/rows/lote={OVERFLOW_SEGMENT}"
    )
    assert sorted_tuples(overflow_df, "empreendimento", "valor") == [("A", "1.000,50")]


def test_working_sets_and_portfolio_precedence(spark, tmp_path):
    inputs = write_inputs(
        tmp_path / "in",
        agency_titles=[
            held("1-1", campanha="12 CONSTRUTORA", valor="0,02"),
            held("1-2", campanha="12 CONSTRUTORA", valor="0,01"),
            held("1-3", campanha="12 CONSTRUTORA", status_titulo="Vencido"),
            held("1-4", campanha="12 Construtora"),
            held("1-5", status_titulo="Pago"),
        ],
        builder_ledger=[
            make_builder_row("1-1", ANA, is_judicial="sim"),
            make_builder_row("1-2", BRUNO),
        ],
    )
    working_sets_df = splits.agency_working_sets(
        spark, inputs, output_dir=tmp_path / "out"
    )
    assert sorted_tuples(working_sets_df, "chave", "for_returns") == [
        ("1-1", True),
        ("1-3", False),
        ("1-4", False),
    ]
    returns_df = spark.read.parquet(
        str(current(tmp_path / "out/splits/working_sets") / "returns_set")
    )
    assert sorted_tuples(returns_df, "chave") == [("1-1",)]
    assert sorted_tuples(
        splits.portfolio_precedence(spark, inputs), "carteira", "conflict"
    ) == [
        ("extrajudicial", False),
        ("judicial", True),
    ]


def test_deduplicates_by_key_and_writes_duplicates_for_audit(spark, tmp_path):
    due_dates = ["01/10/2025", "01/01/2025", "unknown", "2025-01-01"]
    settlement_dates = [None, "02/01/2024", "2024-01-02", "01/01/2024"]
    inputs = write_inputs(
        tmp_path / "in",
        builder_ledger=[
            *[make_builder_row("1-1", ANA, due) for due in due_dates],
            make_builder_row("2-1", ANA),
            {},
        ],
        agency_titles=[
            *[held(" 1-1", dt_baixa=day) for day in settlement_dates],
            held("1-1", cod_credor=2),
        ],
    )
    latest_df = title_keys.dedupe_latest_settlement(spark, inputs)
    assert sorted_tuples(latest_df, "cod_credor", "movimentacoes_id", "copies") == [
        (1, 2, 4),
        (2, 5, 1),
    ]
    output_dir = tmp_path / "out"
    most_overdue_df = title_keys.dedupe_most_overdue(
        spark, inputs, output_dir=output_dir
    )
    assert sorted_tuples(
        most_overdue_df, "chave", "row_id", "dias_atraso", "removed"
    ) == [
        ("-", 6, None, 0),
        ("1-1", 2, 303, 3),
        ("2-1", 5, 669, 0),
    ]
    duplicates_df = spark.read.parquet(
        str(current(output_dir / "keys/most_overdue") / "copies")
    )
    assert sorted_tuples(duplicates_df, "row_id", "kept_row_id") == [
        (row_id, 2) for row_id in (1, 2, 3, 4)
    ]
    title_keys.duplicate_key_report(spark, inputs, output_dir=output_dir)
    assert [
        record["copy_no"]
        for record in read_csv_rows(current(output_dir / "keys/duplicates"))
    ] == [*"1234"]
    integrity_df = title_keys.ledger_integrity(spark, inputs).filter("cod_credor < 3")
    assert sorted_tuples(integrity_df) == [
        (1, "agency", 4, 0, 1, 3, 4, False),
        (1, "creditor", 6, 1, 1, 3, 4, False),
        (2, "agency", 1, 0, 0, 0, 1, True),
        (2, "creditor", 0, 0, 0, 0, 0, False),
    ]


def test_debtor_exposure_sums_debts_across_creditors(spark, tmp_path):
    inputs = write_inputs(
        tmp_path,
        builder_ledger=[
            make_builder_row("1-1", ANA),
            make_builder_row("1-2", ANA, status="BAIXADO"),
            make_builder_row("1-3", "123"),
        ],
        realty_ledger=[{"num_venda": "1", "id_parcela": "1", "cpf": "1" * 11}],
        notary_ledger=[
            make_protest_row("7", ANA),
            make_protest_row("7", ANA),
            make_protest_row("7", FIRM, "30/10/2025"),
        ],
        court_cases=[
            {"grupo_empresarial": "IMOBILIARIA", "numero_cnj": "1", "cpf_cnpj": ANA}
        ],
        blocked_docs=[{"documento": FIRM}],
    )
    assert sorted_tuples(reports.debtor_exposure(spark, inputs)) == [
        ("1" * 11, 3, 3, 1035.5, 669, True, False),
        (FIRM, 1, 1, 35, 1, False, True),
    ]


def test_reconciles_blocklist_sheets_against_ledgers(spark, tmp_path):
    presence_flags = [
        (ANA, "X", "sim"),
        (BRUNO, "1", None),
        (CARLA, "não", "0"),
        ("none", "0", "0"),
    ]
    inputs = write_inputs(
        tmp_path,
        builder_ledger=[
            make_builder_row("1-1", ANA),
            make_builder_row("1-2", "1" * 11),
            make_builder_row("1-3", FIRM),
        ],
        agency_titles=[held("2-1", BRUNO), held("2-2", None)],
        blocked_docs=[
            {
                "arquivo": "a.csv",
                "documento": document,
                "consta_credor": at_creditor,
                "consta_agencia": at_agency,
            }
            for document, at_creditor, at_agency in presence_flags
        ],
    )
    assert sorted_tuples(verification.presence_audit(spark, inputs)) == [
        ("a.csv", 3, 1, 1, 0, 1, 1)
    ]
    assert sorted_tuples(
        verification.blocklist_incidence(spark, inputs).filter("hits > 0")
    ) == [
        ("agency_titles", BRUNO, 1, 2),
        ("builder_ledger", "1" * 11, 2, 3),
    ]
