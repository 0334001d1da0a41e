"""End-to-end tests of each creditor pipeline's rows, output files and metrics on small inputs."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from duetally.errors import MissingInputError, StageFailedError
from duetally.plans import (
    agency,
    builder,
    daily,
    notary,
    realty,
    screening,
    verification,
)
from duetally.plans.common import reference_day
from duetally.plans.policy import BUILDER_FILTERS, Policy
from duetally.plans.runs import Run
from tests.support import (
    read_csv_rows,
    current,
    make_df,
    read_manifests,
    metrics,
    list_segments,
    sorted_tuples,
    values,
    write_inputs,
)

ANA = "111.111.111-11"
BRUNO = "22222222222"
CARLA = "33333333333"
FIRM = "44444444000144"


def make_builder_row(key, debtor, due_date="01/01/2024", status="EM ABERTO", **more):
    contract, instalment = key.split("-")
    return {
        "numero_contrato": contract,
        "parcela": instalment,
        "cpfcnpj_cliente": debtor,
        "vencimento": due_date,
        "valor": "1.000,50",
        "status_titulo": status,
        "tipo_parcela": "itbi",
        **more,
    }


def held(key, debtor=BRUNO, **more):
    return {
        "parcela": key,
        "cpfcnpj_cliente": debtor,
        "numero_contrato": "1",
        "vencimento": "2024-01-01",
        "valor": "10.00",
        "status_titulo": "Aberto",
        **more,
    }


@pytest.fixture(scope="module")
def builder_inputs(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("builder"),
        builder_ledger=[
            make_builder_row(
                "1-1",
                ANA,
                data_base="30/10/2025",
                tel_celular="31 90000-1111",
                email="A@x.test",
            ),
            make_builder_row(
                "1-2", ANA, "01/12/2025", tel_comercial="31900001111", email="a@x.test"
            ),
            make_builder_row("1-2", CARLA),
            make_builder_row("2-1", BRUNO),
            make_builder_row(
                "2-2",
                BRUNO,
                status="BAIXADO",
                data_baixa="2/1/2024",
                valor_recebido="9,90",
            ),
            make_builder_row("3-1", CARLA, "01/10/2025"),
            make_builder_row("4-1", FIRM),
            make_builder_row("5-1", "nan", " "),
        ],
        agency_titles=[
            *map(held, ["2-1", "2-2", "9,8"]),
            held("3-1", CARLA),
            held(
                "9-9",
                campanha="12 - Cobrança",
                status_titulo="Em aberto",
                tipo_parcela="ITBI",
            ),
        ],
        court_cases=[
            {
                "grupo_empresarial": "construtora",
                "numero_cnj": "7",
                "cpf_cnpj": "1" * 11,
            }
        ],
        blocked_docs=[{"documento": "44.444.444/0001-44"}],
    )


@pytest.fixture(scope="module")
def builder_outputs(spark, builder_inputs, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("out")
    summary_df = builder.builder_full_run(spark, builder_inputs, output_dir=output_dir)
    assert values(summary_df, "ok") == [True] * 6
    return output_dir


def test_builder_cleaning_quarantines_rejects_with_raw_values(spark, builder_outputs):
    stage_dir = builder_outputs / "builder/treat"
    expected = {
        "rows_in": 8,
        "rows_out": 6,
        "rows_rejected": 2,
        "duplicates": 1,
        "usage_pct": 75,
    }
    assert metrics(stage_dir) == expected
    rejects_df = spark.read.parquet(str(current(stage_dir) / "rows/lote=rejected"))
    assert rejects_df.columns[0] == "motivo"
    assert sorted_tuples(rejects_df, "motivo", "vencimento_texto") == [
        ("CHAVE_DUPLICADA", "01/01/2024"),
        ("VENCIMENTO_INVALIDO;CPF/CNPJ nulo ou vazio;", " "),
    ]


def test_builder_additions_writes_expected_files_and_metrics(builder_outputs):
    additions_dir = builder_outputs / "builder/additions"
    assert list_segments(current(additions_dir) / "import") == ["judicial"]
    records = read_csv_rows(current(additions_dir))
    assert list(records[0]) == list(builder.ADDITIONS_LAYOUT)
    assert sorted((r["PARCELA"], r["VENCIMENTO"], r["VALOR"]) for r in records) == [
        ("1-1", "01/01/2024", "1000,50"),
        ("1-2", "01/12/2025", "1000,50"),
    ]
    assert [metrics(additions_dir)[f"after_{step}"] for step in BUILDER_FILTERS] == [
        5,
        5,
        4,
        3,
    ]


def test_builder_contacts_are_deduplicated_with_phones_first(builder_outputs):
    records = read_csv_rows(current(builder_outputs / "builder/contacts"))
    assert [(r["TELEFONE"], r["EMAIL"]) for r in records] == [
        ("31900001111", ""),
        ("", "A@x.test"),
    ]
    assert records[0]["OBSERVACAO"] == "Base Construtora - 30/10/2025"


def test_settled_titles_are_excluded_from_returns(builder_outputs):
    settlements_dir, returns_dir = (
        builder_outputs / "builder" / s for s in ("settlements", "returns")
    )
    (settlement,) = read_csv_rows(current(settlements_dir) / "import_all")
    assert (settlement["NUMERO DOC"], settlement["DT. PAGAMENTO"]) == (
        "2-2",
        "02/01/2024",
    )
    assert metrics(settlements_dir)["label"] == "Base Construtora - 30/10/2025"
    return_records = read_csv_rows(current(returns_dir) / "import_all")
    assert sorted(record["PARCELA"] for record in return_records) == ["3-1", "9-9"]
    assert (
        metrics(returns_dir)["before_settled"],
        metrics(returns_dir)["rows_out"],
    ) == (3, 2)


def test_run_comparison_diffs_two_output_folders(
    spark, builder_inputs, builder_outputs, tmp_path
):
    hybrid_df = builder.builder_two_version_run(
        spark, builder_inputs, output_dir=tmp_path
    )
    assert values(hybrid_df.filter("acao = 'devolucao'"), "chave") == ["9-9"]
    report_df = verification.run_comparison(
        spark, "", str(tmp_path), str(builder_outputs)
    )
    assert sorted_tuples(report_df) == [
        ("devolucao", 1, 2, -1, 1, 0, 1),
        ("inclusao", 2, 2, 0, 2, 0, 0),
    ]
    with pytest.raises(MissingInputError):
        verification.run_comparison(
            spark, "", str(tmp_path / "none"), str(builder_outputs)
        )


def test_invariants_detect_stale_outputs(spark, builder_inputs, tmp_path):
    builder.builder_additions(spark, builder_inputs, output_dir=tmp_path / "out")
    updated_inputs = write_inputs(
        tmp_path / "in",
        builder_ledger=[make_builder_row("1-1", ANA)],
        agency_titles=[held("1-1")],
    )
    report_df = verification.reconcile_invariants(
        spark, updated_inputs, output_dir=tmp_path / "out", reuse_outputs=True
    )
    assert sorted_tuples(report_df.filter("NOT passed"), "check_name", "examples") == [
        ("addition_at_agency", "1-1"),
        ("addition_not_at_creditor", "1-2"),
    ]


def test_filters_can_be_disabled(spark, builder_inputs):
    titles_df = builder.builder_eligible_titles(
        spark, builder_inputs, skip=["overdue", "blocked"]
    )
    assert values(titles_df, "chave") == ["1-1", "1-2", "2-1", "3-1", "4-1"]


@pytest.mark.parametrize(
    ("policy", "returned"),
    [
        (Policy(builder_min_days=30), ["9-9"]),
        (Policy(builder_kinds=["SINAL"]), ["2-1", "2-2", "3-1", "9-9"]),
        (
            Policy(builder_key_pattern=".+", builder_filters_off=["overdue"]),
            ["9,8", "9-9"],
        ),
        (Policy(builder_return_campaigns=["cobranca"]), ["9-9"]),
        (Policy(unreturned_statuses=["Aberto"]), ["9-9"]),
        (Policy(builder_needs_kind=True), ["9-9"]),
    ],
)
def test_policy_controls_which_titles_are_returned(
    spark, builder_inputs, policy, returned
):
    returns_df = Run(spark, builder_inputs, policy=policy).rows(builder.returns_stage)
    assert values(returns_df, "parcela") == returned


def test_required_field_check_reports_missing_columns_without_raising(spark):
    tables = {
        "builder_ledger": make_df(spark, "row_id long, parcela string", [(1, "01")])
    }
    report_df = screening.required_field_check(spark, "", tables=tables)
    assert sorted_tuples(report_df) == [(1, "cpfcnpj_cliente,numero_contrato", False)]
    with pytest.raises(StageFailedError, match="builder_ledger lacks required columns"):
        builder.builder_treat(spark, "", tables=tables)


def test_merge_is_idempotent(spark, builder_inputs, tmp_path):
    first_df = daily.agency_ledger_merge(spark, builder_inputs, output_dir=tmp_path)
    assert sorted_tuples(first_df, "chave", "situacao", "data_evento") == [
        ("1-1", "incluido", date(2025, 10, 31)),
        ("1-2", "incluido", date(2025, 10, 31)),
        ("2-1", "inalterado", None),
        ("2-2", "baixado", date(2024, 1, 2)),
        ("3-1", "devolvido", date(2025, 10, 31)),
        ("9-9", "devolvido", date(2025, 10, 31)),
    ]
    second_df = daily.agency_ledger_merge(spark, builder_inputs, output_dir=tmp_path)
    assert sorted_tuples(second_df) == sorted_tuples(first_df)
    assert len(read_manifests(tmp_path / daily.MIRROR_FOLDER)) == 3


def test_incremental_merge_inserts_new_titles_without_orphan_returns(spark, tmp_path):
    def run_merge(day: int, agency_keys: list[str], open_keys: list[str]):
        ledger = [make_builder_row(key, ANA) for key in open_keys]
        titles = map(held, agency_keys)
        inputs = write_inputs(
            tmp_path / str(day), builder_ledger=ledger, agency_titles=titles
        )
        options = {"output_dir": tmp_path / "out", "run_day": date(2025, 10, day)}
        return sorted_tuples(
            daily.agency_ledger_merge(spark, inputs, **options).drop("valor_recebido")
        )

    run_merge(30, ["1-1"], ["1-1", "3-3"])
    assert run_merge(31, ["1-1", "2-2", "3-3", "7-7"], ["1-1", "2-2", "3-3"]) == [
        ("1-1", 1, "inalterado", None, 10),
        ("2-2", 2, "inalterado", None, 10),
        ("3-3", None, "incluido", date(2025, 10, 30), 1000.5),
        ("7-7", 4, "devolvido", date(2025, 10, 31), 10),
    ]


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (builder.builder_full_run, "builder_ledger", "tipo_parcela"),
        (builder.builder_returns, "builder_ledger", "tipo_parcela"),
        (realty.realty_full_run, "realty_ledger", "dsc_sit_venda"),
        (realty.realty_additions, "realty_ledger", "tipo_pagto"),
        (notary.notary_additions, "agency_titles", "campanha"),
    ],
)
def test_missing_required_column_is_named_in_error(
    spark, tiny, tmp_path, job, table, column
):
    tables = {table: Run(spark, tiny).delivered(table).drop(column)}
    with pytest.raises(StageFailedError, match=f"lacks required columns: {column}"):
        job(spark, tiny, tables=tables, output_dir=tmp_path)
    assert list(tmp_path.glob("*/returns/_commits/*.json")) == []


def test_column_is_optional_when_its_filter_is_disabled(spark, builder_inputs):
    ledger_df = (
        Run(spark, builder_inputs).delivered("builder_ledger").drop("tipo_parcela")
    )
    options = {
        "tables": {"builder_ledger": ledger_df},
        "policy": Policy(builder_filters_off=["kind"]),
    }
    additions_df = builder.builder_additions(spark, builder_inputs, **options)
    assert sorted_tuples(additions_df, "parcela", "tipo_parcela") == [
        ("1-1", None),
        ("1-2", None),
    ]


@pytest.mark.parametrize(
    ("stated", "policy", "day"),
    [
        ([(" ", "1/2/2025"), ("3/4/2025", None)], Policy(), date(2025, 4, 3)),
        ([("soon", None), ("3/4/2025", "1/2/2025")], Policy(), date(2025, 2, 1)),
        ([(None, None)], Policy(), date(2025, 10, 31)),
        (
            [("3/4/2025", None)],
            Policy(reference_day=date(2020, 1, 1)),
            date(2020, 1, 1),
        ),
    ],
)
def test_reference_day_uses_override_or_first_valid_candidate(
    spark, stated, policy, day
):
    rows = [(row_id, *dates) for row_id, dates in enumerate(stated)]
    ledger_df = make_df(
        spark, "row_id long, data_base string, data_extracao string", rows
    )
    assert (
        ledger_df.select(reference_day(ledger_df, date(2025, 10, 31), policy)).first()[
            0
        ]
        == day
    )


def test_returns_can_use_ledger_reference_day(spark, builder_inputs):
    policy = Policy(returns_on_reference_day=True)
    returns_df = builder.builder_returns(spark, builder_inputs, policy=policy)
    assert set(values(returns_df, "data_devolucao")) == {date(2025, 10, 30)}


def test_combined_blocklist_filters_additions_and_settlements(spark, builder_inputs):
    policy = Policy(builder_unites_block_lists=True, always_blocked=[ANA, BRUNO])
    for job in (builder.builder_additions, builder.builder_settlements):
        assert job(spark, builder_inputs, policy=policy).collect() == []


def test_comparison_uses_latest_of_hybrid_and_standard_returns(
    spark, builder_inputs, tmp_path
):
    builder.builder_two_version_run(spark, builder_inputs, output_dir=tmp_path)
    builder.builder_returns(spark, builder_inputs, output_dir=tmp_path)
    report_df = verification.run_comparison(spark, "", str(tmp_path), str(tmp_path))
    assert sorted_tuples(report_df, "dataset", "current_rows") == [
        ("devolucao", 2),
        ("inclusao", 2),
    ]


def unfiltered(rows, *others, **options):
    return rows


def with_corrupted_keys(transform):
    return lambda *args: transform(*args).withColumn("parcela", lit("made-up"))


@pytest.mark.parametrize(
    ("job", "module", "step", "broken", "complaint"),
    [
        (builder.builder_additions, builder, "accepted", unfiltered, "repeats keys"),
        (
            builder.builder_additions,
            builder,
            "minus",
            unfiltered,
            "already at the agency",
        ),
        (
            notary.notary_additions,
            notary,
            "spread_minus",
            unfiltered,
            "already at the agency",
        ),
        (
            notary.notary_codebtors,
            notary,
            "spread_minus",
            unfiltered,
            "protests are at the agency",
        ),
        (
            notary.notary_settlements,
            notary,
            "spread_minus",
            unfiltered,
            "still at the notary",
        ),
        (
            realty.realty_returns,
            realty.rules,
            "survivors",
            unfiltered,
            "still open at the realty",
        ),
        (
            realty.realty_returns,
            realty,
            "as_returns",
            with_corrupted_keys(realty.as_returns),
            "not at the agency: made-up",
        ),
        (
            notary.notary_additions,
            notary,
            "find_additions",
            with_corrupted_keys(notary.find_additions),
            "not at the notary: made-up",
        ),
    ],
)
def test_stage_checks_detect_faulty_transform(
    spark, tiny, tmp_path, monkeypatch, job, module, step, broken, complaint
):
    monkeypatch.setattr(module, step, broken)
    with pytest.raises(StageFailedError, match=complaint):
        job(spark, tiny, output_dir=tmp_path)
    assert list(tmp_path.rglob("_commits/*.json")) == []


def test_agency_extract_filters_by_creditor_and_due_date(spark, tmp_path):
    titles = [held("a"), held("b", vencimento="1/6/2024"), held("c", vencimento=None)]
    inputs = write_inputs(tmp_path, agency_titles=[*titles, held("d", cod_credor=2)])
    extract_df = agency.agency_extract(
        spark, inputs, ["builder"], due_to=date(2024, 5, 31)
    )
    assert values(extract_df, "parcela") == ["a"]


def test_missing_agency_column_raises_for_builder_but_is_blank_for_notary(spark):
    titles_df = make_df(spark, "movimentacoes_id long, parcela string", [(1, "77")])
    with pytest.raises(MissingInputError, match="vencimento"):
        agency.clean_builder_titles(titles_df)
    assert values(agency.clean_notary_titles(titles_df), "motivo") == [
        "VENCIMENTO vazio"
    ]


def test_realty_run(spark, tmp_path):
    def make_instalment(number, **more):
        return {"num_venda": "100", "id_parcela": number, "cpf": ANA, **more}

    def make_agency_title(number, debtor=BRUNO):
        return held(
            f"100-{number}", debtor, cod_credor=2, campanha="000041 - Imobiliaria"
        )

    payment = make_instalment(
        "03", honorario_baixado="1.5", data_recebimento="2025-01-02", valor_recebido="8"
    )
    inputs = write_inputs(
        tmp_path / "in",
        realty_ledger=[
            make_instalment("01"),
            make_instalment("02", dsc_sit_venda="Vencido"),
            *[make_instalment("06")] * 2,
            make_instalment("09", tipo_pagto="Permuta"),
        ],
        realty_payments=[
            payment,
            payment,
            make_instalment("04", honorario_baixado="0.00"),
        ],
        agency_titles=[
            *map(make_agency_title, ["02", "03", "04", "04", "06"]),
            make_agency_title("05", CARLA),
            held("ac1", CARLA, cod_credor=2, origem="A"),
        ],
    )
    out = tmp_path / "out"
    realty.realty_full_run(spark, inputs, output_dir=out)
    assert [r["PARCELA"] for r in read_csv_rows(current(out / "realty/additions"))] == [
        "100-01"
    ]
    settlements_dir = current(out / "realty/settlements") / "import"
    paid_records = read_csv_rows(settlements_dir / "lote=com_recebimento")
    assert [record["NUMERO DOC"] for record in paid_records] == ["100-03", "100-03"]
    assert metrics(out / "realty/settlements")["spared_by_agreements"] == 1
    assert metrics(out / "realty/returns")["removed_as_paid"] == 1
    assert metrics(out / "realty/contacts")["errors"] == [
        "the additions have no contacts"
    ]
    report_df = verification.realty_invariants(
        spark, inputs, output_dir=out, reuse_outputs=True
    )
    assert sorted_tuples(report_df.filter("NOT passed"), "check_name", "examples") == [
        ("return_also_settled", "100-04,100-06"),
        ("settlement_among_creditor_rejects", "100-06"),
    ]


def test_payments_accept_column_aliases(spark):
    payments_df = make_df(
        spark,
        "num_venda string, id_parcela string, honorario_baixado string, data_baixa string,"
        " valor_original string",
        [("1", "2", "-0.001", "1/2/2025", "3.455")],
    )
    expected = [("1-2", date(2025, 2, 1), Decimal("3.46"), Decimal(0))]
    assert sorted_tuples(realty.get_payments_with_fees(payments_df)) == expected
    with pytest.raises(MissingInputError):
        realty.get_payments_with_fees(payments_df.drop("data_baixa"))


def make_protest_row(protocol, debtor, consent_date="01/01/2024", **more):
    row = {
        "protocolo": protocol,
        "cpfcnpj": debtor,
        "dtanuencia": consent_date,
        "custas": "35,00",
    }
    return row | {"dataextracao": "2025-10-30"} | more


def held_protest(protocol, debtor=BRUNO, **more):
    return held(protocol, debtor, cod_credor=3, cod_campanha=60, **more)


def test_notary_run(spark, tmp_path):
    inputs = write_inputs(
        tmp_path / "in",
        notary_ledger=[
            make_protest_row("10", ANA),
            make_protest_row("10", FIRM, "01/01/2010"),
            make_protest_row("20", BRUNO, "01/01/2010"),
            make_protest_row("20", BRUNO, "unknown"),
            make_protest_row("30", CARLA),
        ],
        agency_titles=[
            held_protest("40"),
            held_protest("50"),
            held_protest("bad-key", CARLA, campanha="000078 - X"),
        ],
        notary_costs=[
            {"protocolo": "4.0", "vr_pago_custas": "1,999", "vr_pago_cancelamento": "2"}
        ],
    )
    out = tmp_path / "out"
    notary.notary_full_run(spark, inputs, output_dir=out)
    additions = read_csv_rows(current(out / "notary/additions"))
    assert [(r["Campanha"], r["PARCELA"], r["CPFCNPJ CLIENTE"]) for r in additions] == [
        ("Campanha 58", "10", "44.444.444/0001-44"),
        ("Campanha 78", "30", "333.333.333-33"),
        ("Campanha 94", "20", "222.222.222-22"),
    ]
    (codebtor,) = read_csv_rows(current(out / "notary/codebtors"))
    assert (codebtor["cpfcnpj"], codebtor["tipo_enriquecimento"]) == (
        ANA,
        "CPF_ADICIONAL",
    )
    settlements_dir = current(out / "notary/settlements")
    (settlement,) = read_csv_rows(settlements_dir / "import")
    assert (settlement["VALOR RECEBIDO"], settlement["DT. PAGAMENTO"]) == (
        "3,99",
        "30/10/2025",
    )
    assert [
        record["numero_doc"] for record in read_csv_rows(settlements_dir / "to_check")
    ] == ["50"]


def test_notary_settlements_require_extraction_date(spark, tmp_path):
    inputs = write_inputs(tmp_path, agency_titles=[held_protest("40")])
    with pytest.raises(StageFailedError, match="no extraction date"):
        notary.notary_settlements(spark, inputs)


def test_fee_columns_are_matched_by_keyword(spark):
    report_df = make_df(spark, "a string, b string, c string", [("7", "1,00", "2,00")])
    report_df = report_df.toDF("protocolo", "Vr. Pago Cancelamento", "Custas (pago)")
    assert sorted_tuples(notary.parse_paid_fees(report_df)) == [("7", 2, 1, 3)]


@pytest.fixture
def settlement_passes(monkeypatch) -> list[int]:
    """Record how many times each Parquet write's query plan computes the builder settlements."""
    counts = []
    original_find = builder.find_settlements
    original_write = DataFrameWriter.parquet

    def find_with_marker(*args):
        return original_find(*args).filter("numero_doc != 'no such title'")

    def count_markers_and_write(writer, path):
        counts.append(
            writer._df._jdf.queryExecution()
            .analyzed()
            .toString()
            .count("no such title")
        )
        original_write(writer, path)

    monkeypatch.setattr(builder, "find_settlements", find_with_marker)
    monkeypatch.setattr(DataFrameWriter, "parquet", count_markers_and_write)
    return counts


def test_merge_computes_settlements_once(spark, builder_inputs, settlement_passes):
    merged_df = daily.agency_ledger_merge(spark, builder_inputs)
    assert values(merged_df.filter("situacao = 'baixado'"), "chave") == ["2-2"]
    assert sum(settlement_passes) == 1


def test_comparison_computes_settlements_once(spark, builder_inputs, settlement_passes):
    report_df = verification.run_comparison(spark, builder_inputs)
    assert values(report_df, "dataset") == ["devolucao", "inclusao"]
    assert sum(settlement_passes) == 1
