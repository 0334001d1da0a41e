"""Tests for screening, key and report jobs against small hand-written results and side outputs."""

from datetime import date
from decimal import Decimal

import pytest

from duetally.plans import (
    configured,
    daily,
    debtor_lists,
    notary_files,
    reports,
    screening,
    title_keys,
)
from tests.support import (
    read_csv_rows,
    current,
    metrics,
    list_segments,
    sorted_tuples,
    write_inputs,
)

ANA = "11111111111"
BIA = "22222222222"
CAIO = "33333333333"
FIRM = "44444444000144"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, publish to tmp_path and return its sorted rows."""

    def run_job(job, **tables) -> list[tuple]:
        return sorted_tuples(
            job(spark, write_inputs(tmp_path / "in", **tables), output_dir=tmp_path)
        )

    return run_job


def rows(columns: str, *records, **defaults) -> list[dict]:
    """Build row dicts from tuples (or scalars for a single column) and shared default values."""
    names = columns.split()
    return [
        defaults | dict(zip(names, record if len(names) > 1 else [record]))
        for record in records
    ]


def titles(columns: str, *records) -> list[dict]:
    """Create builder ledger rows that default to valid, open and long overdue, keyed 1-1, 1-2, etc."""
    defaults = {
        "numero_contrato": "1",
        "cpfcnpj_cliente": ANA,
        "vencimento": "01/01/2024",
        "status_titulo": "EM ABERTO",
        "tipo_parcela": "ITBI",
    }
    return [
        defaults | {"parcela": str(n)} | row
        for n, row in enumerate(rows(columns, *records), 1)
    ]


def test_due_date_rules_at_boundaries(run, tmp_path):
    due_dates = "31/12/2021 2022-01-01 2/8/2025 3/8/2025 26/10/2025 31/12/1899 30/02/2024".split()
    assert run(
        screening.due_date_rules, builder_ledger=rows("vencimento", *due_dates)
    ) == [
        (1, date(2021, 12, 31), False, True, True, False),
        (2, date(2022, 1, 1), True, True, True, True),
        (3, date(2025, 8, 2), True, True, True, True),
        (4, date(2025, 8, 3), True, False, True, False),
        (5, date(2025, 10, 26), False, False, True, False),
        (6, date(1899, 12, 31), False, True, False, False),
        (7, None, False, True, False, False),
    ]
    counts = metrics(tmp_path / "screening/due_dates")
    assert [
        counts[f"in_window_{reason}"] for reason in ("too_early", "too_late", "undated")
    ] == [2, 1, 1]


def test_key_pattern_rules_in_three_match_modes(run):
    agency_rows = rows("parcela", "123-45", "123-45\n", " 123-456", "12-345", None)
    assert run(screening.key_pattern_rules, agency_titles=agency_rows) == [
        (1, True, True, True),
        (2, True, False, True),
        (3, False, False, True),
        (4, False, False, False),
        (5, False, False, False),
    ]


def test_reports_first_failed_rule_per_title(run, tmp_path):
    cases = {
        (" cobrança", "aberto ", "Pro Soluto"): None,
        ("COB DE OBRA", "CANCELADO", "ITBI"): "campaign",
        (None, "ABERTO", "ITBI"): "campaign",
        ("COB", "Em Negociação", "ITBI"): "status_excluded",
        ("COB", None, "PERMUTA"): "status",
        ("COB", "ABERTO", "permuta"): "kind_exact",
        ("COB", "ABERTO", "TAXA ITBI"): "kind_prefix",
        ("COB", "ABERTO", None): "kind_contains",
    }
    agency_rows = rows("campanha status_titulo tipo_parcela", *cases)
    actual = run(screening.campaign_status_kind_rules, agency_titles=agency_rows)
    assert actual == list(enumerate(cases.values(), 1))
    assert (
        metrics(tmp_path / "screening/campaign_status_kind")["failed_rule=campaign"]
        == 2
    )


def test_line_breaks_are_flagged_and_cleaned(run):
    ledger = rows("devedor cep credor", (" A\r\n\nB", "1\r", None), ("A\tB", None, "C"))
    assert run(screening.line_break_rules, notary_ledger=ledger) == [
        (1, True, "devedor,cep", " A B", None, None),
        (2, False, "", "A\tB", None, "C"),
    ]


def test_formatted_document_does_not_match_blocklist_as_text(run):
    ledger = rows("cpfcnpj_cliente", f" {ANA}", "111.111.111-11", "abc", " ", None)
    blocked = rows("documento", ANA, ANA, "ABC ", "", None)
    assert run(
        screening.listed_document_rules, builder_ledger=ledger, blocked_docs=blocked
    ) == [
        (1, True, True, False, True),
        (2, False, True, True, False),
        (3, True, False, False, True),
        (4, False, False, True, False),
        (5, False, False, True, False),
    ]


def test_reports_all_failed_rules(run):
    ledger = rows(
        "id_parcela valor_original cpf telefone",
        ("1", "0,01", ANA, "(31) 3000-1111"),
        ("2", "50.000,00", ANA, " "),
        ("3", "50000,01", BIA, "3000"),
        ("3 ", "1", ANA, None),
        ("4", None, "-", None),
    )
    agency_rows = rows("cpfcnpj_cliente", "111.111.111-11", "-")
    assert run(
        screening.range_lookup_phone_rules,
        realty_ledger=ledger,
        agency_titles=agency_rows,
    ) == [
        (3, "-3", "duplicate;range;lookup;phone"),
        (4, "-3", "duplicate"),
        (5, "-4", "range;lookup"),
    ]


def test_row_counts_per_step_in_both_filter_funnels(run):
    ledger = titles(
        "cpfcnpj_cliente status_titulo tipo_parcela vencimento",
        *[
            (ANA,),
            (ANA, "EM ABERTO", "ITBI", "30/10/2025"),
            (ANA, "EM ABERTO", "TAXA"),
            (None,),
        ],
        *[
            (BIA, "EM ABERTO", "ITBI", "30/10/2025"),
            (BIA, "BAIXADO"),
            (CAIO,),
            (CAIO, "BAIXADO"),
        ],
    )
    blocked = rows("documento", CAIO)
    actual = run(screening.filter_funnel, builder_ledger=ledger, blocked_docs=blocked)
    assert [row[2] for row in actual] == [
        "start",
        "status",
        "kind",
        "overdue",
        "blocked",
    ] * 2
    assert [row[3:] for row in actual[:5]] == [(7, 0), (5, 2), (4, 1), (3, 1), (2, 1)]
    assert [row[3:] for row in actual[5:]] == [(7, 0), (2, 5), (2, 0), (2, 0), (1, 1)]


def test_normalised_keys_ignore_case_and_punctuation(run):
    keys = ("1", " 01"), ("é.2-a", "01"), ("3", "01"), (None, "x")
    ledger = rows("numero_contrato parcela", *keys)
    agency_rows = rows(
        "parcela cod_credor", ("1-01 ", 1), ("1-01", 1), ("É2A-0/1", 1), ("3-01", 2)
    )
    assert run(
        title_keys.normalised_keys, builder_ledger=ledger, agency_titles=agency_rows
    ) == [
        (1, "1-01", "1-01", True, True),
        (2, "é.2-a-01", "É2A-01", False, True),
        (3, "3-01", "3-01", False, False),
        (4, "-x", "-X", False, False),
    ]


def test_fallback_keys_use_best_available_columns(run):
    ledger = rows("numero_contrato parcela", ("1", "a"), (" 1", "a "), (None, "A"))
    agency_rows = rows("parcela", "1-a ", None, " ")
    assert run(
        title_keys.fallback_keys, builder_ledger=ledger, agency_titles=agency_rows
    ) == [
        ("agency_titles", "", 2),
        ("agency_titles", "1-a", 1),
        ("builder_ledger", "1||a", 2),
        ("builder_ledger", "||A", 1),
    ]


def test_settled_status_lookup_uses_earliest_agency_row(run):
    ledger = titles("status_titulo", "baixado", "BAIXADO", "BAIXADO", "EM ABERTO")
    agency_rows = rows(
        "parcela status_titulo cod_credor",
        *[("1-1", "other's", 2), (" 1-1", " Aberto", 1), ("1-1", "later", 1)],
        *[("1-2", None, 1), ("1-2", "later", 1), ("1-4", "unpaid", 1)],
    )
    assert run(
        title_keys.settled_status_lookup,
        builder_ledger=ledger,
        agency_titles=agency_rows,
    ) == [
        ("1-1", 2, " Aberto"),
        ("1-2", 4, ""),
        ("1-3", None, ""),
    ]


def test_unmatched_protocols_are_reported_in_order(run, tmp_path):
    ledger = rows("protocolo", "A1 ", "z", "Z", "y", " ")
    agency_rows = rows("parcela cod_credor", ("a1", 3), ("B", 3), (None, 3), ("y", 1))
    expected = [("y", "apenas_base_a"), ("z", "apenas_base_a"), ("b", "apenas_base_b")]
    actual = run(
        title_keys.key_differences, notary_ledger=ledger, agency_titles=agency_rows
    )
    report = read_csv_rows(current(tmp_path / "keys/differences"))
    assert actual == sorted(expected)
    assert [(row["valor"], row["origem"]) for row in report] == expected


def test_ledger_is_cleaned_by_configured_column_roles(run):
    ledger = rows(
        "num_venda id_parcela cliente cpf telefone vencimento valor_atualizado",
        (),
        ("1.a", "01", " joão", "1.1", "+55 (031) 3000-1111", "5/1/2024", "R$ 1.234,50"),
        ("1A", "0-1", "a later copy"),
        (None, None, "keyless"),
    )
    assert run(configured.configured_treat, realty_ledger=ledger) == [
        ("-", 4, "KEYLESS", None, "", "", None, 0, 0),
        (
            "1A-01",
            2,
            "JOÃO",
            None,
            "11",
            "3130001111",
            date(2024, 1, 5),
            Decimal("1234.5"),
            0,
        ),
    ]


def test_litigation_list_unions_court_cases_and_agency_campaign(run, tmp_path):
    cases = rows(
        "grupo_empresarial numero_cnj cpf_cnpj",
        *[
            (" construtora", "1", "1.1"),
            ("CONSTRUTORA", "2", "1.1"),
            ("CONSTRUTORA", "none", "3"),
        ],
        *[("IMOBILIARIA", "3", "22"), ("IMOBILIARIA", "4", "-"), ("OTHER", "5", "4")],
    )
    agency_rows = rows(
        "cpfcnpj_cliente cod_campanha", ("11", 4), ("5", 12), cod_credor=5
    )
    assert run(
        debtor_lists.litigation_list, court_cases=cases, agency_titles=agency_rows
    ) == [
        (1, "11", "COURT", "1.1"),
        (2, "11", "AGENCY", "11"),
        (2, "22", "COURT", "22"),
    ]
    output_dir = tmp_path / "agency/litigation_list"
    assert list_segments(current(output_dir) / "rows") == ["1", "2"]
    expected_metrics = {
        "agency_rows": 2,
        "court_rows": 3,
        "repeats_removed": 2,
        "rows_out": 3,
    }
    assert metrics(output_dir) == expected_metrics


def test_parses_fixed_width_and_delimited_notary_lines_and_flags_malformed(
    run, tmp_path
):
    header = "".join(name.ljust(12) for name in notary_files.FIELD_NAMES)
    lines = rows(
        "file_id line_no line_text",
        *[(1, 1, header), (1, 2, "77".ljust(36) + "Ana;  Lima"), (1, 3, " ")],
        *[
            (2, 1, '78;1;2;"Bia ""B"";";4;5;6;7;8;9; C '),
            (2, 2, "79;1"),
            (2, 3, " " + ";" * 10),
        ],
    )
    assert run(notary_files.notary_text_parse, notary_lines=lines) == [
        (1, 2, None, "77", "", "", "Ana; Lima", *[""] * 7),
        (2, 1, None, "78", "1", "2", 'Bia "B";', *"456789C"),
        (2, 2, "formato_nao_reconhecido", *[None] * 11),
        (2, 3, "protocolo_vazio", *[None] * 11),
    ]
    output_dir = tmp_path / "notary/text_parse"
    assert metrics(output_dir) == {
        "lines_read": 6,
        "lines_parsed": 2,
        "lines_ignored": 2,
    }
    assert {row["line_text"] for row in read_csv_rows(current(output_dir))} == {
        "79;1",
        " " + ";" * 10,
    }


def test_returns_are_exported_in_import_layout(run, tmp_path):
    agency_rows = rows(
        "parcela nome_razao_social vencimento valor tipo_parcela",
        ("1-1", ' Zé; "Z"\n', "2024-01-05", "-1.234,5", "itbi"),
        ("1-2",),
        status_titulo="ABERTO",
        cpfcnpj_cliente=ANA,
    )
    actual = run(daily.layout_export, agency_titles=agency_rows)
    return_fields = ("31/10/2025", "98")
    assert {(row[1], row[3], *row[8:]) for row in actual} == {
        ("extrajudicial", ANA, *return_fields)
    }
    assert [(row[0], *row[4:8]) for row in actual] == [
        ("1-1", ' Zé; "Z"\n', "05/01/2024", "-1234,50", "ITBI"),
        ("1-2", "", "", "", ""),
    ]
    assert list_segments(current(tmp_path / "builder/returns_export") / "import") == [
        "extrajudicial"
    ]


def test_rejected_row_is_counted_once_per_reason(run):
    actual = run(
        reports.reject_reason_counts,
        builder_ledger=titles(
            "cpfcnpj_cliente vencimento", (ANA,), ("nan", None), (" ",), (BIA,)
        ),
        notary_ledger=rows("dtanuencia", "01/01/1899"),
        agency_titles=rows(
            "parcela cod_credor", ("1-1", 1), (" ", 1), ("1-1", 3), cod_campanha=60
        ),
    )
    assert actual == [
        ("agency_treat_builder", "CHAVE_VAZIA", 1, 50),
        ("agency_treat_notary", "PARCELA contem hifen", 1, 100),
        ("agency_treat_notary", "VENCIMENTO vazio", 1, 100),
        ("builder_treat", "CPF/CNPJ nulo ou vazio", 2, 50),
        ("builder_treat", "VENCIMENTO_INVALIDO", 1, 25),
        ("notary_treat", "DtAnuencia anterior a 1900", 1, 100),
    ]


def test_quality_profile_counts_raw_values(run):
    agency_rows = rows(
        "parcela status_titulo valor",
        *[("1", "A", "1,00"), ("1", "A", "2"), ("1 ", "a", "4")],
        *[(None, "", "9"), (None, None, "x")],
    )
    profile = {
        row[:2]: row[2]
        for row in run(reports.quality_profile, agency_titles=agency_rows)
    }
    assert [
        profile["nulls", column] for column in ("parcela", "valor", "campanha")
    ] == [2, 0, 5]
    assert {key: value for key, value in profile.items() if key[0] != "nulls"} == {
        ("rows", "total"): 5,
        ("rows", "repeated_parcela"): 1,
        **{
            ("status_titulo", status): count
            for status, count in {"A": 2, "a": 1, "": 1}.items()
        },
        **{
            ("valor", stat): value
            for stat, value in {"sum": 16, "mean": 4, "median": 3}.items()
        },
    }


def test_overdue_bucket_bounds_are_inclusive(run):
    ledger = titles(
        "vencimento valor empreendimento status_titulo",
        *[
            ("01/12/2025", "1", "sol "),
            ("01/10/2025", "2", "SOL"),
            ("30/09/2025", "4", "Sol"),
        ],
        *[
            ("02/08/2025", None, "SOL"),
            ("01/08/2025", "8", None),
            ("someday", "16", None),
        ],
        ("01/08/2025", "32", None, "BAIXADO"),
    )
    assert run(reports.overdue_buckets, builder_ledger=ledger) == [
        ("", "91+", 1, 8, 91),
        ("", "sem_data", 1, 16, None),
        ("SOL", "0-30", 2, 3, 15),
        ("SOL", "31-90", 2, 4, 60.5),
    ]


def test_protocol_with_recent_and_old_rows_counts_as_recent(run):
    recent_date, old_date = "26/11/2020", "25/11/2020"
    ledger = rows(
        "protocolo dtanuencia custas",
        *[("1", recent_date, "1"), ("1", old_date, "2"), ("2", recent_date, None)],
        *[("3", old_date, "4"), ("3", old_date, "4"), ("3", "never", "16")],
    )
    assert run(reports.notary_campaign_summary, notary_ledger=ledger) == [
        ("Campanha 58", 3, 2, 1, 2, 3),
        ("Campanha 94", 2, 1, 0, 0, 8),
    ]


def test_debtors_are_grouped_transitively_by_shared_protests(run):
    ledger = rows(
        "protocolo cpfcnpj",
        *[("1", FIRM), ("1", BIA), ("2", "222.222.222-22"), ("2", CAIO), ("2", CAIO)],
        *[("2", "123"), ("3", "123"), ("3", ANA)],
        dtanuencia="01/01/2024",
    )
    assert run(reports.codebtor_groups, notary_ledger=ledger) == [
        (ANA, ANA, 1, 1),
        *[(document, BIA, 3, 2) for document in (BIA, CAIO, FIRM)],
    ]
