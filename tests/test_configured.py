"""Tests for spec-driven pipeline runs."""

import json
from copy import deepcopy
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from duetally.errors import SpecError, StageFailedError
from duetally.plans.configured import (
    REALTY_SPEC,
    Hooks,
    configured_rejects,
    configured_run,
)
from duetally.plans.specs import check_spec, read_spec
from tests.support import (
    read_csv_rows,
    current,
    make_df,
    metrics,
    list_segments,
    sorted_tuples,
    values,
    write_inputs,
)

AGE_VALIDATOR = {"type": "age", "column": "vencimento"}
AMOUNT_VALIDATOR = {"type": "amount_range", "column": "valor", "high": 9.5}


def changed(path: str, value) -> dict:
    """Return a copy of the default spec with the entry at the dotted path set to `value`."""
    spec = node = deepcopy(REALTY_SPEC)
    *parents, leaf = [int(part) if part.isdigit() else part for part in path.split(".")]
    for part in parents:
        node = node[part]
    node[leaf] = value
    return spec


@pytest.mark.parametrize(
    ("path", "value", "complaint"),
    [
        ("name", "../elsewhere", "plain word"),
        ("actions.novo", "mine", "action novo must be one of"),
        ("agency", None, "agency must be a mapping"),
        ("agency.source.creditor", "plumber", "creditor must be one of"),
        ("agency.source.due_from", "soon", "soon"),
        ("creditor.key", {"columns": ["a"]}, "type"),
        ("creditor.validators.0.type", "requried", "type must be one of"),
        ("creditor.validators.1.exlude", ["x"], "exlude"),
        ("creditor.validators.1.exclude", "PERMUTA", "must be a list"),
        ("creditor.validators.1.mode", "fuzzy", "match mode"),
        ("creditor.stages.0.enabled", "no", "enabled must be one of"),
        ("export.split_by", "absent", "split_by"),
        ("export.constants", ["credor"], "constants must be a mapping"),
        ("export.constants", {"valor": "x"}, "two columns"),
        ("export.dates.data_carga", "dd/MM/YYYY", "no date format"),
        ("creditor.stages.0.date_formats", ["yyyy'"], "no date format"),
        ("agency.validators.0.pattern", "[", "no regular expression"),
        ("agency.validators.0.reason", "a b", "plain word"),
        (
            "agency.source",
            {"type": "database", "url": "jdbc:x"},
            "either a table or a query",
        ),
        (
            "agency.validators.0",
            {"type": "custom", "condition": 5},
            "text or a function",
        ),
        (
            "agency.validators.0",
            AGE_VALIDATOR | {"min_days": "ninety"},
            "must be a whole number",
        ),
        (
            "agency.validators.0",
            AGE_VALIDATOR | {"min_days": True},
            "must be a whole number",
        ),
        (
            "agency.validators.0",
            AGE_VALIDATOR | {"min_days": 9, "max_days": 1},
            "no age",
        ),
        ("agency.validators.0", AMOUNT_VALIDATOR | {"low": "abc"}, "abc"),
        ("agency.validators.0", AMOUNT_VALIDATOR | {"low": 10}, "no amount"),
    ],
)
def test_rejects_invalid_spec_without_spark(path, value, complaint):
    with pytest.raises(SpecError, match=complaint):
        check_spec(changed(path, value))


def test_accepts_java_specific_regex_syntax():
    for pattern in (
        r"(?U)\p{L}++\z",
        r"(?<n>a)\k<n>\Q[\E",
        r"[a-z&&[^x]]\h(?<=a|bc)(?iU:\\)",
    ):
        check_spec(changed("agency.validators.0.pattern", pattern))


@pytest.mark.parametrize(
    ("path", "value"),
    [
        ("agency.validators.0.pattern", r"\p{Nonsense}"),
        ("agency.validators.0", {"type": "custom", "condition": "valor >"}),
        ("export.dates.data_carga", "ddd"),
    ],
)
def test_spark_compile_errors_are_raised_before_reading_sources(spark, path, value):
    with pytest.raises(SpecError, match="Spark cannot use"):
        configured_run(spark, "nowhere", changed(path, value))


def test_reports_every_rejected_row_with_its_failed_rule(spark, tmp_path):
    valid_row = {"cpf": "1", "num_venda": "100", "id_parcela": "01", "vencimento": "x"}
    valid_row |= {"valor_atualizado": " 5,0", "observacao_parcela": "note"}
    inputs = write_inputs(
        tmp_path / "in",
        realty_ledger=[
            valid_row | {"cpf": " ", "vencimento": None, "tipo_pagto": "permuta"},
            valid_row | {"tipo_pagto": "permuta"},
            valid_row,
            valid_row | {"num_venda": "1.00"},
        ],
        agency_titles=[
            {"cod_credor": 2, "parcela": key} for key in ("1-1", "100-02", " 100-02")
        ],
    )
    rejects_df = configured_rejects(spark, inputs, output_dir=tmp_path / "out")
    assert sorted_tuples(rejects_df) == [
        ("agency", 1, "key_pattern", "", None, "1-1", None, None, None),
        ("agency", 3, "duplicate", "", 2, "100-02", None, None, None),
        (
            "creditor",
            1,
            "required",
            "cpf,vencimento",
            None,
            "100-01",
            " ",
            None,
            " 5,0",
        ),
        ("creditor", 2, "kind", "", None, "100-01", "1", "x", " 5,0"),
        ("creditor", 4, "duplicate", "", 3, "100-01", "1", "x", " 5,0"),
    ]
    output_dir = tmp_path / "out/configured/realty"
    written_df = spark.read.parquet(str(current(output_dir) / "rejects/creditor"))
    assert (written_df.columns[0], values(written_df, "observacao_parcela")) == (
        "motivo",
        ["note"] * 3,
    )
    metric_names = "rejected_required rejected_kind rejected_duplicate blank_cpf after_stages".split()
    assert [metrics(output_dir)[f"creditor_{name}"] for name in metric_names] == [1] * 5


def test_new_creditor_requires_only_a_spec(spark, tmp_path):
    (tmp_path / "school.csv").write_text(
        "Aluno;Mês;Vencimento;CPF;Turno\n"
        "a.1;01;01/01/2024;11111111111;Manhã\n"
        "a1;01;01/02/2024;11111111111;Noite\n"
        "a2;01;01/01/2024;22222222222;Noite\n"
        "a3;01;30/10/2025;33333333333;Noite\n"
        "a4;01;01/01/2024;44444444444;Noite\n"
        "a5;01;01/01/2024;55555555555;Noite\n",
        encoding="utf-8",
    )
    split_options = {
        "column": "turno",
        "mappings": {"dia": ["man"]},
        "default": "noite",
    }
    spec = {
        "name": "school",
        "creditor": {
            "source": {"type": "files", "path": f"{tmp_path}/*.csv", "newest": True},
            "key": {"type": "composite", "columns": ["aluno", "mes"], "separator": "/"},
            "validators": [
                {"type": "age", "column": "vencimento", "min_days": 30},
                {"type": "custom", "condition": "false", "enabled": False},
                {
                    "type": "listed",
                    "column": "cpf",
                    "source": {"type": "table", "name": "spared"},
                },
            ],
            "stages": [
                {"type": "dedupe"},
                {"type": "split_by_terms", "mode": "prefix", **split_options},
            ],
        },
        "agency": {
            "source": {"type": "table", "name": "held"},
            "key": {"type": "custom", "expression": "upper(id)"},
            "stages": [
                {
                    "type": "custom",
                    "function": lambda df: df.withColumn("segment", lit("x")),
                }
            ],
        },
        "actions": {"novo": "creditor_only", "baixa": "agency_only", "igual": "both"},
        "export": {
            "columns": ["segment"],
            "dates": {"mes": "MM/yyyy"},
            "split_by": "segment",
        },
    }
    tables = {
        "held": make_df(spark, "id string", ["a2/01", "a9/01", "test"]),
        "spared": make_df(spark, "documento string", ["444.444.444-44"]),
    }
    hooks = Hooks(
        before=lambda df, side: df.filter("id != 'test'") if side == "agency" else df,
        after=lambda df, side: df.filter("chave != 'A5/01'"),
    )
    result_df = configured_run(
        spark, "", spec, hooks, tables=tables, output_dir=tmp_path / "out"
    )
    assert sorted_tuples(result_df) == [
        ("A1/01", "novo", "dia", "10/2025"),
        ("A2/01", "igual", "noite", "10/2025"),
        ("A9/01", "baixa", "x", "10/2025"),
    ]
    output_dir = tmp_path / "out/configured/school"
    assert list_segments(current(output_dir) / "import/novo") == ["dia"]
    assert [
        r["chave"] for r in read_csv_rows(current(output_dir) / "import/baixa")
    ] == ["A9/01"]
    steps = ["before_filters", "after_1_age", "after_3_listed", "after_stages"]
    assert [metrics(output_dir)[f"creditor_{step}"] for step in steps] == [6, 5, 4, 2]
    rejects_df = configured_rejects(spark, "", spec, hooks, tables=tables)
    assert sorted_tuples(rejects_df, "source_id", "motivo", "kept_id") == [
        (2, "dedupe", 1),
        (4, "age", None),
        (5, "listed", None),
        (6, "after_hook", None),
    ]


def test_remaining_validator_and_stage_types_run(spark, tiny):
    spec = changed("export", {"columns": ["segment"]})
    spec["creditor"]["key"] = {
        "type": "fallback",
        "preferred": "id",
        "groups": [["id_parcela"]],
    }
    spec["creditor"]["validators"] = [
        {"type": "unique", "column": "chave"},
        {"type": "date_window", "column": "vencimento", "earliest": "2020-01-01"},
        {"type": "years", "column": "vencimento"},
        {"type": "amount_range", "column": "valor_original", "low": 1, "high": 90_000},
        {"type": "phone", "column": "telefone"},
        {"type": "no_line_breaks", "columns": ["cliente"]},
        {"type": "overdue_debtor", "debtor": "cpf", "due": "vencimento"},
    ]
    litigation_source = {"type": "litigation", "creditor": "realty"}
    spec["creditor"]["stages"] = [
        {"type": "line_breaks", "action": "clean"},
        {"type": "split_by_list", "column": "cpf", "source": litigation_source},
    ]
    spec["agency"]["stages"] = [
        {"type": "split_by_value", "column": "origem", "order_by": "movimentacoes_id"}
    ]
    actual = set(sorted_tuples(configured_run(spark, tiny, spec), "acao", "segment"))
    assert {("novo", "extrajudicial"), ("baixa", "I")} <= actual


def test_failed_run_calls_on_error_hook(spark, tiny):
    errors = []
    with pytest.raises(StageFailedError, match="lacks required columns: absent"):
        spec = changed("export.columns", ["absent"])
        configured_run(spark, tiny, spec, Hooks(on_error=errors.append))
    assert len(errors) == 1


def test_example_spec_runs(spark, tiny):
    pytest.importorskip("yaml")
    spec = read_spec(Path(__file__).parents[1] / "examples/builder.yaml")
    actual = sorted_tuples(configured_run(spark, tiny, spec), "acao", "segment")
    assert ("inclusao", "extrajudicial") in actual


def creditor_keys(spark, data_dir, source: dict, column: str) -> list[str]:
    """Return a creditor source's keys by reconciling it against agency data with no matches."""
    spec = changed("export", {})
    spec["creditor"] = {
        "source": source,
        "key": {"type": "column", "column": column},
        "stages": [{"type": "drop_empty"}, {"type": "dedupe"}],
    }
    return values(configured_run(spark, data_dir, spec), "chave")


def test_mail_source_reads_latest_matching_ledger_or_fails(spark, tmp_path):
    def make_attachment(day, sender, contract):
        text = (
            f"CPFCNPJ;NUMERO CONTRATO;PARCELA;VENCIMENTO;VALOR;STATUS\n1;{contract}\n"
        )
        metadata = {"received_at": datetime(2025, 10, day), "sender": sender}
        return metadata | {"file_name": "base_x.csv", "content": text.encode()}

    files = [
        make_attachment(25, "north@x", "A"),
        make_attachment(28, "North@x", "B"),
        make_attachment(30, "south@x", "C"),
    ]
    inputs = write_inputs(tmp_path, mail_files=files)
    source = {"type": "mail", "sender": "north", "min_bytes": 1}
    assert creditor_keys(spark, inputs, source, "numero_contrato") == ["B"]
    for overrides, message in [
        ({"min_bytes": 99}, "too_small"),
        ({"days_back": 1}, "no ledger"),
    ]:
        with pytest.raises(StageFailedError, match=message):
            creditor_keys(spark, inputs, source | overrides, "numero_contrato")


def test_pages_source_reads_configured_fields(spark, tmp_path):
    page = {"pull_id": 1, "page_no": 1, "page_size": 9, "http_status": 200}
    body = '{"rows": [{"ID": 7}, {"ID": 7}, {}, {"ID": "8"}]}'
    inputs = write_inputs(tmp_path, realty_pages=[page | {"body": body}])
    source = {
        "type": "pages",
        "name": "realty_pages",
        "item_path": "rows",
        "fields": ["ID"],
    }
    assert creditor_keys(spark, inputs, source, "id") == ["7", "8"]


def test_read_spec_expands_environment_variables(tmp_path, monkeypatch):
    path = tmp_path / "spec.json"
    path.write_text(json.dumps(changed("name", "${LEDGER_NAME}")))
    with pytest.raises(SpecError, match="LEDGER_NAME is not set"):
        read_spec(path)
    monkeypatch.setenv("LEDGER_NAME", "school")
    assert read_spec(path)["name"] == "school"
