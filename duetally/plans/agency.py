"""Agency-side reconciliation jobs that extract and validate each creditor's titles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    upper,
    when,
)

from duetally.functions.dates import is_date_only, parse_date
from duetally.functions.keys import NUMERIC_KEY_PATTERN, title_key
from duetally.functions.logic import concat_matching_labels, first_matching_label
from duetally.functions.money import parse_amount
from duetally.functions.text import digits, is_blank, matches_pattern, or_null, trimmed
from duetally.operators.columns import (
    require_columns,
    parse_columns,
    trim_string_columns,
)
from duetally.operators.dedupe import first_per_key, flag_all_duplicates
from duetally.operators.rules import DateWindow, RequiredRule
from duetally.operators.summaries import union_by_name
from duetally.plans.common import counts_by, write_cleaning_results
from duetally.plans.creditors import (
    BUILDER,
    CREDITORS,
    NOTARY,
    REALTY,
    Creditor,
    get_creditor,
)
from duetally.plans.outputs import Output
from duetally.plans.policy import STANDARD_POLICY, Policy
from duetally.plans.runs import Run, Stage, stage

# Agency status codes, and the origin codes for manually entered and imported titles.
OPEN, SETTLED_BY_AGREEMENT, RETURNED, CANCELLED = range(4)
ORIGINAL_ORIGINS = ("C", "I")

MIN_VALID_DATE = date(1900, 1, 1)

# Columns required to clean agency titles.
TITLE_COLUMNS = (
    "parcela",
    "cpfcnpj_cliente",
    "numero_contrato",
    "vencimento",
    "valor",
    "status_titulo",
)

# Deduplication key: a reimported title matches its first import on all of these columns.
REIMPORT_COLUMNS = (
    *TITLE_COLUMNS,
    "campanha",
    "credor",
    "cnpj_credor",
    "nome_razao_social",
    "empreendimento",
    "data_cadastro",
    "tipo_parcela",
)


def select_titles(
    transactions_df: DataFrame,
    creditor: Creditor,
    due_from: date | None = None,
    due_to: date | None = None,
) -> DataFrame:
    """Return a creditor's manual or imported titles that are open or settled by agreement."""
    titles_df = transactions_df.filter(
        (col("cod_credor") == creditor.code)
        & col("cod_status").isin(OPEN, SETTLED_BY_AGREEMENT)
        & col("origem").isin(*ORIGINAL_ORIGINS)
    )
    if creditor.campaigns:
        titles_df = titles_df.filter(col("cod_campanha").isin(*creditor.campaigns))
    if due_from or due_to:
        titles_df = titles_df.filter(
            DateWindow("vencimento", due_from, due_to).passes(titles_df)
        )
    if creditor.merges_reimports:
        require_columns(titles_df, REIMPORT_COLUMNS, "the agency's ledger")
        titles_df = first_per_key(titles_df, REIMPORT_COLUMNS, ["movimentacoes_id"])
    return titles_df


def create_extract_stage(
    creditors: Sequence[Creditor],
    output_dir: str,
    due_from: date | None = None,
    due_to: date | None = None,
) -> Stage:
    """Create a stage that writes one ledger per creditor, with all source columns."""

    def build(run: Run, out: Output) -> DataFrame:
        transactions_df = run.table("agency_titles")
        ledgers_df = union_by_name(
            select_titles(transactions_df, c, due_from, due_to) for c in creditors
        )
        count_exprs = counts_by("cod_credor", [c.code for c in creditors])
        return out.store(
            ledgers_df, "cod_credor" if len(creditors) > 1 else None, **count_exprs
        )

    return Stage("agency_extract", output_dir, build)


EXTRACT_STAGES = {
    c: create_extract_stage([c], f"{c.name}/agency_extract") for c in CREDITORS.values()
}


def _add_key_and_duplicate_flag(titles_df: DataFrame) -> DataFrame:
    require_columns(titles_df, TITLE_COLUMNS, "the agency's ledger")
    keyed_df = titles_df.withColumn("chave", title_key("parcela"))
    return flag_all_duplicates(keyed_df, "chave", "movimentacoes_id", "_repeated")


def clean_builder_titles(
    titles_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Reject titles with an empty or malformed key, and every occurrence of a duplicate key."""
    keyed_df = _add_key_and_duplicate_flag(titles_df)
    errors = {
        "CHAVE_VAZIA;": col("chave") == "",
        "CHAVE_FORMATO_INVALIDO;": ~matches_pattern(
            "chave", policy.builder_key_pattern
        ),
        "PARCELA_DUPLICADA": col("_repeated"),
    }
    if policy.builder_needs_kind:
        errors["TIPO_PARCELA_VAZIO"] = is_blank("tipo_parcela")
    reason = first_matching_label(errors)
    validated_df = keyed_df.withColumns(
        {"motivo": reason, "cpfcnpj_cliente": trimmed("cpfcnpj_cliente")}
    )
    return parse_columns(
        validated_df.drop("_repeated"), vencimento=parse_date, valor=parse_amount
    )


def clean_realty_titles(titles_df: DataFrame) -> DataFrame:
    """Reject titles without a strictly numeric key or a required field, and all duplicate keys."""
    keyed_df = _add_key_and_duplicate_flag(titles_df)
    required_rule = RequiredRule(
        ["numero_contrato", "vencimento", "valor", "cpfcnpj_cliente"]
    )
    errors = {
        "CHAVE_FORMATO_INVALIDO": ~matches_pattern("chave", NUMERIC_KEY_PATTERN),
        "CHAVE_DUPLICADA": col("_repeated"),
        "CAMPO_OBRIGATORIO_VAZIO": ~required_rule.passes(keyed_df),
    }
    validated_df = keyed_df.withColumn(
        "motivo", or_null(concat_matching_labels(errors, ";"))
    ).drop("_repeated")
    return parse_columns(validated_df, vencimento=parse_date, valor=parse_amount)


def clean_notary_titles(titles_df: DataFrame) -> DataFrame:
    """Validate titles, recording all protocol number errors and the first due date error."""
    missing_cols = {
        c: lit(None).cast("string") for c in TITLE_COLUMNS if c not in titles_df.columns
    }
    trimmed_df = trim_string_columns(titles_df.withColumns(missing_cols)).withColumn(
        "chave", title_key("parcela")
    )
    parsed_df = parse_columns(trimmed_df, vencimento=parse_date, valor=parse_amount)
    key = col("chave")
    due_date = col("vencimento")
    key_errors = {
        "PARCELA vazia": is_blank(key, "NAN", "NONE", "NULL"),
        "PARCELA contem virgula": key.contains(","),
        "PARCELA parece data": matches_pattern(
            key, "[0-9]{2}/[0-9]{2}/[0-9]{4}", "start"
        ),
        "PARCELA contem hifen": key.contains("-"),
        "PARCELA muito curta": matches_pattern(key, "[0-9]"),
    }
    date_errors = {
        "VENCIMENTO vazio": is_blank("vencimento_texto", "NAN", "NONE", "NULL", "NAT"),
        "VENCIMENTO formato invalido": due_date.isNull()
        | ~is_date_only("vencimento_texto"),
        "VENCIMENTO ano inconsistente": due_date < MIN_VALID_DATE,
    }
    reasons = concat_ws(
        "; ",
        or_null(concat_matching_labels(key_errors, "; ")),
        first_matching_label(date_errors),
    )
    validated_df = parsed_df.withColumn("motivo", or_null(reasons))
    return validated_df.withColumn("vencimento", when(isnull("motivo"), due_date))


def open_agreements(transactions_df: DataFrame, creditor: Creditor) -> DataFrame:
    """Return the distinct open payment agreement instalments for a creditor's debtors."""
    instalments_df = transactions_df.filter(
        (col("cod_credor") == creditor.code)
        & (col("cod_status") == OPEN)
        & upper("parcela").startswith("AC")
    )
    return instalments_df.select(
        "parcela",
        "cpfcnpj_cliente",
        digits("cpfcnpj_cliente").alias("documento"),
        "numero_contrato",
        parse_date("vencimento").alias("vencimento"),
        parse_amount("valor").alias("valor"),
    ).distinct()


@stage("agency_treat_builder", "builder/agency_treat", amount="valor")
def builder_titles_stage(run: Run, out: Output) -> DataFrame:
    """Write the agency's cleaned and rejected builder titles."""
    titles_df = clean_builder_titles(run.rows(EXTRACT_STAGES[BUILDER]), run.policy)
    return write_cleaning_results(out, titles_df, unique=True)


@stage("agency_treat_realty", "realty/agency_treat", amount="valor")
def realty_titles_stage(run: Run, out: Output) -> DataFrame:
    """Write the agency's cleaned and rejected realty titles."""
    # Cleaning scans the titles twice, and deduplicating reimports is an expensive shuffle.
    with run.holding(
        {EXTRACT_STAGES[REALTY]: run.rows(EXTRACT_STAGES[REALTY]).columns}
    ):
        return write_cleaning_results(
            out, clean_realty_titles(run.rows(EXTRACT_STAGES[REALTY])), unique=True
        )


@stage("agency_treat_notary", "notary/agency_treat", amount="valor")
def notary_titles_stage(run: Run, out: Output) -> DataFrame:
    """Write the agency's cleaned and rejected notary titles."""
    return write_cleaning_results(
        out,
        clean_notary_titles(run.rows(EXTRACT_STAGES[NOTARY])),
        key_faults=count_if(col("motivo").contains("PARCELA")),
        date_faults=count_if(col("motivo").contains("VENCIMENTO")),
    )


@stage("open_agreements_extract", "realty/open_agreements", amount="valor")
def agreements_stage(run: Run, out: Output) -> DataFrame:
    """Write the realty debtors' open agreement instalments for the settlement stage."""
    return out.store(
        open_agreements(run.table("agency_titles"), REALTY), rows_out=count("*")
    )


def agency_extract(
    spark: SparkSession,
    data_dir: str,
    creditors: Sequence[str] = tuple(CREDITORS),
    due_from: date | None = None,
    due_to: date | None = None,
    **options,
) -> DataFrame:
    """Extract each creditor's ledger from agency transactions, optionally filtered by due date."""
    selected_creditors = [get_creditor(name) for name in dict.fromkeys(creditors)]
    extract_stage = create_extract_stage(
        selected_creditors, "agency/extract", due_from, due_to
    )
    ledgers_df = Run(spark, data_dir, **options).publish(extract_stage)
    return ledgers_df.select(
        "movimentacoes_id",
        "cod_credor",
        "campanha",
        "cpfcnpj_cliente",
        "numero_contrato",
        "parcela",
        "vencimento",
        "valor",
        "status_titulo",
        "tipo_parcela",
    )


_VALIDATION_COLUMNS = [
    "movimentacoes_id",
    "chave",
    "motivo",
    "cpfcnpj_cliente",
    "vencimento",
    "valor",
]


def agency_treat_builder(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Validate the agency's builder titles; `motivo` holds the rejection reason."""
    return (
        Run(spark, data_dir, **options)
        .publish(builder_titles_stage)
        .select(_VALIDATION_COLUMNS)
    )


def agency_treat_realty(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Validate the agency's realty titles; `valido` flags those that can be reconciled."""
    titles_df = Run(spark, data_dir, **options).publish(realty_titles_stage)
    return titles_df.select(
        "movimentacoes_id",
        "chave",
        isnull("motivo").alias("valido"),
        trimmed("cpfcnpj_cliente").alias("cpf_cnpj"),
        col("vencimento").alias("data_vencimento"),
        "valor",
    )


def agency_treat_notary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Validate the agency's notary titles; `motivo` lists the key and due date errors."""
    return (
        Run(spark, data_dir, **options)
        .publish(notary_titles_stage)
        .select(_VALIDATION_COLUMNS)
    )


def open_agreements_extract(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Extract the realty debtors' open agreements, which block settlement of their titles."""
    return Run(spark, data_dir, **options).publish(agreements_stage)
