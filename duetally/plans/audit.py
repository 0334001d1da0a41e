"""Audit the builder's ledger against the agency's at the title level.

Both cleaned ledgers are unique by key, so their join has no key skew. The same join feeds both the
return rules and the divergence checks.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    nullifzero,
    when,
)

from duetally.functions.dates import days_overdue
from duetally.functions.logic import concat_matching_labels, first_matching_label, holds
from duetally.functions.money import MONEY_TYPE, null_to_zero, total
from duetally.functions.text import digits, folded
from duetally.operators.summaries import aggregate_by_dimensions
from duetally.plans import builder
from duetally.plans.agency import OPEN, SETTLED_BY_AGREEMENT
from duetally.plans.common import counts_by
from duetally.plans.outputs import Output
from duetally.plans.runs import Run

# Builder statuses, active campaigns and thresholds used by the rules below.
UNPAID_STATUSES = ("EM ABERTO", "VENCIDO")
PAID_STATUSES = ("PAGO", "BAIXADO")
ACTIVE_CAMPAIGNS = (12, 13)
RETURN_TOLERANCE_PCT = 5
AGREEMENT_DISCOUNT_PCT = 50
MAX_RETURN_DAYS = 90
ONE_CENT = Decimal("0.01")
RELATIVE_TOLERANCE = Decimal("0.001")

# Audit output labels. Rules are in evaluation order; severities run from highest to lowest.
RETURN_RULES = (
    "STATUS_CREDOR",
    "STATUS_AGENCIA",
    "TOLERANCIA_VALOR",
    "CAMPANHAS_ATIVAS",
    "VENCIMENTO",
)
ORIGINS = ("BOTH", "CREDITOR_ONLY", "AGENCY_ONLY")
AMOUNT_BANDS = {"ate_1000": 1_000, "1000_a_5000": 5_000, "5000_a_10000": 10_000}
SEVERITIES = ("CRITICA", "ALTA", "MEDIA", "BAIXA", "INFO")
ACTIONABLE_SEVERITIES = SEVERITIES[:3]


def join_ledgers(builder_df: DataFrame, agency_df: DataFrame, how: str) -> DataFrame:
    """Select the audit columns from both cleaned ledgers and join by key (inner, left or full)."""
    creditor_titles = builder_df.select(
        "chave",
        "row_id",
        col("valor").alias("valor_credor"),
        folded("status_titulo").alias("status_credor"),
        col("cpfcnpj_limpo").alias("documento_credor"),
        "vencimento",
    )
    agency_titles = agency_df.select(
        "chave",
        "movimentacoes_id",
        col("valor").alias("valor_agencia"),
        "cod_status",
        "cod_campanha",
        digits("cpfcnpj_cliente").alias("documento_agencia"),
    )
    return creditor_titles.join(agency_titles, "chave", how)


def _abs_amount_diff() -> Column:
    return F.abs(col("valor_credor") - col("valor_agencia"))


def _amount_diff_exceeds(percent: int) -> Column:
    """Check whether the amounts differ by more than `percent` percent of the creditor's amount.

    Avoids division to keep the comparison exact. Null if the creditor's amount is 0 or either
    amount is null.
    """
    return _abs_amount_diff() * 100 > nullifzero(F.abs("valor_credor")) * percent


def _documents_differ() -> Column:
    creditor_doc = col("documento_credor")
    agency_doc = col("documento_agencia")
    return (creditor_doc != "") & (agency_doc != "") & (creditor_doc != agency_doc)


def evaluate_return_rules(joined_df: DataFrame, run_day: date) -> DataFrame:
    """Add the first failed return rule (null if the return is accepted), reason and priority."""
    agency_status = col("cod_status")
    amount = col("valor_credor")
    in_active_campaign = holds(col("cod_campanha").isin(*ACTIVE_CAMPAIGNS))
    is_discounted = _amount_diff_exceeds(AGREEMENT_DISCOUNT_PCT)
    conditions = (
        col("status_credor").isin(*UNPAID_STATUSES),
        agency_status == OPEN,
        ~_amount_diff_exceeds(RETURN_TOLERANCE_PCT),
        in_active_campaign,
        days_overdue("vencimento", run_day) <= MAX_RETURN_DAYS,
    )
    rule_failures = {
        rule: ~holds(condition) for rule, condition in zip(RETURN_RULES, conditions)
    }
    reasons = {
        "PAGAMENTO_CONFIRMADO": col("valor_agencia") == 0,
        "ACORDO_REALIZADO": is_discounted,
        "STATUS_ALTERADO": agency_status == SETTLED_BY_AGREEMENT,
        "CAMPANHA_ENCERRADA": ~in_active_campaign,
    }
    priorities = {"ALTA": (amount > 10_000) | is_discounted, "MEDIA": amount >= 1_000}
    return joined_df.withColumns(
        {
            "diferenca": _abs_amount_diff().try_cast(MONEY_TYPE),
            "regra_falha": first_matching_label(rule_failures),
            "motivo": first_matching_label(reasons, "CRITERIOS_GERAIS"),
            "prioridade": first_matching_label(priorities, "BAIXA"),
        }
    )


def classify_divergences(joined_df: DataFrame) -> DataFrame:
    """Add each title's origin, signed amount difference and divergence type."""
    creditor_status = col("status_credor")
    agency_status = col("cod_status")
    tolerance = greatest(lit(ONE_CENT), F.abs("valor_credor") * RELATIVE_TOLERANCE)
    checks = {
        "VALOR_DIFERENTE": _abs_amount_diff() > tolerance,
        "STATUS_INCOMPATIVEL": (
            creditor_status.isin(*UNPAID_STATUSES)
            & (agency_status == SETTLED_BY_AGREEMENT)
        )
        | (creditor_status.isin(*PAID_STATUSES) & (agency_status == OPEN)),
        "CPF_INCONSISTENTE": _documents_differ(),
        "DADOS_AUSENTES": isnull("valor_credor") | isnull("valor_agencia"),
    }
    failed_checks = col("_hits")
    creditor_only = isnull("movimentacoes_id")
    agency_only = isnull("row_id")
    type_overrides = {
        "AUSENTE_AGENCIA": creditor_only,
        "AUSENTE_CREDOR": agency_only,
        "SEM_DIVERGENCIA": failed_checks == "",
        "MULTIPLAS_DIVERGENCIAS": failed_checks.contains(","),
    }
    divergence_columns = {
        "origem": first_matching_label(
            {"CREDITOR_ONLY": creditor_only, "AGENCY_ONLY": agency_only}, "BOTH"
        ),
        "diferenca": (
            null_to_zero("valor_credor") - null_to_zero("valor_agencia")
        ).try_cast(MONEY_TYPE),
        "tipo_divergencia": coalesce(
            first_matching_label(type_overrides), failed_checks
        ),
    }
    return (
        joined_df.withColumn("_hits", concat_matching_labels(checks, ","))
        .withColumns(divergence_columns)
        .drop("_hits")
    )


def assign_severity(divergences_df: DataFrame) -> DataFrame:
    """Add a severity based on divergence type and amount, and flag rows that require action."""
    divergence_type = col("tipo_divergencia")
    abs_amount = F.abs(null_to_zero("valor_credor"))
    abs_diff = F.abs("diferenca")
    has_conflict = divergence_type.isin("VALOR_DIFERENTE", "STATUS_INCOMPATIVEL")
    severity_rules = {
        "CRITICA": (divergence_type == "MULTIPLAS_DIVERGENCIAS")
        | (abs_amount > 50_000),
        "ALTA": has_conflict & ((abs_amount > 10_000) | (abs_diff > 5_000)),
        "MEDIA": has_conflict & ((abs_amount > 1_000) | (abs_diff > 500)),
        "INFO": divergence_type.isin(
            "SEM_DIVERGENCIA", "AUSENTE_AGENCIA", "AUSENTE_CREDOR"
        ),
    }
    severity_df = divergences_df.withColumn(
        "severidade", first_matching_label(severity_rules, "BAIXA")
    )
    return severity_df.withColumn(
        "requer_acao", col("severidade").isin(*ACTIONABLE_SEVERITIES)
    )


def get_compared_titles(run: Run, how: str) -> DataFrame:
    """Join this run's ledgers and evaluate the return rules for each title."""
    joined_df = join_ledgers(
        builder.get_cleaned_ledger(run), builder.get_agency_titles(run), how
    )
    return evaluate_return_rules(joined_df, run.day)


def _write_audit_and_returns(
    out: Output, compared_df: DataFrame, columns: list[str], **counts: Column
) -> DataFrame:
    """Export accepted returns with their reason and store the remaining titles as the audit."""
    compared_df = out.cached(compared_df.select(*columns, "regra_falha", "motivo"))
    returns_df = compared_df.filter("regra_falha IS NULL")
    out.export("excluded_as_returns", returns_df.select("chave", "motivo"))
    return out.store(
        compared_df.filter("regra_falha IS NOT NULL").select(columns), **counts
    )


def return_analysis(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Evaluate the return rules for titles in both ledgers, adding a reason and a priority."""
    run = Run(spark, data_dir, **options)
    amount_columns = ["valor_credor", "valor_agencia", "diferenca"]
    output_columns = ["chave", *amount_columns, "regra_falha", "motivo", "prioridade"]
    document_columns = ["documento_credor", "documento_agencia"]
    remaining_counts = {
        f"after_{rule}": count_if(
            ~holds(col("regra_falha").isin(*RETURN_RULES[:num_applied]))
        )
        for num_applied, rule in enumerate(RETURN_RULES, 1)
    }
    with run.output("audit/return_analysis") as out:
        compared_df = get_compared_titles(run, "inner").select(
            *output_columns, *document_columns
        )
        result_df = out.store(compared_df, pairs=count("*"), **remaining_counts)
        out.export(
            "accepted", result_df.filter("regra_falha IS NULL"), split_by="prioridade"
        )
        out.export("refused", result_df.filter("regra_falha IS NOT NULL"))
        out.export(
            "documents_differ",
            result_df.filter(_documents_differ()).select("chave", *document_columns),
        )
    return result_df.select(output_columns)


def return_financials(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate accepted return amounts, overall and by campaign, priority and amount band."""
    returns_df = get_compared_titles(Run(spark, data_dir, **options), "inner").filter(
        "regra_falha IS NULL"
    )
    amount = col("valor_credor")
    band = first_matching_label(
        {name: amount <= upper_bound for name, upper_bound in AMOUNT_BANDS.items()},
        "acima_10000",
    )
    summary_df = aggregate_by_dimensions(
        returns_df,
        {"campanha": "cod_campanha", "prioridade": "prioridade", "faixa": band},
        titles=count("*"),
        total_credor=total("valor_credor"),
        total_agencia=total("valor_agencia"),
        total_diferenca=total("diferenca"),
    )
    return summary_df.withColumn(
        "media_credor", col("total_credor").cast("double") / col("titles")
    )


def ledger_divergences(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Classify every title in either ledger by divergence type, excluding accepted returns."""
    run = Run(spark, data_dir, **options)
    output_columns = [
        "chave",
        "origem",
        "valor_credor",
        "valor_agencia",
        "diferenca",
        "tipo_divergencia",
    ]
    with run.output("audit/divergences") as out:
        classified_df = classify_divergences(get_compared_titles(run, "full"))
        return _write_audit_and_returns(out, classified_df, output_columns)


def ledger_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Assign a severity to every compared title and export one work list per severity."""
    run = Run(spark, data_dir, **options)
    output_columns = [
        "chave",
        "origem",
        "tipo_divergencia",
        "valor_credor",
        "valor_agencia",
        "diferenca",
        "severidade",
        "requer_acao",
    ]
    with run.output("audit/ledger") as out:
        audit_df = _write_audit_and_returns(
            out,
            assign_severity(classify_divergences(get_compared_titles(run, "full"))),
            output_columns,
            needing_action=count_if("requer_acao"),
            total_difference=total("diferenca"),
            critical_amount=total(
                when(col("severidade") == "CRITICA", col("valor_credor"))
            ),
            **(counts_by("origem", ORIGINS) | counts_by("severidade", SEVERITIES)),
        )
        out.export("by_severity", audit_df, split_by="severidade")
    return audit_df


def audit_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate the audit by origin, type and severity; origin BOTH's share is the match rate."""
    compared_df = get_compared_titles(Run(spark, data_dir, **options), "full")
    summary_df = aggregate_by_dimensions(
        assign_severity(
            classify_divergences(compared_df.filter("regra_falha IS NOT NULL"))
        ),
        {column: column for column in ("origem", "tipo_divergencia", "severidade")},
        titles=count("*"),
        total_credor=total("valor_credor"),
        total_agencia=total("valor_agencia"),
        total_diferenca=total("diferenca"),
        maior_diferenca=F.max(F.abs("diferenca")),
    )
    # Each window partition contains only the few aggregated rows of one dimension.
    share_pct = (
        col("titles") * 100 / F.sum("titles").over(Window.partitionBy("dimension"))
    )
    return summary_df.select(
        *summary_df.columns[:3], share_pct.alias("share_pct"), *summary_df.columns[3:]
    )


def debtor_mismatches(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate open agency titles by mismatched pair of builder and agency documents (CPF/CNPJ).

    Each pair indicates that the agency may be charging a person for somebody else's debt.
    """
    run = Run(spark, data_dir, **options)
    open_agency_df = builder.filter_open_agency_titles(builder.get_agency_titles(run))
    return (
        join_ledgers(builder.get_cleaned_ledger(run), open_agency_df, "inner")
        .filter(_documents_differ())
        .groupBy("documento_credor", "documento_agencia")
        .agg(
            count("*").alias("titles"),
            total("valor_agencia").alias("total_charged"),
            F.min("chave").alias("first_chave"),
        )
    )
