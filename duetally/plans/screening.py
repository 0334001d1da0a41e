"""Row-level validation results for previewing a rule's effect before relying on it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    expr,
    isnull,
    split,
    when,
)

from duetally.functions.dates import days_overdue, parse_date
from duetally.functions.keys import NUMERIC_KEY_PATTERN
from duetally.functions.logic import concat_matching_labels, all_of
from duetally.functions.text import trimmed
from duetally.operators import rules
from duetally.operators.summaries import alias_columns, labelled
from duetally.plans import builder, realty
from duetally.plans.common import counts_by
from duetally.plans.debtor_lists import get_blocked_documents
from duetally.plans.policy import BUILDER_FILTERS, STANDARD_POLICY
from duetally.plans.runs import Run

IDENTIFYING_COLUMNS = ("cpfcnpj_cliente", "numero_contrato", "parcela")

COLLECTIBLE_TITLE_RULES: rules.RuleChain = {
    "campaign": rules.TermsRule(
        "campanha",
        ["COB", "RECUPERA", "IMOBILIARIA"],
        exclude=["DE OBRA"],
        mode="contains",
    ),
    "status_excluded": rules.TermsRule(
        "status_titulo", exclude=["EM NEGOCIACAO", "CANCELADO"], ignore_accents=True
    ),
    "status": rules.TermsRule("status_titulo", builder.OPEN_AT_AGENCY),
    "kind_exact": rules.TermsRule(
        "tipo_parcela", exclude=STANDARD_POLICY.realty_uncollected_kinds
    ),
    "kind_prefix": rules.TermsRule("tipo_parcela", exclude=["TAXA"], mode="prefix"),
    "kind_contains": rules.TermsRule(
        "tipo_parcela", ["SOLUTO", "ITBI", "OBRA", "MENSAL"], mode="contains"
    ),
}


def required_field_check(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = IDENTIFYING_COLUMNS,
    **options,
) -> DataFrame:
    """List the blank required fields for each row of the builder ledger."""
    run = Run(spark, data_dir, **options)
    ledger = run.delivered("builder_ledger")
    missing = concat_matching_labels(rules.RequiredRule(columns).blanks(ledger), ",")
    missing_names = split("missing", ",")
    blank_counts = {
        f"blank_{c}": count_if(array_contains(missing_names, c)) for c in columns
    }
    with run.output("screening/required_fields") as out:
        df = out.store(
            ledger.select("row_id", missing.alias("missing")), **blank_counts
        )
    return df.withColumn("valid", col("missing") == "")


def due_date_rules(
    spark: SparkSession,
    data_dir: str,
    due_from: date = date(2022, 1, 1),
    due_to: date = date(2025, 10, 25),
    min_age_days: int = 90,
    years: tuple[int, int] = (1900, 2100),
    undated_pass: Sequence[str] = ("old_enough",),
    **options,
) -> DataFrame:
    """Validate the builder's due dates against a date range, a minimum age and a year range.

    Rows with a null date pass only the rules listed in `undated_pass`.
    """
    run = Run(spark, data_dir, **options)
    due, window = "vencimento", rules.DateWindow
    checks = {
        "in_window": window(due, due_from, due_to, "in_window" in undated_pass),
        "old_enough": window.of_age(
            due, run.day, min_age_days, None, "old_enough" in undated_pass
        ),
        "plausible": window.of_years(due, *years, "plausible" in undated_pass),
    }
    parsed = run.table("builder_ledger").select("row_id", parse_date(due).alias(due))
    validated = parsed.withColumns(
        {name: rule.passes(parsed) for name, rule in checks.items()}
    )
    reject_counts = {
        f"{name}_{reason}": count_if(is_rejected)
        for name, rule in checks.items()
        for reason, is_rejected in rule.refusals(validated).items()
    }
    with run.output("screening/due_dates") as out:
        return out.store(
            validated.withColumn("kept", all_of(map(col, checks))), **reject_counts
        )


def key_pattern_rules(
    spark: SparkSession,
    data_dir: str,
    pattern: str = NUMERIC_KEY_PATTERN,
    modes: Sequence[str] = ("start", "whole", "anywhere"),
    **options,
) -> DataFrame:
    """Check the agency's raw keys against a regex for a prefix, full or substring match."""
    titles = Run(spark, data_dir, **options).table("agency_titles")
    matches = {
        mode: rules.PatternRule("parcela", pattern, mode).passes(titles)
        for mode in modes
    }
    validated = titles.select("movimentacoes_id", *alias_columns(matches))
    return validated.withColumnRenamed("start", "at_start")


def campaign_status_kind_rules(
    spark: SparkSession,
    data_dir: str,
    chain: rules.RuleChain = COLLECTIBLE_TITLE_RULES,
    **options,
) -> DataFrame:
    """Apply include and exclude lists to agency titles and report each one's first failed rule."""
    run = Run(spark, data_dir, **options)
    validated = rules.evaluate_rule_chain(run.table("agency_titles"), chain)
    with run.output("screening/campaign_status_kind") as out:
        failed_rule = rules.failed_step(chain).alias("failed_rule")
        counts = counts_by("failed_rule", chain)
        return out.store(validated.select("movimentacoes_id", failed_rule), **counts)


def line_break_rules(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None, **options
) -> DataFrame:
    """Flag notary rows that contain line breaks and return the cleaned free-text fields."""
    ledger = Run(spark, data_dir, **options).table("notary_ledger")
    text_columns = ["devedor", "endereco", "credor"]
    flagged = rules.handle_line_breaks(ledger, "flag", columns)
    cleaned = rules.handle_line_breaks(flagged, "clean", text_columns)
    return cleaned.select("row_id", "has_linebreak", "broken_columns", *text_columns)


def listed_document_rules(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Match the builder's debtors against the blocklist, both as text and by digits only.

    Rows that match only by digits are missed by text matching because their formatting differs.
    """
    run = Run(spark, data_dir, **options)
    df = run.table("builder_ledger").select("row_id", "cpfcnpj_cliente")
    blocklist = run.table("blocked_docs")
    for method in ("text", "digits"):
        rule = rules.MembershipRule(
            "cpfcnpj_cliente", blocklist, mode="include", compare=method
        )
        df = rule.judge(df, f"listed_{method}")
    is_listed = col("listed_text")
    filter_flags = {"kept_by_exclude": ~is_listed, "kept_by_include": is_listed}
    return df.drop("cpfcnpj_cliente").withColumns(filter_flags)


def range_lookup_phone_rules(
    spark: SparkSession,
    data_dir: str,
    amounts: tuple[str, str] = ("0.01", "50000.00"),
    **options,
) -> DataFrame:
    """List realty rows with a duplicate key, out-of-range amount, unknown debtor or bad phone."""
    run = Run(spark, data_dir, **options)
    ledger = run.table("realty_ledger").withColumn("chave", realty.ledger_key())
    checks = {
        "duplicate": rules.UniqueRule("chave"),
        "range": rules.AmountRangeRule("valor_original", *amounts),
        "lookup": rules.MembershipRule(
            "cpf", run.table("agency_titles"), "cpfcnpj_cliente", "include"
        ),
        "phone": rules.PhoneRule("telefone"),
    }
    validated = rules.add_rule_violations(ledger, checks, "reasons")
    return validated.filter("reasons != ''").select("row_id", "chave", "reasons")


def overdue_debtors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count each debtor's titles that pass the overdue filter and flag whether any are removed."""
    run = Run(spark, data_dir, **options)
    titles = run.table("builder_ledger").select(
        trimmed("cpfcnpj_cliente").alias("cpfcnpj_cliente"),
        parse_date("vencimento").alias("due"),
    )
    debtors = titles.groupBy("cpfcnpj_cliente").agg(
        count("*").alias("titles"),
        count_if(isnull("due")).alias("undated_titles"),
        days_overdue(F.min("due"), run.day).alias("max_days"),
    )
    is_overdue = col("max_days") >= run.policy.builder_min_days
    retained_count = when(is_overdue, expr("titles - undated_titles")).otherwise(0)
    return (
        debtors.filter("cpfcnpj_cliente != ''")
        .withColumn("kept_titles", retained_count)
        .withColumn("reported_removed", expr("kept_titles < titles"))
    )


def filter_funnel(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the builder's titles left after each filter of the inclusion and settlement chains."""
    run = Run(spark, data_dir, **options)
    ledger = builder.get_cleaned_ledger(run)
    blocklist = get_blocked_documents(run)
    chains = {
        "inclusion": builder.build_inclusion_rules(blocklist, run.day, run.policy),
        "settlement": builder.build_settlement_rules(blocklist, run.policy),
    }
    funnels = {
        name: rules.build_funnel_report(ledger, chains[name], BUILDER_FILTERS)
        for name in chains
    }
    return labelled(funnels, "chain")
