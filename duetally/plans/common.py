"""Transformations shared by the creditor pipelines.

A cleaning step keeps every input row and adds `motivo`: the rejection reason, or null if valid.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    try_divide,
    when,
)

from duetally.functions.dates import parse_date
from duetally.functions.logic import first_matching_label
from duetally.functions.text import folded, is_blank
from duetally.operators.rules import RuleChain, TermsRule
from duetally.plans.creditors import RETURNED_STATUS, Creditor
from duetally.plans.outputs import Output
from duetally.plans.policy import Policy


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows that have no rejection reason."""
    return df.filter("motivo IS NULL")


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows that have a rejection reason."""
    return df.filter("motivo IS NOT NULL")


def write_cleaning_results(
    out: Output, df: DataFrame, unique: bool = False, **metrics: Column
) -> DataFrame:
    """Write valid and rejected rows separately in one pass, `motivo` first, and record row counts.

    Set `unique` only if the valid rows have unique keys, which allows bucketing by key.
    """
    outcome = first_matching_label({"treated": isnull("motivo")}, "rejected")
    other_columns = [f"`{column}`" for column in df.columns if column != "motivo"]
    output_df = df.selectExpr("motivo", *other_columns).withColumn("outcome", outcome)
    valid_count = count_if(isnull("motivo"))
    store = out.store_by_key if unique else partial(out.store, split_by="outcome")
    return store(
        output_df,
        rows_in=count("*"),
        rows_rejected=count("motivo"),
        rows_out=valid_count,
        usage_pct=try_divide(valid_count * 100, count("*")),
        **metrics,
    )


def reference_day(ledger: DataFrame, run_date: date, policy: Policy) -> Column:
    """Return the ledger's reference date as a scalar expression.

    In order of precedence: the policy's date, the first non-blank value of the first candidate
    column that yields a date, the date the ledger's first row was received, and the run date.
    """
    candidates = [
        c for c in (*policy.reference_day_columns, "received_at") if c in ledger.columns
    ]
    if policy.reference_day or not candidates:
        return lit(policy.reference_day or run_date)
    string_cols = [col(column).cast("string") for column in candidates]
    first_non_blank = [
        min_by(c, when(~is_blank(c), col("row_id"))) for c in string_cols
    ]
    dates_df = ledger.agg(*first_non_blank).toDF(*candidates)
    return dates_df.select(
        coalesce(*map(parse_date, candidates), lit(run_date))
    ).scalar()


def counts_by(column: str, values: Iterable[object]) -> dict[str, Column]:
    """Build aggregates for the total row count and the count of each given value in a column."""
    value_counts = {
        f"{column}={value}": count_if(col(column) == value) for value in values
    }
    return {"rows_out": count("*")} | value_counts


def build_base_return_rules(
    open_statuses: Sequence[str], campaigns: Sequence[str], policy: Policy
) -> RuleChain:
    """Build the status and campaign rules that an agency title must pass to be returned."""
    chain = {"status": TermsRule("status_titulo", open_statuses)}
    if campaigns:
        chain["campaign"] = TermsRule(
            "campanha", campaigns, mode="contains", ignore_accents=True
        )
    if excluded := policy.unreturned_statuses:
        chain["spared_status"] = TermsRule(
            "status_titulo", exclude=excluded, ignore_accents=True
        )
    return chain


def as_returns(titles: DataFrame, creditor: Creditor, day: date | Column) -> DataFrame:
    """Map agency titles to the returns import schema. The portfolio must already be assigned."""
    return titles.select(
        col("chave").alias("parcela"),
        "carteira",
        lit(creditor.tax_id).alias("cnpj_credor"),
        "cpfcnpj_cliente",
        "nome_razao_social",
        "vencimento",
        "valor",
        folded("tipo_parcela").alias("tipo_parcela"),
        lit(day).alias("data_devolucao"),
        lit(RETURNED_STATUS).alias("status"),
    )
