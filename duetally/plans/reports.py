"""Reports on data quality, ageing and debtors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    percentile_approx,
    split,
    transform,
    when,
)

from duetally.functions.dates import days_overdue, overdue_bucket
from duetally.functions.identity import DOCUMENT_DIGITS, has_length
from duetally.functions.money import parse_amount, total
from duetally.functions.text import (
    digits,
    folded,
    normalised_isin,
    null_to_empty,
    trimmed,
)
from duetally.operators.columns import named
from duetally.operators.components import find_linked_groups
from duetally.operators.dedupe import first_per_key
from duetally.operators.joins import flag_matches, lookup, add_key_aggregates
from duetally.operators.ordering import exact_median
from duetally.operators.overlap import count_keys_by_side
from duetally.operators.summaries import alias_columns, labelled
from duetally.plans import agency, builder, notary, realty
from duetally.plans.debtor_lists import LITIGATION_CREDITORS, find_debtors_in_litigation
from duetally.plans.runs import Run
from duetally.session import materialised

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def reject_reason_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the count and percentage of rejected rows per cleaning stage and individual reason."""
    run = Run(spark, data_dir, **options)
    stages = (
        builder.treat_stage,
        agency.builder_titles_stage,
        notary.treat_stage,
        agency.notary_titles_stage,
    )
    validated = labelled(
        {s.name: run.rows(s).select("motivo") for s in stages}, "stage"
    )
    reasons = array_remove(transform(split("motivo", ";"), trimmed), "")
    # Aggregating first keeps window partitions small: one row per combination of reasons.
    counts = (
        validated.groupBy("stage", "motivo")
        .count()
        .withColumn("stage_rows", F.sum("count").over(Window.partitionBy("stage")))
        .withColumn("reason", explode(array_distinct(reasons)))
        .groupBy("stage", "reason", "stage_rows")
        .agg(F.sum("count").alias("row_count"))
    )
    return counts.withColumn("share_pct", expr("100 * row_count / stage_rows")).drop(
        "stage_rows"
    )


def quality_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Profile the agency ledger: nulls, statuses, campaigns, duplicate keys and amounts."""
    titles = Run(spark, data_dir, **options).table("agency_titles")
    amounts = materialised(
        titles.groupBy(parse_amount("valor").alias("valor")).count().dropna()
    )
    amount_sum = F.sum(col("valor") * col("count")).cast("double")

    def build_section(df: DataFrame, /, **aggregates) -> DataFrame:
        measures = {item: value.cast("double") for item, value in aggregates.items()}
        return df.agg(*alias_columns(measures)).unpivot([], None, "item", "measure")

    def count_by_value(column: str) -> DataFrame:
        grouped = titles.groupBy(col(column).alias("item"))
        return grouped.agg(count("*").cast("double").alias("measure")).dropna()

    sections = {
        "rows": build_section(
            titles,
            total=count("*"),
            repeated_parcela=count("parcela") - count_distinct("parcela"),
        ),
        "nulls": build_section(
            titles, **{c: count_if(isnull(named(c))) for c in titles.columns}
        ),
        "status_titulo": count_by_value("status_titulo"),
        "campanha": count_by_value("campanha"),
        "valor": build_section(
            amounts,
            sum=amount_sum,
            mean=amount_sum / F.sum("count"),
            median=lit(exact_median(amounts, "valor", "count")),
        ),
    }
    return labelled(sections, "section")


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000, **options
) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per creditor and campaign.

    Uses mergeable sketches with a relative rank error of at most 1/accuracy per group.
    """
    titles = Run(spark, data_dir, **options).table("agency_titles")
    amounts = titles.select(
        "cod_credor", "cod_campanha", parse_amount("valor").alias("valor")
    )
    stats = amounts.groupBy("cod_credor", "cod_campanha").agg(
        count("valor").alias("titles"),
        total("valor").alias("total"),
        percentile_approx("valor", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    estimates = {name: get("quantiles", index) for index, name in enumerate(QUANTILES)}
    return stats.dropna().withColumns(estimates).drop("quantiles")


def overdue_buckets(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate the builder's open receivables by housing development and ageing bucket."""
    run = Run(spark, data_dir, **options)
    return (
        builder.get_cleaned_ledger(run)
        .filter(normalised_isin("status_titulo", builder.OPEN))
        .withColumn("days", days_overdue("vencimento", run.day))
        .groupBy(
            null_to_empty(folded("empreendimento")).alias("empreendimento"),
            overdue_bucket("days").alias("bucket"),
        )
        .agg(
            count("*").alias("titles"),
            total("valor").alias("total"),
            avg("days").alias("mean_days"),
        )
    )


def notary_campaign_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarise notary rows, protocols and fees per campaign, with separate mixed-age counts."""
    protocols = (
        notary.treated_ledger(Run(spark, data_dir, **options))
        .groupBy("chave", "campanha", "misto")
        .agg(count("*").alias("size"), F.sum("custas").alias("custas"))
    )
    return protocols.groupBy("campanha").agg(
        F.sum("size").alias("row_count"),
        count("*").alias("protocols"),
        count_if("misto").alias("mixed_protocols"),
        F.sum(when(col("misto"), col("size")).otherwise(0)).alias("mixed_rows"),
        total("custas").alias("total_custas"),
    )


def open_debts(run: Run) -> DataFrame:
    """Union open debts from the three cleaned ledgers as creditor, documento, valor, vencimento.

    A protest's full fees are counted once for each debtor named on it.
    """
    protests = notary.treated_ledger(run).select(
        "chave", digits("cpfcnpj").alias("documento"), "row_id", "custas", "dtanuencia"
    )
    protests = first_per_key(protests, ["chave", "documento"], ["row_id"])
    unpaid = builder.get_cleaned_ledger(run).filter(
        normalised_isin("status_titulo", builder.OPEN)
    )
    instalments = realty.treated_ledger(run)
    debts = {
        "builder": unpaid.select("cpfcnpj_limpo", "valor", "vencimento"),
        "realty": instalments.select(
            digits("cpf_cnpj"), "valor_parcela", "data_vencimento"
        ),
        "notary": protests.select("documento", "custas", "dtanuencia"),
    }
    aligned = {
        name: df.toDF("documento", "valor", "vencimento") for name, df in debts.items()
    }
    return labelled(aligned, "creditor")


def debtor_exposure(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate each debtor's open debt across creditors, with litigation and blocklist flags."""
    run = Run(spark, data_dir, **options)
    per_creditor = (
        open_debts(run)
        .filter(has_length("documento", DOCUMENT_DIGITS))
        .groupBy("documento", "creditor")
        .agg(
            count("*").alias("titles"),
            F.sum("valor").alias("owed"),
            F.min("vencimento").alias("since"),
        )
    )
    debtors = per_creditor.groupBy("documento").agg(
        count("*").cast("int").alias("creditors"),
        F.sum("titles").alias("titles"),
        total("owed").alias("total"),
        days_overdue(F.min("since"), run.day).alias("max_days"),
    )
    in_litigation = find_debtors_in_litigation(
        run.table("court_cases"), run.table("agency_titles"), LITIGATION_CREDITORS
    )
    flagged = flag_matches(debtors, in_litigation, "in_litigation", "documento")
    blocklist = run.table("blocked_docs")
    return flag_matches(flagged, blocklist, "blocked", "documento", digits("documento"))


def codebtor_groups(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find connected components of debtors sharing protests, so each group gets one negotiator."""
    ledger = notary.treated_ledger(Run(spark, data_dir, **options))
    edges = ledger.select("chave", digits("cpfcnpj").alias("documento"))
    edges = materialised(edges.filter(has_length("documento", DOCUMENT_DIGITS)))
    # Attribute each protocol to the debtor with the lowest documento to avoid double counting.
    min_debtors = edges.groupBy("chave").agg(F.min("documento")).drop("chave")
    debtors = count_keys_by_side(
        {"mentions": edges.select("documento"), "protocols": min_debtors}
    )
    components = find_linked_groups(edges, "documento", "chave")
    grouped = lookup(
        debtors.withColumnRenamed("key", "documento"), components, "documento"
    )
    grouped = grouped.withColumn("group_id", coalesce("group_id", "documento"))
    sizes = {"group_size": count("*"), "group_protocols": F.sum("protocols")}
    return add_key_aggregates(grouped, ["group_id"], "documento", sizes).drop(
        "mentions", "protocols"
    )
