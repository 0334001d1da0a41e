"""Jobs that profile title keys: duplicates, overlap between ledgers, and causes of mismatches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    lower,
    when,
    xxhash64,
)

from duetally.functions.dates import days_overdue, parse_date
from duetally.functions.keys import (
    HYPHENATED_KEY_PATTERN,
    column_key,
    composite_key,
    title_key,
)
from duetally.functions.logic import first_matching_label
from duetally.functions.money import null_to_zero, parse_amount
from duetally.functions.text import (
    normalised_isin,
    is_blank,
    matches_pattern,
    null_to_empty,
    or_null,
    trimmed,
)
from duetally.operators.cleaning import build_key_with_fallback
from duetally.operators.dedupe import (
    first_per_key,
    last_per_key,
    descending_id_key,
    add_duplicate_counts,
)
from duetally.operators.joins import (
    flag_matches,
    lookup,
    salted_lookup_join,
    add_key_aggregates,
)
from duetally.operators.ordering import add_row_number
from duetally.operators.overlap import (
    estimated_overlap,
    count_keys_by_side,
    find_unmatched_keys,
    overlap,
)
from duetally.operators.summaries import labelled
from duetally.plans import builder, realty
from duetally.plans.creditors import BUILDER, NOTARY, REALTY, Creditor
from duetally.plans.runs import Run

# Table -> (preferred key column, fallback column groups).
KEY_CHOICES = {
    "builder_ledger": ("chave", [("contrato", "numero_contrato"), ("parcela",)]),
    "agency_titles": ("parcela", [("parcela",)]),
}


def _agency_titles_for_creditor(run: Run, creditor: Creditor) -> DataFrame:
    return run.table("agency_titles").filter(col("cod_credor") == creditor.code)


def normalised_keys(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("numero_contrato", "parcela"),
    separator: str = "-",
    **options,
) -> DataFrame:
    """Show which builder keys match the agency's only after normalising case and punctuation."""
    run = Run(spark, data_dir, **options)
    keys = run.table("builder_ledger").select(
        "row_id",
        title_key(*columns, separator=separator).alias("chave"),
        composite_key(*columns, separator=separator).alias("chave_normal"),
    )
    agency_titles = _agency_titles_for_creditor(run, BUILDER).filter(
        ~is_blank("parcela")
    )

    def add_match_flags(key_variants: DataFrame) -> DataFrame:
        flagged = flag_matches(
            key_variants, agency_titles, "exact_match", "chave", title_key("parcela")
        )
        return flag_matches(
            flagged,
            agency_titles,
            "normal_match",
            "chave_normal",
            column_key("parcela"),
        )

    return add_key_aggregates(
        keys, ["chave", "chave_normal"], "row_id", {}, add_match_flags
    )


def fallback_keys(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build each ledger's key from its preferred or fallback columns, and count rows per key."""
    run = Run(spark, data_dir, **options)
    ledgers = {name: run.delivered(name) for name in KEY_CHOICES}
    keys = {
        name: ledger.select(
            build_key_with_fallback(ledger, *KEY_CHOICES[name]).alias("chave")
        )
        for name, ledger in ledgers.items()
    }
    return (
        labelled(keys, "source")
        .groupBy("source", "chave")
        .agg(count("*").alias("row_count"))
    )


def duplicate_key_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List all builder rows with duplicate keys, numbered in file order, for correction."""
    run = Run(spark, data_dir, **options)
    valid_rows = run.table("builder_ledger").filter(
        builder.row_rejection_reasons().isNull()
    )
    keyed = valid_rows.withColumn("chave", builder.ledger_key())
    with run.output("keys/duplicates") as out:
        duplicates = add_duplicate_counts(keyed, "chave", "row_id", how="inner").select(
            "row_id", "chave", "copies", "cpfcnpj_cliente", "valor", "status_titulo"
        )
        report = out.store(
            add_row_number(
                out.cached(duplicates), ["chave"], "row_id", "copy_no"
            ).select(
                "row_id",
                "chave",
                col("copies").alias("dup_count"),
                col("copy_no").cast("int"),
                trimmed("cpfcnpj_cliente").alias("cpfcnpj_cliente"),
                parse_amount("valor").alias("valor"),
                "status_titulo",
            )
        )
        out.export("report", report.orderBy("chave", "copy_no"))
    return report


def dedupe_latest_settlement(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Deduplicate agency rows by creditor and key, keeping the most recently settled."""
    agency_titles = Run(spark, data_dir, **options).table("agency_titles")
    keyed = agency_titles.filter(isnotnull("cod_credor") & ~is_blank("parcela")).select(
        "cod_credor",
        title_key("parcela").alias("chave"),
        "movimentacoes_id",
        "status_titulo",
        parse_date("dt_baixa").alias("dt_baixa"),
        parse_amount("recebido").alias("recebido"),
    )
    order_by = ["dt_baixa", descending_id_key("movimentacoes_id")]
    return last_per_key(keyed, ["cod_credor", "chave"], order_by, copies=count("*"))


def dedupe_most_overdue(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Keep the most overdue builder row per key, and write all duplicates for audit."""
    run = Run(spark, data_dir, **options)
    keyed = run.table("builder_ledger").withColumn("chave", builder.ledger_key())
    with_days_overdue = keyed.select(
        "chave",
        "row_id",
        days_overdue(parse_date("vencimento"), run.day).alias("dias_atraso"),
        parse_amount("valor").alias("valor"),
    )
    order_by = ["dias_atraso", descending_id_key("row_id")]
    with run.output("keys/most_overdue") as out:
        deduplicated = out.store(
            last_per_key(with_days_overdue, ["chave"], order_by, removed=count("*") - 1)
        )
        retained_ids = deduplicated.filter("removed > 0").selectExpr(
            "chave", "row_id AS kept_row_id"
        )
        out.table(
            "copies",
            salted_lookup_join(keyed, retained_ids, "chave", "row_id", "inner"),
        )
    return deduplicated


def settled_status_lookup(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Look up the status on the earliest agency row for each title paid in the builder's ledger."""
    run = Run(spark, data_dir, **options)
    paid = builder.get_cleaned_ledger(run).filter(
        normalised_isin("status_titulo", builder.PAID)
    )
    statuses = _agency_titles_for_creditor(run, BUILDER).select(
        title_key("parcela").alias("chave"), "movimentacoes_id", "status_titulo"
    )
    earliest = first_per_key(statuses, ["chave"], ["movimentacoes_id"])
    return lookup(paid.select("chave"), earliest, "chave").select(
        "chave",
        "movimentacoes_id",
        null_to_empty("status_titulo").alias("status_agencia"),
    )


def _null_if_empty_key(key: Column) -> Column:
    return when(~key.isin("", "-"), key)


def _raw_keys(run: Run) -> dict[int, tuple[DataFrame, DataFrame]]:
    """Map each creditor code to its creditor and agency keys, one per raw row (null if empty)."""
    keys = {
        BUILDER: builder.ledger_key(),
        REALTY: realty.ledger_key(),
        NOTARY: title_key("protocolo"),
    }
    agency_key = _null_if_empty_key(title_key("parcela"))
    return {
        creditor.code: (
            run.table(f"{creditor.name}_ledger").select(_null_if_empty_key(key)),
            _agency_titles_for_creditor(run, creditor).select(agency_key),
        )
        for creditor, key in keys.items()
    }


def _overlap_per_creditor(run: Run, overlap_fn: Callable[..., DataFrame]) -> DataFrame:
    summaries = {
        code: overlap_fn(*sides, "creditor", "agency")
        for code, sides in _raw_keys(run).items()
    }
    return labelled(summaries, "cod_credor")


def ledger_integrity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Check that each of the six raw ledgers has rows, and count its missing and duplicate keys."""
    has_key = isnotnull("key")
    rows_per_key = col("size")
    metrics = [
        null_to_zero(F.sum(rows_per_key)).alias("row_count"),
        null_to_zero(F.sum(when(~has_key, rows_per_key))).alias("unkeyed_rows"),
        count_if(has_key & (rows_per_key > 1)).alias("repeated_keys"),
        null_to_zero(F.sum(when(has_key, rows_per_key - 1))).alias("surplus_rows"),
        null_to_zero(F.max(when(has_key, rows_per_key))).alias("most_copies"),
    ]

    def profile_keys(sides: tuple[DataFrame, DataFrame]) -> DataFrame:
        summaries = [count_keys_by_side({"size": keys}).agg(*metrics) for keys in sides]
        return labelled(dict(zip(("creditor", "agency"), summaries)), "side")

    ledgers = _raw_keys(Run(spark, data_dir, **options))
    report = labelled(
        {code: profile_keys(sides) for code, sides in ledgers.items()}, "cod_credor"
    )
    return report.withColumn(
        "sound", expr("row_count > 0 AND unkeyed_rows + surplus_rows = 0")
    )


def key_overlap(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count matched and unmatched keys between each creditor's raw ledger and the agency's."""
    return _overlap_per_creditor(Run(spark, data_dir, **options), overlap)


def approx_key_overlap(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate key overlap without shuffling keys, to detect key format changes before a run."""
    return _overlap_per_creditor(Run(spark, data_dir, **options), estimated_overlap)


def key_differences(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List protocols found only in the notary (a) or only in the agency (b) ledger, ignoring case."""
    run = Run(spark, data_dir, **options)
    notary_keys = run.table("notary_ledger").select(
        or_null(lower(trimmed("protocolo")))
    )
    agency_keys = _agency_titles_for_creditor(run, NOTARY).select(
        or_null(lower(trimmed("parcela")))
    )
    side = first_matching_label({"apenas_base_a": col("only_left")}, "apenas_base_b")
    with run.output("keys/differences") as out:
        unmatched = out.store(
            find_unmatched_keys(notary_keys, agency_keys)
            .select("key", side)
            .toDF("valor", "origem")
        )
        out.export(
            "report", unmatched.select("origem", "valor").orderBy("origem", "valor")
        )
    return unmatched


def key_sample_check(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0, **options
) -> DataFrame:
    """Validate the key format on a random sample of agency rows.

    Sampling takes the rows with the smallest seeded hash of their id, so the result does not depend
    on row order or partitioning.
    """
    agency_titles = Run(spark, data_dir, **options).table("agency_titles")
    sample_hash = xxhash64(lit(seed).cast("bigint"), "movimentacoes_id")
    sample = agency_titles.orderBy(sample_hash, "movimentacoes_id").limit(size)
    key = title_key("parcela")
    return sample.select(
        "movimentacoes_id",
        key.alias("chave"),
        "vencimento",
        matches_pattern(key, HYPHENATED_KEY_PATTERN).alias("key_ok"),
        agency_titles.agg(count("*")).scalar().alias("total_rows"),
    )
