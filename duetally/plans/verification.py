"""Jobs that validate results and manually maintained sheets against their source ledgers."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from duetally.functions.money import null_to_zero
from duetally.functions.text import digits, or_null, tick
from duetally.operators.overlap import count_keys_by_side, overlap
from duetally.operators.rules import MembershipRule
from duetally.operators.summaries import alias_columns, explode_records, labelled
from duetally.plans import builder, realty
from duetally.plans.agency import builder_titles_stage, realty_titles_stage
from duetally.plans.common import rejected
from duetally.plans.runs import Run, Stage, published
from duetally.session import materialised

MAX_EXAMPLES = 10

# Check name -> (key set to test, SQL predicate that flags a key from its row count in each set).
ADDITION_CHECKS = {
    "addition_not_at_creditor": ("added", "listed = 0"),
    "addition_at_agency": ("added", "held > 0"),
    "addition_among_agency_rejects": ("added", "rejected > 0"),
    "eligible_unaccounted": ("eligible", "added = 0 AND held = 0"),
}
RETURN_CHECKS = {
    "return_not_at_agency": ("returned", "held = 0"),
    "return_at_creditor": ("returned", "listed > 0"),
}
REALTY_CHECKS = {
    **ADDITION_CHECKS,
    **RETURN_CHECKS,
    "return_open_at_creditor": ("returned", "still_open > 0"),
    "return_also_settled": ("returned", "settled > 0"),
    "settlement_at_creditor": ("settled", "listed > 0"),
    "settlement_among_creditor_rejects": ("settled", "refused > 0"),
}


def check_invariants(
    key_sets: Mapping[str, DataFrame], checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per check with checked and flagged counts and the smallest flagged keys.

    All key sets are aggregated in a single shuffle, and every check reuses the result.
    """
    key_counts_df = materialised(count_keys_by_side(key_sets))
    agg_exprs, records = [], []
    for name, (key_set, predicate) in checks.items():
        checked = expr(f"{key_set} > 0")
        flagged = expr(f"{key_set} > 0 AND ({predicate})")
        agg_exprs += alias_columns(
            {f"{name}_checked": count_if(checked), name: count_if(flagged)}
        )
        examples_df = key_counts_df.filter(flagged).orderBy("key").limit(MAX_EXAMPLES)
        examples_text_df = examples_df.agg(
            array_join(sort_array(collect_list("key")), ",")
        )
        records.append(
            {
                "check_name": lit(name),
                "checked": f"{name}_checked",
                "flagged": name,
                "examples": examples_text_df.scalar(),
            }
        )
    report_df = key_counts_df.agg(*agg_exprs).select(explode_records(*records))
    return report_df.withColumn("passed", col("flagged") == 0)


def reconcile_invariants(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Verify the builder's additions and returns against both ledgers.

    With an output_dir and reuse_outputs, this checks what an earlier run published there. Two
    checks are informational only: an addition may be among the agency's rejects, and a return may
    still be in the builder's ledger without being collectable.
    """
    run = Run(spark, data_dir, **options)
    with run.holding(builder.RECONCILED):
        key_sets = {
            "listed": builder.get_cleaned_ledger(run).select("chave"),
            "eligible": builder.get_eligible_titles(run).select("chave"),
            "held": builder.get_agency_titles(run).select("chave"),
            "rejected": rejected(run.rows(builder_titles_stage)).select("chave"),
            "added": run.rows(builder.additions_stage).select("parcela"),
            "returned": run.rows(builder.returns_stage).select("parcela"),
        }
    return check_invariants(key_sets, ADDITION_CHECKS | RETURN_CHECKS)


def realty_invariants(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Verify the realty's additions, returns and settlements against both ledgers and each other.

    Two findings need manual review before the files are imported: a title that is both returned and
    settled, and one that is settled only because its row in the realty's ledger was rejected.
    """
    run = Run(spark, data_dir, **options)
    with run.holding({stage: run.rows(stage).columns for stage in realty.TREATMENT}):
        cleaned_df = realty.treated_ledger(run)
        key_sets = {
            "listed": cleaned_df.select("chave"),
            "eligible": realty.filter_collectable(cleaned_df, run.policy).select(
                "chave"
            ),
            "still_open": realty.filter_open_instalments(cleaned_df).select("chave"),
            "refused": rejected(run.rows(realty.treat_stage)).select("chave"),
            "held": realty.held_titles(run).select("chave"),
            "rejected": rejected(run.rows(realty_titles_stage)).select("chave"),
            "added": run.rows(realty.additions_stage).select("parcela"),
            "returned": run.rows(realty.returns_stage).select("parcela"),
            "settled": run.rows(realty.settlements_stage).select("numero_doc"),
        }
    return check_invariants(key_sets, REALTY_CHECKS)


def compare_datasets(
    current: Mapping[str, DataFrame], legacy: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare two runs' row counts and key overlap per dataset, each a single column of keys."""
    overlaps = {
        name: overlap(current[name], legacy[name], "current", "legacy")
        for name in current
    }
    return labelled(overlaps, "dataset").select(
        "dataset",
        "current_rows",
        "legacy_rows",
        expr("current_rows - legacy_rows AS difference"),
        "both_keys",
        "only_current",
        "only_legacy",
    )


def run_comparison(
    spark: SparkSession,
    data_dir: str,
    current_dir: str | None = None,
    legacy_dir: str | None = None,
    **options,
) -> DataFrame:
    """Compare the builder's additions and returns of two runs before one replaces the other.

    Each side is read from its output folder, using the later of its hybrid and standard returns. A
    side without a folder is computed: the hybrid run as current, the standard run as legacy.
    """
    run = Run(spark, data_dir, **options)

    def load_datasets(folder: str | None, returns_stage: Stage) -> dict[str, DataFrame]:
        if folder:
            additions_df = published(spark, folder, builder.additions_stage)
            returns_df = published(
                spark, folder, builder.hybrid_returns_stage, builder.returns_stage
            )
        else:
            additions_df = run.rows(builder.additions_stage)
            returns_df = run.rows(returns_stage)
        return {
            "inclusao": additions_df.select("parcela"),
            "devolucao": returns_df.select("parcela"),
        }

    with ExitStack() as stack:
        if not (current_dir and legacy_dir):
            stack.enter_context(run.holding(builder.RECONCILED))
            key_cols = {
                builder.additions_stage: ["parcela"],
                builder.settlements_stage: ["numero_doc"],
            }
            stack.enter_context(run.holding(key_cols))
        current = load_datasets(current_dir, builder.hybrid_returns_stage)
        legacy = load_datasets(legacy_dir, builder.returns_stage)
    with run.output("verification/run_comparison") as out:
        comparison_df = out.store(compare_datasets(current, legacy))
        out.export("report", comparison_df.orderBy("dataset"))
    return comparison_df


def blocklist_incidence(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count each blocked debtor's rows in both raw ledgers and in additions (expected to be 0)."""
    run = Run(spark, data_dir, **options)
    sources = {
        "builder_ledger": run.table("builder_ledger"),
        "agency_titles": run.table("agency_titles"),
        "builder_additions": run.rows(builder.additions_stage),
    }
    documents = {
        name: df.select(digits("cpfcnpj_cliente")) for name, df in sources.items()
    }
    documents["blocked"] = run.table("blocked_docs").select(
        or_null(digits("documento"))
    )
    counts_df = materialised(count_keys_by_side(documents))
    totals_df = counts_df.agg(
        struct(*[null_to_zero(F.sum(name)).alias(name) for name in sources])
    )
    blocked_df = counts_df.filter("blocked > 0 AND key IS NOT NULL").withColumn(
        "sizes", totals_df.scalar()
    )
    records = [
        {
            "source": lit(name),
            "documento": "key",
            "hits": name,
            "source_rows": f"sizes.{name}",
        }
        for name in sources
    ]
    return blocked_df.select(explode_records(*records))


def presence_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the manually entered presence flags that contradict the ledgers, per blocklist sheet."""
    run = Run(spark, data_dir, **options)
    sides = {
        "creditor": ("consta_credor", run.table("builder_ledger")),
        "agency": ("consta_agencia", run.table("agency_titles")),
    }
    df = run.table("blocked_docs")
    is_valid = isnotnull("consta_credor") & isnotnull("consta_agencia")
    counts = {"checked_rows": count_if(is_valid), "invalid_rows": count_if(~is_valid)}
    for side, (flag_col, ledger_df) in sides.items():
        presence_rule = MembershipRule(
            "documento", ledger_df, "cpfcnpj_cliente", "include"
        )
        df = presence_rule.judge(df.withColumn(flag_col, tick(flag_col)), f"at_{side}")
        is_marked = col(flag_col)
        is_present = col(f"at_{side}")
        counts[f"{side}_missing"] = count_if(is_valid & is_marked & ~is_present)
        counts[f"{side}_unexpected"] = count_if(is_valid & ~is_marked & is_present)
    return df.groupBy("arquivo").agg(*alias_columns(counts))
