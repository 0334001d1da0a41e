"""Spec-driven jobs that reconcile or clean a ledger without creditor-specific code."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_format,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)

from duetally.errors import StageFailedError
from duetally.functions.keys import NUMERIC_KEY_PATTERN, composite_key
from duetally.functions.logic import concat_matching_labels, holds
from duetally.operators import rules
from duetally.operators.cleaning import ColumnRoles, clean, drop_empty_rows
from duetally.operators.columns import (
    find_first_existing_column,
    named,
    select_existing_columns,
    require_columns,
    optional_text_column,
)
from duetally.operators.dedupe import first_per_key
from duetally.operators.joins import intersect, lookup, minus
from duetally.operators.summaries import labelled
from duetally.plans.common import counts_by
from duetally.plans.creditors import REALTY
from duetally.plans.outputs import Output
from duetally.plans.runs import Run, Stage
from duetally.plans.specs import (
    GOES,
    KEPT_ID,
    ORIGIN,
    ROW_MARK,
    RunSpec,
    Step,
    compile_spec,
    reason_of,
)
from duetally.session import materialised

# A rejected row is identified by the first of these columns in its source, or by a generated ID.
ID_COLUMNS = ("row_id", "movimentacoes_id")
REJECT_COLUMNS = ("motivo", "missing", "source_id", "kept_id")

REALTY_KEY = ("num_venda", "id_parcela")

REALTY_ROLES = {
    "rename": {
        "cliente": "nome_razao_social",
        "cpf": "cpfcnpj_cliente",
        "nome_empreendimento": "empreendimento",
        "valor_atualizado": "valor",
    },
    "text": ["nome_razao_social", "empreendimento"],
    "documents": ["cpfcnpj_cliente"],
    "phones": ["telefone"],
    "dates": ["vencimento"],
    "amounts": ["valor", "valor_original"],
}

REALTY_SPEC = {
    "name": "realty",
    "creditor": {
        "source": {"type": "table", "name": "realty_ledger"},
        "key": {"type": "composite", "columns": REALTY_KEY},
        "validators": [
            {
                "type": "required",
                "columns": ["cpf", *REALTY_KEY, "vencimento", "valor_atualizado"],
            },
            {
                "type": "terms",
                "reason": "kind",
                "column": "tipo_pagto",
                "exclude": ["PERMUTA", "FINANCIAMENTO FIXO"],
            },
        ],
        "stages": [
            {"type": "clean", **REALTY_ROLES},
            {"type": "dedupe", "reason": "duplicate"},
        ],
    },
    "agency": {
        "source": {"type": "agency", "creditor": "realty"},
        "key": {"type": "column", "column": "parcela"},
        "validators": [
            {
                "type": "pattern",
                "reason": "key_pattern",
                "column": "chave",
                "pattern": NUMERIC_KEY_PATTERN,
            }
        ],
        "stages": [
            {
                "type": "clean",
                "documents": ["cpfcnpj_cliente"],
                "dates": ["vencimento"],
                "amounts": ["valor"],
            },
            {"type": "dedupe", "reason": "duplicate", "order_by": "movimentacoes_id"},
        ],
    },
    "actions": {"novo": "creditor_only", "baixa": "agency_only"},
    "export": {
        "columns": ["cpfcnpj_cliente", "vencimento", "valor"],
        "constants": {"credor": REALTY.group},
        "dates": {"data_carga": "dd/MM/yyyy"},
    },
}


@dataclass(frozen=True)
class Hooks:
    """User-defined callbacks for a configured run.

    `before` and `after` take a side's DataFrame and its name, 'creditor' or 'agency', and return a
    DataFrame. `before` runs on the loaded data and `after` runs once the stages finish. `on_error`
    receives the exception when a run fails. Like a custom stage, `after` must preserve the
    specs.ROW_MARK column, which is used to detect dropped rows.
    """

    before: Callable[[DataFrame, str], DataFrame] = lambda df, side: df
    after: Callable[[DataFrame, str], DataFrame] | None = None
    on_error: Callable[[Exception], None] = lambda error: None


def _validate_rows(keyed_df: DataFrame, chain: rules.RuleChain) -> DataFrame:
    """Materialise all rows with ROW_MARK, ORIGIN, the first failed _step and its missing fields.

    The columns are selected from the ORIGIN struct rather than packed into it, because Catalyst's
    constraints on a struct of columns double with each column that a later stage renames.
    """
    failed_step = rules.failed_step(chain)
    blank_fields = [
        when(failed_step == step, concat_matching_labels(rule.blanks(keyed_df), ","))
        for step, rule in chain.items()
        if isinstance(rule, rules.RequiredRule)
    ]
    df = materialised(
        rules.evaluate_rule_chain(keyed_df, chain).select(
            struct(*map(named, keyed_df.columns)).alias(ORIGIN),
            monotonically_increasing_id().alias(ROW_MARK),
            failed_step.alias("_step"),
            coalesce(*blank_fields, lit("")).alias("_missing"),
        )
    ).select(f"{ORIGIN}.*", "*")
    row_id = named(find_first_existing_column(df, [*ID_COLUMNS, ROW_MARK]))
    return df.withColumn(ORIGIN, struct(row_id.alias("id"), col(ORIGIN).alias("row")))


def _apply_steps(
    validated_df: DataFrame, steps: Mapping[str, Step], run: Run
) -> tuple[DataFrame, DataFrame]:
    """Apply the steps and return the remaining rows, plus each dropped row's ORIGIN and _step."""
    null_id = when(lit(False), col(ORIGIN)["id"]).alias(KEPT_ID)
    dropped_df = validated_df.filter("_step IS NOT NULL").select(
        ORIGIN, "_step", "_missing", null_id
    )
    valid_df = validated_df.filter("_step IS NULL").drop("_step", "_missing")
    for name, step in steps.items():
        if step.drops_rows:
            valid_df, step_rejects = _by_subtraction(
                valid_df, step.apply(valid_df.drop(ORIGIN), run), name
            )
        elif step.marks_rows:
            flagged_df = step.apply(valid_df, run)
            valid_df = flagged_df.filter(~col(GOES)).drop(GOES, KEPT_ID)
            step_rejects = select_existing_columns(
                flagged_df.filter(GOES), ORIGIN, KEPT_ID
            )
        else:
            valid_df = step.apply(valid_df, run)
            continue
        step_rejects = step_rejects.withColumns(
            {"_step": lit(name), "_missing": lit("")}
        )
        dropped_df = dropped_df.unionByName(step_rejects, allowMissingColumns=True)
    return valid_df.drop(ORIGIN), dropped_df


def _by_subtraction(
    before: DataFrame, after: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Return a custom step's output, materialised with new row IDs, and each dropped row's ORIGIN."""
    require_columns(after, [ROW_MARK], f"the result of {name}")
    origins = before.select(ROW_MARK, ORIGIN)
    id_columns = {"_old_mark": col(ROW_MARK), ROW_MARK: monotonically_increasing_id()}
    df = materialised(lookup(after, origins, ROW_MARK).withColumns(id_columns))
    return df.drop("_old_mark"), minus(origins, df, ROW_MARK, "_old_mark").select(
        ORIGIN
    )


def _build_rejects(dropped_df: DataFrame, source: Sequence[str]) -> DataFrame:
    """Return rows dropped by a validator or stage, with REJECT_COLUMNS before the source values."""
    reason = regexp_replace("_step", "^[0-9]+_", "")
    origin = col(ORIGIN)
    metadata = zip(
        [reason, col("_missing"), origin["id"], col(KEPT_ID)], REJECT_COLUMNS
    )
    return dropped_df.select(
        *[value.alias(name) for value, name in metadata],
        *[
            origin["row"][c].alias(f"source_{c}" if c in REJECT_COLUMNS else c)
            for c in source
        ],
    )


def _prepare_side(
    name: str, spec: RunSpec, hooks: Hooks, run: Run, out: Output
) -> DataFrame:
    """Return one side's valid rows for reconciliation, and write its rejects and metrics."""
    side = spec.sides[name]
    source_df = hooks.before(side.load(run), name)
    keyed_df = source_df.withColumn("chave", side.key(source_df))
    chain = {step: make_rule(run) for step, make_rule in side.validators.items()}
    steps = dict(side.stages)
    if hooks.after:
        steps["0_after_hook"] = Step(
            lambda df, run: hooks.after(df, name), drops_rows=True
        )

    validated_df = _validate_rows(keyed_df, chain)
    valid_df, dropped_df = _apply_steps(validated_df, steps, run)
    require_columns(valid_df, spec.export.columns, f"the {name} side")
    rejects = out.cached(_build_rejects(dropped_df, keyed_df.columns))
    out.table(f"rejects/{name}", rejects)

    counts = {"before_filters": F.count("*")}
    for position, step in enumerate(chain, 1):
        counts[f"after_{step}"] = count_if(
            ~holds(col("_step").isin(*list(chain)[:position]))
        )
        if isinstance(chain[step], rules.RequiredRule):
            counts |= {
                f"blank_{c}": count_if(b)
                for c, b in chain[step].blanks(validated_df).items()
            }
    filter_steps = [
        label for label, step in steps.items() if step.marks_rows or step.drops_rows
    ]
    reasons = map(reason_of, [*chain, *filter_steps])
    reject_counts = {f"rejected_{r}": count_if(col("motivo") == r) for r in reasons}
    metrics = (
        (validated_df, counts),
        (rejects, reject_counts),
        (valid_df, {"after_stages": F.count("*")}),
    )
    for df, aggregates in metrics:
        if aggregates:
            out.record(
                df,
                **{f"{name}_{metric}": count for metric, count in aggregates.items()},
            )
    return valid_df.select("chave", *spec.export.columns)


def _reconcile(spec: RunSpec, hooks: Hooks, run: Run, out: Output) -> DataFrame:
    creditor_df, agency_df = (
        _prepare_side(name, spec, hooks, run, out) for name in ("creditor", "agency")
    )
    subsets = {
        "creditor_only": minus(creditor_df, agency_df),
        "agency_only": minus(agency_df, creditor_df),
        "both": intersect(creditor_df, agency_df),
    }
    titles = labelled(
        {action: subsets[subset] for action, subset in spec.actions.items()}, "acao"
    )
    export = spec.export
    result_df = out.store(
        titles.select(
            "chave",
            "acao",
            *export.columns,
            *[lit(value).alias(name) for name, value in export.constants.items()],
            *[
                date_format(lit(run.day), fmt).alias(name)
                for name, fmt in export.dates.items()
            ],
        ),
        **counts_by("acao", spec.actions),
    )
    for action in spec.actions:
        action_df = result_df.filter(col("acao") == action)
        out.export(f"import/{action}", action_df, split_by=export.split_by)
    return result_df


def _publish(run: Run, spec: RunSpec, hooks: Hooks | None) -> DataFrame:
    hooks = hooks or Hooks()
    try:
        return run.publish(
            Stage(spec.name, spec.folder, partial(_reconcile, spec, hooks))
        )
    except StageFailedError as error:
        hooks.on_error(error)
        raise


def configured_run(
    spark: SparkSession,
    data_dir: str,
    spec: Mapping = REALTY_SPEC,
    hooks: Hooks | None = None,
    **options,
) -> DataFrame:
    """Run the reconciliation defined by a spec and write one output per action.

    See duetally.plans.specs for the format. The default spec reconciles the realty ledger.
    """
    return _publish(Run(spark, data_dir, **options), compile_spec(spark, spec), hooks)


def configured_rejects(
    spark: SparkSession,
    data_dir: str,
    spec: Mapping = REALTY_SPEC,
    hooks: Hooks | None = None,
    **options,
) -> DataFrame:
    """Run a spec and return the rejected rows, each with the rule that rejected it.

    The exported columns keep their raw source values so that the sender can locate the row.
    """
    run = Run(spark, data_dir, **options)
    compiled_spec = compile_spec(spark, spec)
    _publish(run, compiled_spec, hooks)
    folder, rejects_by_side = run.latest(compiled_spec.folder).folder, {}
    for name, side in compiled_spec.sides.items():
        rejects = spark.read.parquet(f"{folder}/rejects/{name}")
        raw_cols = [
            optional_text_column(rejects, side.source_name(column))
            .cast("string")
            .alias(column)
            for column in compiled_spec.export.columns
        ]
        rejects_by_side[name] = rejects.select(
            "source_id", "motivo", "missing", "kept_id", "chave", *raw_cols
        )
    if len({df.dtypes[0] for df in rejects_by_side.values()}) > 1:
        string_ids = {
            column: col(column).cast("string") for column in ("source_id", "kept_id")
        }
        rejects_by_side = {
            name: df.withColumns(string_ids) for name, df in rejects_by_side.items()
        }
    return labelled(rejects_by_side, "side")


def configured_treat(
    spark: SparkSession,
    data_dir: str,
    table: str = "realty_ledger",
    key: Sequence[str] = REALTY_KEY,
    roles: Mapping = REALTY_ROLES,
    **options,
) -> DataFrame:
    """Clean a ledger by its declared column roles and deduplicate, keeping the first row per key."""
    column_roles = ColumnRoles(**roles)
    ledger = drop_empty_rows(Run(spark, data_dir, **options).delivered(table))
    cleaned_df = clean(ledger.withColumn("chave", composite_key(*key)), column_roles)
    output_columns = [
        column for column in column_roles.columns if column in cleaned_df.columns
    ]
    return first_per_key(
        cleaned_df.select("chave", "row_id", *output_columns), ["chave"], ["row_id"]
    )
