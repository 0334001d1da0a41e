"""Declarative reconciliation specs, validated before any data is read.

A spec is plain data, such as a parsed JSON or YAML file:

    name:     the run's output folder
    creditor: a ledger spec
    agency:   a ledger spec
    actions:  action name -> 'creditor_only', 'agency_only' or 'both'
    export:   columns, constants (name -> text), dates (name -> format of the run date)

A ledger spec has a source, a join key, and lists of validators and stages. Each of these is a
mapping whose `type` names an entry in the registries below; its other keys are that entry's
parameters, and `enabled: false` disables a validator or stage. The key is computed first, as the
column `chave`; the validators run next and then the stages, each in the order listed. Rows dropped
by a validator or stage are saved as rejects under its `reason`, which defaults to its type.
"""

import json
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, try_to_date

from duetally.errors import SpecError, require_choice
from duetally.functions import keys
from duetally.functions.logic import holds
from duetally.functions.text import MATCH_MODES, matches_pattern
from duetally.operators import cleaning, rules, segments
from duetally.operators.columns import named
from duetally.operators.dedupe import add_duplicate_counts
from duetally.operators.summaries import alias_columns
from duetally.plans import mailbox
from duetally.plans.agency import select_titles
from duetally.plans.creditors import get_creditor
from duetally.plans.debtor_lists import find_debtors_in_litigation
from duetally.plans.parameters import (
    call_with_validated_params,
    validate_date_format,
    validate_regex,
)
from duetally.plans.policy import Policy
from duetally.plans.runs import Run
from duetally.session import materialised
from duetally.sources import paged_json
from duetally.sources.database import read_database
from duetally.sources.files import newest_file, read_ledger_files
from duetally.sources.unpacking import Dialect

try:
    import yaml
except ImportError:
    yaml = None

Source = Callable[[Run], DataFrame]
Key = Callable[[DataFrame], Column]
Validator = Callable[[Run], rules.Rule]

PRESENCE_CATEGORIES = ("creditor_only", "agency_only", "both")

# Lineage columns that track each row through the stages: a numeric marker, and the original row
# with its `id`. Built-in stages flag the rows to drop and record the id of the row kept instead.
ROW_MARK, ORIGIN = "_row_mark", "_origin"
GOES, KEPT_ID = "_goes", "_kept_id"


@dataclass(frozen=True)
class Step:
    """A ledger stage: its transformation, how it rejects rows, and the columns it renames.

    With marks_rows, the step returns every row, adding GOES and optionally KEPT_ID. With
    drops_rows, it removes rows itself and the run must work out which were dropped.
    """

    apply: Callable[[DataFrame, Run], DataFrame]
    marks_rows: bool = False
    drops_rows: bool = False
    renames: Mapping[str, str] = field(default_factory=dict)


def reason_of(step_name: str) -> str:
    """Extract the rejection reason from the numbered name of a validator or stage."""
    return step_name.partition("_")[2]


def _call_factory(label: str, factory: Callable, parameters: object):
    if not isinstance(parameters, Mapping):
        raise SpecError(f"{label} must be a mapping, not {parameters!r}")
    try:
        return call_with_validated_params(factory, parameters)
    except (TypeError, ValueError) as error:
        raise SpecError(f"{label}: {error}") from error


def _build_by_type(label: str, registry: Mapping[str, Callable], entry: object):
    def build(type: str, **parameters):
        require_choice("type", type, registry)
        return call_with_validated_params(registry[type], parameters)

    return _call_factory(label, build, entry)


def _build_enabled_entries(
    label: str, registry: Mapping[str, Callable], entries: Sequence
) -> dict:
    """Validate all entries and return the enabled ones, keyed by `<position>_<reason>`."""

    def build(enabled=True, reason: str | None = None, **entry):
        require_choice("enabled", enabled, (True, False))
        component = _build_by_type(str(entry.get("type")), registry, entry)
        if not (reason := reason or entry["type"]).isidentifier():
            raise SpecError(f"the reason {reason!r} must be a plain word")
        return enabled, reason, component

    components = {}
    for position, entry in enumerate(entries, 1):
        enabled, reason, component = _call_factory(f"{label} {position}", build, entry)
        if enabled:
            components[f"{position}_{reason}"] = component
    return components


def _table_source(name: str) -> Source:
    return lambda run: run.delivered(name)


def _agency_source(
    creditor: str, due_from: date | None = None, due_to: date | None = None
) -> Source:
    resolved_creditor = get_creditor(creditor)
    return lambda run: select_titles(
        run.table("agency_titles"), resolved_creditor, due_from, due_to
    )


def _litigation_source(creditor: str) -> Source:
    resolved_creditor = get_creditor(creditor)
    return lambda run: find_debtors_in_litigation(
        run.table("court_cases"), run.table("agency_titles"), [resolved_creditor]
    )


def _file_source(
    path: str, newest: bool = False, multiline: bool = True, **dialect
) -> Source:
    file_dialect = call_with_validated_params(Dialect, dialect)

    def load(run: Run) -> DataFrame:
        input_path = newest_file(run.spark, path) if newest else path
        return read_ledger_files(run.spark, input_path, file_dialect, multiline)

    return load


def _database_source(
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    partitions: int = 16,
    options: Mapping[str, str | int | bool] | None = None,
) -> Source:
    if (table is None) == (query is None):
        raise SpecError("give either a table or a query")
    if partitions < 1:
        raise SpecError("partitions must be at least 1")

    def load(run: Run) -> DataFrame:
        df = read_database(
            run.spark, url, table, query, partition_column, partitions, options
        )
        return df.toDF(*map(str.lower, df.columns))

    return load


def _mail_source(
    sender: str = "",
    subject: str = "",
    days_back: int = 7,
    min_bytes: int = mailbox.MIN_LEDGER_BYTES,
) -> Source:
    terms = {"sender": sender, "subject": subject}
    filters = {
        c: rules.TermsRule(c, [term], mode="contains")
        for c, term in terms.items()
        if term
    }

    def load(run: Run) -> DataFrame:
        recent = mailbox.filter_recent_ledgers(
            run.table("mail_files"), run.day, days_back
        )
        return mailbox.load_latest_ledger(
            rules.filter_by_rules(recent, filters), min_bytes
        )

    return load


def _pages_source(
    name: str, fields: Sequence[str], item_path: str = "data.items"
) -> Source:
    def load(run: Run) -> DataFrame:
        responses = run.delivered(name)
        pages = materialised(paged_json.parse_successful_pages(responses, item_path))
        items = paged_json.explode_items(
            pages, paged_json.pull_outcomes(responses, pages)
        )
        row_id = struct("pull_id", "page_no", "item_no").alias("row_id")
        return items.select(
            row_id, *[paged_json.text_field(f).alias(f.lower()) for f in fields]
        )

    return load


SOURCES = {
    "table": _table_source,
    "agency": _agency_source,
    "litigation": _litigation_source,
    "files": _file_source,
    "database": _database_source,
    "mail": _mail_source,
    "pages": _pages_source,
}


def _composite_key(
    columns: Sequence[str], separator: str = "-", exact: bool = False
) -> Key:
    if not columns:
        raise SpecError("a key needs at least one column")
    build_key = keys.title_key if exact else keys.composite_key
    return lambda df: build_key(*columns, separator=separator)


def _column_key(column: str) -> Key:
    return lambda df: keys.column_key(column)


def _fallback_key(preferred: str, groups: Sequence[Sequence[str]]) -> Key:
    return lambda df: cleaning.build_key_with_fallback(df, preferred, groups)


def _custom_key(expression: str | Key) -> Key:
    if callable(expression):
        return lambda df: keys.title_key(expression(df))
    return lambda df: keys.title_key(expr(expression))


KEYS = {
    "composite": _composite_key,
    "column": _column_key,
    "fallback": _fallback_key,
    "custom": _custom_key,
}


def _static_validator(
    rule_factory: Callable[..., rules.Rule],
) -> Callable[..., Validator]:
    """Return a validator factory for a rule that does not depend on the run."""

    def build_validator(**parameters) -> Validator:
        rule = call_with_validated_params(rule_factory, parameters)
        return lambda run: rule

    return build_validator


def _pattern_rule(**parameters) -> rules.Rule:
    rule = call_with_validated_params(rules.PatternRule, parameters)
    validate_regex(rule.pattern)
    return rule


def _age(
    column: str,
    min_days: int | None = None,
    max_days: int | None = None,
    keep_undated: bool = True,
) -> Validator:
    if None not in (min_days, max_days) and min_days > max_days:
        raise SpecError(f"there is no age from {min_days} to {max_days} days")
    return lambda run: rules.DateWindow.of_age(
        column, run.day, min_days, max_days, keep_undated
    )


def _overdue_debtor_validator(debtor: str, due: str, min_days: int = 90) -> Validator:
    return lambda run: rules.OverdueDebtorRule(debtor, due, run.day, min_days)


def _listed_validator(
    column: str,
    source: Mapping,
    entry_column: str = "documento",
    mode: str = "exclude",
    compare: str = "digits",
) -> Validator:
    require_choice("list mode", mode, rules.LIST_MODES)
    require_choice("list comparison", compare, rules.LIST_COMPARISONS)
    load = _build_by_type("source", SOURCES, source)
    return lambda run: rules.MembershipRule(
        column, load(run), entry_column, mode, compare
    )


VALIDATORS = {
    "required": _static_validator(rules.RequiredRule),
    "terms": _static_validator(rules.TermsRule),
    "pattern": _static_validator(_pattern_rule),
    "date_window": _static_validator(rules.DateWindow),
    "years": _static_validator(rules.DateWindow.of_years),
    "amount_range": _static_validator(rules.AmountRangeRule),
    "phone": _static_validator(rules.PhoneRule),
    "no_line_breaks": _static_validator(rules.NoLineBreaksRule),
    "unique": _static_validator(rules.UniqueRule),
    "custom": _static_validator(rules.CustomRule),
    "age": _age,
    "overdue_debtor": _overdue_debtor_validator,
    "listed": _listed_validator,
}


def _clean_step(**roles) -> Step:
    column_roles = call_with_validated_params(cleaning.ColumnRoles, roles)
    for date_format in column_roles.date_formats:
        validate_date_format(date_format)
    return Step(
        lambda df, run: cleaning.clean(df, column_roles), renames=column_roles.rename
    )


def _filter_step(predicate: Callable[[DataFrame], Column]) -> Step:
    return Step(lambda df, run: df.withColumn(GOES, ~predicate(df)), marks_rows=True)


def _drop_empty_step(ignoring: Sequence[str] = ("row_id",)) -> Step:
    return _filter_step(
        lambda df: cleaning.has_data(df, ["chave", ROW_MARK, ORIGIN, *ignoring])
    )


def _dedupe_step(order_by: str = "row_id") -> Step:
    def apply(df: DataFrame, run: Run) -> DataFrame:
        first_row = F.min(
            struct(col(order_by).alias("place"), ROW_MARK, f"{ORIGIN}.id")
        )
        markers = {
            GOES: holds(expr(f"_first.{ROW_MARK} != {ROW_MARK}")),
            KEPT_ID: "_first.id",
        }
        with_counts = add_duplicate_counts(df, "chave", ROW_MARK, _first=first_row)
        return with_counts.select(*map(named, df.columns), *alias_columns(markers))

    return Step(apply, marks_rows=True)


def _line_breaks_step(action: str, columns: Sequence[str] | None = None) -> Step:
    require_choice("action", action, rules.LINE_BREAK_ACTIONS)
    if action == "exclude":
        return _filter_step(rules.NoLineBreaksRule(columns).passes)
    return Step(lambda df, run: rules.handle_line_breaks(df, action, columns))


def _split_by_terms_step(
    column: str,
    mappings: Mapping[str, Sequence[str]],
    default: str,
    mode: str = "exact",
) -> Step:
    require_choice("mode", mode, MATCH_MODES)

    def apply(df: DataFrame, run: Run) -> DataFrame:
        segment = segments.segment_by_terms(column, mappings, default, mode)
        return df.withColumn("segment", segment)

    return Step(apply)


def _split_by_value_step(
    column: str, order_by: str = "row_id", prefix: str = "", max_segments: int = 100
) -> Step:
    def apply(df: DataFrame, run: Run) -> DataFrame:
        return segments.split_by_value(df, column, order_by, prefix, max_segments)

    return Step(apply)


def _split_by_list_step(column: str, source: Mapping) -> Step:
    load = _build_by_type("source", SOURCES, source)

    def apply(df: DataFrame, run: Run) -> DataFrame:
        return segments.add_portfolio_by_list(
            df, load(run), document=column, into="segment"
        )

    return Step(apply)


def _custom_step(function: Callable[[DataFrame], DataFrame]) -> Step:
    return Step(lambda df, run: function(df), drops_rows=True)


STAGES = {
    "clean": _clean_step,
    "drop_empty": _drop_empty_step,
    "dedupe": _dedupe_step,
    "line_breaks": _line_breaks_step,
    "split_by_terms": _split_by_terms_step,
    "split_by_value": _split_by_value_step,
    "split_by_list": _split_by_list_step,
    "custom": _custom_step,
}


@dataclass(frozen=True)
class LedgerSpec:
    """The source, join key, validators and stages of the creditor or agency ledger."""

    load: Source
    key: Key
    validators: Mapping[str, Validator]
    stages: Mapping[str, Step]

    def source_name(self, column: str) -> str:
        """Return a column's original name, before any stage renamed it."""
        for step in reversed(self.stages.values()):
            column = next(
                (old for old, new in step.renames.items() if new == column), column
            )
        return column


@dataclass(frozen=True)
class ExportSpec:
    """The output columns that follow chave and acao, and the column to split the output by."""

    columns: Sequence[str] = ()
    constants: Mapping[str, str] = field(default_factory=dict)
    dates: Mapping[str, str] = field(default_factory=dict)
    split_by: str | None = None

    def __post_init__(self):
        require_choice("split_by", self.split_by, [None, *self.columns])
        for date_format in self.dates.values():
            validate_date_format(date_format)
        names = ["chave", "acao", *self.columns, *self.constants, *self.dates]
        if len(set(names)) < len(names):
            raise SpecError("the output would have two columns of one name")


@dataclass(frozen=True)
class RunSpec:
    """A validated reconciliation spec."""

    name: str
    sides: Mapping[str, LedgerSpec]
    actions: Mapping[str, str]
    export: ExportSpec

    @property
    def folder(self) -> str:
        """The run's output path, relative to the output root."""
        return f"configured/{self.name}"


def _build_ledger_spec(
    source: Mapping, key: Mapping, validators: Sequence = (), stages: Sequence = ()
) -> LedgerSpec:
    return LedgerSpec(
        _build_by_type("source", SOURCES, source),
        _build_by_type("key", KEYS, key),
        _build_enabled_entries("validator", VALIDATORS, validators),
        _build_enabled_entries("stage", STAGES, stages),
    )


def _build_run_spec(
    name: str,
    creditor: Mapping,
    agency: Mapping,
    actions: Mapping,
    export: Mapping | None = None,
) -> RunSpec:
    if not actions:
        raise SpecError("actions must map at least one name to the titles it takes")
    for folder in (name, *actions):
        if not str(folder).isidentifier():
            raise SpecError(f"{folder!r} names a folder, so it must be a plain word")
    for action, presence in actions.items():
        require_choice(f"action {action}", presence, PRESENCE_CATEGORIES)
    sides = {
        "creditor": _call_factory("creditor", _build_ledger_spec, creditor),
        "agency": _call_factory("agency", _build_ledger_spec, agency),
    }
    return RunSpec(
        name, sides, actions, _call_factory("export", ExportSpec, export or {})
    )


def check_spec(spec: Mapping) -> RunSpec:
    """Validate a spec without Spark. Unknown keys raise an error rather than being ignored."""
    return _call_factory("specification", _build_run_spec, spec)


def compile_spec(spark: SparkSession, spec: Mapping) -> RunSpec:
    """Validate a spec and check that Spark can compile its regexes, date formats and SQL.

    Each expression is evaluated against a dummy row, so no source is read.
    """
    run_spec = check_spec(spec)
    for text, probe in _probe_expressions(spec):
        try:
            spark.sql("VALUES ('')").select(probe).collect()
        except (PySparkException, Py4JError) as error:
            # Ignore analysis errors: valid SQL may reference columns that the dummy row lacks.
            if isinstance(error, ParseException) or not isinstance(
                error, AnalysisException
            ):
                raise SpecError(f"Spark cannot use {text!r}: {error}") from error
    return run_spec


def _probe_expressions(spec: Mapping) -> Iterator[tuple[str, Column]]:
    sample_date = lit(date(2000, 1, 1))
    for date_format in (spec.get("export") or {}).get("dates", {}).values():
        yield date_format, F.date_format(sample_date, date_format)
    for side in (spec["creditor"], spec["agency"]):
        for entry in (
            side["key"],
            *side.get("validators", ()),
            *side.get("stages", ()),
        ):
            for date_format in entry.get("date_formats", ()):
                yield date_format, try_to_date(lit(""), date_format)
            if pattern := entry.get("pattern"):
                yield pattern, matches_pattern(lit(""), pattern)
            if isinstance(sql := entry.get("condition", entry.get("expression")), str):
                yield sql, expr(sql)


def read_spec(path: Path) -> Mapping:
    """Load and validate a spec file."""
    spec = _read_config_file(path)
    check_spec(spec)
    return spec


def read_policy(path: Path) -> Policy:
    """Load a policy file that overrides the default business settings."""
    return _call_factory("policy", Policy, _read_config_file(path))


def _read_config_file(path: Path) -> object:
    """Parse a JSON or YAML file and expand environment variables. YAML requires PyYAML."""
    is_json = path.suffix.lower() == ".json"
    if yaml is None and not is_json:
        raise SpecError(f"reading {path} needs PyYAML; a .json file does not")
    try:
        text = path.read_text(encoding="utf-8")
        content = json.loads(text) if is_json else yaml.safe_load(text)
    except Exception as error:
        raise SpecError(f"cannot read {path}: {error}") from error
    return _expand_env_vars(content)


def _expand_env_vars(value: object) -> object:
    """Replace ${NAME} values with environment variables, to keep secrets out of config files."""
    if isinstance(value, dict):
        return {key: _expand_env_vars(entry) for key, entry in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(entry) for entry in value]
    if isinstance(value, str) and value.startswith("${") and value.endswith("}"):
        if value[2:-1] not in os.environ:
            raise SpecError(f"the environment variable {value[2:-1]} is not set")
        return os.environ[value[2:-1]]
    return value
