"""Declarative validation rules and rule chains.

A chain is an ordered mapping from step name to rule. Each rule considers only the rows that passed
the previous steps, which matters for cross-row rules.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    upper,
)

from duetally.errors import SpecError, require_choice, require_list
from duetally.functions import text
from duetally.functions.dates import days_overdue
from duetally.functions.identity import is_phone
from duetally.functions.logic import (
    concat_matching_labels,
    any_of,
    first_matching_label,
    holds,
)
from duetally.operators.columns import (
    parse_amount_column,
    parse_date_column,
    named,
    require_columns,
    get_string_columns,
)
from duetally.operators.dedupe import flag_all_duplicates
from duetally.operators.joins import flag_matches
from duetally.operators.membership import flag_list_membership
from duetally.session import materialize_for_size_stats


class Rule(ABC):
    """A validation check that each ledger row passes or fails."""

    @abstractmethod
    def judge(
        self, rows: DataFrame, verdict: str, among: Column | None = None
    ) -> DataFrame:
        """Add a non-null boolean result column. Only rows matching `among` affect other rows."""


class RowRule(Rule):
    """A rule that evaluates each row independently."""

    @abstractmethod
    def passes(self, rows: DataFrame) -> Column:
        """Return a non-null predicate that is true for the rows that pass."""

    def judge(self, rows, verdict, among=None):
        return rows.withColumn(verdict, self.passes(rows))


RuleChain = Mapping[str, Rule]


@dataclass(frozen=True)
class RequiredRule(RowRule):
    """Require all listed columns to be non-blank. A missing column is blank on every row."""

    columns: Sequence[str]

    def __post_init__(self):
        require_list("columns", self.columns)

    def blanks(self, rows: DataFrame) -> dict[str, Column]:
        """Map each required column to a predicate that is true when it is blank."""
        return {
            column: text.is_blank(column) if column in rows.columns else lit(True)
            for column in self.columns
        }

    def passes(self, rows):
        return ~any_of(self.blanks(rows).values())


@dataclass(frozen=True)
class DateWindow(RowRule):
    """Require the date to fall within an inclusive range. Both bounds are optional."""

    column: str
    earliest: date | None = None
    latest: date | None = None
    keep_undated: bool = False

    def __post_init__(self):
        if self.earliest and self.latest and self.earliest > self.latest:
            raise SpecError(f"there is no day from {self.earliest} to {self.latest}")

    @classmethod
    def of_age(
        cls,
        column: str,
        run_day: date,
        min_days: int | None = None,
        max_days: int | None = None,
        keep_undated: bool = True,
    ) -> "DateWindow":
        """Create a window for dates between min_days and max_days old as of the run date."""
        earliest = None if max_days is None else run_day - timedelta(max_days)
        latest = None if min_days is None else run_day - timedelta(min_days)
        return cls(column, earliest, latest, keep_undated)

    @classmethod
    def of_years(
        cls,
        column: str,
        min_year: int = 1900,
        max_year: int = 2100,
        keep_undated: bool = False,
    ) -> "DateWindow":
        """Create a window of full calendar years to reject implausible dates."""
        return cls(column, date(min_year, 1, 1), date(max_year, 12, 31), keep_undated)

    def refusals(self, rows: DataFrame) -> dict[str, Column]:
        """Map each rejection reason to its predicate. The reasons are mutually exclusive."""
        parsed_date = parse_date_column(rows, self.column)
        return {
            "too_early": holds(parsed_date < lit(self.earliest)),
            "too_late": holds(parsed_date > lit(self.latest)),
            "undated": lit(False) if self.keep_undated else parsed_date.isNull(),
        }

    def passes(self, rows):
        return ~any_of(self.refusals(rows).values())


@dataclass(frozen=True)
class PatternRule(RowRule):
    """Require the value, or just its digits, to match a Java regex in the given mode."""

    column: str
    pattern: str
    mode: str = "whole"
    digits_only: bool = False

    def __post_init__(self):
        require_choice("pattern mode", self.mode, text.PATTERN_MODES)

    def passes(self, rows):
        value = text.digits(self.column) if self.digits_only else self.column
        return text.matches_pattern(value, self.pattern, self.mode)


@dataclass(frozen=True)
class TermsRule(RowRule):
    """Require the trimmed value to match an include term, if any are given, and no exclude term.

    Terms are matched literally. Null fails an include list and passes an exclude list. A missing
    column raises an error, since every row would otherwise get the same result.
    """

    column: str
    include: Sequence[str] = ()
    exclude: Sequence[str] = ()
    mode: str = "exact"
    case_sensitive: bool = False
    ignore_accents: bool = False

    def __post_init__(self):
        require_list("include", self.include)
        require_list("exclude", self.exclude)
        require_choice("match mode", self.mode, text.MATCH_MODES)

    def _matches(self, terms: Sequence[str]) -> Column:
        value = text.trimmed(self.column)
        if not self.case_sensitive:
            value, terms = upper(value), [term.upper() for term in terms]
        if self.ignore_accents:
            value, terms = text.unaccented(value), map(text.strip_accents, terms)
        return text.matches_any(value, terms, self.mode)

    def passes(self, rows):
        if self.include or self.exclude:
            require_columns(rows, [self.column], "the ledger")
        is_included = self._matches(self.include) if self.include else lit(True)
        return (
            is_included & ~self._matches(self.exclude) if self.exclude else is_included
        )


@dataclass(frozen=True)
class AmountRangeRule(RowRule):
    """Require a non-null amount within an inclusive range."""

    column: str
    low: Decimal | float | str
    high: Decimal | float | str

    def __post_init__(self):
        if not -inf < float(self.low) <= float(self.high) < inf:
            raise SpecError(f"there is no amount from {self.low} to {self.high}")

    def passes(self, rows):
        amount = parse_amount_column(rows, self.column)
        return holds(amount.between(Decimal(str(self.low)), Decimal(str(self.high))))


@dataclass(frozen=True)
class PhoneRule(RowRule):
    """Require the phone number to be blank or have the digits of a full national number."""

    column: str

    def passes(self, rows):
        return text.is_blank(self.column) | is_phone(self.column)


@dataclass(frozen=True)
class NoLineBreaksRule(RowRule):
    """Reject rows with line breaks in the listed columns (all string columns by default)."""

    columns: Sequence[str] | None = None

    def breaks(self, rows: DataFrame) -> dict[str, Column]:
        """Map each checked column to a predicate that is true when it contains a line break."""
        columns = get_string_columns(rows) if self.columns is None else self.columns
        return {column: text.has_line_break(named(column)) for column in columns}

    def passes(self, rows):
        return ~any_of(self.breaks(rows).values())


@dataclass(frozen=True)
class CustomRule(RowRule):
    """Apply a user-defined SQL predicate or function of the DataFrame. A null result fails."""

    condition: str | Callable[[DataFrame], Column]

    def passes(self, rows):
        return holds(
            self.condition(rows) if callable(self.condition) else expr(self.condition)
        )


@dataclass(frozen=True)
class UniqueRule(Rule):
    """Require unique values. Every occurrence of a duplicate value fails."""

    column: str
    row_id: str = "row_id"

    def judge(self, rows, verdict, among=None):
        flagged_df = flag_all_duplicates(rows, self.column, self.row_id, verdict, among)
        return flagged_df.withColumn(verdict, ~col(verdict))


LIST_MODES = ("include", "exclude")
LIST_COMPARISONS = {
    "digits": text.digits,
    "text": text.folded,
    "exact": lambda column: column,
}


@dataclass(frozen=True)
class MembershipRule(Rule):
    """Check the value against an external allowlist (mode 'include') or denylist ('exclude').

    Values are compared by their 'digits', as normalized 'text' or in 'exact' form. Empty values
    never match. Exact values are assumed to be another ledger's keys, most of which match, so they
    skip the Bloom filter. Set `unique` if those keys have no duplicates, which avoids a shuffle.
    """

    column: str
    entries: DataFrame
    entry_column: str = "documento"
    mode: str = "exclude"
    compare: str = "digits"
    unique: bool = False

    def __post_init__(self):
        require_choice("list mode", self.mode, LIST_MODES)
        require_choice("list comparison", self.compare, LIST_COMPARISONS)

    def judge(self, rows, verdict, among=None):
        normalize = LIST_COMPARISONS[self.compare]
        entries_df = (
            self.entries.select(normalize(self.entry_column))
            .toDF("entry")
            .filter("entry != ''")
        )
        if self.compare == "exact":
            flagged_df = flag_matches(
                rows, entries_df, verdict, self.column, "entry", self.unique
            )
        else:
            flagged_df = flag_list_membership(
                rows, entries_df, verdict, normalize(self.column)
            )
        return (
            flagged_df
            if self.mode == "include"
            else flagged_df.withColumn(verdict, ~col(verdict))
        )


@dataclass(frozen=True)
class OverdueDebtorRule(Rule):
    """Require a due date, and a debtor with any title that is at least min_days overdue."""

    debtor: str | Column
    due: str
    run_day: date
    min_days: int = 90

    def judge(self, rows, verdict, among=None):
        due_date = parse_date_column(rows, self.due)
        is_overdue = days_overdue(due_date, self.run_day) >= self.min_days
        overdue_df = rows.filter(is_overdue if among is None else among & is_overdue)
        debtors_df = materialize_for_size_stats(
            overdue_df.select(self.debtor).toDF("debtor").distinct()
        )
        flagged_df = flag_matches(rows, debtors_df, verdict, self.debtor, "debtor")
        return flagged_df.withColumn(verdict, col(verdict) & due_date.isNotNull())


def filter_by_rules(rows: DataFrame, chain: RuleChain) -> DataFrame:
    """Return the rows that pass every step of the chain."""
    for rule in chain.values():
        rows = rule.judge(rows, "_passes").filter("_passes").drop("_passes")
    return rows


def evaluate_rule_chain(rows: DataFrame, chain: RuleChain) -> DataFrame:
    """Add an after_<step> flag per step, true if the row passed that step and all earlier ones.

    No rows are dropped, so one pass over the result gives the valid rows, the count after each
    step and the rejection reasons.
    """
    passed_previous = lit(True)
    for step, rule in chain.items():
        flag_col = f"after_{step}"
        rows = rule.judge(rows, flag_col, passed_previous).withColumn(
            flag_col, passed_previous & col(flag_col)
        )
        passed_previous = col(flag_col)
    return rows


def survivors(evaluated_df: DataFrame, chain: RuleChain) -> DataFrame:
    """Return the evaluated rows that passed every step, without the step flags."""
    flag_cols = [f"after_{step}" for step in chain]
    return (
        evaluated_df.filter(flag_cols[-1]).drop(*flag_cols)
        if flag_cols
        else evaluated_df
    )


def failed_step(chain: RuleChain) -> Column:
    """Return the name of the first step an evaluated row failed, or null if it passed them all."""
    return first_matching_label({step: ~col(f"after_{step}") for step in chain})


def step_counts(chain: RuleChain) -> dict[str, Column]:
    """Return aggregates over evaluated rows for the input count and the count after each step."""
    remaining_counts = {f"after_{step}": count_if(f"after_{step}") for step in chain}
    return {"before_filters": count("*")} | remaining_counts


def build_funnel_report(
    rows: DataFrame, chain: RuleChain, steps: Sequence[str] | None = None
) -> DataFrame:
    """Return remaining and removed counts, with one row for the input and one per step.

    A listed step that is not in the chain is treated as disabled and removes no rows.
    """
    counts_df = evaluate_rule_chain(rows, chain).agg(
        *[c.alias(name) for name, c in step_counts(chain).items()]
    )
    count_before = col("before_filters")
    report_rows = []
    for step_number, step in enumerate(["start", *(steps or chain)]):
        count_after = col(f"after_{step}") if step in chain else count_before
        report_rows.append(
            struct(
                lit(step_number).alias("step_no"),
                lit(step).alias("step"),
                count_after.alias("remaining"),
                (count_before - count_after).alias("removed"),
            )
        )
        count_before = count_after
    return counts_df.select(inline(array(*report_rows)))


def add_rule_violations(
    rows: DataFrame, rules: RuleChain, output_col: str
) -> DataFrame:
    """Evaluate each rule independently on all rows and add a ';'-separated list of violations."""
    flag_cols = {name: f"_passes_{name}" for name in rules}
    for name, rule in rules.items():
        rows = rule.judge(rows, flag_cols[name])
    violations = concat_matching_labels(
        {name: ~col(verdict) for name, verdict in flag_cols.items()}, ";"
    )
    return rows.withColumn(output_col, violations).drop(*flag_cols.values())


LINE_BREAK_ACTIONS = ("exclude", "flag", "clean")


def handle_line_breaks(
    rows: DataFrame, action: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Exclude, flag or clean the rows with line breaks, which line-based importers misread."""
    require_choice("line break action", action, LINE_BREAK_ACTIONS)
    rule = NoLineBreaksRule(columns)
    if action == "exclude":
        return rows.filter(rule.passes(rows))
    if action == "clean":
        return rows.withColumns(
            {c: text.replace_line_breaks(named(c)) for c in rule.breaks(rows)}
        )
    flagged_df = rows.withColumn(
        "broken_columns", concat_matching_labels(rule.breaks(rows), ",")
    )
    return flagged_df.withColumn("has_linebreak", col("broken_columns") != "")
