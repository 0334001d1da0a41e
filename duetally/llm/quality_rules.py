"""Quality rules with cutoffs calibrated on labelled documents to bound the false rejection rate.

Each rule has a cutoff for every strictness level (rung), from lenient to strict. Learn-then-Test
(Angelopoulos et al., 2021) raises the level of all rules together while an exact binomial test
shows that they reject at most a given fraction of a stratum's good documents. Fixed-sequence
testing corrects for multiple comparisons across levels, and a Bonferroni correction does so across
strata. The guarantee holds for any cutoffs up to the certified level, so each rule then uses the
one that misclassifies the fewest labelled documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_prepend,
    col,
    count_if,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from duetally.errors import SpecError
from duetally.llm.documents import broadcast_if_small, stored, temp_column_name
from duetally.llm.labels import clean_quality_labels
from duetally.llm.text_statistics import measure
from duetally.operators.columns import optional_text_column

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
N_STRICTNESS_LEVELS = 12


@dataclass(frozen=True)
class Rule:
    """A check on the ratio of two text statistics, with cutoffs ranging from lenient to strict."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    @property
    def cutoffs(self) -> list[float]:
        """The cutoff for each strictness level, starting at 1. Level 0 disables the rule."""
        return (
            np.geomspace(self.lenient, self.strict, N_STRICTNESS_LEVELS)
            .round(3)
            .tolist()
        )

    def last_rung_passed(self) -> Column:
        """Return the strictest level that a document passes, based on its text statistics."""
        ratio = col(self.count) / greatest(self.per, lit(1))
        is_upper_bound = self.lenient > self.strict
        checks = (
            ratio <= cutoff if is_upper_bound else ratio >= cutoff
            for cutoff in self.cutoffs
        )
        return sum(check.cast("int") for check in checks)


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=0.5, strict=0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.7, strict=0.25),
    Rule("repeated_passages", "n_repeat_words", "n_words", lenient=0.3, strict=0.15),
    Rule("stutters", "n_stutters", "n_words", lenient=0.5, strict=0.1),
    Rule("capitals", "n_capitals", "word_chars", lenient=0.6, strict=0.2),
    Rule("long_words", "word_chars", "n_words", lenient=20, strict=8),
    Rule("short_words", "word_chars", "n_words", lenient=2, strict=3.5),
)


@dataclass(frozen=True)
class Calibration:
    """The calibrated strictness level of each rule in each stratum.

    `strata` has one row per labelled stratum: stratum, n_good, certified_rung, rungs and cutoffs.
    """

    column: str
    strata: DataFrame
    n_strata: int


def base_failed() -> Column:
    """Return whether a document is too short or too repetitive, regardless of calibration."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def calibrate(
    stats_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> Calibration:
    """Calibrate cutoffs on all labelled documents that pass the base rules.

    With the given confidence, the false rejection rate among good documents that pass the base
    rules is at most max_false_rejection in all strata simultaneously, assuming the labelled ones
    are a random sample. Each stratum, including null, is tested on its own labels; if it has too
    few to reach significance, its rules stay disabled. If the stratum column is missing, all
    documents form a single stratum.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise SpecError("max_false_rejection and confidence must lie between 0 and 1")
    counts_df = stored(_tally(stats_df, labels, stratum))
    good_counts_df = (
        counts_df.filter("rule = 0").groupBy("stratum").agg(F.sum("good").alias("size"))
    )
    # The correction excludes strata that would fail even with zero rejections (Tarone, 1990).
    is_testable = F.pow(1 - max_false_rejection, "size") <= 1 - confidence
    n_strata, n_tests = good_counts_df.agg(F.count("*"), count_if(is_testable)).first()
    significance = (1 - confidence) / max(n_tests, 1)

    def calibrate_stratum(counts: pa.Table) -> pa.Table:
        return _chosen(counts, max_false_rejection, significance)

    columns = "stratum string, n_good long, certified_rung long, rungs array<long>"
    strata_df = counts_df.groupBy("stratum").applyInArrow(
        calibrate_stratum, f"{columns}, cutoffs array<double>"
    )
    return Calibration(stratum, stored(strata_df), n_strata)


def judge(stats_df: DataFrame, calibration: Calibration) -> DataFrame:
    """Apply the rules, adding base_failed, failed_rules (names) and kept (true if none failed).

    Null or empty text fails the base rules. In strata without labels, only the base rules apply.
    Rows are evaluated independently, including duplicates, and empty input gives empty output.
    Existing columns with the same names are overwritten.
    """
    stratum_col = temp_column_name()
    levels_col = temp_column_name()
    strata_df = calibration.strata.select("stratum", "rungs").toDF(
        stratum_col, levels_col
    )
    join_condition = _stratum_column(stats_df, calibration.column).eqNullSafe(
        col(stratum_col)
    )
    joined_df = stats_df.join(
        broadcast_if_small(strata_df, calibration.n_strata), join_condition, "left"
    )
    levels = col(levels_col)
    failures = [
        when(rule.last_rung_passed() < levels[index], rule.name)
        for index, rule in enumerate(RULES)
    ]
    return (
        joined_df.withColumn("base_failed", base_failed())
        .withColumn("failed_rules", array(*failures))
        .withColumn("failed_rules", array_compact("failed_rules"))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop(stratum_col, levels_col)
    )


def drop_rule_failures(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Return the documents that pass every rule in `judge`, with their columns unchanged."""
    row_col = temp_column_name()
    stratum = _stratum_column(docs, calibration.column)
    nested_df = docs.select(
        struct("*").alias(row_col), "text", stratum.alias(calibration.column)
    )
    return judge(measure(nested_df), calibration).filter("kept").select(f"{row_col}.*")


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Compute the exact binomial P(X <= successes) by summing the tail away from the mean."""
    if successes < 0:
        return 0.0
    if successes > trials * probability:
        return 1 - binomial_cdf(trials - successes - 1, trials, 1 - probability)
    failures = trials - successes
    log_comb = (
        math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(failures + 1)
    )
    term = math.exp(
        log_comb
        + successes * math.log(probability)
        + failures * math.log1p(-probability)
    )
    total = 0.0
    while total + term > total:
        total += term
        term *= successes / (trials - successes + 1) * (1 - probability) / probability
        successes -= 1
    return total


def certified_rung(
    rejected: np.ndarray, n_good: int, risk: float, significance: float
) -> int:
    """Return the level just before the first whose false rejection rate may exceed `risk`.

    rejected[k] is the number of good holdout documents rejected at level k + 1.
    """
    test_failures = (
        binomial_cdf(int(count), n_good, risk) > significance for count in rejected
    )
    return next(
        (level for level, failed in enumerate(test_failures) if failed), len(rejected)
    )


def _stratum_column(df: DataFrame, column: str) -> Column:
    return optional_text_column(df, column).cast("string")


def _tally(stats_df: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """Count good and bad documents by stratum, rule and strictest level passed.

    Rule 0 represents all rules combined.
    """
    levels_df = stats_df.filter(~base_failed()).select(
        "doc_id",
        _stratum_column(stats_df, stratum).alias("stratum"),
        array(*[rule.last_rung_passed() for rule in RULES]).alias("passed"),
    )
    exploded_levels = posexplode(array_prepend("passed", array_min("passed")))
    return (
        levels_df.join(clean_quality_labels(labels), "doc_id")
        .distinct()
        .select("stratum", "quality", exploded_levels.alias("rule", "rung"))
        .groupBy("stratum", "rule", "rung")
        .agg(
            expr("count_if(quality = 1) AS good"), expr("count_if(quality = 0) AS bad")
        )
    )


def _select_best_level(gains: np.ndarray) -> int:
    """Return the level with the highest gain; on ties, the middle one, for margin on both sides."""
    best_levels = np.flatnonzero(gains == gains.max()) + 1 if len(gains) else [0]
    return int(best_levels[(len(best_levels) - 1) // 2])


def _chosen(counts: pa.Table, risk: float, significance: float) -> pa.Table:
    """Compute one stratum's calibration row from its counts (at most one row per rule and level)."""
    histogram = np.zeros((2, len(RULES) + 1, N_STRICTNESS_LEVELS + 1), np.int64)
    histogram[:, counts["rule"], counts["rung"]] = counts["good"], counts["bad"]
    good_rejected, bad_rejected = histogram.cumsum(axis=2)
    n_good = int(good_rejected[0, N_STRICTNESS_LEVELS])
    max_level = certified_rung(
        good_rejected[0, :N_STRICTNESS_LEVELS], n_good, risk, significance
    )
    levels = [
        _select_best_level(gains[:max_level])
        for gains in (bad_rejected - good_rejected)[1:]
    ]
    cutoffs = [
        rule.cutoffs[level - 1] if level else None for rule, level in zip(RULES, levels)
    ]
    return pa.table(
        {
            "stratum": counts["stratum"][:1],
            "n_good": [n_good],
            "certified_rung": [max_level],
            "rungs": [levels],
            "cutoffs": pa.array([cutoffs], pa.list_(pa.float64())),
        }
    )
