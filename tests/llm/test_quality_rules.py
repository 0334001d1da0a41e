"""Tests for text statistics against a Python reference, and for the cutoffs' risk guarantee."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import takewhile

import numpy as np
import pytest
from pyspark.sql.functions import isnull

from duetally.errors import SpecError
from duetally.llm.quality_rules import (
    RULES,
    binomial_cdf,
    calibrate,
    certified_rung,
    drop_rule_failures,
    judge,
)
from duetally.llm.text_statistics import STATISTICS, measure
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, spam, split_words
from tests.support import to_multiset, make_df, sorted_tuples, values

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
        sum("A" <= character <= "Z" for character in text),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
    )


def test_statistics_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a ", "B\n", "é#\t", "\n", "\r", "<\xa0> "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 70))) for n in range(400)
    ] + EDGE_CASE_ROWS
    actual = sorted_tuples(measure(documents(spark, rows)), "doc_id", *STATISTICS)
    assert to_multiset(actual) == to_multiset(
        (doc_id, *reference_statistics(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("trials", [0, 1, 7, 300])
def test_binomial_cdf_matches_exact_values(trials):
    p = Fraction(1, 20)
    terms = [
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials + 1)
    ]
    for successes, exact in enumerate(np.cumsum(terms)):
        assert binomial_cdf(successes, trials, 0.05) == pytest.approx(
            float(exact), rel=1e-9
        )


def test_binomial_cdf_handles_a_billion_trials():
    assert binomial_cdf(50_000_000, 10**9, 0.05) == pytest.approx(0.5, abs=1e-3)
    assert (
        binomial_cdf(10**6, 10**9, 0.05),
        binomial_cdf(10**8, 10**9, 0.05),
    ) == (0, 1)


def test_cutoff_level_above_risk_limit_is_rarely_certified():
    true_risks = np.array([0, 0.005, 0.02, 0.051, 0.052, 0.053, 0.054, 0.055, 0.2])
    holdouts = np.random.default_rng(0).random((2000, 500, 1))
    levels = [
        certified_rung((draws < true_risks).sum(0), 500, 0.05, 0.05)
        for draws in holdouts
    ]
    assert np.mean(np.array(levels) > 3) <= 0.05
    assert np.mean(np.array(levels) >= 3) > 0.9


def test_base_rules_at_boundary_values(spark):
    def make_repetitive_text(num_repeated: int, num_unique: int) -> str:
        passage = [f"r{n}" for n in range(num_repeated // 2)]
        return " ".join([*passage, *[f"w{n}" for n in range(num_unique)], *passage])

    sizes = [(0, 19), (0, 20), (30, 70), (30, 69)]
    stats_df = measure(
        documents(spark, enumerate(make_repetitive_text(*size) for size in sizes))
    )
    result_df = judge(stats_df, calibrate(stats_df, make_df(spark, LABELS_SCHEMA, [])))
    assert sorted_tuples(result_df, "doc_id", "base_failed", "kept") == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


@pytest.fixture(scope="module")
def calibration(spark):
    """Calibrate on a corpus where pipe-separated words are spam, except in the "tables" stratum."""
    rows = [(prose(n), "aa", 1) for n in range(200)]
    rows += [(spam(4 * n + 1), "aa", 0) for n in range(30)]
    rows += [(spam(4 * n + 1), "tables", 1) for n in range(200)]
    rows += [(prose(n), [None, None, None, "rare"][n % 4], 1) for n in range(160)]
    docs_df = documents(
        spark, [(n, text, lang) for n, (text, lang, _) in enumerate(rows)]
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, quality) for n, (*_, quality) in enumerate(rows)]
    )
    return calibrate(measure(docs_df), labels_df)


def test_cutoffs_are_calibrated_per_stratum(spark, calibration):
    strata = {row.stratum: row for row in calibration.strata.collect()}
    assert strata.keys() == {"aa", "tables", "rare", None}
    assert strata["rare"].certified_rung == 0
    # Cutoff levels (rungs) 2 to 12 all distinguish pipe-separated spam from prose; 7 is the median.
    assert (strata["aa"].n_good, strata["aa"].rungs[0]) == (200, 7)
    # A table has 59 pipes in 119 words, so it only passes the first level's cutoff of 0.5.
    assert strata["tables"].certified_rung == 1
    assert strata["tables"].cutoffs == [rule.lenient for rule in RULES]
    langs = ["aa", "tables", "rare", "unseen", None]
    docs_df = documents(spark, [(n, spam(1001), lang) for n, lang in enumerate(langs)])
    assert sorted_tuples(
        judge(measure(docs_df), calibration), "doc_id", "failed_rules"
    ) == [
        (n, ["symbols"] if lang in ("aa", None) else []) for n, lang in enumerate(langs)
    ]


def brute_force_cutoffs(
    labelled_stats: list[tuple[dict, int]], significance: float
) -> list:
    """Compute one stratum's cutoffs by evaluating every cutoff level on every labelled document."""

    def count_rejected(rules, level: int, quality: int) -> int:
        def fails_rule(rule, stats: dict) -> bool:
            excess = stats[rule.count] / max(stats[rule.per], 1) - rule.cutoffs[level]
            return excess > 0 if rule.lenient > rule.strict else excess < 0

        return sum(
            any(fails_rule(rule, s) for rule in rules)
            for s, label in labelled_stats
            if label == quality
        )

    def is_certified(level: int) -> bool:
        n = sum(label for _, label in labelled_stats)
        lower_tail = range(count_rejected(RULES, level, 1) + 1)
        return (
            sum(math.comb(n, k) * 0.05**k * 0.95 ** (n - k) for k in lower_tail)
            <= significance
        )

    certified = list(takewhile(is_certified, range(12)))
    cutoffs = []
    for rule in RULES:
        gains = [
            count_rejected([rule], level, 0) - count_rejected([rule], level, 1)
            for level in certified
        ]
        best = [
            rule.cutoffs[level] for level in certified if gains[level] == max(gains)
        ] or [None]
        cutoffs.append(best[(len(best) - 1) // 2])
    return cutoffs


def test_risk_guarantee_holds_for_small_strata_and_cutoffs_match_brute_force(spark):
    rng = random.Random(0)

    def make_text_with_symbols(seed: int, rate: float) -> str:
        return " ".join(
            word + "#" * (rng.random() < rate) for word in prose(seed).split()
        )

    rows = [(spam(4 * n + 1), "tables", 1) for n in range(149)]
    rows += [(prose(n), f"small {n % 30}", 1) for n in range(600)]
    rows += [(spam(4 * n + 1), f"small {n % 30}", 0) for n in range(300)]
    rows += [(make_text_with_symbols(n, 0.1), "mixed", 1) for n in range(400)]
    rows += [(make_text_with_symbols(n, 0.25), "mixed", 0) for n in range(100)]
    stats_df = measure(documents(spark, [(n, *row[:2]) for n, row in enumerate(rows)]))
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, row[2]) for n, row in enumerate(rows)]
    )
    calibration = calibrate(stats_df, labels_df)
    reference_rows = [
        (dict(zip(STATISTICS, reference_statistics(text))), *rest)
        for text, *rest in rows
    ]
    for stratum, cutoffs in sorted_tuples(calibration.strata, "stratum", "cutoffs"):
        stratum_rows = [
            (stats, quality)
            for stats, lang, quality in reference_rows
            if lang == stratum
        ]
        assert cutoffs == brute_force_cutoffs(stratum_rows, 0.05 / 2)
    assert judge(stats_df, calibration).filter("lang = 'tables' AND NOT kept").isEmpty()


def test_uses_single_stratum_when_stratum_column_is_missing(spark):
    texts = [prose(n) if n < 100 else spam(n) for n in range(120)]
    docs_df = documents(spark, enumerate(texts)).drop("lang")
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n < 100)) for n in range(120)])
    filtered_df = drop_rule_failures(docs_df, calibrate(measure(docs_df), labels_df))
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs_df.columns,
        list(range(100)),
    )


def test_drops_unseen_spam_and_keeps_unseen_prose(spark, calibration):
    rows = [(n, prose(n), "aa") for n in range(1000, 1100)]
    rows += [(-n, spam(n), "aa") for n in range(40)]
    filtered_df = drop_rule_failures(documents(spark, rows), calibration)
    assert values(filtered_df, "doc_id") == list(range(1000, 1100))


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    labels_df = make_df(spark, LABELS_SCHEMA, [(4, 1), (4, 1), (5, None), (None, 0)])
    calibration = calibrate(measure(odd_docs), labels_df)
    filtered_df = drop_rule_failures(odd_docs, calibration)
    assert filtered_df.columns == odd_docs.columns
    assert sorted_tuples(filtered_df, "doc_id", "kept") == [
        (n, "mine") for n in (4, 4, 5, 5, 2**62, None)
    ]
    assert judge(measure(odd_docs), calibration).filter(isnull("kept")).isEmpty()
    assert (
        drop_rule_failures(no_docs, calibrate(measure(no_docs), labels_df)).collect()
        == []
    )
    with pytest.raises(SpecError):
        calibrate(measure(no_docs), labels_df, confidence=1)
