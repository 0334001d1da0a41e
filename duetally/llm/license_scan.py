"""Detect licence notices by sentence matching (German, Manabe and Inoue, 2010).

Text is split into sentences, and each is normalised and mapped to the identifiers of the known
licence clauses it contains. Ordered rules are then matched against the identifier sequence. The
scan uses only row-level column expressions, so it needs no shuffle.
"""

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

from duetally.llm.documents import sanitise_text
from duetally.llm.license_rules import (
    CATEGORIES,
    CUELESS_PHRASES,
    CUES,
    NAME_PATTERN,
    NOTICE_MARKER,
    QUALIFIERS,
    RULES,
    SENTENCE_PATTERNS,
    DECLARATION_PATTERN,
    UNAMBIGUOUS_NAME_PATTERN,
    LicenseRule,
)

# Identifiers for unrecognised legal sentences and non-legal sentences, respectively.
UNKNOWN = "UNKNOWN"
PROSE = "PROSE"

# Split at blank lines or terminal punctuation, except after initials and abbreviations like "Inc".
_SENTENCE_END = r"[.!?](?=\s)(?<!\b(?:[a-z]|inc|ltd|co|ver)\.)|\n\s*\n"
_NOT_A_WORD = r"[^\p{L}\p{N}]+"
_CUE = "|".join(cue.replace(" ", _NOT_A_WORD) for cue in CUES)
_KNOWN_CLAUSE = rf"\b(?:{'|'.join(SENTENCE_PATTERNS.values())})\b"

# Match a licence name alone on a line, in brackets or after a colon, before normalisation.
_PADDING = r"[^\p{L}\p{N}\n]{0,8}"
_AS_WRITTEN = f"(?:the )?{UNAMBIGUOUS_NAME_PATTERN}(?: license)?".replace(
    " ", f"(?:{_NOT_A_WORD})"
)
_NOTICE_LINE = rf"(?m)(?:^|[:(\[]){_PADDING}{_AS_WRITTEN}(?={_PADDING}(?:$|[)\]]))"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan the full text and add licenses, license, license_category and license_sentences.

    license_sentences lists the identifiers of legal sentences in text order, and licenses lists
    the licences matched by the rules. license is the most restrictive match, with ties broken by
    name, or null if there is none. license_category is that licence's category. With no licence,
    it is 'unknown' if the text has a legal sentence and 'none' otherwise, including for null or
    empty text.

    "All rights reserved" applies only if no licence is granted. Licences that are only mentioned
    or are denied do not count as granted. Rows are scanned independently, empty input gives empty
    output, and existing columns with the same names are overwritten.
    """
    sentences = col("license_sentences")
    df = docs.withColumn(
        "license_sentences",
        _evaluate_once(F.lower(sanitise_text()), _extract_identifiers),
    )
    df = df.withColumn(
        "licenses",
        when(size(sentences) > 0, _apply_license_rules(sentences)).otherwise(sentences),
    )
    categories = {rule.license: rule.category for rule in RULES}
    ranked_licenses = sorted(
        categories, key=lambda name: (-CATEGORIES.index(categories[name]), name)
    )
    category_map = map_from_arrays(
        lit(list(categories)), lit(list(categories.values()))
    )
    default_category = when(size(sentences) > 0, "unknown").otherwise("none")
    return (
        df.withColumn("license_sentences", array_remove(sentences, PROSE))
        .withColumn(
            "license", get(array_intersect(lit(ranked_licenses), "licenses"), 0)
        )
        .withColumn(
            "license_category",
            coalesce(try_element_at(category_map, "license"), default_category),
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is referenced repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def _extract_identifiers(lower: Column) -> Column:
    """Return the identifiers of all sentences, or an empty array if none can be legal text."""
    sentences = split(replace(lower, lit("licence"), lit("license")), _SENTENCE_END)
    # List item numbers are split off as separate sentences, so drop fragments without letters.
    valid_sentences = F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}"))
    identifiers = flatten(transform(valid_sentences, _classify_sentence))
    return when(_may_be_legal(lower), identifiers).otherwise(
        array().cast("array<string>")
    )


def _may_be_legal(lower: Column) -> Column:
    """Check whether the text contains a cue or known phrase, allowing any word separators.

    A substring check on each phrase's longest word skips the regex for most texts.
    """
    patterns = {}
    for words in map(str.split, CUES + CUELESS_PHRASES):
        patterns.setdefault(max(words, key=len), []).append(_NOT_A_WORD.join(words))
    conditions = (
        lower.contains(word) & lower.rlike("|".join(patterns[word]))
        for word in patterns
    )
    return reduce(or_, conditions)


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = trim(regexp_replace(sentence, _NOT_A_WORD, " "))
    return regexp_replace(cleaned, "gpl ?v?(?=[1-3]\\b)", "gpl v")


def _strip_license_mentions(sentence: Column) -> Column:
    """Normalise the sentence and remove licence names that are mentioned but not declared.

    Normalisation discards layout and symbols, so their meaning is encoded as tokens first.
    """
    annotated = regexp_replace(sentence, _NOTICE_LINE, f"$0 {NOTICE_MARKER}")
    annotated = regexp_replace(
        annotated, r"(gpl\W?v?[1-3](?:\.[01])?)\+", "$1 or later"
    )
    return regexp_replace(
        _normalise_sentence(annotated),
        rf"\b(?:({DECLARATION_PATTERN})|{NAME_PATTERN})\b",
        "$1",
    )


def _classify_sentence(sentence: Column) -> Column:
    """Return the sentence's known clause identifiers in order, falling back to UNKNOWN or PROSE."""
    clauses = regexp_extract_all(
        _strip_license_mentions(sentence), lit(_KNOWN_CLAUSE), 0
    )
    fallback = array(when(sentence.rlike(_CUE), UNKNOWN).otherwise(PROSE))

    def identify_clause(clause: Column) -> Column:
        matches = (
            when(clause.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in SENTENCE_PATTERNS.items()
        )
        return coalesce(*matches)

    def require_non_qualifier(names: Column) -> Column:
        has_non_qualifier = exists(names, lambda name: ~name.isin(*QUALIFIERS))
        return when(has_non_qualifier, names).otherwise(fallback)

    identifiers = _evaluate_once(
        transform(clauses, identify_clause), require_non_qualifier
    )
    return when(
        _normalise_sentence(sentence).rlike(_KNOWN_CLAUSE), identifiers
    ).otherwise(fallback)


def _apply_license_rules(identifiers: Column) -> Column:
    """Apply the rules in order, replacing matched identifiers with the rule's licence name."""
    rules = array(*[array(*map(lit, _build_rule_replacement(rule))) for rule in RULES])
    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    matched = aggregate(
        rules, sequence, lambda acc, rule: regexp_replace(acc, rule[0], rule[1])
    )
    return _evaluate_once(matched, _names)


def _build_rule_replacement(rule: LicenseRule) -> tuple[str, str]:
    pattern = "".join(
        f"(?:<{re.escape(name.removesuffix('?'))}>)" + "?" * name.endswith("?")
        for name in rule.sequence.split()
    )
    return pattern, f"({rule.license})" if rule.fallback else f"[{rule.license}]"


def _names(matched: Column) -> Column:
    """Extract the matched licence names. A versioned name supersedes its unversioned form."""
    granted = array_distinct(regexp_extract_all(matched, lit(r"\[(.+?)\]")))
    fallbacks = array_distinct(regexp_extract_all(matched, lit(r"\((.+?)\)")))

    def keep_most_specific(names: Column) -> Column:
        families = transform(
            names, lambda name: regexp_extract(name, "^(.+?)-[0-9]", 1)
        )
        return when(size(names) > 0, array_except(names, families)).otherwise(fallbacks)

    return _evaluate_once(granted, keep_most_specific)
