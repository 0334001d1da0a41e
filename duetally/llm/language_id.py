"""Span-level language identification for documents.

Each word's script restricts its candidate languages to those written in that script. A naive Bayes
character n-gram model scores the word for each candidate, and Viterbi decoding finds the best
label sequence for the whole text, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duetally.errors import SpecError
from duetally.llm.batches import with_arrow_columns, slice_by_bytes
from duetally.llm.documents import sanitise_text
from duetally.llm.pretokenise import LETTER, character_classes
from duetally.llm.ragged import (
    lengths_to_offsets,
    listed,
    row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from duetally.llm.spelling import FEATURE_BITS, MAX_NGRAM_LENGTH, N_SCRIPTS, Spellings
from duetally.llm.viterbi import viterbi_decode
from duetally.llm.words import Words

UNDETERMINED = "und"

# The model takes about 0.5 MB per language and is shipped to every task.
MAX_LANGUAGES = 256

# Minimum fraction of a language's letters in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02

SMOOTHING = 0.1

# Per-word penalties, in nats. The first caps the penalty for languages that use the word's script,
# so a name or loanword does not create its own span. The second applies to all other languages.
MAX_WORD_EVIDENCE = 8
WRONG_SCRIPT_PENALTY = 1000

_N_FEATURES = 1 << FEATURE_BITS
_UNITS_PER_NAT = 256
_PREDICTION_SCHEMA = (
    "lang_pred string, score double,"
    " spans array<struct<first_word: long, n_words: long, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities and a script usage mask, each with one column per language."""

    languages: list[str]
    weights: np.ndarray
    written_in: np.ndarray


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a model on n-gram and script counts from the full text of each row with a `lang`.

    Counts are pre-aggregated per partition, so shuffle and model size depend only on the number of
    languages. The 'und' label and languages whose texts contain no letters are excluded.
    """
    lang = col("lang").cast("string")
    labelled_df = docs.filter(lang != UNDETERMINED).select(
        lang, sanitise_text().alias("text")
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise SpecError(f"a model can tell at most {MAX_LANGUAGES} languages apart")
    count_features = partial(
        _count_partition_features, is_letter=character_classes() == LETTER
    )
    totals = (
        labelled_df.mapInArrow(count_features, "lang string, cell long, count long")
        .groupBy("lang", "cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((_N_FEATURES + N_SCRIPTS, len(languages)))
    indices = (
        totals["cell"].to_numpy(),
        pc.index_in(totals["lang"], languages).to_numpy(),
    )
    counts[indices] = totals["count"].to_numpy()
    ngram_counts = counts[:_N_FEATURES] + SMOOTHING
    script_counts = counts[_N_FEATURES:]
    # Each letter appears in n-grams of every length, so scale down to avoid overcounting it.
    weights = np.log(ngram_counts / ngram_counts.sum(axis=0)) / MAX_NGRAM_LENGTH
    script_mask = script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    return LanguageModel(languages.to_pylist(), weights.astype(np.float32), script_mask)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12
) -> DataFrame:
    """Add `lang_pred`, a confidence `score` from 0 to 1, and `spans`, based on the full text.

    Words are split on ASCII whitespace and script changes, so text without spaces is tokenised
    too. Each span has first_word (0-based), n_words and lang. lang_pred is the language with the
    most letters, with ties broken alphabetically. score is the fraction of letters in that
    language, each weighted by the probability of its span's label.

    Null texts and texts without letters get 'und', score 0 and no spans, as do all texts if the
    model has no languages. For a script that no language uses, all languages are equally likely.
    Rows are classified independently by their text, empty input gives empty output, and existing
    columns with the same names are overwritten.
    """
    is_letter = character_classes() == LETTER

    def predict_batch(texts: pa.Array) -> list:
        if not model.languages:
            return [[default] * len(texts) for default in (UNDETERMINED, 0.0, [])]
        spellings, codes, offsets = _tokenise_words(texts, is_letter)
        scores = _score_words(spellings, model).take(codes, axis=0)
        labels = viterbi_decode(scores, offsets, round(switch_penalty * _UNITS_PER_NAT))
        return _build_predictions(
            labels, scores, spellings.lengths[codes], offsets, model.languages
        )

    return with_arrow_columns(docs, sanitise_text(), predict_batch, _PREDICTION_SCHEMA)


def _tokenise_words(
    texts: pa.Array, is_letter: np.ndarray
) -> tuple[Spellings, np.ndarray, np.ndarray]:
    """Return a vocabulary of single-script spellings, each word's index in it, and text offsets."""
    words = Words.of(texts)
    spellings, offsets = Spellings.of(words.vocabulary, is_letter).cut_by_script()
    counts = np.diff(offsets)[words.codes]
    return (
        spellings,
        concat_ranges(offsets[words.codes], counts),
        lengths_to_offsets(counts)[words.bounds],
    )


def _count_partition_features(
    batches: Iterator[pa.RecordBatch], is_letter: np.ndarray
) -> Iterator:
    """Yield a partition's counts by language and `cell`, which indexes n-grams, then scripts."""
    totals = defaultdict(lambda: np.zeros(_N_FEATURES + N_SCRIPTS))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in slice_by_bytes(texts):
                totals[lang.as_py()] += _counts(texts[chunk], is_letter)
    for lang, counts in totals.items():
        indices = np.flatnonzero(counts)
        columns = [
            pa.repeat(lang, len(indices)),
            indices,
            counts[indices].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["lang", "cell", "count"])


def _counts(texts: pa.Array, is_letter: np.ndarray) -> np.ndarray:
    spellings, codes, _ = _tokenise_words(texts, is_letter)
    freqs = np.bincount(codes)
    ngram_counts = sum(
        np.bincount(features, np.repeat(freqs, np.diff(offsets)), _N_FEATURES)
        for features, offsets in spellings.features()
    )
    return np.append(
        ngram_counts,
        np.bincount(spellings.scripts(), freqs * spellings.lengths, N_SCRIPTS),
    )


def _score_words(spellings: Spellings, model: LanguageModel) -> np.ndarray:
    """Return each word's fixed-point log-likelihood per language, relative to the best language."""
    is_candidate = model.written_in[spellings.scripts()]
    log_likelihoods = sum(
        row_sums(model.weights.take(features, axis=0), offsets)
        for features, offsets in spellings.features()
    )
    best = log_likelihoods.max(
        axis=1, where=is_candidate, initial=-np.inf, keepdims=True
    )
    scores = np.maximum(log_likelihoods - best, -MAX_WORD_EVIDENCE)
    scores[~is_candidate] = -WRONG_SCRIPT_PENALTY
    scores[(spellings.lengths == 0) | ~is_candidate.any(axis=1)] = 0
    return np.rint(scores * _UNITS_PER_NAT).astype(np.int32)


def _build_predictions(
    labels: np.ndarray,
    scores: np.ndarray,
    letter_counts: np.ndarray,
    offsets: np.ndarray,
    languages: list[str],
) -> list:
    """Aggregate word labels, scores and letter counts into lang_pred, score and spans per text."""
    doc_idx = row_indices(offsets)
    starts = np.flatnonzero(run_start_mask(doc_idx) | run_start_mask(labels))
    span_offsets = np.append(starts, len(labels))
    doc_idx = doc_idx[starts]
    span_labels = labels[starts]
    logits = row_sums(scores, span_offsets) / _UNITS_PER_NAT
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    span_probs = odds[np.arange(len(span_labels)), span_labels] / odds.sum(axis=1)

    span_letters = row_sums(letter_counts, span_offsets)
    lang_letters, weighted_letters = np.zeros((2, len(offsets) - 1, len(languages)))
    np.add.at(lang_letters, (doc_idx, span_labels), span_letters)
    np.add.at(weighted_letters, (doc_idx, span_labels), span_letters * span_probs)
    top_lang = lang_letters.argmax(axis=1)
    total_letters = lang_letters.sum(axis=1)
    confidence = weighted_letters[np.arange(len(top_lang)), top_lang] / np.maximum(
        total_letters, 1
    )

    lang_names = pa.array([*languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [
            starts - offsets[doc_idx],
            np.diff(span_offsets),
            lang_names.take(span_labels),
        ],
        ["first_word", "n_words", "lang"],
    )
    has_letters = total_letters[doc_idx] > 0
    return [
        lang_names.take(np.where(total_letters > 0, top_lang, len(languages))),
        confidence.round(6),
        listed(
            spans.filter(has_letters),
            np.searchsorted(doc_idx[has_letters], np.arange(len(offsets))),
        ),
    ]
