"""Tests for language identification: blockwise vs. sequential Viterbi, spans, scripts and accuracy."""

from itertools import pairwise

import numpy as np
import pytest

from duetally.errors import SpecError
from duetally.llm.language_id import MAX_LANGUAGES, fit_languages, identify_languages
from duetally.llm.ragged import lengths_to_offsets
from duetally.llm.viterbi import viterbi_decode
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, prose
from tests.support import to_multiset, sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n, 80, lang), lang) for n in range(20) for lang in SYLLABLES]
    invalid_rows = [
        (0, prose(0), None),
        (0, prose(0), "und"),
        (0, None, "xx"),
        (0, "12 .", "yy"),
    ]
    return fit_languages(documents(spark, rows + invalid_rows))


def predict_languages(spark, model, *texts: str) -> list:
    docs = documents(spark, enumerate(texts))
    return identify_languages(docs, model).orderBy("doc_id").collect()


@pytest.mark.parametrize("spread", [1, 4, 40])
def test_blockwise_viterbi_matches_sequential_optimum(spread):
    rng, penalty = np.random.default_rng(spread), 25
    offsets = lengths_to_offsets([0, 1, 2, 127, 128, 0, 129, 2000, 3, 0])
    scores = -rng.integers(0, spread + 1, (offsets[-1], 3))
    scores[900:1700] = 0
    labels = viterbi_decode(scores, offsets, penalty)
    for start, stop in pairwise(offsets):
        best = np.zeros(3)
        for row in scores[start:stop]:
            best = row + np.maximum(best, best.max() - penalty)
        path = labels[start:stop]
        switches = np.count_nonzero(np.diff(path))
        assert (
            scores[np.arange(start, stop), path].sum() - penalty * switches
            == best.max()
        )


def test_identifies_short_held_out_texts(spark, model):
    assert model.languages == sorted(SYLLABLES)
    rows = [
        (n, prose(n, 5, lang), lang) for n in range(1000, 1060) for lang in SYLLABLES
    ]
    predictions = sorted_tuples(
        identify_languages(documents(spark, rows), model), "lang", "lang_pred"
    )
    assert np.mean([lang == predicted for lang, predicted in predictions]) >= 0.99


def test_splits_multilingual_text_into_language_spans(spark, model):
    segments = [("aa", 30), ("bb", 100), ("dd", 20), ("aa", 25)]
    (row,) = predict_languages(
        spark,
        model,
        "\n".join(prose(7, num_words, lang) for lang, num_words in segments),
    )
    assert row.spans == [
        (0, 30, "aa"),
        (30, 100, "bb"),
        (130, 20, "dd"),
        (150, 25, "aa"),
    ]
    assert (row.lang_pred, round(row.score, 1)) == ("bb", 0.6)


def test_single_foreign_word_gets_span_only_if_script_differs(spark, model):
    texts = (f"{prose(1, 9)} {word} {prose(2, 9)}" for word in ("verkeitungsch", "да"))
    same_script, different_script = predict_languages(spark, model, *texts)
    assert [span.lang for span in same_script.spans] == ["aa"]
    assert [span.lang for span in different_script.spans] == ["aa", "dd", "aa"]


def test_latin_word_does_not_change_prediction_for_unspaced_text(spark):
    han = "山水火木金土日月人口" * 10
    model = fit_languages(
        documents(spark, [(1, prose(1, 200), "aa"), (2, han * 9, "zz")])
    )
    (row,) = predict_languages(spark, model, f"{han}USB{han}")
    assert row.spans == [(0, 1, "zz"), (1, 1, "aa"), (2, 1, "zz")]
    assert (row.lang_pred, row.score) == ("zz", round(200 / 203, 6))


def test_handles_texts_without_letters_or_in_unknown_script(spark, model):
    no_letters, unknown_script = predict_languages(
        spark, model, "12 + 3 = \U0001f600", "한국어"
    )
    assert (no_letters.lang_pred, no_letters.score, no_letters.spans) == ("und", 0, [])
    assert (unknown_script.lang_pred, unknown_script.score) == (
        "aa",
        1 / len(SYLLABLES),
    )


def test_handles_edge_case_rows(spark, model, odd_docs, no_docs):
    rows = identify_languages(odd_docs, model).collect()
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in rows
    ) == to_multiset(
        (doc_id, not (text or "").strip()) for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 and row.kept == "mine" for row in rows)
    assert identify_languages(no_docs, model).collect() == []
    untrained_predictions = identify_languages(odd_docs, fit_languages(no_docs))
    assert set(sorted_tuples(untrained_predictions, "lang_pred", "score")) == {
        ("und", 0)
    }
    with pytest.raises(SpecError):
        fit_languages(
            documents(spark, [(n, "a", str(n)) for n in range(MAX_LANGUAGES + 1)])
        )
