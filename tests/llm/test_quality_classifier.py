"""Tests for the quality network: gradients, full-text coverage, and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from duetally.llm import quality_classifier
from duetally.llm.labels import clean_quality_labels
from duetally.llm.quality_classifier import drop_low_quality, fit_quality, score_quality
from duetally.llm.quality_network import (
    ECHO_SHARPNESS,
    PAD_BYTE,
    CHUNK_STRIDE,
    KERNEL_SIZE,
    Network,
    chunk_texts,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, prose, spam
from tests.support import make_df, sorted_tuples, values

LABELS_SCHEMA = "doc_id long, quality int"


def example(number: int) -> tuple[int, str]:
    """Return a (doc_id, text) example. Every fifth example is spam."""
    return number, (prose if number % 5 else spam)(number, 20 + number % 90)


@pytest.fixture(scope="module")
def training(spark):
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n % 5 > 0)) for n in range(400)])
    return documents(spark, map(example, range(300))), labels_df


@pytest.fixture(scope="module")
def network(training):
    return fit_quality(*training)


@pytest.mark.parametrize("size", [0, 1, 119, 120, 121, 128, 240, 250])
def test_every_byte_window_is_fully_contained_in_a_chunk(size):
    content = bytes(range(size))
    chunks, bounds = chunk_texts(pa.array([b"before", content, b"after"]))
    doc_chunks = [bytes(chunk) for chunk in chunks[bounds[1] : bounds[2]]]
    assert set(b"".join(doc_chunks)) == {*content, PAD_BYTE}
    assert all(
        any(content[i : i + KERNEL_SIZE] in chunk[:-1] for chunk in doc_chunks)
        for i in range(size)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(*(rng.normal(0, 0.3, w.shape) for w in Network.untrained(rng)))
    chunks, bounds = chunk_texts(pa.array([prose(1, 40), spam(2, 9), ""]))
    labels = np.array([1, 0, 1])

    def compute_loss(index: int, delta: np.ndarray) -> float:
        perturbed = Network(
            *(w + delta if n == index else w for n, w in enumerate(network))
        )
        return -np.log(
            np.abs(1 - labels - perturbed.probabilities(chunks, bounds))
        ).mean()

    for index, gradient in enumerate(network.gradients(chunks, bounds, labels)):
        delta = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (
            compute_loss(index, delta) - compute_loss(index, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(
            central_difference, rel=1e-4, abs=0
        )


def reference_probability(network: Network, text: str) -> float:
    content, hidden_states = text.encode(), []
    for start in range(0, max(len(content), 1), CHUNK_STRIDE):
        chunk = content[start:].ljust(CHUNK_STRIDE + KERNEL_SIZE, bytes([PAD_BYTE]))
        windows = [
            network.embedding[list(chunk[i : i + KERNEL_SIZE])].ravel()
            for i in range(CHUNK_STRIDE)
        ]
        max_activations, repeat_scores = [], []
        for weights in network.filters.T:
            activations = [window @ weights for window in windows]
            *_, second_largest, largest = sorted(
                map(max, np.reshape(activations, (-1, KERNEL_SIZE)))
            )
            max_activations.append(largest)
            repeat_scores.append(np.exp(ECHO_SHARPNESS * (second_largest - largest)))
        hidden_states.append(
            np.tanh(
                np.array(max_activations + repeat_scores) @ network.hidden
                + network.hidden_bias
            )
        )
    return 1 / (
        1
        + np.exp(
            -np.mean(hidden_states, axis=0) @ network.output - network.output_bias[0]
        )
    )


def test_forward_pass_matches_reference():
    rng = np.random.default_rng(2)
    network = Network(*(rng.normal(0, 0.3, w.shape) for w in Network.untrained(rng)))
    texts = ["", "é", prose(1, 70), spam(3), "x" * 240]
    expected = [reference_probability(network, text) for text in texts]
    assert network.probabilities(*chunk_texts(pa.array(texts))) == pytest.approx(
        expected
    )


def test_learns_to_detect_single_spam_passage_in_long_text(spark):
    def make_article(n: int) -> tuple[int, str]:
        passages = [prose((n, i), 15) for i in range(20)]
        passages[n % 19] = passages[n % 19] if n % 2 else spam(4 * n, 15)
        return n, " ".join(passages)

    labels_df = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(1000)])
    network = fit_quality(
        documents(spark, map(make_article, range(1000))), labels_df, steps=200
    )
    scored_df = score_quality(
        documents(spark, map(make_article, range(1000, 1200))), network
    )
    correct = [
        (score >= 0.5) == n % 2
        for n, score in sorted_tuples(scored_df, "doc_id", "score")
    ]
    assert np.mean(correct) >= 0.97


def test_max_bytes_excludes_texts_without_truncating(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "trained", lambda chunks, bounds, *_: np.diff(bounds)
    )
    docs_df = documents(
        spark, [(0, LONG_TEXT), *[(n, "x" * 20 * CHUNK_STRIDE) for n in range(1, 9)]]
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(9)])
    assert (
        fit_quality(docs_df, labels_df, max_bytes=70 * CHUNK_STRIDE).tolist()
        == [20] * 3
    )


def test_classifies_held_out_texts_accurately(spark, network):
    scored_df = score_quality(
        documents(spark, map(example, range(1000, 1400))), network
    )
    correct = [
        (score >= 0.5) == (n % 5 > 0)
        for n, score in sorted_tuples(scored_df, "doc_id", "score")
    ]
    assert np.mean(correct) >= 0.98


def test_score_weights_start_and_end_of_long_text_equally(spark, network):
    rows = [
        (1, LONG_TEXT),
        (2, prose(0, 3000) + " " + spam(0, 30_000)),
        (3, spam(0) + LONG_TEXT),
    ]
    assert values(drop_low_quality(documents(spark, rows), network), "doc_id") == [1, 3]


def test_training_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    expected = fit_quality(docs_df, labels_df, max_texts=50, steps=5)
    actual = fit_quality(
        docs_df.repartition(3), labels_df.repartition(5), max_texts=50, steps=5
    )
    assert all(map(np.array_equal, expected, actual))


def test_drops_null_and_conflicting_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert sorted_tuples(
        clean_quality_labels(make_df(spark, LABELS_SCHEMA, labels))
    ) == [(1, 1), (5, 0)]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_label_mean_when_a_class_is_missing(
    spark, odd_docs, labels, score
):
    network = fit_quality(odd_docs, make_df(spark, LABELS_SCHEMA, labels))
    assert set(values(score_quality(odd_docs, network), "score")) == {score}


def test_handles_edge_case_rows(odd_docs, no_docs, network):
    scored_rows = sorted_tuples(score_quality(odd_docs, network), "text", "score")
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert len({(text or "", score) for text, score in scored_rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    filtered_df = drop_low_quality(odd_docs, network)
    assert (filtered_df.columns, set(values(filtered_df, "score"))) == (
        odd_docs.columns,
        {"mine"},
    )
    assert score_quality(no_docs, network).collect() == []
