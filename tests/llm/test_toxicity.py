import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from propensity.llm import text_cnn, toxicity
from propensity.llm.arrays import Ragged
from propensity.llm.text_cnn import Training, fit_cnn
from propensity.llm.toxicity import (
    SampleLimits,
    calibrate_thresholds,
    classify_toxicity,
    train_classifier,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, table, generate_words

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"
COMMON_WORDS = generate_words(300, "common")


def generate_synthetic_text(
    rng: random.Random, *inserts: str, n_words: int = 40
) -> str:
    """Generate nonsense text with the given inserts (placeholder insults) at random positions."""
    words = rng.choices(COMMON_WORDS, k=n_words)
    for insert in inserts:
        words.insert(rng.randrange(len(words)), insert)
    return " ".join(words)


def generate_labelled_texts(n_texts: int, seed: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(n % 5 == 0) for n in range(n_texts)]
    insults = ["zorgle", "Zorgles!", "“BLATZ”", "zorgling"]
    return [
        generate_synthetic_text(rng, *rng.sample(insults, 2 * label))
        for label in labels
    ], labels


@pytest.fixture(scope="module")
def model():
    return fit_cnn(*generate_labelled_texts(300, 1))


def score_texts(model, texts: list[str]) -> np.ndarray:
    return model.score(pa.array(texts)).to_numpy()


def test_generalises_to_held_out_texts_and_unseen_inflections(model):
    texts, labels = generate_labelled_texts(300, 2)
    assert np.array_equal(score_texts(model, texts) >= 0.7, labels)
    assert (
        score_texts(model, [generate_synthetic_text(random.Random(3), "zorglers")])[0]
        > 0.5
    )


def test_long_texts_are_not_truncated_and_scores_are_batch_independent(model):
    clean_text = generate_synthetic_text(random.Random(4), n_words=100_000)
    texts = [clean_text, "zorgle blatz", "", clean_text + " zorgle", "?!"]
    batch_scores = score_texts(model, texts)
    assert (batch_scores >= 0.7).tolist() == [False, True, False, True, False]
    assert batch_scores == pytest.approx(
        [score_texts(model, [text])[0] for text in texts], abs=1e-5
    )


def test_zeroed_embeddings_give_constant_scores(model):
    zeroed_model = replace(model, embeddings=0 * model.embeddings)
    assert (
        len(set(score_texts(zeroed_model, generate_labelled_texts(50, 2)[0]).round(9)))
        == 1
    )


def test_scores_match_reference_forward_pass(model):
    texts = [*generate_labelled_texts(12, 6)[0], "", "zorgle"]
    for text, score in zip(texts, score_texts(model, texts)):
        padding = np.zeros((5, model.embeddings.shape[1]))
        vectors, log_odds = (
            np.vstack([padding, model.embed(pa.array([text])).values]),
            model.bias[0],
        )
        for filter_index, bias in enumerate(model.filter_bias):
            responses = [
                sum(map(np.dot, vectors[start:], model.filters[:, :, filter_index]))
                for start in range(len(vectors))
            ]
            for weight, response in zip(
                model.weights[:, filter_index], sorted(responses, reverse=True)
            ):
                log_odds += weight * max(response + bias, 0)
        assert score == pytest.approx(1 / (1 + np.exp(-log_odds)), rel=1e-4)


@pytest.mark.parametrize("softly", [False, True])
def test_gradients_match_finite_differences(model, softly):
    rng = np.random.default_rng(1)
    labels = np.array([1, 0, 1])
    param_names = ("filters", "filter_bias", "weights", "bias")
    params = {
        name: rng.normal(0, 0.2, getattr(model, name).shape) for name in param_names
    }
    network = replace(model, **params)
    inputs = Ragged.with_sizes(rng.normal(size=(24, 8)), [6, 7, 11])

    def compute_loss() -> float:
        pool = network.pool_softly if softly else network.pool
        pooled, _ = pool(Ragged(network.convolve(inputs.values), inputs.bounds))
        return -np.log(abs(1 - labels - network.probability(pooled))).mean()

    gradients = network.gradients(inputs, labels, softly)
    for values, gradient in zip(
        [inputs.values, *params.values()], gradients, strict=True
    ):
        perturbation = rng.normal(0, 1e-7, values.shape)
        base_loss = compute_loss()
        values += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_chunked_scoring_bounds_memory_and_preserves_scores(model, monkeypatch):
    texts = [*generate_labelled_texts(20, 7)[0], "é" * 99, "?" * 99]
    large_text = (
        generate_synthetic_text(random.Random(8), n_words=30_000) * 100
        + " blatz zorgle"
    )
    tracemalloc.start()
    assert len(large_text.encode()) > 20e6 and score_texts(model, [large_text])[0] > 0.7
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 150e6

    unchunked_scores = score_texts(model, texts)
    monkeypatch.setattr(text_cnn, "PART_BYTES", 9)
    assert score_texts(model, texts) == pytest.approx(unchunked_scores, rel=1e-4)


def test_training_is_robust_to_shared_footer():
    footer = " ".join(generate_words(300, "footer"))
    (texts, labels), (test_texts, test_labels) = generate_labelled_texts(
        300, 1
    ), generate_labelled_texts(100, 2)
    fitted_model = fit_cnn([f"{text} {footer}" for text in texts], labels)
    assert np.array_equal(
        score_texts(fitted_model, [f"{text} {footer}" for text in test_texts]) >= 0.7,
        test_labels,
    )


def test_wide_filters_learn_word_order():
    def generate_phrase_texts(seed: int) -> tuple[list[str], list[int]]:
        rng = random.Random(seed)
        labels = [n % 2 for n in range(600)]
        phrases = ["away go", "go away"]
        return [
            generate_synthetic_text(rng, phrases[label], n_words=6) for label in labels
        ], labels

    fitted_model = fit_cnn(
        *generate_phrase_texts(1), Training(embedding_rate=0.5, min_steps=400)
    )
    texts, labels = generate_phrase_texts(2)
    assert np.mean((score_texts(fitted_model, texts) > 0.5) == labels) > 0.97


def test_borderline_words_are_toxic_only_with_multiple_occurrences():
    def generate_borderline_texts(seed: int) -> tuple[list[str], list[int]]:
        rng = random.Random(seed)
        counts = [3, 1, 0, 0, 0, 0] * 100
        texts = [
            generate_synthetic_text(rng, *rng.choices(["grumk", "snarp", "vexil"], k=n))
            for n in counts
        ]
        return texts, [int(n > 1) for n in counts]

    texts, labels = generate_borderline_texts(2)
    assert np.array_equal(
        score_texts(fit_cnn(*generate_borderline_texts(1)), texts) >= 0.7, labels
    )


def test_classifies_all_edge_case_rows(spark):
    texts, targets = generate_labelled_texts(200, 5)
    rows = [(n, text, "en") for n, text in enumerate(texts)]
    rows += [(300 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "blatz zorgle", "de"),
        (400, "zorgle blatz", "de"),
        (400, "zorgle blatz", "de"),
    ]
    edge_case_labels = [(0, 0), (300, 0), (301, None), (302, 7), (None, 1), (999, 1)]
    docs = table(spark, rows, DOCS)
    labels = table(spark, [*enumerate(targets), *edge_case_labels], LABELS)
    predictions = classify_toxicity(
        docs, labels, train_classifier(docs, labels)
    ).collect()
    assert all(0 < row.score < 1 for row in predictions)
    expected = [
        (n, n in (None, 400) or (n < 200 and targets[n] == 1)) for n, _, _ in rows
    ]
    assert_same_rows([(row.doc_id, row.rejected) for row in predictions], expected)


def test_lang_column_is_optional(spark, model):
    docs = table(spark, [(1, "zorgle blatz")], "doc_id long, text string")
    predictions = classify_toxicity(docs, table(spark, [], LABELS), model)
    assert_same_rows(predictions.select("lang", "rejected"), [("", True)])


def test_training_sample_respects_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_cnn", lambda texts, labels, training: texts.to_pylist()
    )
    docs = table(
        spark, [(n, "x" * (99 if n % 2 else 9), "en") for n in range(100)], DOCS
    )
    labels = table(spark, [(n, n % 2) for n in range(500)], LABELS)
    sample = train_classifier(docs, labels, SampleLimits(20, 550))
    assert sorted(map(len, sample)) == [9] * 20 + [99] * 5


def test_calibrates_thresholds_per_language(spark):
    groups = [("shy", 0.455, 1, 40), ("shy", 0.1, 0, 90), ("loud", 0.805, 0, 40)]
    groups += [("loud", 0.99, 1, 9), ("rare", 0.2, 1, 1), ("unlabelled", 0.5, None, 3)]
    rows = [row[:3] for row in groups for _ in range(row[3])]
    schema = "doc_id long, lang string, score double, toxic int"
    scores = table(spark, [(n, *row) for n, row in enumerate(rows)], schema)
    assert_same_rows(
        calibrate_thresholds(scores, scores),
        [
            ("shy", 0.45, 130),
            ("loud", 0.81, 49),
            ("rare", 0.7, 1),
            ("unlabelled", 0.7, 3),
        ],
    )


def test_model_trained_without_both_classes_rejects_nothing(spark):
    empty_docs = table(spark, [], DOCS)
    labels = table(spark, [(1, 1)], LABELS)
    untrained_model = train_classifier(empty_docs, labels)
    assert classify_toxicity(empty_docs, labels, untrained_model).collect() == []
    assert score_texts(untrained_model, ["", "zorgle"]).tolist() == [0.5, 0.5]
    assert np.isfinite(score_texts(fit_cnn(["", "..."], [0, 1]), ["", "zorgle"])).all()
