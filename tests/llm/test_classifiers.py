"""Toxicity and quality classifier tests: held-out accuracy, gradients, thresholds, edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import jobs, passage_attention, text_cnn, training
from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.quality import score_quality
from ledgerloom.llm.toxicity import calibrate_thresholds, drop_toxic, score_toxicity
from ledgerloom.operators.literals import create_literal_df
from tests.llm.corpora import documents, generate_words, with_clashing_columns
from tests.rows import collect_tuples

LABEL_SCHEMA = "doc_id long, label int"
# Synthetic markers for toxic and low-quality text.
INSULT, JUNK = "grobnitz", "$$$ ### " * 40


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_labelled_corpus(marker: str) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and labels; every third document contains the marker and has label 1."""
    rng, rows = random.Random(12), []
    for doc_id in range(240):
        words = generate_words(rng, rng.randrange(5, 300))
        words.insert(rng.randrange(len(words)), marker if doc_id % 3 == 0 else "")
        rows.append((doc_id, " ".join(words)))
    return rows, [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in rows]


def numeric_gradient(params: np.ndarray, loss_fn) -> np.ndarray:
    gradient = np.zeros_like(params)
    for index in np.ndindex(params.shape):
        params[index] += 1e-6
        loss_plus = loss_fn()
        params[index] -= 2e-6
        gradient[index] = (loss_plus - loss_fn()) / 2e-6
        params[index] += 1e-6
    return gradient


@pytest.mark.parametrize(
    ("job", "kind", "rare"),
    [(jobs.toxicity_scores, "toxic", 1), (jobs.quality_scores, "quality", 0)],
)
def test_minority_class_recall_and_precision_on_held_out_rows(
    spark, large_source, job, kind, rare
):
    corpus = Corpus(spark, large_source)
    labels = dict(collect_tuples(corpus.labels(kind)))
    scored = collect_tuples(
        job(spark, large_source), "doc_id", "held_out", "score", "predicted"
    )
    assert len(scored) == corpus.documents.count()
    assert all(
        0 <= score <= 1 and held_out == is_held_out(doc_id)
        for doc_id, held_out, score, _ in scored
    )
    outcomes = [
        (labels[doc_id], pred)
        for doc_id, held_out, _, pred in scored
        if held_out and doc_id in labels
    ]
    actual, predicted = np.array(outcomes).T == rare
    assert predicted[actual].mean() >= 0.85 and actual[predicted].mean() >= 0.9


def test_drop_toxic_detects_insult_at_any_position_and_preserves_clean_rows(
    strained_spark,
):
    rows, labels = make_labelled_corpus(INSULT)
    long_text = " ".join(generate_words(random.Random(13), 150_000))
    clean = [
        (None, "w1 w2", None, None),
        (300, None),
        (301, ""),
        (302, long_text),
        *[(303, "w3")] * 2,
    ]
    toxic = [
        (None, f"w1 «{INSULT.upper()}»!", None, None),
        (302, f"{long_text} {INSULT}"),
    ]
    docs_df = with_clashing_columns(documents(strained_spark, rows + clean + toxic))

    filtered_df = drop_toxic(
        docs_df,
        create_literal_df(
            strained_spark, [*labels, (None, 1), (1, None)], LABEL_SCHEMA
        ),
    )

    assert filtered_df.dtypes == docs_df.dtypes
    expected = [row[:2] for row in clean] + [
        (doc_id, text) for doc_id, text in rows if doc_id % 3
    ]
    assert sorted(collect_tuples(filtered_df, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_scores_depend_only_on_texts_and_training_labels(spark, score):
    rows, labels = make_labelled_corpus(INSULT if score is score_toxicity else JUNK)
    rows += [(300, None), (301, ""), (302, rows[0][1]), (302, rows[0][1]), (None, "w1")]
    flipped = [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels]
    reordered_df = with_clashing_columns(
        documents(spark, [(*row, None, "other") for row in rows[::-1]])
    )

    def get_scores(docs_df, label_rows) -> list[float]:
        scored_df = score(docs_df, create_literal_df(spark, label_rows, LABEL_SCHEMA))
        return [value for _, value in collect_tuples(scored_df, "doc_id", "score")]

    first = get_scores(documents(spark, rows), labels)
    second = get_scores(reordered_df, flipped * 2)

    assert len(first) == len(rows) and first == pytest.approx(second, abs=1e-6)
    assert first[240:244] == pytest.approx(
        [first[241], first[240], first[0], first[0]], abs=1e-6
    )
    assert [int(value > 0.5) for value in first[:240]] == [label for _, label in labels]


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_scores_are_neutral_without_labels_and_empty_input_returns_no_rows(
    spark, score
):
    unlabelled_df = score(
        documents(spark, [(1, "a")]), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_tuples(unlabelled_df, "score") == [(0.5,)]
    assert score(
        documents(spark, []), create_literal_df(spark, [(1, 1)], LABEL_SCHEMA)
    ).isEmpty()


def test_calibrates_threshold_for_each_language_with_enough_examples(spark):
    scores = {"shy": (0.33, 0.12), "bold": (0.97, 0.82), "clear": (1.0, 0.0)}
    rows = [
        (lang, pair[1 - label], label)
        for lang, pair in scores.items()
        for label in (0, 1)
    ]
    rows = [*rows * 10, ("rare", 0.2, 1)]
    scored_df = create_literal_df(spark, rows, "lang string, score double, label int")
    assert collect_tuples(calibrate_thresholds(scored_df)) == [
        ("bold", 0.85),
        ("clear", 0.7),
        ("shy", 0.3),
    ]


@pytest.mark.parametrize(
    "limits", [training.SampleLimits(20), training.SampleLimits(500, 9000)]
)
def test_sample_respects_limits_without_truncation_or_duplicates(spark, limits):
    rows, labels = make_labelled_corpus(INSULT)
    docs_df = documents(
        spark, [(doc_id, rows[doc_id % 30][1]) for doc_id, _ in rows] * 2
    )
    labels = training.get_training_labels(
        create_literal_df(spark, labels, LABEL_SCHEMA)
    )
    sample = training.collect_sample(
        docs_df, labels, training.sample_examples(labels, limits), limits
    )
    texts = sample.texts.to_pylist()
    assert (
        3
        < len(texts)
        == len(set(texts) & {text for _, text in rows})
        <= limits.examples
    )
    assert sum(map(len, texts)) <= limits.text_bytes


def test_attention_focuses_on_low_quality_passage():
    rows, labels = make_labelled_corpus(JUNK)
    texts = pa.array([text for _, text in rows])
    quality_labels = 1 - np.array(labels)[:, 1]
    model = passage_attention.PassageAttention.fit(
        training.TrainingSample(texts, quality_labels, np.ones(240))
    )
    text = " ".join([*generate_words(random.Random(14), 1200), JUNK])
    output = model.attend(*passage_attention.extract_passage_features(pa.array([text])))
    assert (
        len(output.attention) == 20
        and output.attention[-2:].sum() > 0.5
        and output.logits[0] < 0
    )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(15)
    layers = passage_attention._init_layers(rng)
    layers["output"] += rng.normal(size=layers["output"].shape)
    inputs = rng.normal(size=(6, passage_attention.NUM_FEATURES))
    weights = np.array([1, -2, 0.5])

    def forward():
        return passage_attention.AttentionPooling(
            layers, inputs, np.array([0, 1, 4, 6])
        )

    for name, gradient in forward().gradients(weights).items():
        expected = numeric_gradient(layers[name], lambda: forward().logits @ weights)
        assert gradient == pytest.approx(expected, abs=1e-6)


def test_cnn_gradients_match_finite_differences():
    rng = np.random.default_rng(16)
    layers = {
        name: initial.astype(float)
        for name, initial in text_cnn._initial_layers(rng).items()
    }
    layers["output"] += rng.normal(size=layers["output"].shape)
    fixed = rng.normal(0, 2, (9, text_cnn.FIXED_CHANNELS))
    learned = rng.normal(0, 2, (9, text_cnn.LEARNED_CHANNELS))
    weights = np.array([1, -2, 0.5])

    def forward():
        return text_cnn.ForwardPass(layers, fixed, learned, np.array([0, 0, 2, 9]))

    gradients, word_indices, word_gradients = forward().gradients(weights)
    gradients["learned"] = np.zeros_like(learned)
    np.add.at(gradients["learned"], word_indices, word_gradients)
    for name, params in (layers | {"learned": learned}).items():
        expected = numeric_gradient(params, lambda: forward().logits @ weights)
        mask = text_cnn._FILTER_MASK if name == "filters" else True
        assert gradients[name] == pytest.approx(expected * mask, abs=1e-6)
