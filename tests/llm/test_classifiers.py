"""Tests for the trained classifiers, evaluated on held-out rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm import recurrent
from logweir.llm.calibration import Calibration, sigmoid
from logweir.llm.language_id import drop_unidentified, fit_language_identifier
from logweir.llm.quality import fit_quality_classifier
from logweir.llm.sampling import sample_labelled_texts
from logweir.llm.toxicity import fit_toxicity_model
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["grubwit", "snarfling", "dolthead"]


def insert_insults(rng: random.Random, text: str, insults: list[str] = INSULTS) -> str:
    words = text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def make_low_quality_text(rng: random.Random, text: str) -> str:
    return rng.choice(
        [
            text.upper().replace(" ", "!! "),
            text.replace(" ", " | "),
            text.replace(" ", "$$$ "),
        ]
    )


def scores(spark, model, texts: list[str | None]) -> np.ndarray:
    scored_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


def train_classifier(spark, fit, texts: list[str], labels: list[int]):
    """Fit a classifier, mixing in edge-case rows, null labels and labels with no matching document."""
    edge_case_labels = [
        (0, labels[0]),
        (9001, 1),
        (9004, None),
        (None, 1),
        (777_777, 0),
    ]
    labels_df = make_df(spark, LABELS_SCHEMA, [*enumerate(labels), *edge_case_labels])
    return fit(
        make_documents_df(spark, list(enumerate(texts)) + make_edge_case_rows()),
        labels_df,
    )


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(doc_id, f"text {doc_id:05}") for doc_id in range(3000)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 20)) for doc_id in range(3000)]
    )
    sample = sample_labelled_texts(
        make_documents_df(spark, rows), labels_df, max_rows=200, max_bytes=1000
    )
    assert [
        (len(examples.texts), examples.labelled) for examples in sample.values()
    ] == [(50, 2980), (20, 20)]
    assert sample == sample_labelled_texts(
        make_documents_df(spark, rows[::-1], 5), labels_df, max_rows=200, max_bytes=1000
    )


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(1)
    raw_scores = rng.normal(5, 0.1, 300_000)
    labels = (rng.random(len(raw_scores)) < sigmoid(20 * raw_scores - 101)).astype(int)
    score_grid = np.linspace(4.8, 5.2, 41)
    calibrated = Calibration.fit(raw_scores, labels, np.ones(len(raw_scores)))(
        score_grid
    )
    assert (
        calibrated == pytest.approx(sigmoid(20 * score_grid - 101), abs=0.04)
        and (np.diff(calibrated) > 0).all()
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in recurrent.init_weights(3, 2, rng).items()
    }
    vectors = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    d_logits = rng.normal(size=4)
    gradients, d_vectors = recurrent.backward(
        weights, recurrent.forward(weights, vectors, mask, True), d_logits
    )
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (vectors, d_vectors),
    ]:
        for index in np.ndindex(values.shape):
            base_logits = recurrent.forward(weights, vectors, mask).logits
            values[index] += 1e-7
            delta = (
                recurrent.forward(weights, vectors, mask).logits - base_logits
            ) @ d_logits
            assert delta / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_detects_toxicity_in_unseen_texts_word_variants_and_at_end_of_long_texts(spark):
    rng = random.Random(3)
    labels = [int(doc_id % 4 == 0) for doc_id in range(500)]
    texts = [generate_text(rng, rng.randint(5, 200)) for _ in labels]
    texts = [
        insert_insults(rng, text) if is_toxic else text
        for text, is_toxic in zip(texts, labels)
    ]
    model = train_classifier(spark, fit_toxicity_model, texts[:400], labels[:400])
    assert ((scores(spark, model, texts[400:]) >= 0.5) == labels[400:]).mean() >= 0.98

    long_text = generate_text(rng, 20_000)
    variant_text = insert_insults(
        rng, generate_text(rng, 9), ["GRUBWITS!", "megasnarfling"]
    )
    predictions = scores(
        spark,
        model,
        [long_text, f"{long_text} {' '.join(INSULTS)}", variant_text, None, "", "?!"],
    )
    assert (predictions >= 0.5).tolist() == [
        False,
        True,
        True,
        False,
        False,
        False,
    ] and not predictions[3:].any()
    assert all(
        0 <= score <= 1
        for score in scores(spark, model, [text for _, text in make_edge_case_rows()])
    )


def test_locates_toxic_passage(spark):
    rng = random.Random(6)
    labels = [doc_id % 2 for doc_id in range(200)]
    texts = [
        (
            insert_insults(rng, generate_text(rng, 40))
            if is_toxic
            else generate_text(rng, 40)
        )
        for is_toxic in labels
    ]
    model = train_classifier(spark, fit_toxicity_model, texts, labels)

    words = [
        *generate_text(rng, 500).split(),
        *INSULTS,
        *generate_text(rng, 500).split(),
    ]
    docs_df = make_documents_df(
        spark, [(1, " ".join(words)), (2, "You GRUBWIT!"), *make_edge_case_rows()]
    )
    rows = docs_df.select(
        "doc_id",
        model.locate("text").alias("found"),
        model.score("text").alias("score"),
    ).collect()
    assert [row.found.score for row in rows] == pytest.approx(
        [row.score for row in rows]
    )
    spans = {row.doc_id: row.found for row in rows}
    assert spans[1].start_word <= 500 and spans[1].end_word >= 503
    assert spans[1].passage.split() == words[spans[1].start_word : spans[1].end_word]
    assert spans[2][1:] == (0, 2, "you grubwit")
    assert [tuple(spans[doc_id]) for doc_id in (9001, 9002, 9003)] == [
        (0, None, None, None)
    ] * 3
    assert make_documents_df(spark, [(1, None)]).select(model.locate("text")).first()[
        0
    ] == (0, None, None, None)


def test_quality_classifier_detects_low_quality_text_without_truncation(spark):
    rng = random.Random(4)
    labels = [int(doc_id % 4 != 0) for doc_id in range(500)]
    texts = [
        generate_text(rng, rng.randint(30, 300), rng.choice(list(SYLLABLES)))
        for _ in labels
    ]
    texts = [
        text if is_high_quality else make_low_quality_text(rng, text)
        for text, is_high_quality in zip(texts, labels)
    ]
    model = train_classifier(spark, fit_quality_classifier, texts[:400], labels[:400])
    assert ((scores(spark, model, texts[400:]) >= 0.3) == labels[400:]).mean() >= 0.97

    predictions = scores(
        spark,
        model,
        [
            generate_text(rng, 30_000),
            generate_text(rng, 2_000)
            + make_low_quality_text(rng, generate_text(rng, 28_000)),
            None,
            "",
        ],
    )
    assert (
        predictions[0] > 0.7
        and predictions[1] < 0.3
        and 0 <= predictions[2] == predictions[3] <= 1
    )
    assert all(
        0 <= score <= 1
        for score in scores(spark, model, [text for _, text in make_edge_case_rows()])
    )


@pytest.mark.parametrize("fit", [fit_quality_classifier, fit_toxicity_model])
@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, fit, labels, share
):
    model = fit(
        make_documents_df(spark, [(1, "a"), (2, "b")]),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    assert scores(spark, model, ["any text"]) == pytest.approx([share])


@pytest.mark.parametrize("fit", [fit_quality_classifier, fit_toxicity_model])
@pytest.mark.parametrize("texts", [("a", "b"), ("?", "!")])
def test_fits_with_one_example_per_class(spark, fit, texts):
    model = fit(
        make_documents_df(spark, list(enumerate(texts))),
        make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1)]),
    )
    assert all(0 <= score <= 1 for score in scores(spark, model, ["a", "other"]))


def test_identifies_languages_and_rejects_out_of_distribution_texts(spark):
    rng = random.Random(5)
    languages = list(SYLLABLES) * 130
    rows = [
        (doc_id, generate_text(rng, rng.randint(4, 200), language), language)
        for doc_id, language in enumerate(languages)
    ]
    unlabelled = [(*row, None) for row in make_edge_case_rows()]
    model = fit_language_identifier(
        make_df(spark, "doc_id long, text string, lang string", rows[:300] + unlabelled)
    )
    assert model.languages.count("north") > 1

    predictions = make_documents_df(spark, [row[:2] for row in rows[300:]]).select(
        "doc_id", model.identify("text").alias("found")
    )
    expected = [(doc_id, language, False) for doc_id, _, language in rows[300:]]
    assert_same_rows(
        predictions.select("doc_id", "found.lang", "found.rejected"), expected
    )

    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (1, "Это совсем другой язык и другое письмо")]
    )
    predictions = dict(docs_df.select("doc_id", model.identify("text")).collect())
    assert [tuple(predictions[doc_id]) for doc_id in (9001, 9002, 9003, 9009)] == [
        ("und", 0, True)
    ] * 4
    assert (
        predictions[1].lang in SYLLABLES
        and predictions[1].rejected
        and predictions[9004].lang == "north"
    )
    assert_same_rows(
        drop_unidentified(docs_df.filter("doc_id BETWEEN 1 AND 9005"), model),
        docs_df.filter("doc_id = 9004"),
    )


def test_rejects_only_texts_without_letters_when_language_labels_are_missing(spark):
    docs_df = make_documents_df(
        spark, [(1, "words"), (2, "123"), (3, None)]
    ).withColumn("lang", F.lit(None).cast("string"))
    assert_same_rows(
        drop_unidentified(docs_df, fit_language_identifier(docs_df)).select("doc_id"),
        [(1,)],
    )
