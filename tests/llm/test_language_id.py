"""Tests for language identification, evaluated on held-out texts."""

import math
import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from tallybook.llm import queries
from tallybook.llm.language_id import (
    OneVsOneClassifier,
    OneVsRestClassifier,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_shuffled_df,
    with_edge_case_rows,
)
from tests.support import explain_plan, sample, tuples

LABELLED_SCHEMA = "text STRING, lang STRING"
# Synthetic languages. The three "Romance" ones differ in a single syllable.
SYLLABLES = {
    "es": ["la", "de", "que", "os", "ción"],
    "pt": ["la", "de", "que", "os", "ção"],
    "it": ["la", "de", "que", "os", "zione"],
    "de": ["sch", "ein", "ung", "keit"],
    "zz": ["日", "本", "語"],
}


def random_text_in_language(language: str, seed: int, num_words: int = 25) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text_in_language(language, i), language)
        for language in SYLLABLES
        for i in range(80)
    ]
    rows += [(None, "es"), ("123", "fr"), ("unlabelled", None), *rows[:5]]
    return fit_language_model(
        make_shuffled_df(spark, LABELLED_SCHEMA, rows), examples_per_language=50
    )


def test_distinguishes_related_languages_within_a_family(spark, model):
    assert [list(c.rivals) for c in model.languages] == [
        ["de"],
        ["es", "it", "pt"],
        ["zz"],
    ]
    rows = [
        (random_text_in_language(language, -i), language)
        for language in SYLLABLES
        for i in range(1, 20)
    ]
    predictions = identify_languages(
        make_shuffled_df(spark, LABELLED_SCHEMA, rows), model
    )
    assert all(
        row.lang_pred == row.lang and 0.4 < row.score <= 1
        for row in predictions.collect()
    )
    assert "Exchange" not in explain_plan(predictions)


def test_edge_case_texts_and_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text_in_language("de", 0, 500)
        + " "
        + random_text_in_language("pt", 0, 100_000),
    ]
    predictions = identify_languages(
        with_edge_case_rows(documents(spark, texts)), model
    ).collect()
    assert len(predictions) == 3 * len(texts)
    for row in predictions:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in SYLLABLES
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
        assert row.guess == "mine"
    assert {row.lang_pred for row in predictions if row.text == texts[-1]} == {"pt"}
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("hej", "sv")], ("sv", 1))]
)
def test_model_with_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(make_shuffled_df(spark, LABELLED_SCHEMA, rows))
    assert tuples(identify_languages(documents(spark, ["word"]), model)) == [
        (0, "word", *expected)
    ]


def test_one_vs_one_voting_matches_reference_implementation():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 6)) / 3
    weight_matrix = rng.normal(size=(10, 6))
    predictions, scores = OneVsOneClassifier("abcde", weight_matrix).decide(features)
    for row, prediction, score in zip(features, predictions, scores, strict=True):
        probs = {label: [] for label in range(5)}
        for (first, second), weights in zip(
            combinations(range(5), 2), weight_matrix, strict=True
        ):
            probs[first].append(1 / (1 + math.exp(-4 * row @ weights)))
            probs[second].append(1 - probs[first][-1])
        expected = max(
            probs,
            key=lambda label: (sum(p > 0.5 for p in probs[label]), min(probs[label])),
        )
        assert (prediction, score) == (expected, pytest.approx(min(probs[expected])))


@pytest.mark.parametrize(
    "judge",
    [
        OneVsRestClassifier(np.zeros((3, 2))),
        OneVsOneClassifier("abc", np.zeros((3, 2))),
    ],
)
def test_tie_resolves_to_first_class(judge):
    assert [column.tolist() for column in judge.decide(np.ones((1, 2)))] == [[0], [0.5]]


def test_many_labels_use_one_binary_classifier_each(spark):
    def make_text(label: int, seed: int) -> str:
        label_rng = random.Random(label)
        text_rng = random.Random(f"{label}/{seed}")
        syllables = [
            "".join(label_rng.choices("abcdefghijklmnopqrstuvwxyz", k=3))
            for _ in range(5)
        ]
        return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(20))

    train_rows = [(make_text(label, 0), f"x{label}") for label in range(300)]
    model = fit_language_model(make_shuffled_df(spark, LABELLED_SCHEMA, train_rows))
    assert (
        len(model.families.machines) + sum(len(c.machines) for c in model.languages)
        == 300
    )
    test_df = make_shuffled_df(
        spark,
        LABELLED_SCHEMA,
        [(make_text(label, 1), f"x{label}") for label in range(300)],
    )
    assert identify_languages(test_df, model).filter("lang_pred = lang").count() >= 297


def test_held_out_labels_do_not_affect_predictions(spark):
    def predict(held_out_label: str | None) -> list[tuple]:
        rows = [
            (
                i,
                random_text_in_language(language, i),
                held_out_label if zlib.crc32(b"%d" % i) % 4 == 2 else language,
            )
            for i, language in enumerate(20 * list(SYLLABLES))
        ]
        docs = make_shuffled_df(spark, f"doc_id BIGINT, {LABELLED_SCHEMA}", rows)
        return sorted(tuples(queries.with_languages(docs).drop("lang")))

    assert predict(None) == predict("xx")


def test_held_out_accuracy_on_sample_data(spark, data_root):
    true_labels = dict(
        tuples(sample(data_root / "sf0.01", "documents").select(["doc_id", "lang"]))
    )
    predictions = queries.document_languages(spark, str(data_root / "sf0.01")).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels) and len(is_correct) > len(true_labels) / 5
    )
    assert sum(is_correct) / len(is_correct) >= 0.97
