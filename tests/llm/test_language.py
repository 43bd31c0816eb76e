"""Tests for language identification on held-out documents and for the underlying SVMs."""

from __future__ import annotations

import math
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from chartloom.llm import queries
from chartloom.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from chartloom.llm.svm import OneVsOneClassifier, fit_svm
from tests.llm.corpus import documents, make_edge_case_rows, with_colliding_columns
from tests.support import collect_sorted

# Synthetic test sentences.
SENTENCES = {
    "en": "the weather is nice and the children are walking with their mother",
    "de": "das Wetter ist schön und die Kinder gehen mit ihrer Mutter spazieren",
    "nl": "het weer is mooi en de kinderen wandelen met hun moeder naar huis",
    "fr": "il fait beau et les enfants se promènent avec leur mère",
    "zz": "погода хорошая и дети гуляют с мамой",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, text, lang)
        for doc_id, (lang, text) in enumerate([*SENTENCES.items()] * 3)
    ]
    return train_language_model(
        with_colliding_columns(
            documents(spark, [*rows, (90, None, "xx"), (91, "unlabelled", None)])
        )
    )


def test_accuracy_on_held_out_documents(spark, sample, sample_sql):
    labels = dict(collect_sorted(sample_sql.run("SELECT doc_id, lang FROM documents")))
    rows = collect_sorted(queries.document_languages(spark, sample))
    assert [doc_id for doc_id, *_ in rows] == sorted(labels)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in rows
    )
    assert all(0 <= score <= 1 for *_, score in rows)
    is_correct = [
        lang == labels[doc_id]
        for doc_id, held_out, lang, _ in rows
        if held_out and labels[doc_id] and lang != "und"
    ]
    assert np.mean(is_correct) > 0.97


def test_model_predicts_family_then_language(model):
    assert model.families.classes == ("germanic", "romance", "other")
    assert model.languages["germanic"].classes == ("de", "en", "nl")
    assert model.languages["germanic"].weights.shape[1] == 3
    assert [model.predict(text.upper())[0] for text in SENTENCES.values()] == list(
        SENTENCES
    )


def test_learns_language_with_mostly_null_texts(spark):
    rows = [
        (doc_id, SENTENCES["de"] if doc_id < 30 else None, "de-AT")
        for doc_id in range(100_000)
    ]
    trained_model = train_language_model(
        documents(spark, [*rows, (-1, SENTENCES["en"], "EN")]), per_language=20
    )
    assert trained_model.languages["germanic"].classes == ("EN", "de-AT")
    assert trained_model.predict(SENTENCES["de"])[0] == "de-AT"


def test_unknown_labels_are_clustered_into_families_by_text_similarity(spark):
    rng = random.Random(1)
    scripts = ["abcdefghijkl", "абвгдежзиклм"]
    words_by_label = {
        f"x{i:03}_{i % 2}": [
            "".join(rng.choices(scripts[i % 2], k=5)) for _ in range(12)
        ]
        for i in range(112)
    }

    def make_text(label):
        return " ".join(rng.choices(words_by_label[label], k=60))

    trained_model = train_language_model(
        documents(
            spark, [(0, make_text(label), label) for label in [*words_by_label] * 2]
        )
    )
    families = [classifier.classes for classifier in trained_model.languages.values()]
    assert [
        (len(family), len({label[-1] for label in family})) for family in families
    ] == [(8, 1)] * 14
    assert [
        trained_model.predict(make_text(label))[0] for label in words_by_label
    ] == list(words_by_label)


def test_prediction_uses_full_text(model):
    assert (
        model.predict(f"{SENTENCES['en']} " * 500 + f"{SENTENCES['fr']} " * 20_000)[0]
        == "fr"
    )


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, model
):
    docs_df = with_colliding_columns(
        documents(spark, [*make_edge_case_rows(), (10, "12 + 3 = ½ …")])
    )
    rows = collect_sorted(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score", "kept"
    )
    assert len(rows) == 11
    assert [row for row in rows if row[1] == "und"] == [
        (doc_id, "und", 0.0, "own kept") for doc_id in (1, 2, 3, 10)
    ]


def test_filter_preserves_input_columns(spark, model):
    docs_df = with_colliding_columns(
        documents(spark, [(1, None), (2, "123"), (3, SENTENCES["de"])])
    )
    assert collect_sorted(
        filter_by_language_score(docs_df, model), "doc_id", "score"
    ) == [(3, "own score")]


def test_handles_single_label_and_unlabelled_training_data(spark):
    assert train_language_model(documents(spark, [(1, "some words", "en")])).predict(
        "autre"
    ) == ("en", 1.0)
    unlabelled_df = documents(spark, [(1, "some words"), (2, "42")])
    empty_model = train_language_model(unlabelled_df)
    assert empty_model.predict("some words") == ("und", 0.0)
    assert collect_sorted(
        filter_by_language_score(unlabelled_df, empty_model), "doc_id"
    ) == [(1,)]


def test_svm_finds_maximum_margin():
    points = [(2.0, 0.0), (5.0, 1.0), (0.0, 4.0)]
    examples = [(np.arange(2), np.array(point, np.float32)) for point in points]
    assert fit_svm(examples, [1, 1, -1], 2, cost=10) == pytest.approx(
        [0.5, -0.25], abs=0.02
    )


def test_ties_resolve_to_first_class():
    assert OneVsOneClassifier(("a", "b", "c"), np.zeros((1, 3))).decide(
        (np.array([0]), np.ones(1))
    ) == ("a", 0.0)


def dense_features(text):
    normalized = (
        b" "
        + b" ".join(re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()))
        + b"   "
    )
    ngrams = [
        normalized[start : start + n]
        for start in range(len(normalized) - 3)
        for n in (2, 3, 4)
    ]
    buckets = [
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 18 for ngram in ngrams
    ]
    return np.append(np.sqrt(np.bincount(buckets, minlength=2**14) / len(ngrams)), 0.1)


def fit_reference_svm(positive, negative):
    """Fit a linear SVM by projected gradient ascent on the full dual problem and return its weights."""
    signed_features = np.array(
        [*map(dense_features, positive), *(-dense_features(text) for text in negative)]
    )
    kernel = signed_features @ signed_features.T
    multipliers = np.zeros(len(signed_features))
    for _ in range(3000):
        multipliers = np.clip(
            multipliers + (1 - kernel @ multipliers) / kernel.trace(), 0, 1
        )
    return multipliers @ signed_features


def predict_reference_class(texts_by_class, text):
    margins = {name: [math.inf] for name in texts_by_class}
    for positive, negative in combinations(texts_by_class, 2):
        margin = fit_reference_svm(
            texts_by_class[positive], texts_by_class[negative]
        ) @ dense_features(text)
        margins[positive].append(margin)
        margins[negative].append(-margin)
    best_class = max(
        texts_by_class,
        key=lambda name: (
            sum(margin > 0 for margin in margins[name]),
            min(margins[name]),
        ),
    )
    return best_class, min(margins[best_class])


def test_predictions_match_dense_reference_implementation(spark, model):
    langs_by_family = {
        "germanic": ("de", "en", "nl"),
        "romance": ("fr",),
        "other": ("zz",),
    }
    texts_by_family = {
        name: [SENTENCES[lang] for lang in langs] * 3
        for name, langs in langs_by_family.items()
    }
    fragments = (
        fragment
        for text in SENTENCES.values()
        for fragment in (text[:25], f"{text[20:].upper()}, 42!")
    )
    texts = [*SENTENCES.values(), *fragments]
    docs_df = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    for doc_id, lang, score in collect_sorted(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    ):
        family, family_margin = predict_reference_class(texts_by_family, texts[doc_id])
        expected, margin = predict_reference_class(
            {label: [SENTENCES[label]] * 3 for label in langs_by_family[family]},
            texts[doc_id],
        )
        assert lang == expected
        assert score == pytest.approx(
            math.tanh(2 * max(0, min(family_margin, margin))), abs=0.02
        )
