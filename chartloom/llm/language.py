"""Hierarchical language identification: predict the family, then the language within that family.

Related languages differ in features that barely matter against unrelated ones, so a separate linear SVM is
trained for each pair of languages within a family and for each pair of families. The classifiers are trained
in parallel, one task each, on a bounded sample. Prediction uses the full text and requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, row_number

from chartloom.llm.batches import batch_udf
from chartloom.llm.sampling import last_ticket, ticket
from chartloom.llm.svm import SparseExample, OneVsOneClassifier, fit_svm
from chartloom.operators.frames import literal_table
from chartloom.runtime.scratch import materialize

UNDETERMINED = "und"
_HAS_LETTER = r"text RLIKE r'\p{L}'"

# Language families by ISO 639-1 code. Unlisted labels are clustered into families during training.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}
_OTHER_FAMILY = "other"
_LEARNED_FAMILY_SIZE = 8

_HASH_BITS = 14
_INTERCEPT_INDEX = 2**_HASH_BITS
_NUM_FEATURES = _INTERCEPT_INDEX + 1
# Masks that extract the leading 2-, 3- and 4-gram from a four-byte window.
_NGRAM_MASKS = (0xFFFF, 0xFFFFFF, 0xFFFFFFFF)
_GOLDEN_MULTIPLIER = np.uint32(0x9E3779B1)
# Map ASCII non-letters to spaces, since they do not help distinguish languages.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Each classifier takes 64 kB, so this keeps the broadcast model within 128 MB.
MAX_CLASSIFIERS = 2048

# The languages in the positive and negative classes of a binary classifier.
_ClassPair = tuple[Sequence[str], Sequence[str]]


def _extract_features(text: str) -> SparseExample:
    """Return the square roots of the hashed byte n-gram frequencies (a unit vector), plus an intercept term."""
    normalized = b" %b   " % b" ".join(
        text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
    )
    windows = np.ndarray(len(normalized) - 3, "<u4", normalized, strides=1).copy()
    counts = np.zeros(_NUM_FEATURES, np.int64)
    for mask in _NGRAM_MASKS:
        hashes = (windows & mask) * _GOLDEN_MULTIPLIER
        counts += np.bincount(hashes >> (32 - _HASH_BITS), minlength=_NUM_FEATURES)
    counts[_INTERCEPT_INDEX] = 1
    indices = np.flatnonzero(counts > 0)
    values = np.sqrt(
        counts[indices] / (len(windows) * len(_NGRAM_MASKS)), dtype=np.float32
    )
    values[-1] = 0.1
    return indices, values


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-one classifier over families, plus one over the languages of each family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the language and its score: 0 if either stage is a tie, 0.96 at a full margin in both."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        features = _extract_features(text)
        family, family_margin = self.families.decide(features)
        language, language_margin = self.languages[family].decide(features)
        return language, math.tanh(2 * max(0.0, min(family_margin, language_margin)))


def train_language_model(
    labelled_df: DataFrame,
    per_language: int = 500,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a model on the `text` and `lang` of at most `per_language` rows per language.

    `doc_id` is used only for sampling. Rows with a null `lang` or no letters are skipped; if no rows remain,
    the model predicts undetermined for every text. Long texts are not truncated, duplicate rows are not
    removed, and other columns are ignored.

    Labels are matched to a family by their leading letters, so `pt-BR` is Romance. Labels with no listed
    family are clustered by text similarity, in which case `MAX_CLASSIFIERS` allows for about 330 labels.
    """
    sample_df = _sample_per_language(labelled_df, per_language)
    labels_by_family = _group_by_family(sample_df, families)
    class_pairs: list[_ClassPair] = list(combinations(labels_by_family.values(), 2))
    class_pairs += [
        ([pos], [neg])
        for labels in labels_by_family.values()
        for pos, neg in combinations(labels, 2)
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these labels need over {MAX_CLASSIFIERS} machines; sort them into more even families"
        )

    pair_weights = iter(
        _fit_classifiers(sample_df, class_pairs, cost) if class_pairs else []
    )

    def build_ovo(classes: Sequence[str]) -> OneVsOneClassifier:
        weights = np.array(
            list(islice(pair_weights, math.comb(len(classes), 2))), np.float32
        )
        return OneVsOneClassifier(
            tuple(classes), weights.reshape(-1, _NUM_FEATURES).T.copy()
        )

    return LanguageModel(
        build_ovo(list(labels_by_family)),
        {family: build_ovo(labels) for family, labels in labels_by_family.items()},
    )


def _compute_centroids(sample_df: DataFrame) -> dict[str, np.ndarray]:
    """Return the mean feature vector of each language."""

    def compute_mean(rows: pa.Table) -> pa.Table:
        total = np.zeros(_NUM_FEATURES, np.float32)
        for features in rows.sort_by("no")["features"].to_pylist():
            indices = np.frombuffer(features["places"], np.uint16)
            total[indices] += np.frombuffer(features["values"], np.float32)
        return pa.table(
            {"lang": rows["lang"][:1], "mean": [(total / len(rows)).tobytes()]}
        )

    means_df = sample_df.groupBy("lang").applyInArrow(
        compute_mean, "lang string, mean binary"
    )
    return {lang: np.frombuffer(mean, np.float32) for lang, mean in means_df.collect()}


def _cluster_languages(
    languages: list[str], centroids: Mapping[str, np.ndarray]
) -> list[list[str]]:
    """Build evenly sized clusters by recursively splitting along the centroids' first principal component."""
    num_clusters = math.ceil(len(languages) / _LEARNED_FAMILY_SIZE)
    if num_clusters <= 1:
        return [sorted(languages)] * num_clusters
    points = np.array([centroids[language] for language in languages])
    points -= points.mean(axis=0)
    projections = np.linalg.eigh(points @ points.T).eigenvectors[:, -1]
    ordered = [languages[i] for i in np.argsort(projections, kind="stable")]
    split = len(languages) * (num_clusters // 2) // num_clusters
    return _cluster_languages(ordered[:split], centroids) + _cluster_languages(
        ordered[split:], centroids
    )


def _group_by_family(
    sample_df: DataFrame, families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    family_by_lang = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    labels_by_family = defaultdict(list)
    for (label,) in sorted(sample_df.select("lang").distinct().collect()):
        labels_by_family[
            family_by_lang.get(label)
            or family_by_lang.get(re.match("[a-z]*", label.lower())[0])
        ].append(label)
    unlisted = labels_by_family.pop(None, [])
    needs_clustering = len(unlisted) > _LEARNED_FAMILY_SIZE
    centroids = (
        _compute_centroids(sample_df.where(col("lang").isin(unlisted)))
        if needs_clustering
        else {}
    )
    for i, cluster in enumerate(_cluster_languages(unlisted, centroids)):
        labels_by_family[f"{_OTHER_FAMILY} {i + 1}" if i else _OTHER_FAMILY] += cluster
    return dict(labels_by_family)


def _sample_per_language(labelled_df: DataFrame, per_language: int) -> DataFrame:
    """Return (lang, no, features) for the valid rows with the lowest sampling keys (`ticket`) per language."""
    df = labelled_df.select(ticket("doc_id").alias("ticket"), "text", "lang").where(
        "lang IS NOT NULL"
    )
    counts = dict(
        df.where(_HAS_LETTER)
        .groupBy("lang")
        .count()
        .limit(MAX_CLASSIFIERS + 1)
        .collect()
    )
    if len(counts) > MAX_CLASSIFIERS:
        raise ValueError(f"there are over {MAX_CLASSIFIERS} different labels")

    @batch_udf(df.sparkSession, "places binary, values binary")
    def featurize(texts: pa.Array) -> pa.Array:
        vectors = (_extract_features(text.as_py()) for text in texts)
        packed = [
            (indices.astype(np.uint16).tobytes(), values.tobytes())
            for indices, values in vectors
        ]
        return pa.array(
            packed, pa.struct([("places", pa.binary()), ("values", pa.binary())])
        )

    thresholds = [
        (language, last_ticket(per_language, count))
        for language, count in counts.items()
    ]
    thresholds_df = literal_table(
        df.sparkSession, thresholds, {"lang": "string", "last_ticket": "double"}
    )
    sampled_df = (
        df.join(broadcast(thresholds_df), "lang")
        .where(f"ticket <= last_ticket AND {_HAS_LETTER}")
        .select("lang", "ticket", featurize("text").alias("features"))
        .withColumn(
            "no",
            row_number().over(Window.partitionBy("lang").orderBy("ticket", "features")),
        )
    )
    return materialize(sampled_df.where(col("no") <= per_language), "language-sample")


def _fit_classifiers(
    sample_df: DataFrame, class_pairs: Sequence[_ClassPair], cost: float
) -> list[np.ndarray]:
    def fit_pair(rows: pa.Table) -> pa.Table:
        sorted_rows = sorted(rows.to_pylist(), key=lambda row: (row["no"], row["lang"]))
        examples = [
            (
                np.frombuffer(row["places"], np.uint16),
                np.frombuffer(row["values"], np.float32),
            )
            for row in sorted_rows
        ]
        weights = fit_svm(
            examples, [row["sign"] for row in sorted_rows], _NUM_FEATURES, cost
        )
        return pa.table({"duel": rows["duel"][:1], "weights": [weights.tobytes()]})

    pair_labels = [
        (pair_id, language, sign)
        for pair_id, class_pair in enumerate(class_pairs)
        for languages, sign in zip(class_pair, (1, -1), strict=True)
        for language in languages
    ]
    labels_df = literal_table(
        sample_df.sparkSession,
        pair_labels,
        {"duel": "int", "lang": "string", "sign": "int"},
    )
    training_df = sample_df.join(broadcast(labels_df), "lang").select(
        "duel", "sign", "lang", "no", "features.*"
    )
    weights_df = training_df.groupBy("duel").applyInArrow(
        fit_pair, "duel int, weights binary"
    )
    return [
        np.frombuffer(weights, np.float32)
        for _, weights in sorted(weights_df.collect())
    ]


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    @batch_udf(spark, "lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [broadcast_model.value.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct([("lang", pa.string()), ("score", pa.float64())])
        )

    return predict("text")


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) to every row, based only on its full `text`.

    Text that is null, empty or has no letters gets `und` with score 0. Exact ties go to the label that sorts
    first. Duplicate rows and other columns are preserved, but existing `lang_pred` and `score` columns are
    overwritten. Empty input returns no rows.
    """
    prediction = _prediction_column(docs_df.sparkSession, model)
    return docs_df.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.05
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least `min_score`.

    A model trained on no data has no basis for rejecting a text, so it only drops rows with no letters.
    """
    if not model.languages:
        return docs_df.where(_HAS_LETTER)
    prediction = _prediction_column(docs_df.sparkSession, model)
    return docs_df.where(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
