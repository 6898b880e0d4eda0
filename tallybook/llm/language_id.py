"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear SVMs. Families are classified one-vs-rest, so the model grows by 16 KB per
family. Languages within a family are classified by one-vs-one voting. Each pairwise SVM sees only
its two languages, so its weights focus on the features that distinguish them. Features are hashed
counts of byte bigrams and trigrams. Each SVM is trained in its own task.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    xxhash64,
)

from tallybook.llm.frames import ScratchDir, unique_column_name
from tallybook.operators.joins import join_lookup

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1_500

# ISO 639-1 codes of languages that are easily confused, by family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "indic": ("bn", "hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE"
_TRAINING_ROLES_SCHEMA = """lang STRING, family INT, room DOUBLE, least_lot DOUBLE,
    duels ARRAY<STRUCT<machine: INT, sign: INT>>"""
_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(2_654_435_761)
_LETTERS_ONLY_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)
)
_TEXTS_PER_BATCH = 512
_COST, _EPOCHS = 1.0, 12
# Gives a confidence of 0.98 on the SVM margin and 0.5 on the decision boundary.
_SIGMOID_STEEPNESS = 4.0


@dataclass(frozen=True)
class OneVsRestClassifier:
    """A one-vs-rest linear classifier. ``machines`` has one row of SVM weights per class."""

    machines: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class index (first on ties) and confidence against the runner-up."""
        if len(self.machines) < 2:
            return np.zeros(len(features), int), np.ones(len(features))
        margins = np.einsum("tf,mf->tm", features, self.machines)
        second_best, best = np.partition(margins, -2, axis=1)[:, -2:].T
        return margins.argmax(axis=1), _margins_to_confidence((best - second_best) / 2)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A one-vs-one voting classifier over the class labels in ``rivals``.

    ``machines`` has one row of SVM weights per pair of classes, with the first class as positive.
    """

    rivals: Sequence[str]
    machines: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class index and its lowest pairwise confidence, which breaks ties."""
        margins = np.einsum("tf,mf->tm", features, self.machines)
        confidences = np.ones((len(features), len(self.rivals), len(self.rivals)))
        first, second = np.triu_indices(len(self.rivals), 1)
        confidences[:, first, second] = _margins_to_confidence(margins)
        confidences[:, second, first] = 1 - confidences[:, first, second]
        min_confidence = confidences.min(axis=2)
        predicted = ((confidences > 0.5).sum(axis=2) + min_confidence).argmax(axis=1)
        return predicted, min_confidence[np.arange(len(features)), predicted]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family, ordered by family index."""

    families: OneVsRestClassifier
    languages: Sequence[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        valid_indices = np.flatnonzero(has_letter) if self.languages else []
        for start in range(0, len(valid_indices), _TEXTS_PER_BATCH):
            indices = valid_indices[start : start + _TEXTS_PER_BATCH]
            features = _extract_features(texts.take(indices).to_pylist())
            family_ids, family_confidence = self.families.decide(features)
            for family_id in np.unique(family_ids):
                mask = family_ids == family_id
                classifier = self.languages[family_id]
                language_ids, language_confidence = classifier.decide(features[mask])
                labels[indices[mask]] = np.array(classifier.rivals, object)[
                    language_ids
                ]
                scores[indices[mask]] = family_confidence[mask] * language_confidence
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    labelled: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
) -> LanguageModel:
    """Train on the rows of ``labelled`` with a non-null ``lang`` and a letter in ``text``.

    Any number of languages is supported.

    Args:
        families: the languages in each family. An unlisted language forms its own family.
        examples_per_language: the expected sample size per language. Distinct, untruncated texts
            are sampled by hash. Also caps the training examples per class of each SVM.
    """
    labelled = labelled.select(col("lang").cast("string"), col("text").cast("string"))
    labelled = labelled.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    with ScratchDir(labelled.sparkSession, "language-examples") as scratch:
        num_texts = approx_count_distinct(xxhash64("text")).alias("texts")
        counts = scratch.table(labelled.groupBy("lang").agg(num_texts))
        sample_key = (
            (xxhash64("text") / 2.0**64 + 0.5) * col("texts") / examples_per_language
        )
        keyed = join_lookup(labelled, counts, ["lang"], spread="text").withColumn(
            "lot", sample_key
        )
        sample = scratch.table(keyed.filter("lot <= 1").drop("texts").distinct())
        min_sample_keys = dict(sample.groupBy("lang").min("lot").collect())
        groups = list(_group_languages_by_family(min_sample_keys, families).values())
        weights = _train_classifiers(
            sample, groups, min_sample_keys, examples_per_language
        )
    offsets = np.cumsum([len(groups), *(math.comb(len(group), 2) for group in groups)])
    family_weights, *language_weights = np.split(weights, offsets[:-1])
    return LanguageModel(
        OneVsRestClassifier(family_weights),
        list(map(OneVsOneClassifier, groups, language_weights)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), predicted from each row's full ``text`` only.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model
    had no training data. Every row is scored, including duplicates and regardless of id. Ties go
    to the first label. Existing columns with these names are replaced. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    prediction_col = unique_column_name(docs, "guess")
    predict_udf = arrow_udf(predict, _PREDICTION_SCHEMA)
    predictions = docs.withColumn(
        prediction_col, predict_udf(col("text").cast("string"))
    )
    fields = {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    return predictions.withColumns(fields).drop(prediction_col)


def _group_languages_by_family(
    languages: Iterable[str], families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    family_by_language = {
        language: family for family, group in families.items() for language in group
    }
    languages_by_family = defaultdict(list)
    for language in sorted(languages):
        languages_by_family[family_by_language.get(language, language)].append(language)
    return languages_by_family


def _train_classifiers(
    sample: DataFrame,
    groups: Sequence[Sequence[str]],
    min_sample_keys: Mapping[str, float],
    max_per_class: int,
) -> np.ndarray:
    """Return SVM weights: one row per family, then one per language pair, family by family.

    Languages in the same class of an SVM share its example quota, sampled by the ``lot`` column.
    Each language contributes at least one positive example to its own family's SVM.
    """
    if not groups:
        return np.empty((0, _NUM_FEATURES), np.float32)
    svm_ids = count(len(groups))
    pairwise_svms = defaultdict(list)
    for group in groups:
        for (first, second), svm_id in zip(
            combinations(group, 2), svm_ids, strict=False
        ):
            pairwise_svms[first].append((svm_id, 1))
            pairwise_svms[second].append((svm_id, -1))
    roles = [
        (
            language,
            family_id,
            1 / len(group),
            min_sample_keys[language],
            pairwise_svms[language],
        )
        for family_id, group in enumerate(groups)
        for language in group
    ]
    roles = broadcast(
        sample.sparkSession.createDataFrame(roles, _TRAINING_ROLES_SCHEMA)
    )
    num_other_families = len(groups) - 1
    positive_sql = """IF(
        lot <= greatest(room, least_lot), array(struct(family AS machine, 1 AS sign)), NULL)"""
    negative_sql = f"""IF(lot * {num_other_families} <= room, transform(
        array_remove(sequence(0, {num_other_families}), family), other -> struct(other AS machine, -1 AS sign)
    ), NULL)"""
    assignments_sql = (
        f"flatten(array_compact(array(duels, {positive_sql}, {negative_sql})))"
    )
    trained = (
        sample.join(roles, "lang")
        .selectExpr("lang", "text", "lot", f"inline({assignments_sql})")
        .groupBy("machine")
        .applyInArrow(
            lambda examples: _train_svm(examples, max_per_class),
            "machine INT, weights BINARY",
        )
    )
    weights = b"".join(row.weights for row in sorted(trained.collect()))
    return np.frombuffer(weights, np.float32).reshape(-1, _NUM_FEATURES)


def _train_svm(examples: pa.Table, max_per_class: int) -> pa.Table:
    """Minimize the hinge loss by dual coordinate descent, with balanced class weights."""
    examples = examples.sort_by([("lot", "ascending"), ("lang", "ascending")])
    by_class = [
        examples.filter(pc.field("sign") == sign).slice(0, max_per_class)
        for sign in (1, -1)
    ]
    examples, class_sizes = pa.concat_tables(by_class), np.array(
        [len(table) for table in by_class]
    )
    signed_features = _extract_features(examples["text"].to_pylist())
    signed_features[class_sizes[0] :] *= -1
    upper_bounds = np.repeat(
        _COST * class_sizes.max() / np.maximum(class_sizes, 1), class_sizes
    )
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = np.zeros(len(signed_features))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(signed_features)):
            # Feature vectors have unit L2 norm, so the optimal step needs no scaling.
            dual = min(
                max(duals[i] + 1 - signed_features[i] @ weights, 0), upper_bounds[i]
            )
            weights += np.float32(dual - duals[i]) * signed_features[i]
            duals[i] = dual
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_SIGMOID_STEEPNESS / 2 * margins)) / 2


def _extract_features(texts: Sequence[str]) -> np.ndarray:
    """Return square roots of hashed n-gram relative frequencies. Texts must contain a letter."""
    features = np.empty((len(texts), _NUM_FEATURES), np.float32)
    for row, text in zip(features, texts, strict=True):
        letters = np.frombuffer(
            f" {text} ".lower().encode().translate(_LETTERS_ONLY_TABLE), np.uint8
        )
        is_letter = letters != 0x20
        normalized = letters[
            is_letter | np.concatenate([[True], is_letter[:-1]])
        ].astype(np.uint32)
        bigrams = normalized[:-1] << 8 | normalized[1:]
        ngrams = np.concatenate([bigrams, bigrams[:-1] << 8 | normalized[2:]])
        counts = np.bincount(
            ngrams * _HASH_MULTIPLIER >> (32 - _FEATURE_BITS), minlength=_NUM_FEATURES
        )
        row[:] = counts / len(ngrams)
    return np.sqrt(features, out=features)
