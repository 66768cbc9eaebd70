"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs over the hashed byte bigrams and trigrams of the whole text.
An SVM within a family is trained on only its two languages, so its weights focus on the features
that distinguish closely related languages. Each SVM is trained in a separate task.
"""

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.frames import (
    sample_per_label,
    create_local_dataframe,
    with_struct_fields,
)
from meterlake.llm.texts import (
    to_object_array,
    map_texts,
    to_struct_array,
    text_or_empty,
)

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}
# Each SVM takes 16 KB, so a model is at most 128 MB. Four languages take 48 KB.
MAX_LANGUAGES = 128

_HASH_BITS = 12
_BINS = 1 << _HASH_BITS
_BATCH_BYTES = 1 << 20
_TEXT_BATCH_SIZE = 256
_NON_LETTERS = (string.punctuation + string.digits + string.whitespace).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier holding the trained languages, grouped by family, and SVM weights.

    ``tournaments`` has a weight matrix per one-vs-one ensemble, with one row per SVM. The first
    ensemble predicts the family, and the rest predict the language within each family, in order.
    """

    families: list[list[str]]
    tournaments: list[np.ndarray]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        sample_size: int = 1000,
        cost: float = 10.0,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, with up to ``sample_size`` texts per class in each SVM.

        ``doc_id`` is used only for sampling. Rows with a null language or no letters are ignored,
        and duplicate rows count once. ``cost`` is the SVM penalty (C) for margin violations.
        """
        labelled = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
            F.col("lang").alias("label"),
            "text",
            F.xxhash64("doc_id", "text").alias("ticket"),
        )
        counts = (
            labelled.groupBy("label").count().orderBy("label").take(MAX_LANGUAGES + 1)
        )
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(
                f"a model that is broadcast can hold {MAX_LANGUAGES} languages"
            )
        family_by_code = {
            code: members
            for members in map(tuple, families.values())
            for code in members
        }
        languages_by_family = {}
        for language, _ in counts:
            languages_by_family.setdefault(
                family_by_code.get(language, language), []
            ).append(language)
        observed_families = list(languages_by_family.values())
        ensemble_classes = [
            observed_families,
            *([[language] for language in family] for family in observed_families),
        ]

        spark = docs.sparkSession
        counts = create_local_dataframe(spark, counts, "label string, rows long")
        sample = sample_per_label(labelled, counts, sample_size)
        examples = sample.select(
            "label",
            "rank",
            map_texts(sample, _build_training_examples, "binary").alias("x"),
        )
        return cls(
            observed_families,
            _train_one_vs_one(examples, ensemble_classes, sample_size, cost),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on ``text``.

        Null texts and texts without letters get "und" and 0, as do all texts if the model is empty.
        Tied votes are broken by the larger minimum margin, then by the first language code.
        Duplicate rows get the same prediction, and existing columns with these names are replaced.
        """
        result = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if self.families:
            model = docs.sparkSession.sparkContext.broadcast(self)
            schema = "lang_pred string, score double"
            prediction = map_texts(
                docs, lambda texts: model.value._identify(texts), schema
            )
            result = F.when(_has_letter(), prediction).otherwise(result)
        return with_struct_fields(docs, result)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        languages = np.empty(len(texts), object)
        scores = np.empty(len(texts))
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = to_object_array(texts[start : start + _TEXT_BATCH_SIZE])
            profiles = np.array(
                [_build_ngram_profile(_normalize_text(text)) for text in batch]
            )
            family_ids, family_scores = _predict_one_vs_one(
                profiles, self.tournaments[0], len(self.families)
            )
            for family_id in np.unique(family_ids):
                indices = np.flatnonzero(family_ids == family_id)
                members = self.families[family_id]
                member_ids, member_scores = _predict_one_vs_one(
                    profiles[indices], self.tournaments[family_id + 1], len(members)
                )
                languages[start + indices] = np.array(members, object)[member_ids]
                scores[start + indices] = family_scores[indices] * member_scores
        return to_struct_array(lang_pred=pa.array(languages, pa.string()), score=scores)


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, epochs: int = 30
) -> np.ndarray:
    """Fit soft-margin linear SVM weights by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(features)).tolist()
    squared_norms = np.einsum("ij,ij->i", features, features).tolist()
    labels = labels.tolist()
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_step = 0.0
        for i in rng.permutation(len(features)).tolist():
            margin_error = 1 - labels[i] * float(features[i] @ weights)
            if (
                step := min(max(duals[i] + margin_error / squared_norms[i], 0.0), cost)
                - duals[i]
            ):
                duals[i] += step
                weights += step * labels[i] * features[i]
                max_step = max(max_step, abs(step))
        if max_step < 0.01:
            break
    return weights


def _train_one_vs_one(
    examples: DataFrame,
    ensemble_classes: list[list[list[str]]],
    sample_size: int,
    cost: float,
) -> list[np.ndarray]:
    """Train an SVM for each pair of classes in each ensemble. A class is one or more languages."""
    assignments = [
        (
            ensemble_id,
            svm_id,
            language,
            sign,
            math.ceil(sample_size / len(class_languages)),
        )
        for ensemble_id, classes in enumerate(ensemble_classes)
        for svm_id, pair in enumerate(combinations(classes, 2))
        for sign, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    schema = "tournament long, machine long, label string, side int, quota long"
    assignments = create_local_dataframe(examples.sparkSession, assignments, schema)

    def train_svm(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("rank", "ascending")])
        features = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(
            -1, _BINS + 1
        )
        labels = rows["side"].to_numpy().repeat(len(features) // len(rows))
        weights = fit_svm(features.astype(np.float32), labels, cost)
        group_key = rows.select(["tournament", "machine"])[:1]
        return group_key.append_column("weights", pa.array([weights.tobytes()]))

    training_df = examples.join(F.broadcast(assignments), "label").filter(
        "rank <= quota"
    )
    weights_df = training_df.groupBy("tournament", "machine").applyInArrow(
        train_svm, "tournament long, machine long, weights binary"
    )
    weights = [
        np.zeros((math.comb(len(classes), 2), _BINS + 1), np.float32)
        for classes in ensemble_classes
    ]
    for ensemble_id, svm_id, weight_bytes in weights_df.collect():
        weights[ensemble_id][svm_id] = np.frombuffer(weight_bytes, np.float32)
    return weights


def _predict_one_vs_one(
    profiles: np.ndarray, weights: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's most-voted class and a confidence based on its minimum margin."""
    margins = np.full((len(profiles), num_classes, num_classes), np.inf)
    left, right = np.triu_indices(num_classes, 1)
    margins[:, left, right] = profiles @ weights.T
    margins[:, right, left] = -margins[:, left, right]
    confidence = (
        1 + np.tanh(1.5 * margins.min(axis=2))
    ) / 2  # 0.95 at the margin boundary
    predictions = ((margins > 0).sum(axis=2) + confidence).argmax(axis=1)
    return predictions, confidence[np.arange(len(profiles)), predictions]


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _normalize_text(text: bytes) -> bytes:
    return (
        text.decode(errors="replace").lower().encode().translate(_NON_LETTERS_TO_SPACES)
    )


def _build_ngram_profile(text: bytes) -> np.ndarray:
    """Return the square roots of the n-gram frequencies (a unit vector), plus a bias term of 1."""
    data = np.frombuffer(b" " + text + b"  ", np.uint8)
    counts = np.zeros(_BINS + 1)
    for start in range(0, len(data) - 2, _BATCH_BYTES):
        chunk = data[start : start + _BATCH_BYTES + 2].astype(np.uint32)
        bigrams = chunk[:-2] << 8 | chunk[1:-1]
        for ngrams in (bigrams, bigrams << 8 | chunk[2:]):
            counts += np.bincount(_hash_ngrams(ngrams), minlength=_BINS + 1)
    counts[_WHITESPACE_BINS] = 0
    counts /= max(counts.sum(), 1)
    counts[_BINS] = 1
    return np.sqrt(counts)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return ngrams * 0x9E3779B1 >> (32 - _HASH_BITS)


_WHITESPACE_BINS = _hash_ngrams(np.array([0x2020, 0x202020], np.uint32))


def _build_training_examples(texts: pa.Array) -> pa.Array:
    """Build two profiles per text: the full text, and a middle excerpt to represent short texts."""

    def encode_profiles(text: bytes) -> bytes:
        words = text.split()
        excerpt = b" ".join(words[len(words) // 2 :][: 2 + len(words) % 7])
        return np.array(
            [_build_ngram_profile(text), _build_ngram_profile(excerpt)], np.float16
        ).tobytes()

    return pa.array(
        [encode_profiles(_normalize_text(text)) for text in to_object_array(texts)],
        pa.binary(),
    )
