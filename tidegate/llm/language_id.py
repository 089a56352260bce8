"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs with majority voting on hashed byte n-grams of the full text.
An SVM for two similar languages is trained on only those two, so its weights focus on the features
that distinguish them. No SVMs are needed between languages of different families.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.llm.documents import nest_original_row
from tidegate.llm.learning import Logistic, SparseRow, fit_svm, stratified_sample
from tidegate.llm.ngrams import ngram_profiles
from tidegate.llm.ragged import Ragged
from tidegate.llm.tasks import Columns, map_slices, ship_library, iter_slices

UNDETERMINED = "und"

_FEATURE_BITS = 13
_TEXTS_PER_BATCH = 256
# Also train on excerpts with these word counts, to improve accuracy on short texts.
_EXCERPT_WORDS = (2, 8)
_CALIBRATION_STRIDE = 5
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class Tournament:
    """A one-vs-one SVM classifier over `size` classes, with margins calibrated to log odds."""

    size: int
    machines: np.ndarray

    @classmethod
    def fit(cls, class_examples: Sequence[Sequence[SparseRow]]) -> "Tournament":
        """Fit a calibrated SVM for each pair of classes."""
        svm_weights = [
            _fit_calibrated_svm(*pair) for pair in combinations(class_examples, 2)
        ]
        return cls(
            len(class_examples),
            np.array(svm_weights, np.float32).reshape(-1, 2**_FEATURE_BITS),
        )

    def play(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class and its probability, breaking ties by probability."""
        logits = np.zeros((len(profiles), self.size, self.size))
        left_idx, right_idx = np.triu_indices(self.size, 1)
        logits[:, left_idx, right_idx] = np.clip(profiles @ self.machines.T, -50, 50)
        logits[:, right_idx, left_idx] = -logits[:, left_idx, right_idx]
        probs = 1 / np.exp(-logits).sum(axis=2)
        predictions = ((logits > 0).sum(axis=2) + probs / 2).argmax(axis=1)
        return predictions, probs[np.arange(len(profiles)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with a family classifier and per-family language classifiers."""

    families: Sequence[Sequence[str]]
    between: Tournament
    within: Sequence[Tournament]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and probability. Null texts get `und` with probability 0."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(texts.is_valid())
        if len(valid_idx) and self.families:
            profiles = _extract_profiles(texts.drop_null())
            families, family_probs = self.between.play(profiles)
            for family in set(families):
                in_family = families == family
                predictions, probs = self.within[family].play(profiles[in_family])
                languages[valid_idx[in_family]] = np.array(
                    self.families[family], object
                )[predictions]
                scores[valid_idx[in_family]] = family_probs[in_family] * probs
        return languages, scores


def train_language_model(
    docs: DataFrame,
    max_training_docs: int = 2000,
    families: Mapping[str, str] | None = None,
) -> LanguageModel:
    """Train on `text` and `lang` from at most `max_training_docs` rows, stratified by language.

    Rows with a null language or no letters are ignored. `families` maps each language to its
    family; an unmapped language forms its own. By default, families are inferred by clustering.
    Raises `ValueError` if `lang` has more than 256 distinct values.
    """
    labelled = docs.selectExpr("doc_id", "string(text) AS text", "string(lang) AS lang")
    labelled = labelled.where(F.isnotnull("lang") & _has_letter(F.col("text")))
    examples = _build_training_examples(
        stratified_sample(labelled, "lang", max_training_docs)
    )
    if families is None:
        groups = _cluster_languages(examples)
    else:
        languages_by_family: dict[str | tuple[str], list[str]] = {}
        for language in examples:
            languages_by_family.setdefault(
                families.get(language, (language,)), []
            ).append(language)
        groups = list(languages_by_family.values())
    return LanguageModel(
        groups,
        Tournament.fit(
            [[row for lang in group for row in examples[lang]] for group in groups]
        ),
        [Tournament.fit([examples[lang] for lang in group]) for group in groups],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language using only its full text.

    Returns one row per input row, including duplicates: `doc_id`, `lang_pred`, its probability
    `score`, and the input row as `original`. The result is `und` with score 0 if the text is null
    or has no letters, or if the model has no languages. Ties go to the model's first language.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        results = [
            model.predict(texts[rows])
            for rows in iter_slices(texts, 2**20, _TEXTS_PER_BATCH)
        ]
        languages, scores = (np.concatenate(parts) for parts in zip(*results))
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    ship_library(docs.sparkSession)
    text = F.col("original.text").cast("string")
    # Wrap the UDF in a generator so that a downstream filter does not evaluate it again.
    prediction = F.inline(F.array(predict(F.when(_has_letter(text), text))))
    return nest_original_row(docs).select("doc_id", prediction, "original")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose language is identified with a probability of at least `min_score`."""
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return identify_languages(docs, model).where(is_confident).select("original.*")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _extract_profiles(texts: pa.Array) -> np.ndarray:
    return ngram_profiles(pc.utf8_lower(texts), (2, 3, 4), _FEATURE_BITS, _LETTERS_ONLY)


def _build_training_examples(sample: DataFrame) -> dict[str, list[SparseRow]]:
    """Collect bounded-size n-gram profiles of full texts and excerpts, grouped by language."""

    def extract_sparse_profiles(batch: pa.RecordBatch) -> Columns:
        profiles = _extract_profiles(batch["text"])
        rows, columns = np.nonzero(profiles)
        arrays = (columns.astype(np.uint16), profiles[rows, columns])
        counts = np.count_nonzero(profiles, axis=1)
        serialized = (Ragged.of_lengths(array, counts).to_binary() for array in arrays)
        return batch["lang"], batch["place"], *serialized

    excerpts = (
        f"array_join(slice(words, size(words) div 2 + 1, {count}), ' ')"
        for count in _EXCERPT_WORDS
    )
    augmented = (
        sample.selectExpr(
            "*", r"regexp_extract_all(text, r'[\p{L}\p{M}]+', 0) AS words"
        )
        .selectExpr(
            "lang", "doc_id", f"explode(array(text, {', '.join(excerpts)})) AS text"
        )
        .selectExpr("lang", "xxhash64(doc_id) AS place", "text")
    )
    schema = "lang string, place long, columns binary, values binary"
    table = map_slices(
        augmented, extract_sparse_profiles, schema, max_rows=_TEXTS_PER_BATCH
    ).toArrow()
    rows = []
    for batch in table.to_batches():
        columns = Ragged.from_binary(batch["columns"], np.uint16)
        values = Ragged.from_binary(batch["values"], np.float32)
        rows += zip(
            batch["lang"].to_pylist(), batch["place"].to_pylist(), columns, values
        )
    examples: dict[str, list[SparseRow]] = {}
    for language, _, *profile in sorted(rows, key=lambda row: row[:2]):
        examples.setdefault(language, []).append(tuple(profile))
    return examples


def _cluster_languages(examples: Mapping[str, Sequence[SparseRow]]) -> list[list[str]]:
    """Agglomeratively cluster n languages into about sqrt(n) groups by centroid cosine similarity.

    That number of families roughly minimizes the number of SVMs needed.
    """
    clusters = [[language] for language in examples]
    centroids = np.zeros((len(clusters), 2**_FEATURE_BITS))
    for centroid, rows in zip(centroids, examples.values()):
        for columns, values in rows:
            centroid[columns] += values / len(rows)
    while len(clusters) > round(len(examples) ** 0.5):
        normalized = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
        left_idx, right_idx = np.triu_indices(len(clusters), 1)
        closest_pair = (normalized @ normalized.T)[left_idx, right_idx].argmax()
        clusters[left_idx[closest_pair]] += clusters.pop(right_idx[closest_pair])
        centroids[left_idx[closest_pair]] += centroids[right_idx[closest_pair]]
        centroids = np.delete(centroids, right_idx[closest_pair], axis=0)
    return clusters


def _fit_calibrated_svm(
    positives: Sequence[SparseRow], negatives: Sequence[SparseRow]
) -> np.ndarray:
    """Fit an SVM, holding out each class's last examples to calibrate its margin to log odds."""
    training, holdout = [], []
    for rows, label in ((positives, 1), (negatives, -1)):
        split_idx = len(rows) - len(rows) // _CALIBRATION_STRIDE
        training += [(row, label) for row in rows[:split_idx]]
        holdout += [(row, label) for row in rows[split_idx:]]
    rows, labels = zip(*training)
    weights = fit_svm(rows, np.array(labels), 2**_FEATURE_BITS)
    margins = np.array(
        [label * (weights[columns] @ values) for (columns, values), label in holdout]
    )
    # Mirror the margins so that a zero margin calibrates to a probability of 0.5.
    symmetric_margins = np.concatenate([margins, -margins])[:, None]
    scale = Logistic.calibrate(
        symmetric_margins, np.repeat([1, 0], len(margins))
    ).weights[0]
    return weights * max(float(scale), 1.0)
