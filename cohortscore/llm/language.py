"""Language identification with a string kernel.

The kernel counts the character n-grams, of all lengths up to a limit, that two texts share, normalised
so that self-similarity is 1. A few hundred training texts serve as Nystrom landmarks. Tasks multiply
batches of training texts by the landmarks and accumulate the normal equations of one-versus-rest
kernel ridge regression, whose matrix is only landmarks x landmarks in size.

The solution is converted to one weight per n-gram and language, so scoring a batch is a single
matrix product and needs no shuffle. N-grams are hashed into a fixed number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import column
from cohortscore.llm.corpus import sample_texts, stored, text_or_empty
from cohortscore.llm.tasks import Batches, iter_values, map_batches

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MATMUL_BATCH_SIZE = 64


@dataclass(frozen=True)
class SpectrumKernel:
    """Blended spectrum kernel over lower-cased n-grams of 1 to ``longest`` characters, hashed to 2^``slot_bits`` features."""

    longest: int = 4
    slot_bits: int = 15

    def presence(self, data: bytes) -> np.ndarray:
        """Return a boolean feature vector of the hashed n-grams in a full UTF-8 text."""
        code_points = np.frombuffer(
            f" {data.decode(errors='replace').lower()} ".encode("utf-32-le"), np.uint32
        )
        features = np.zeros(2**self.slot_bits, bool)
        ngram_hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(min(self.longest, len(code_points))):
            # Multiplicative hashing. The multiplier is a prime near 2^32 divided by the golden ratio.
            ngram_hashes = (ngram_hashes[:-1] + code_points[offset:]) * np.uint32(
                2654435761
            )
            features[
                (ngram_hashes >> np.uint32(32 - self.slot_bits)).astype(np.intp)
            ] = True
        return features

    def embed(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield batches of L2-normalised feature vectors whose inner products are the kernel values."""
        for batch in batched(iter_values(texts), _MATMUL_BATCH_SIZE):
            yield _normalise_rows(np.stack([self.presence(data) for data in batch]))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier with languages in alphabetical order and one column of feature weights per language."""

    languages: tuple[str, ...]
    kernel: SpectrumKernel
    weights: np.ndarray

    def predict(self, texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        """Return each text's top language and its regression score clipped to [0, 1]. Ties go to the first language."""
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.languages and len(valid_rows):
            raw_scores = np.concatenate(
                [features @ self.weights for features in self.kernel.embed(texts)]
            )[valid_rows]
            label_indices[valid_rows], scores[valid_rows] = raw_scores.argmax(
                axis=1
            ), raw_scores.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 4000,
    landmarks: int = 384,
    ridge: float = 0.01,
    kernel: SpectrumKernel = SpectrumKernel(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a language classifier on at most ``texts_per_language`` distinct, untruncated texts per label.

    Rows with a null label or no letters are ignored. If no rows remain, the model has no languages.
    Landmarks are split evenly across languages, so there must be at least one per language.
    """
    labelled = docs.select(
        column(label_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    valid_docs = labelled.filter(
        F.col("label").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    sampled_texts = sample_texts(valid_docs, texts_per_language).withColumn(
        "text", F.col("text").cast("binary")
    )
    sample = stored(sampled_texts, "language-sample")
    languages = tuple(
        sorted(
            row.label
            for row in sample.filter("draw = 1").select("label").take(landmarks + 1)
        )
    )
    if len(languages) > landmarks:
        raise ValueError(
            f"{label_col} has more values than the {landmarks} landmarks can stand for"
        )
    if not languages:
        return LanguageModel((), kernel, np.zeros((2**kernel.slot_bits, 0), np.float32))

    landmark_rows = (
        sample.filter(F.col("draw") <= landmarks // len(languages))
        .select("label", "draw", "text")
        .collect()
    )
    packed_landmarks = np.packbits(
        [kernel.presence(bytes(row.text)) for row in sorted(landmark_rows)], axis=1
    )
    gram, moments = _build_normal_equations(sample, packed_landmarks, languages, kernel)
    basis = _normalise_rows(np.unpackbits(packed_landmarks, axis=1))
    penalty = ridge * (basis @ basis.T + 1e-4 * np.eye(len(basis)))
    return LanguageModel(
        languages,
        kernel,
        basis.T @ np.linalg.solve(gram + penalty, moments).astype(np.float32),
    )


def predict_language(model: LanguageModel, text_col: str = "text") -> Column:
    """Return a struct column of ``lang_pred`` and ``score``.

    The values are ``und`` and 0 if the text is null or has no letters, or if the model has no languages.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        return model.predict(texts, has_letter)

    return predict(
        text_or_empty(text_col).cast("binary"),
        text_or_empty(text_col).rlike(_LETTER_PATTERN),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, including duplicates and rows with a null id."""
    predictions = docs.select(
        column(id_col).alias("doc_id"),
        predict_language(model, text_col).alias("predicted"),
    )
    return predictions.select("doc_id", "predicted.*")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.2,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose text contains a letter and scores at least ``min_score`` for some language.

    A model with no languages cannot score texts, so in that case all rows containing a letter are kept.
    """
    with_letters = docs.filter(text_or_empty(text_col).rlike(_LETTER_PATTERN))
    if not model.languages:
        return with_letters
    return with_letters.filter(predict_language(model, text_col)["score"] >= min_score)


def _normalise_rows(binary_features: np.ndarray) -> np.ndarray:
    rows = binary_features.astype(np.float32)
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    return rows


def _build_normal_equations(
    sample: DataFrame,
    packed_landmarks: np.ndarray,
    languages: tuple[str, ...],
    kernel: SpectrumKernel,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``K.T @ K`` and ``K.T @ Y``, where K is the sample-by-landmark kernel matrix and Y holds the one-hot labels."""
    shape = len(packed_landmarks), len(packed_landmarks) + len(languages)

    def compute_partial_sums(batches: Batches) -> Batches:
        basis = _normalise_rows(np.unpackbits(packed_landmarks, axis=1))
        sums = np.zeros(shape)
        for batch in batches:
            kernel_matrix = np.concatenate(
                [features @ basis.T for features in kernel.embed(batch["text"])]
            ).astype(np.float64)
            targets = np.eye(len(languages))[
                [languages.index(label) for label in batch["label"].to_pylist()]
            ]
            sums += kernel_matrix.T @ np.hstack([kernel_matrix, targets])
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
        )

    partial_sums = map_batches(
        sample, compute_partial_sums, "cell bigint, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(shape)
    sums.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return sums[:, : len(packed_landmarks)], sums[:, len(packed_landmarks) :]
