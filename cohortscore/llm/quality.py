"""A weakly supervised text quality classifier that needs no manual labels.

Eight overlapping heuristics vote on every document. EM estimates each one's accuracy from their
agreement and converts the votes into the probability that a document is high-quality prose. These
probabilistic labels train a linear scorer on hashed words, word shapes and repeat counts, which also
handles documents where the heuristics abstain or disagree. Voting and scoring are map-only scans.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import column
from cohortscore.llm.corpus import sample_texts, text_or_empty
from cohortscore.llm.tasks import hash_items, map_texts, is_run_start, mix_uint64
from cohortscore.llm.weak_labels import Features, LabelModel, LinearScorer, encode_votes

LABELLERS = (
    "few_symbols",
    "plain_words",
    "few_capitals",
    "no_dominant_word",
    "varied_word_pairs",
    "hard_to_compress",
    "distinct_lines",
    "sentence_length",
)

_NUM_HASHED_FEATURES = 2**14
_MIN_WORDS_TO_VOTE = 12
_SYMBOLS = b"!#$%&*+<=>@[\\]^_`{|}~"
# Word shapes map lower-case and non-ASCII bytes to "a", upper-case letters to "A" and digits to "0".
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
_PLAIN_SHAPE_PATTERN = re.compile(rb"""["'(]?[Aa]a*+(?:['-][Aa]a*+)*[.,;:!?]?["')]?""")


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model for the ``LABELLERS`` and the scorer trained on its probabilistic labels."""

    labels: LabelModel
    scorer: LinearScorer


def fit_quality_model(
    docs: DataFrame, training_texts: int = 8000, text_col: str = "text"
) -> QualityModel:
    """Fit the label model on all documents and the scorer on at most ``training_texts`` distinct, untruncated texts.

    Null, empty and whitespace-only texts are excluded from training.
    """
    texts = docs.select(
        F.lit(0).alias("label"), text_or_empty(text_col).alias("text")
    ).filter(F.col("text").rlike(r"\S"))
    vote_pattern = map_texts(F.col("text"), lambda: quality_votes, "string").alias(
        "pattern"
    )
    pattern_counts = dict(
        texts.select(vote_pattern).groupBy("pattern").count().collect()
    )
    # High-quality prose passes nearly every check, while low-quality text usually fails only some of them.
    label_model = LabelModel.fit(pattern_counts, len(LABELLERS), expected=(0.95, 0.6))

    features = map_texts(
        F.col("text"), lambda: _features, "slots array<int>, amounts array<float>"
    )
    sample_df = sample_texts(texts, training_texts).select(
        vote_pattern, features.alias("features")
    )
    sample = sample_df.select("pattern", "features.*").toArrow()
    examples = list(zip(sample["slots"].to_numpy(), sample["amounts"].to_numpy()))
    return QualityModel(
        label_model,
        LinearScorer.fit(
            examples,
            label_model.posterior(sample["pattern"].to_pylist()),
            _NUM_HASHED_FEATURES,
        ),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (the probability of high-quality prose) and ``keep`` flag.

    Null, empty or blank text scores 0. Null ids and duplicate rows are passed through.
    """
    scorer = model.scorer

    def score_text(data: bytes) -> float:
        return scorer.probability(_features(data)) if data.strip() else 0.0

    scores = map_texts(text_or_empty(text_col), lambda: score_text, "double")
    scored = docs.select(column(id_col).alias("doc_id"), scores.alias("score"))
    return scored.withColumn("keep", F.col("score") >= min_score)


def quality_votes(data: bytes) -> str:
    """Return the encoded ``LABELLERS`` votes for a UTF-8 text, which must contain at least one word."""
    words = data.split()
    text_shape = data.translate(_WORD_SHAPE_TABLE)
    symbol_ratio = (len(data) - len(data.translate(None, _SYMBOLS))) / len(data)
    if len(words) < _MIN_WORDS_TO_VOTE:
        return encode_votes(
            [_vote_by_threshold(symbol_ratio, 0.05, 0.12)]
            + [None] * (len(LABELLERS) - 1)
        )
    word_shapes = text_shape.split()
    hashes = hash_items(words)
    irregular_shapes = {
        shape for shape in set(word_shapes) if not _PLAIN_SHAPE_PATTERN.fullmatch(shape)
    }
    lines = [line for line in data.splitlines() if line.strip()]
    words_per_sentence = len(words) / (1 + sum(map(data.count, b".!?")))
    return encode_votes(
        [
            _vote_by_threshold(symbol_ratio, 0.02, 0.05),
            _vote_by_threshold(
                sum(map(irregular_shapes.__contains__, word_shapes)) / len(words),
                0.15,
                0.3,
            ),
            _vote_by_threshold(text_shape.count(b"A") / len(data), 0.1, 0.2),
            _vote_by_threshold(_count_occurrences(hashes).max() / len(words), 0.2, 0.3),
            _vote_by_threshold(
                1 - len(_count_occurrences(_hash_bigrams(hashes))) / (len(words) - 1),
                0.2,
                0.4,
            ),
            _vote_by_threshold(len(data) / len(zlib.compress(data, 1)), 3.0, 4.0),
            (
                _vote_by_threshold(1 - len(set(lines)) / len(lines), 0.1, 0.3)
                if len(lines) > 3
                else None
            ),
            2.5 <= words_per_sentence <= 60,
        ]
    )


def _vote_by_threshold(
    value: float, pass_threshold: float, fail_threshold: float
) -> bool | None:
    return (
        True if value <= pass_threshold else False if value >= fail_threshold else None
    )


def _hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    return mix_uint64(hashes[:-1]) + hashes[1:]


def _count_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the number of occurrences of each distinct value."""
    return np.diff(np.flatnonzero(is_run_start(np.sort(hashes))), append=len(hashes))


def _features(data: bytes) -> Features:
    """Return hashed word, word shape and bigram count bucket features, as square roots of relative frequencies."""
    word_hashes = hash_items(data.lower().split())
    shape_hashes = hash_items(data.translate(_WORD_SHAPE_TABLE).split())
    bigram_counts = _count_occurrences(_hash_bigrams(word_hashes))
    count_buckets = np.repeat(
        np.log2(bigram_counts).clip(max=4).astype(np.uint64), bigram_counts
    )
    hashes = np.concatenate([word_hashes, mix_uint64(shape_hashes), count_buckets])
    indices, counts = np.unique(
        (hashes % _NUM_HASHED_FEATURES).astype(np.int32), return_counts=True
    )
    return indices, np.sqrt(counts / len(word_hashes), dtype=np.float32)
