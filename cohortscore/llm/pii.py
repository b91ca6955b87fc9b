"""Detect and mask personally identifiable information (PII) using weak supervision.

Permissive patterns generate candidate spans. Four labellers vote on each: a format regex, a validity
check, a gazetteer and the preceding context. EM estimates their accuracy from the votes on all spans
in the corpus, and the resulting probabilistic labels train a span classifier on hashed shape, context
and vote features. Spans matched by ``find_strict_spans`` are reported regardless of the classifier.

Fitting takes one scan and stores only span kinds, votes and features. Inference takes another, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import column
from cohortscore.llm.corpus import sample_texts, stored, text_or_empty
from cohortscore.llm.pii_rules import (
    PII_RULES,
    LABELLERS,
    Span,
    find_strict_spans,
    extract_votes_and_features,
    find_candidate_spans,
)
from cohortscore.llm.tasks import hash_items, map_texts
from cohortscore.llm.weak_labels import Features, LabelModel, LinearScorer

_NUM_HASHED_FEATURES = 2**16
# Vote features are shared by all PII kinds, so upweighting them helps the classifier generalise to rare kinds.
_VOTE_WEIGHT = 4.0


@dataclass(frozen=True)
class PiiModel:
    """A fitted label model and the span classifier trained on its probabilistic labels."""

    labels: LabelModel
    classifier: LinearScorer
    threshold: float = 0.5

    def spans(self, text: str) -> list[tuple[Span, bool]]:
        """Return the PII spans sorted by kind and start, each flagged with whether it is a strict match.

        Candidates fully covered by strict matches are redundant and are skipped.
        """
        detected = dict.fromkeys(find_strict_spans(text), True)
        covered = bytearray(len(text))
        for span in detected:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        for span in find_candidate_spans(text):
            if covered.find(0, span.start, span.end) >= 0:
                if (
                    self.classifier.probability(
                        _hash_features(extract_votes_and_features(text, span)[1])
                    )
                    > self.threshold
                ):
                    detected[span] = False
        kinds = list(PII_RULES)
        return sorted(
            detected.items(), key=lambda item: (kinds.index(item[0].kind), item[0])
        )

    def mask(self, text: str) -> str:
        """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans are merged.

        Masking one number can expose an adjacent one as a new match, so the strict rules get a second pass.
        """
        masked = _mask_spans(text, [span for span, _ in self.spans(text)])
        return (
            text if masked == text else _mask_spans(masked, find_strict_spans(masked))
        )


def fit_pii_model(
    docs: DataFrame, spans_per_pattern: int = 200, text_col: str = "text"
) -> PiiModel:
    """Fit the label model on all spans and the classifier on a stratified sample.

    The sample has at most ``spans_per_pattern`` spans per kind and vote pattern. If the corpus has no
    spans, the model reports only strict matches.
    """

    def featurise_spans(data: bytes) -> list[tuple[str, str, str]]:
        text = data.decode(errors="replace")
        return sorted(
            {
                (span.kind, *extract_votes_and_features(text, span))
                for span in {*find_strict_spans(text), *find_candidate_spans(text)}
            }
        )

    span_features = map_texts(
        text_or_empty(text_col),
        lambda: featurise_spans,
        "array<struct<kind: string, votes: string, text: string>>",
    )
    spans = stored(docs.select(F.inline(span_features)), "pii-spans")
    label_model = LabelModel.fit(
        dict(spans.groupBy("votes").count().collect()), len(LABELLERS)
    )
    strata = spans.select(F.struct("kind", "votes").alias("label"), "text")
    sample = sorted(sample_texts(strata, spans_per_pattern).collect())
    targets = label_model.posterior([row.label.votes for row in sample])
    return PiiModel(
        label_model,
        LinearScorer.fit(
            [_hash_features(row.text) for row in sample],
            targets,
            _NUM_HASHED_FEATURES,
            penalty=1.0,
        ),
    )


def find_pii(
    docs: DataFrame, model: PiiModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with fields ``kind``, ``start``, ``end`` and ``certain``.

    Null or empty text has no spans. Null ids and duplicate rows are passed through.
    """

    def detect_spans(data: bytes) -> list[tuple]:
        return [
            (*span, is_strict)
            for span, is_strict in model.spans(data.decode(errors="replace"))
        ]

    span_type = (
        "array<struct<kind: string, start: bigint, end: bigint, certain: boolean>>"
    )
    detected = map_texts(text_or_empty(text_col), lambda: detect_spans, span_type)
    return docs.select(column(id_col).alias("doc_id"), detected.alias("spans"))


def mask_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Return all rows with the PII in ``text_col`` masked. Null text stays null."""

    def mask(data: bytes) -> str:
        return model.mask(data.decode(errors="replace"))

    masked = map_texts(text_or_empty(text_col), lambda: mask, "string")
    return docs.withColumn(text_col, F.when(column(text_col).isNotNull(), masked))


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, last_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= last_end:
            parts += text[last_end : span.start], f"[{span.kind.upper()}]"
        last_end = max(last_end, span.end)
    return "".join(parts) + text[last_end:]


def _hash_features(features: str) -> Features:
    names = features.split(" ")
    indices = hash_items([name.encode() for name in names]) % _NUM_HASHED_FEATURES
    return indices.astype(np.int32), np.array(
        [_VOTE_WEIGHT if name[:-1] in LABELLERS else 1.0 for name in names]
    )
