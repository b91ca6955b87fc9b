from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cohortscore.llm.language import (
    SpectrumKernel,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from cohortscore.llm.queries import language_id
from tests.llm.corpora import SYLLABLES, TextGenerator, to_multiset, documents

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    text_gen = TextGenerator(10)
    return [
        (doc_id, text_gen.sentences(text_gen.randint(1, 6), lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 80)
    ]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0


def test_kernel_equals_normalised_shared_ngram_count():
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    texts = ["Banana bandana", "a bañana"]
    (embeddings,), (left, right) = SpectrumKernel(slot_bits=20).embed(
        pa.array(texts, pa.binary())
    ), map(extract_ngrams, texts)
    assert embeddings[0] @ embeddings[1] == pytest.approx(
        len(left & right) / np.sqrt(len(left) * len(right))
    )


def test_identifies_held_out_texts_without_label_leakage(spark, rows, tmp_path):
    mislabelled = [
        (doc_id, text, "leak" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in rows
    ]
    non_alphabetic = [
        (1000, None, "north"),
        (1001, "", None),
        (1002, "12 + 3", "digits"),
    ]
    unlabelled = [
        (None, rows[0][1], None),
        *[(1003, "... " * 50_000 + rows[2][1], None)] * 2,
    ]
    documents(
        spark, mislabelled + non_alphabetic + unlabelled, DOCUMENT_SCHEMA
    ).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = language_id(spark, str(tmp_path)).collect()
    expected = [(doc_id, lang) for doc_id, _, lang in rows] + [
        (doc_id, "und") for doc_id, *_ in non_alphabetic
    ]
    expected += [(None, "north"), (1003, "east"), (1003, "east")]
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        (doc_id, is_held_out(doc_id), lang) for doc_id, lang in expected
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_filters_out_texts_in_unknown_languages(spark, rows):
    unknown_rows = [
        (900, "これは日本語で書かれた短い文章です", None),
        (901, "404", None),
        (902, None, None),
    ]
    docs_df = documents(spark, rows + unknown_rows, DOCUMENT_SCHEMA)
    filtered_df = filter_by_language_score(
        docs_df, fit_language_model(docs_df, texts_per_language=30, landmarks=30)
    )
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df.select("doc_id", "text", "lang")
    ) == to_multiset(rows)


def test_model_fit_on_empty_input_predicts_undetermined_and_keeps_all_rows(spark):
    model = fit_language_model(documents(spark, [], DOCUMENT_SCHEMA))
    docs_df = documents(spark, [(1, "word")])
    assert to_multiset(identify_languages(docs_df, model)) == to_multiset(
        [(1, "und", 0.0)]
    )
    assert filter_by_language_score(docs_df, model).count() == 1
    assert identify_languages(documents(spark, []), model).collect() == []
