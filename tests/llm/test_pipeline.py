from __future__ import annotations

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cohortscore.llm.corpus import stored
from cohortscore.llm.queries import word_tokenizer
from cohortscore.llm.tokenizing import TOKEN_ID_DTYPE
from tests.llm.corpora import TextGenerator, documents

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(
    spark, output_dir: Path, rows: list[tuple], benchmark_texts: list[str]
) -> str:
    documents(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    documents(
        spark, enumerate(benchmark_texts), "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    generator = TextGenerator(11)
    clean_texts = [
        *(generator.sentences(12) for _ in range(30)),
        generator.sentences(900),
    ]
    benchmark_text = generator.words(25)
    # The email address is synthetic.
    pii_text = f"{generator.sentences(5)} Write to kato@example.org today."
    dirty_texts = [
        None,
        "",
        "12345",
        clean_texts[0],
        generator.edited(clean_texts[1], 1),
        f"{generator.sentences(9)} {benchmark_text}",
        pii_text,
    ]
    rows = [
        (doc_id, text, "north", None, None)
        for doc_id, text in enumerate(clean_texts + dirty_texts)
    ]
    rows += [rows[2], (None, generator.sentences(4), None, None, None)]
    input_dir = write_tables(spark, tmp_path, rows, [benchmark_text])

    docs_df, expected_ids = documents(spark, rows, DOCUMENT_SCHEMA), {
        row[0] for row in rows
    }
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{31, 32, 33}, {34, 35}, {36}, set()]
    ):
        previous_df, docs_df = docs_df, stored(stage(spark, docs_df, input_dir), name)
        expected_ids -= dropped_ids
        assert (
            docs_df.dtypes == previous_df.dtypes
            and {row.doc_id for row in docs_df.collect()} == expected_ids
        )

    expected_texts = {
        doc_id: text.replace("kato@example.org", "[EMAIL]")
        for doc_id, text, *_ in rows
        if doc_id in expected_ids
    }
    output_rows = docs_df.collect()
    assert len(output_rows) == len(expected_texts)
    assert all(
        (row.text, row.n_chars) == (expected_texts[row.doc_id], len(row.text))
        for row in output_rows
    )

    tokenizer = Tokenizer.from_str(word_tokenizer().definition)
    token_ids_by_doc = {doc_id: [] for doc_id in expected_texts}
    for segment in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir)
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc[segment.doc_id] += np.frombuffer(
            segment.ids, TOKEN_ID_DTYPE
        ).tolist()
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in expected_texts.items()
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
