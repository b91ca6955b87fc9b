from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortscore.llm.packing import PackingConfig, pack_documents
from cohortscore.llm.queries import piece_manifest, word_tokenizer
from cohortscore.llm.tokenizing import TOKEN_ID_DTYPE
from tests.llm.corpora import TextGenerator, documents, with_edge_case_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(word_tokenizer().definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("word_level", [True, False])
def test_token_ids_match_reference_tokenizer(ids_of, word_level):
    text_gen = TextGenerator(5)
    fragments = [
        *map(chr, range(0x190)),
        *"   ...''sst" * 8,
        "\N{COMBINING ACUTE ACCENT}",
        "Σ",
        "<|endoftext|>",
        "中",
    ]
    texts = [
        "".join(text_gen.choices(fragments, k=text_gen.randint(0, 12)))
        for _ in range(3000)
    ]
    encoded = replace(word_tokenizer(), word_level=word_level).encoder()(
        pa.array(texts)
    )
    assert [
        np.frombuffer(token_ids, TOKEN_ID_DTYPE).tolist() for token_ids in encoded
    ] == list(map(ids_of, texts))


def test_each_token_is_packed_exactly_once_across_merge_levels(spark, ids_of):
    text_gen = TextGenerator(5)
    config = PackingConfig(length=64, open_windows=3, max_padding=2, merge_fan_in=2)
    rows = with_edge_case_rows(
        [
            *(text_gen.words(text_gen.randint(1, 30)) for _ in range(200)),
            "a " * 63,
            text_gen.words(20_000),
        ]
    )
    sequences_df = pack_documents(
        documents(spark, rows).repartition(4), word_tokenizer(), config
    )

    packed_tokens, sequence_lengths = Counter(), {}
    for sequence_id, data, pieces in sequences_df.collect():
        token_ids = np.frombuffer(data, TOKEN_ID_DTYPE).tolist()
        assert [0, *accumulate(piece.length for piece in pieces)] == [
            *(piece.offset for piece in pieces),
            len(token_ids),
        ]
        assert sequence_id not in sequence_lengths
        sequence_lengths[sequence_id] = len(token_ids)
        for doc_id, start, length, doc_length, offset in pieces:
            packed_tokens.update(
                (doc_id, doc_length, start + n, token_ids[offset + n])
                for n in range(length)
            )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(token_ids), *indexed_token)
        for doc_id, token_ids in encoded
        for indexed_token in enumerate(token_ids)
    )
    assert (
        max(sequence_lengths.values()) == 64
        and sorted(sequence_lengths.values())[1] >= 62
    )

    for piece in (
        piece_manifest(sequences_df).filter("doc_id between 2 and 201").collect()
    ):
        token_ids = encoded[piece.doc_id][1][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == crc32(np.array(token_ids, TOKEN_ID_DTYPE))


def test_best_fit_packing_keeps_documents_intact(spark):
    rows = [
        (doc_id, "a " * (num_tokens - 1))
        for doc_id, num_tokens in enumerate([6, 7, 3, 4])
    ]
    sequences_df = pack_documents(
        documents(spark, rows).coalesce(1), word_tokenizer(), PackingConfig(length=10)
    )
    assert sorted(row[0] for row in sequences_df.select("pieces.doc_id").collect()) == [
        [0, 3],
        [1, 2],
    ]


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), word_tokenizer()).collect() == []
