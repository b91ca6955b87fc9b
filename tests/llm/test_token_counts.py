from __future__ import annotations

import os
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from cohortscore.llm.token_counts import (
    SPACE_MARK,
    UnigramVocabulary,
    count_tokens,
    token_counter,
)
from tests.llm.corpora import TextGenerator, to_multiset, documents, with_edge_case_rows


def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def reference_token_counter(vocabulary: UnigramVocabulary):
    """Return a token counter backed by the tokenizers library's Unigram model."""
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    model = Unigram(
        [*((token, 0.0) for token in special_tokens), *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )
    return lambda text: (
        len(model.tokenize(f" {text}".replace(" ", SPACE_MARK))) if text else 0
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text(f"ab{SPACE_MARK}", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.text("aab é\n", max_size=25),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, byte_fallback, text
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert token_counter(vocabulary)(text.encode()) == reference_token_counter(
        vocabulary
    )(text)


def test_counts_match_sentencepiece_unigram_encoder():
    # The appended bytes set the model type in the file's trainer settings to unigram.
    unigram = SentencePieceProcessor(
        model_proto=model_file().read_bytes() + b"\x12\x02\x18\x01"
    )
    counter = token_counter(UnigramVocabulary.from_sentencepiece(str(model_file())))
    generator = TextGenerator(3)
    for text in [generator.sentences(3) for _ in range(50)]:
        assert counter(text.encode()) == len(unigram.encode(text))


def test_count_tokens_returns_count_per_row(spark):
    generator = TextGenerator(3)
    vocabulary = UnigramVocabulary.from_sentencepiece(str(model_file()))
    texts = [
        generator.sentences(5, language) for language in ("north", "south", "east")
    ]
    rows = with_edge_case_rows(
        [*texts, generator.words(30_000), "ab" * 20_000, "  two  spaces  "]
    )
    reference_counter = reference_token_counter(vocabulary)
    assert to_multiset(count_tokens(documents(spark, rows), vocabulary)) == to_multiset(
        (doc_id, reference_counter(text)) for doc_id, text in rows
    )
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
