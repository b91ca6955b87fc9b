"""Encode batches of text as token IDs using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortscore.llm.tasks import iter_values, chunk_by_bytes

# Token IDs are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)
_TEXTS_PER_BATCH = 256
_WORDS_PER_BATCH = 2**14
_BYTES_PER_CHUNK = 2**23


@dataclass(frozen=True)
class TokenizerSpec:
    """A serialised tokenizer definition, shipped to executors, and its end-of-document token ID.

    Set ``word_level`` if the tokenizer lowercases, drops whitespace and splits letters from trailing
    punctuation. Each distinct word is then encoded once per 8 MiB chunk, which is much faster.
    """

    definition: str
    end_id: int
    word_level: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, word_level: bool = False
    ) -> TokenizerSpec:
        return cls(Path(path).read_text(encoding="utf-8"), end_id, word_level)

    def encoder(self) -> Callable[[pa.Array], Iterator[bytes]]:
        """Return a function that yields the serialised token IDs of each text, with ``end_id`` appended."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        end_token_bytes = np.array([self.end_id], TOKEN_ID_DTYPE).tobytes()
        encode = partial(
            _encode_by_word if self.word_level else _encode_full_texts, tokenizer
        )

        def encode_texts(texts: pa.Array) -> Iterator[bytes]:
            for batch in chain.from_iterable(
                map(encode, chunk_by_bytes(texts, _BYTES_PER_CHUNK))
            ):
                yield from (ids + end_token_bytes for ids in batch.to_pylist())

        return encode_texts


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[pa.Array]:
    for batch in batched(iter_values(texts), _TEXTS_PER_BATCH):
        yield _serialise_ids(
            [
                encoded.ids
                for encoded in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        )


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[pa.Array]:
    word_lists = pc.ascii_split_whitespace(texts)
    offsets = word_lists.offsets.to_numpy()
    words = word_lists.flatten().dictionary_encode()
    suffixes = pc.utf8_ltrim(words.dictionary, _LATIN_LETTERS)
    is_latin = pc.equal(pc.ascii_ltrim(suffixes, punctuation), "")
    stems = pc.if_else(
        is_latin, pc.ascii_lower(pc.ascii_rtrim(words.dictionary, punctuation)), ""
    )
    word_token_ids = pc.binary_join_element_wise(
        _encode_deduplicated(stems, partial(_encode_stems, tokenizer)),
        _encode_deduplicated(
            pc.if_else(is_latin, suffixes, words.dictionary),
            partial(_encode_full_texts, tokenizer),
        ),
        b"",
    )
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        bounds = offsets[start : start + _TEXTS_PER_BATCH + 1]
        yield pc.binary_join(
            pa.ListArray.from_arrays(
                bounds - bounds[0],
                word_token_ids.take(words.indices[bounds[0] : bounds[-1]]),
            ),
            b"",
        )


def _encode_stems(tokenizer: Tokenizer, stems: pa.Array) -> Iterator[pa.Array]:
    """Encode Latin stems directly with the model, using a lookup table for normalisation and pre-tokenization."""
    normalise = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {
        ord(letter): pre_tokenize(normalise(letter))[0][0] for letter in _LATIN_LETTERS
    }
    tokenize = tokenizer.model.tokenize
    for start in range(0, len(stems), _WORDS_PER_BATCH):
        normalised = "\n".join(
            stems.slice(start, _WORDS_PER_BATCH).to_numpy(zero_copy_only=False)
        ).translate(char_map)
        yield _serialise_ids(
            [[token.id for token in tokenize(stem)] for stem in normalised.split("\n")]
        )


def _encode_deduplicated(
    values: pa.Array, encode: Callable[[pa.Array], Iterable[pa.Array]]
) -> pa.Array:
    distinct = values.dictionary_encode()
    return pa.concat_arrays(list(encode(distinct.dictionary))).take(distinct.indices)


def _serialise_ids(id_lists: list[list[int]]) -> pa.Array:
    offsets = (
        np.cumsum([0, *map(len, id_lists)], dtype=np.int32) * TOKEN_ID_DTYPE.itemsize
    )
    ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE)
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
