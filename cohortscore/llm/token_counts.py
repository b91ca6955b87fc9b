"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. The Viterbi search
then tracks only two values per position, the best score and the token count on that path, so it
needs no backpointers or token lists. The job is a single scan with no shuffle.

Segmentation follows the unigram tokenizer rules: spaces become ``▁`` and one is prepended; ties
are broken in favour of the path whose last piece starts earlier; an out-of-vocabulary character
scores 10 below the lowest-scoring piece. Scores are summed in double precision, word by word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cohortscore.functions.values import column
from cohortscore.llm.corpus import text_or_empty
from cohortscore.llm.tasks import map_texts

SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_CACHED_WORDS = 2**19
_LONGEST_CACHED_WORD = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Without it, a run
    of unknown characters counts as one token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the text pieces of a SentencePiece model. The caller must apply its Unicode normalisation, if any."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)))


def count_tokens(
    docs: DataFrame,
    vocabulary: UnigramVocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, excluding start and end tokens.

    Null or empty text has zero tokens. Null ids and duplicate rows are passed through.
    """
    n_tokens = map_texts(
        text_or_empty(text_col), lambda: token_counter(vocabulary), "bigint"
    )
    return docs.select(column(id_col).alias("doc_id"), n_tokens.alias("n_tokens"))


def token_counter(vocabulary: UnigramVocabulary) -> Callable[[bytes], int]:
    """Build a function that counts the tokens in UTF-8 text."""
    viterbi_count = _build_viterbi_counter(vocabulary)
    cached_count = lru_cache(_CACHED_WORDS)(viterbi_count)
    # If no token can cross a word boundary, every path splits there and words can be counted independently.
    pieces = vocabulary.scores
    crosses_words = SPACE_MARK not in pieces or any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
    )
    word_pattern = re.compile(
        r"(?s).+" if crosses_words else f"{SPACE_MARK}++[^{SPACE_MARK}]*+"
    )

    def count(data: bytes) -> int:
        if not data:
            return 0
        words = word_pattern.findall(
            f" {data.decode(errors='replace')}".replace(" ", SPACE_MARK)
        )
        return sum(
            (
                cached_count(word)
                if len(word) <= _LONGEST_CACHED_WORD
                else viterbi_count(word)
            )
            for word in words
        )

    return count


def _build_viterbi_counter(vocabulary: UnigramVocabulary) -> Callable[[str], int]:
    scores = vocabulary.scores
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
    byte_fallback = vocabulary.byte_fallback
    automaton = ahocorasick.Automaton()
    for piece, score in scores.items():
        if len(piece) > 1:
            automaton.add_word(piece, (len(piece) - 1, score))
    automaton.make_automaton()
    sentinel = (-1, (0, 0.0))

    def viterbi_count(word: str) -> int:
        path_scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        matches = automaton.iter(word) if len(automaton) else iter(())
        end, (lookback, score) = next(matches, sentinel)
        for position, character in enumerate(word):
            best_score = path_scores[position] + scores.get(character, unknown_score)
            best_start = position
            while end == position:
                candidate_start = position - lookback
                candidate_score = path_scores[candidate_start] + score
                if candidate_score > best_score or (
                    candidate_score == best_score and candidate_start < best_start
                ):
                    best_score = candidate_score
                    best_start = candidate_start
                end, (lookback, score) = next(matches, sentinel)
            if best_start < position or character in scores:
                n_added, prev_is_unknown = 1, False
            else:
                n_added = (
                    len(character.encode())
                    if byte_fallback
                    else int(not prev_is_unknown)
                )
                prev_is_unknown = True
            path_scores.append(best_score)
            counts.append(counts[best_start] + n_added)
        return counts[-1]

    return viterbi_count
