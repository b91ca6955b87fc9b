"""Pack tokenised documents into training sequences using online, bounded-space best-fit bin packing.

Each input partition is tokenised and packed locally. It keeps a fixed number of open windows and
assigns each document to the one that fits best. When none has enough capacity, the fullest is emitted.
Only the windows that are still open at the end are shuffled: those of adjacent partitions are merged
with the same algorithm, level by level, until one group remains.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import column
from cohortscore.llm.corpus import stored, text_or_empty
from cohortscore.llm.tasks import Batches, iter_values, map_batches, map_groups
from cohortscore.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerSpec

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_WINDOW_SCHEMA = (
    f"ids binary, pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>,"
    " origin bigint, is_open boolean"
)
_WINDOWS_PER_BATCH = 512
_LEVEL_SHIFT = 58


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and space limits for packing.

    A window with more than ``max_padding`` unused token slots is filled with a prefix of the document
    that did not fit before it is emitted. Set it to ``length`` to split only overlong documents.
    Each merge task holds the open windows of ``merge_fan_in`` partitions.
    """

    length: int = 2048
    open_windows: int = 64
    max_padding: int = 8
    merge_fan_in: int = 8

    def __post_init__(self) -> None:
        if (
            self.length < 1
            or self.open_windows < 1
            or self.max_padding < 0
            or self.merge_fan_in < 2
        ):
            raise ValueError(f"cannot pack with {self}")


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerSpec,
    packing: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per packed sequence: a unique ``sequence_id``, unpadded token ``ids`` as bytes, and ``pieces``.

    Each piece maps ``length`` tokens from position ``start`` of document ``doc_id``, which has
    ``doc_tokens`` tokens in total, to ``offset`` in the sequence. Every token belongs to exactly one
    piece, and at most one sequence needs more than ``max_padding`` tokens of padding. Null or empty
    text produces only the end token. Rows with null or duplicate ids are packed like any other, and
    empty input produces no sequences.
    """

    def pack_partition(batches: Batches) -> Batches:
        encode = tokenizer.encoder()
        documents = (
            _Piece(
                doc_id,
                0,
                len(ids) // TOKEN_ID_DTYPE.itemsize,
                memoryview(ids).cast("I"),
            )
            for batch in batches
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"]))
        )
        return _pack_pieces(
            documents, packing, TaskContext.get().partitionId(), is_last=False
        )

    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    levels = [
        _assign_sequence_ids(map_batches(texts, pack_partition, _WINDOW_SCHEMA), 0)
    ]
    while (
        max_origin := levels[-1].filter("is_open").agg(F.max("origin")).first()[0]
    ) is not None:
        open_windows = (
            levels[-1]
            .filter("is_open")
            .withColumn("origin", F.floor(F.col("origin") / packing.merge_fan_in))
        )
        merge = partial(_merge_open_windows, packing, max_origin < packing.merge_fan_in)
        levels.append(
            _assign_sequence_ids(
                map_groups(
                    open_windows, ["origin"], merge, _WINDOW_SCHEMA, ["sequence_id"]
                ),
                len(levels),
            )
        )
    return (
        reduce(DataFrame.union, levels)
        .filter(~F.col("is_open"))
        .select("sequence_id", "ids", "pieces")
    )


def _assign_sequence_ids(windows: DataFrame, level: int) -> DataFrame:
    sequence_id = F.monotonically_increasing_id() + (level << _LEVEL_SHIFT)
    return stored(windows.withColumn("sequence_id", sequence_id), "sequences")


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def take(self, piece: _Piece) -> _Piece | None:
        """Append as much of the piece as fits and return the remainder, if any."""
        head, remainder = (
            piece.cut(self.room) if len(piece.ids) > self.room else (piece, None)
        )
        self.pieces.append(head)
        self.room -= len(head.ids)
        return remainder


class _OpenWindows:
    """A task's open windows, sorted by ascending remaining capacity."""

    def __init__(self, packing: PackingConfig) -> None:
        self.packing = packing
        self.windows: list[_Window] = []

    def place(self, piece: _Piece | None, most_open: int) -> Iterator[_Window]:
        """Place a piece using best fit and yield any windows closed as a result."""
        while piece is not None:
            best_fit_idx = bisect_left(
                self.windows, len(piece.ids), key=attrgetter("room")
            )
            if best_fit_idx < len(self.windows):
                window = self.windows.pop(best_fit_idx)
            elif len(self.windows) < most_open or len(piece.ids) >= self.packing.length:
                window = _Window(self.packing.length)
            elif (window := self.windows.pop(0)).room <= self.packing.max_padding:
                yield window
                continue
            piece = window.take(piece)
            if window.room:
                insort(self.windows, window, key=attrgetter("room"))
            else:
                yield window

    def drain(self) -> Iterator[_Window]:
        """Flush all windows, repacking the emptiest into the others until one remains."""
        while len(self.windows) > 1:
            for piece in self.windows.pop().pieces:
                yield from self.place(piece, most_open=1)
        while self.windows:
            yield self.windows.pop()


def _pack_pieces(
    pieces: Iterable[_Piece], packing: PackingConfig, origin: int, is_last: bool
) -> Batches:
    state = _OpenWindows(packing)
    closed_windows = (
        window
        for piece in pieces
        for window in state.place(piece, packing.open_windows)
    )
    yield from _windows_to_batches(closed_windows, origin, is_open=False)
    yield from _windows_to_batches(
        state.drain() if is_last else state.windows, origin, is_open=not is_last
    )


def _merge_open_windows(
    packing: PackingConfig, is_last: bool, key: tuple, batches: Batches
) -> Batches:
    pieces = (
        _Piece(
            doc_id,
            start,
            doc_tokens,
            memoryview(ids).cast("I")[offset : offset + length],
        )
        for batch in batches
        for ids, piece_metadata in zip(
            iter_values(batch["ids"]), iter_values(batch["pieces"])
        )
        for doc_id, start, length, doc_tokens, offset in map(
            dict.values, piece_metadata
        )
    )
    return _pack_pieces(pieces, packing, key[0], is_last)


def _windows_to_batches(
    windows: Iterable[_Window], origin: int, is_open: bool
) -> Batches:
    for batch in batched(windows, _WINDOWS_PER_BATCH):
        yield pa.record_batch(
            {
                "ids": pa.array(
                    [
                        b"".join(piece.ids for piece in window.pieces)
                        for window in batch
                    ],
                    pa.binary(),
                ),
                "pieces": pa.array(
                    [list(_iter_piece_metadata(window)) for window in batch],
                    _PIECES_TYPE,
                ),
                "origin": pa.repeat(origin, len(batch)),
                "is_open": pa.repeat(is_open, len(batch)),
            }
        )


def _iter_piece_metadata(window: _Window) -> Iterator[tuple]:
    offset = 0
    for piece in window.pieces:
        yield piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset
        offset += len(piece.ids)
