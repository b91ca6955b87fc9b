from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortscore.llm import shared_keys
from cohortscore.llm.tasks import chunk_by_bytes


@settings(deadline=None)
@given(st.lists(st.text(max_size=12)), st.integers(1, 30))
def test_chunks_are_bounded_and_preserve_all_texts_in_order(texts, max_bytes):
    chunks = [
        chunk.to_pylist()
        for chunk in chunk_by_bytes(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        chunk and len("".join(chunk[:-1]).encode()) < max_bytes for chunk in chunks
    )


@pytest.mark.parametrize("sizes", [[0], [8], [3, 5, 0, 8], [1, 27, 2]])
def test_buffer_preserves_all_entries_on_overflow(monkeypatch, sizes):
    monkeypatch.setattr(shared_keys, "_BUFFERED_ENTRIES", 8)
    input_batches = [
        (ids.astype(np.uint64), -ids, 2 * ids)
        for ids in np.split(np.arange(sum(sizes)), np.cumsum(sizes))
    ]
    output_batches = [
        list(zip(*(values.tolist() for values in entries)))
        for entries in shared_keys._buffer_entries(input_batches)
    ]
    assert sum(output_batches, []) == [(n, -n, 2 * n) for n in range(sum(sizes))]
    assert all(0 < len(batch) <= 8 for batch in output_batches)
