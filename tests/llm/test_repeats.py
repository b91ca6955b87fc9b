from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortscore.llm.repeats import remove_repeats
from cohortscore.llm.run_length_index import RunLengthIndex
from tests.background import started
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import TextGenerator, to_multiset, documents, with_edge_case_rows

STRINGS = st.lists(
    st.tuples(
        st.integers(0, 2), st.text("aab\0c", min_size=1, max_size=40).map(str.encode)
    ),
    min_size=1,
)


def pack_strings(strings: list[tuple[int, bytes]]) -> tuple[np.ndarray, ...]:
    sections, texts = zip(*strings)
    offsets = np.cumsum([0, *map(len, texts)])
    return (
        np.frombuffer(b"".join(texts), np.uint8),
        offsets[:-1],
        offsets[1:],
        np.array(sections),
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows with near and exact duplicates, a shared passage, 49- and 50-byte matches, and internal repeats."""
    generator = TextGenerator(9)
    base_text = generator.words(100, "south")
    passage = generator.words(25, "east")
    long_text = generator.words(25_000)
    repeated_text = generator.words(30)
    near_duplicates = [
        generator.edited(base_text, generator.randint(0, 8)) for _ in range(50)
    ]
    texts = [
        *near_duplicates,
        *(generator.edited(text, 2) for text in near_duplicates[::2]),
        *[base_text] * 20,
        long_text,
        generator.edited(long_text, 200),
    ]
    texts += [f"{generator.words(3)} {passage} {generator.words(3)}" for _ in range(80)]
    texts += [
        f"<{long_text[100:149]}>",
        f"[{long_text[300:350]}]",
        f"{repeated_text} {repeated_text}",
        "a" * 49,
        "a" * 50,
        "a" * 70_000,
        "ab" * 900,
    ]
    texts += ["é" * 24 + "xé", "é" * 24 + "xè"]
    generator.shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.fixture(scope="module")
def outcomes(spark, spread_out, rows):
    jobs = {
        "whole families": lambda: remove_repeats(documents(spark, rows)).collect(),
        "split families": lambda: remove_repeats(
            documents(spread_out, rows), index_bytes=4000
        ).collect(),
        "short strings": lambda: remove_repeats(
            documents(spark, rows), min_bytes=12
        ).collect(),
        "empty": lambda: remove_repeats(documents(spark, [])).collect(),
    }
    with started(jobs) as get_result:
        yield get_result


@settings(max_examples=200, deadline=None)
@given(STRINGS, STRINGS, st.integers(1, 20))
def test_matching_statistics_returns_longest_matches_within_section(
    indexed_strings, queries, max_length
):
    index, (data, *spans) = RunLengthIndex(
        *pack_strings(sorted(indexed_strings))
    ), pack_strings(queries)
    actual = np.full(len(data), -1)
    for positions, match_lengths in index.matching_statistics(
        data, *spans, cap=max_length
    ):
        actual[positions] = match_lengths

    def get_longest_match_length(section: int, text: bytes) -> int:
        candidates = [
            candidate
            for candidate_section, candidate in indexed_strings
            if candidate_section == section
        ]
        return sum(
            any(text[:n] in candidate for candidate in candidates)
            for n in range(1, len(text) + 1)
        )

    assert actual.tolist() == [
        get_longest_match_length(section, text[offset : offset + max_length])
        for section, text in queries
        for offset in range(len(text))
    ]


def test_duplicates_add_negligible_index_size():
    text = TextGenerator(0).words(200).encode()
    baseline_size, duplicated_size = (
        len(RunLengthIndex(*pack_strings([(0, text)] * copies)).keys)
        for copies in (1, 50)
    )
    assert duplicated_size <= baseline_size + 2 < len(text)


@pytest.mark.parametrize(
    "setup, length",
    [("whole families", 50), ("split families", 50), ("short strings", 12)],
)
def test_remove_repeats_matches_brute_force(outcomes, rows, setup, length):
    actual = (
        (doc_id, size, tuple(map(tuple, spans)), bytes(deduplicated))
        for doc_id, size, spans, deduplicated in outcomes(setup)
    )
    assert to_multiset(actual) == to_multiset(remove_repeated_spans(rows, length))


def test_empty_input_returns_no_rows(outcomes):
    assert outcomes("empty") == []
