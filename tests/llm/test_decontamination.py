from __future__ import annotations

import pytest

from cohortscore.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.brute_force import find_contained_items
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    to_multiset,
    documents,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.fixture(scope="module")
def corpus() -> tuple[list, list]:
    text_gen = TextGenerator(2)
    items = [
        text_gen.words(length) for length in (5, 6, 9, 14, 14, 24, 40, 59, 130, 400)
    ]
    texts = [
        f"{text_gen.words(30)} {text_gen.edited(item, num_edits)} {text_gen.words(9)}"
        for item in items
        for num_edits in range(6)
    ]
    at_threshold, below_threshold = (
        " ".join(items[3].split()[:num_words]) for num_words in (12, 11)
    )
    texts += [
        at_threshold,
        below_threshold,
        items[4].upper().replace(" ", "!! "),
        f"{text_gen.words(60_000)} {items[1]}",
    ]
    return with_edge_case_rows(texts), [
        *enumerate([*items, *EDGE_CASE_TEXTS[:4]]),
        (0, items[0]),
        (None, items[2]),
    ]


def test_containment_matches_brute_force(spread_out, corpus):
    docs, items = corpus
    matches = find_contamination(
        documents(spread_out, docs), documents(spread_out, items, ITEM_SCHEMA)
    ).collect()
    assert to_multiset(row[:4] for row in matches) == to_multiset(
        find_contained_items(docs, items)
    )
    assert min(row.containment for row in matches) == 0.8


def test_finds_all_matches_with_skewed_items_and_duplicate_documents(spread_out):
    text_gen = TextGenerator(3)
    items = list(enumerate(text_gen.words(20) for _ in range(3)))
    contaminated_texts = [f"{text_gen.words(15)} {items[0][1]}" for _ in range(100)]
    docs = list(
        enumerate(
            [
                *contaminated_texts,
                *[f"{items[1][1]} {items[2][1]}"] * 100,
                *(text_gen.words(30) for _ in range(100)),
            ]
        )
    )
    matches = find_contamination(
        documents(spread_out, docs), documents(spread_out, items, ITEM_SCHEMA)
    ).collect()
    assert len(matches) == 300 and to_multiset(
        row[:4] for row in matches
    ) == to_multiset(find_contained_items(docs, items))


def test_drops_only_contaminated_rows(spark, corpus):
    docs, items = corpus
    docs_df = documents(spark, docs)
    clean_df = drop_contaminated(
        docs_df,
        documents(spark, items, ITEM_SCHEMA),
        ContainmentRule(width=3, threshold=0.5),
    )
    contaminated_indices = {
        i
        for i, *_ in find_contained_items(
            list(enumerate(text for _, text in docs)), items, 3, 50
        )
    }
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row for i, row in enumerate(docs) if i not in contaminated_indices
    )


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a b c d e")]), ([(1, "a b c d e")], [])]
)
def test_empty_input_returns_no_matches(spark, docs, items):
    assert (
        find_contamination(
            documents(spark, docs), documents(spark, items, ITEM_SCHEMA)
        ).collect()
        == []
    )
