from __future__ import annotations

from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortscore.llm.components import connected_components
from cohortscore.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    near_duplicate_groups,
)
from cohortscore.llm.partenum import JaccardSimilarity, signatures
from cohortscore.sources.tables import small_table
from tests.background import started
from tests.event_log import count_join_output_rows, run_with_event_log
from tests.llm.brute_force import jaccard_components, jaccard_links
from tests.llm.corpora import TextGenerator, to_multiset, documents, with_edge_case_rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build a sparse cluster with further variants, many duplicates, boilerplate, borderline pairs and a long pair."""
    text_gen = TextGenerator(8)
    base_text = text_gen.words(120)
    boilerplate = text_gen.words(12)
    long_text = text_gen.words(40_000)
    variants = [text_gen.edited(base_text, text_gen.randint(1, 9)) for _ in range(90)]
    texts = [
        *(text_gen.words(40) for _ in range(10)),
        *variants,
        *(text_gen.edited(text, 1) for text in variants[::2]),
    ]
    texts += [boilerplate, boilerplate.upper().replace(" ", "\t\n")] * 30 + [
        f"{boilerplate} {text_gen.words(n % 5)}" for n in range(20)
    ]
    texts += [
        " ".join(f"{letter}{n}" for n in range(length))
        for letter, length in zip("aabb", (12, 11, 11, 10))
    ]
    texts += [long_text, text_gen.edited(long_text, 300), "É x", "é x"]
    text_gen.shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.fixture(scope="module")
def crowd() -> list[tuple]:
    """Build a skewed corpus in which half of the documents are distinct near-duplicates of one text."""
    text_gen = TextGenerator(9)
    base_text = text_gen.words(100)
    return list(
        enumerate(
            text
            for n in range(150)
            for text in (f"{base_text} end{n}", text_gen.words(30))
        )
    )


@pytest.fixture(scope="module")
def loose_crowd() -> list[tuple]:
    """Build variants of one text that share many buckets, though only some pairs meet the similarity threshold."""
    text_gen = TextGenerator(10)
    base_text = text_gen.words(150)
    return list(
        enumerate(
            text_gen.edited(base_text, text_gen.randint(1, 8)) for _ in range(400)
        )
    )


@pytest.fixture(scope="module")
def outcomes(spark, spread_out, rows, crowd, loose_crowd, tmp_path_factory):
    def collect_groups_and_join_counts() -> tuple:
        log_dir = tmp_path_factory.mktemp("loose-crowd")
        docs_df = documents(spark, loose_crowd)
        groups, events = run_with_event_log(
            spark,
            log_dir,
            lambda: near_duplicate_groups(docs_df, block_shingles=12_000).collect(),
        )
        return groups, count_join_output_rows(events, log_dir.name)

    steps = {
        "loose crowd": collect_groups_and_join_counts,
        "crowd": lambda: near_duplicate_groups(
            documents(spread_out, crowd), block_shingles=400
        ),
        "whole blocks": lambda: near_duplicate_groups(
            documents(spark, rows), JaccardSimilarity(3, 90)
        ),
        "tiny blocks": lambda: near_duplicate_groups(
            documents(spread_out, rows), JaccardSimilarity(3, 90), block_shingles=400
        ),
        "dropped": lambda: drop_near_duplicates(documents(spark, rows)),
        "empty": lambda: near_duplicate_groups(documents(spark, [])),
        "links in whole blocks": lambda: count_links(documents(spark, rows)),
        "links in tiny blocks": lambda: count_links(
            documents(spread_out, rows), block_shingles=400
        ),
        "no links": lambda: count_links(documents(spark, [])),
    }
    with started(steps) as get_result:
        yield get_result


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from([30, 50, 80, 90, 99]),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_sets_at_threshold_share_required_signatures(
    overlap, threshold_pct, left_fraction, seed
):
    num_differences = overlap * (100 - threshold_pct) // threshold_pct
    similarity = JaccardSimilarity(percent=threshold_pct)
    hashes = np.random.default_rng(seed).integers(
        2**64, size=overlap + num_differences, dtype=np.uint64
    )
    num_left_only = round(left_fraction * num_differences)
    left = np.sort(hashes[: num_left_only + overlap])
    right = np.sort(hashes[num_left_only:])
    assert any(
        (signatures(left, a) == signatures(right, b)).sum()
        >= max(a.must_share, b.must_share)
        > 0
        for a in similarity.signings(len(left))
        for b in similarity.signings(len(right))
        if a.band_top == b.band_top
    )


@pytest.mark.parametrize("setup", ["whole blocks", "tiny blocks"])
def test_groups_match_brute_force(outcomes, rows, setup):
    assert to_multiset(outcomes(setup)) == to_multiset(jaccard_components(rows, 3, 90))


def test_high_fan_out_block_preserves_all_links(outcomes, crowd):
    assert to_multiset(outcomes("crowd")) == to_multiset(
        jaccard_components(crowd, 5, 80)
    )


def test_document_is_joined_once_per_tile_regardless_of_bucket_count(
    outcomes, loose_crowd
):
    groups, join_row_counts = outcomes("loose crowd")
    assert to_multiset(groups) == to_multiset(jaccard_components(loose_crowd, 5, 80))
    assert len(loose_crowd) <= join_row_counts["block"] <= 25 * len(loose_crowd)


def test_total_bucket_join_output_is_below_signature_count(outcomes):
    groups, join_row_counts = outcomes("loose crowd")
    num_signatures = sum(
        3 * scheme.parts
        for _, size, _ in groups
        for scheme in JaccardSimilarity().signings(size)
    )
    assert 0 < join_row_counts["bucket"] < num_signatures


@pytest.mark.parametrize("setup", ["links in whole blocks", "links in tiny blocks"])
def test_link_counts_match_brute_force(outcomes, rows, setup):
    assert to_multiset(outcomes(setup)) == to_multiset(jaccard_links(rows, 5, 80))


def test_deduplication_keeps_one_document_per_group(spark, outcomes, rows):
    representative_ids = {
        doc_id
        for doc_id, _, component_id in jaccard_components(rows, 5, 80)
        if doc_id == component_id
    }
    assert outcomes("dropped").columns == documents(spark, []).columns
    assert to_multiset(outcomes("dropped").select("doc_id")) == to_multiset(
        zip(representative_ids)
    )


def test_empty_input_returns_no_groups_or_links(outcomes):
    assert outcomes("empty").collect() == []
    assert outcomes("no links").collect() == []


def test_shuffled_chain_and_star_graph_form_two_components(spark):
    chain = TextGenerator(0).sample(range(24), 24)
    edges_df = small_table(
        spark,
        [*pairwise(chain), *((500, leaf) for leaf in range(100, 400)), (7, 7)],
        "a long, b long",
    )
    expected = [(node, 0) for node in range(1, 24)] + [
        (node, 100) for node in [*range(101, 400), 500]
    ]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)
