"""Tests for PII detection and masking. All addresses, numbers, names and keys here are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortscore.llm.pii import find_pii, fit_pii_model, mask_pii
from cohortscore.llm.pii_rules import find_strict_spans, find_candidate_spans
from cohortscore.llm.queries import personal_data
from tests.llm.brute_force import find_strict_pii
from tests.llm.corpora import TextGenerator, to_multiset, documents, with_edge_case_rows

PII_FRAGMENTS = [
    *"a@.- +()1é",
    "00",
    "255",
    "256",
    "1.2.",
    "4111 1111 ",
    "1111 1111",
    "b.co",
]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    text_gen = TextGenerator(6)
    snippet_factories = [
        lambda: f"write to {text_gen.word()}@example.com",
        lambda: f"call ({text_gen.randint(200, 999)}) 555-{text_gen.randint(1000, 9999)}",
        lambda: f"\N{GLOWING STAR} +44 20 7946 0{text_gen.randint(100, 999)}",
        lambda: f'token = "{text_gen.randbytes(20).hex()}"',
        lambda: f"ask Dr. Maria {text_gen.word().capitalize()}",
        lambda: f"see the {text_gen.words(2).title()}",
        lambda: f"order {text_gen.randint(9 * 10**15, 10**16)}",
        lambda: f"version 300.{text_gen.randint(1, 99)}.0.1",
        lambda: "card 4111 1111 1111 1111 from 203.0.113.7",
    ]
    return with_edge_case_rows(
        [
            f"{text_gen.words(8)} {make_snippet()} {text_gen.words(8)}"
            for make_snippet in snippet_factories * 20
        ]
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_strict_rules_match_reference_regexes(text):
    assert list(find_strict_spans(text)) == find_strict_pii(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "+1", "a@", "Ab ", "a(", "a1-"])
def test_long_adversarial_input_avoids_catastrophic_backtracking(unit):
    text = unit * 100_000
    assert all(
        span.end <= len(text)
        for span in [*find_strict_spans(text), *find_candidate_spans(text)]
    )


def test_digest_and_output_include_all_strict_spans(spark, rows, tmp_path):
    def summarise_strict_spans(text: str | None) -> tuple:
        spans = find_strict_pii(text or "")
        counts = (
            sum(kind == target_kind for kind, *_ in spans)
            for target_kind in ("email", "ip", "card", "phone")
        )
        return (
            *counts,
            sha256(",".join("%s:%d:%d" % span for span in spans).encode()).hexdigest(),
        )

    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = personal_data(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        (doc_id, *summarise_strict_spans(text)) for doc_id, text in rows
    )
    reported_spans = {
        (row.doc_id, span) for row in actual for span in row.spans.split(",")
    }
    assert reported_spans >= {
        (doc_id, "%s:%d:%d" % span)
        for doc_id, text in rows
        for span in find_strict_pii(text or "")
    }


def test_classifier_masks_pii_missed_by_rules_without_false_positives(spark, rows):
    expected_by_input = {
        "please call (212) 555-0100 now": "please call [PHONE] now",
        'my token = "0123456789abcdef0123456789abcdef01234567"': 'my token = "[SECRET]"',
        "from Dr. Laura Quist, a@b.org": "from Dr. [NAME], [EMAIL]",
        "at 1.2.3.4@example.org today": "at [EMAIL] today",
        "version 300.7.0.1 of the Grand Tour": "version 300.7.0.1 of the Grand Tour",
        "order 9000000000000002": "order 9000000000000002",
        "": "",
        None: None,
    }
    docs_df = documents(spark, enumerate(expected_by_input))
    masked_df = mask_pii(docs_df, fit_pii_model(documents(spark, rows)))
    assert masked_df.columns == docs_df.columns
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == list(
        expected_by_input.values()
    )


def test_model_fit_on_empty_input_still_detects_strict_spans(spark):
    model = fit_pii_model(documents(spark, []))
    assert model.mask("a@b.org, Anna Quist") == "[EMAIL], Anna Quist"
    assert find_pii(documents(spark, []), model).collect() == []
