from __future__ import annotations

import pytest

from cohortscore.llm.licenses import STANDARD_TEMPLATES, LicenseTemplate, scan_licenses
from cohortscore.llm.queries import license_scan
from tests.event_log import run_with_event_log
from tests.llm.brute_force import find_license_mentions
from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    documents,
    uses_python_udf,
    with_edge_case_rows,
)


def collect_license_matches(spark, texts, **options) -> list[list]:
    return [
        row.matches
        for row in sorted(
            scan_licenses(documents(spark, enumerate(texts)), **options).collect()
        )
    ]


def test_license_mentions_match_brute_force(spark, tmp_path):
    text_gen = TextGenerator(1)
    fragments = [
        "UNDER the",
        "MIT-License",
        "apache license",
        "version 2",
        "cc",
        "CC BY",
        "nc",
        "ncé",
        "0",
        "\n",
        "\xa0",
    ]
    texts = [" ".join(text_gen.choices(fragments, k=60)) for _ in range(40)]
    rows = with_edge_case_rows(
        [*texts, "cc by nc " * 3000, f"{text_gen.words(100_000)} under the MIT license"]
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = license_scan(spark, str(tmp_path))
    actual = result_df.collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        (doc_id, *find_license_mentions(text)) for doc_id, text in rows
    )
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in actual
    )
    assert not uses_python_udf(result_df)


def test_each_standard_template_matches_its_own_text(spark):
    matches_per_doc = collect_license_matches(
        spark, [f"Some words. {template.text}." for template in STANDARD_TEMPLATES]
    )
    for index, (template, matches) in enumerate(
        zip(STANDARD_TEMPLATES, matches_per_doc)
    ):
        assert (index, template.label, 2, 1.0, True) in matches
        assert {match.label for match in matches} == {template.label}


def test_fuzzy_match_requires_key_phrases(spark):
    template = LicenseTemplate(
        "mine",
        "you may freely copy this quaint booklet but never sell it",
        ("never sell",),
    )
    texts = [
        template.text.replace("quaint", "odd"),
        template.text.replace("never", "also"),
    ]
    (fuzzy_match,), matches_without_key_phrase = collect_license_matches(
        spark, texts, templates=[template]
    )
    assert 0.4 < fuzzy_match.score < 1 and not fuzzy_match.exact
    assert matches_without_key_phrase == []


def test_every_character_is_a_delimiter_or_word_character(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [f"{char}a{char}b{char}" for char in characters[:256]] + [
        "x".join(characters),
        " ".join(characters),
    ]
    rows = with_edge_case_rows(texts)
    word_counts_df = scan_licenses(documents(spark, rows)).select("doc_id", "n_words")
    assert to_multiset(word_counts_df) == to_multiset(
        (doc_id, find_license_mentions(text)[0]) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("template", "same", "others"),
    [
        (
            LicenseTemplate("plain", "keep it"),
            "KEEP IT É",
            ["\N{KELVIN SIGN}eep it", "keep İt", "keep ıt"],
        ),
        (LicenseTemplate("accented", "École libre"), "ÉCOLE LIBRE", ["école libre"]),
        (
            LicenseTemplate("accented phrase", "keep it", ("É",)),
            "KEEP IT É",
            ["keep it é"],
        ),
    ],
)
def test_matching_is_case_insensitive_for_ascii_only(spark, template, same, others):
    matches, *other_matches = collect_license_matches(
        spark, [same, *others], templates=[template]
    )
    assert len(matches) == 1 and not any(other_matches)


def test_plan_for_ascii_templates_avoids_translate(spark, tmp_path):
    _, events = run_with_event_log(
        spark,
        tmp_path,
        lambda: scan_licenses(spark.range(3), id_col="id", text_col="id").collect(),
    )
    plans = "".join(
        event["physicalPlanDescription"]
        for event in events
        if event.get("description") == tmp_path.name
    )
    assert "split(" in plans and "translate(" not in plans


def test_text_column_is_scanned_once(spark, tmp_path):
    documents(spark, [(1, "All rights reserved")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (row,), events = run_with_event_log(
        spark, tmp_path, lambda: license_scan(spark, str(tmp_path)).collect()
    )
    plans = [
        event["physicalPlanDescription"]
        for event in events
        if event.get("description") == tmp_path.name
    ]
    assert (
        row.labels == "all-rights-reserved"
        and sum("text:string" in plan for plan in plans) == 1
    )


def test_out_of_vocabulary_words_count_towards_offsets_and_break_key_phrases(spark):
    template = LicenseTemplate(
        "mine",
        "you may freely copy this booklet but never sell it",
        ("never sell", "amen"),
    )
    texts = [
        f"kato - ruk {template.text}, amen",
        f"{template.text}, kato",
        f"{template.text.replace('sell', 'kato sell')}, amen",
        f"{template.text}, kato kato kato kato amen",
    ]
    assert collect_license_matches(spark, texts, templates=[template], min_score=0) == [
        [(0, "mine", 2, 1.0, True)],
        [],
        [],
        [],
    ]


def test_handles_empty_input_and_rejects_single_word_template(spark):
    assert collect_license_matches(spark, []) == []
    with pytest.raises(ValueError, match="two words"):
        LicenseTemplate("mit", "MIT")
