"""Licence notice detection with a positional index of rare words, using only DataFrame functions.

The first pass computes the document frequency of each template word. The rarest words of each
template go into an inverted index of ``word -> (template, offset)``. In the second pass, every indexed
word in a document votes for its template's implied start position. A position with at least two votes
becomes a candidate, which is scored against the full template and must contain its key phrases.

Tokenization costs more than either pass, so it runs once and both passes read a materialised, masked
copy of each document (its ``outline``). The index size depends only on the templates and the index
is embedded in the query plan, so no text is ever shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import column, constant_array
from cohortscore.llm.corpus import evaluate_once, stored, text_or_empty

# A word is a run of digits, lower-case ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Word separators. Java regex uses a lookup table for individually listed characters, which is much faster than chained ranges.
_SEPARATOR_PATTERN = (
    "["
    + "".join(
        rf"\x{code:02X}" for code in range(128) if not re.match(WORD_PATTERN, chr(code))
    )
    + "]+"
)

# Maximum number of words a key phrase may extend beyond the template's expected span.
_MAX_WORD_DRIFT = 4
_MAX_INDEXED_WORDS = 8
_TEMPLATE_TYPE = (
    "array<struct<label: string, phrases: array<string>, weight: double,"
    " words: array<struct<word: string, offset: int, weight: double>>>>"
)


def _split_words(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


@dataclass(frozen=True)
class LicenseTemplate:
    """The reference text of a licence notice. If ``key_phrases`` is empty, the full text must match."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len(_split_words(self.text)) < 2:
            raise ValueError(f"a template needs at least two words: {self.text!r}")


# Phrases that explicitly name a licence.
LICENSE_NAME_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# The standard notices and opening sentences of common licences.
STANDARD_TEMPLATES = LICENSE_NAME_TEMPLATES + (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
        ("free of charge", "copy of this software"),
    ),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "gpl-2",
        "licensed under the GNU General Public License, version 2",
        ("GNU General", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3",
        "licensed under the GNU General Public License, version 3",
        ("GNU General", "version 3"),
    ),
    *(
        LicenseTemplate(
            label,
            f"under the terms of the GNU {name} Public License as published by the Free Software Foundation,"
            f" either version {version} of the License",
            (f"GNU {name} Public License", f"version {version}"),
        )
        for label, name, version in (
            ("gpl-2", "General", "2"),
            ("gpl-3", "General", "3"),
            ("lgpl-2.1", "Lesser General", "2.1"),
            ("lgpl-3", "Lesser General", "3"),
            ("agpl-3", "Affero General", "3"),
        )
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        ("with or without fee",),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "free and unencumbered software released into the public domain",
        ("unencumbered software",),
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_score: float = 0.4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``matches``, ordered by position, for each row.

    Each match has the ``template`` index, its ``label``, the implied ``start`` (a zero-based word offset),
    a ``score`` (the IDF-weighted fraction of template words found at their expected positions) and
    an ``exact`` flag. Every verbatim occurrence of a template is found, including overlapping ones.

    A null or empty text has no words and no matches. Null ids and duplicate rows are passed through.
    """
    masked_docs = stored(
        _mask_non_template_words(docs, id_col, text_col, templates), "license-outlines"
    )
    idf = _compute_idf(masked_docs, templates)
    index = _build_rare_word_index(templates, idf)
    compiled_templates = _typed_literal(
        [_compile_template(template, idf) for template in templates], _TEMPLATE_TYPE
    )

    def find_matches(words: Column) -> Column:
        scored_matches = F.transform(
            _candidates(words, index),
            lambda candidate: _verify_match(words, candidate, compiled_templates),
        )
        return F.filter(scored_matches, lambda match: match["score"] >= min_score)

    matches = evaluate_once(F.split("outline", " "), find_matches)
    return masked_docs.select(
        "doc_id", "n_words", F.inline(F.array(F.struct(matches.alias("matches"))))
    )


def _mask_non_template_words(
    docs: DataFrame, id_col: str, text_col: str, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the template words ``present`` and the masked text ``outline`` for each row.

    The masked text keeps template words in position and replaces every other word with a dash. It is
    empty if every template has a key-phrase word missing from the text, since no match is possible.
    """
    vocabulary = _build_vocabulary(templates)
    key_phrase_words = (
        _split_words(" ".join(template.key_phrases or (template.text,)))
        for template in templates
    )
    required_by_template = constant_array(key_phrase_words, "array<string>")

    def build_summary(words: Column, present_words: Column) -> Column:
        may_match = F.exists(
            required_by_template,
            lambda required: F.forall(
                required, lambda word: F.array_contains(present_words, word)
            ),
        )
        masked_text = F.array_join(
            F.transform(
                words, lambda word: F.when(word.isin(vocabulary), word).otherwise("-")
            ),
            " ",
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            present_words.alias("present"),
            F.when(may_match, masked_text).otherwise("").alias("outline"),
        )

    def summarise(words: Column) -> Column:
        return evaluate_once(
            F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary))),
            partial(build_summary, words),
        )

    return docs.select(
        column(id_col).alias("doc_id"),
        F.inline(
            F.array(evaluate_once(_tokenize_column(text_col, vocabulary), summarise))
        ),
    )


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> list[str]:
    texts = (
        text
        for template in templates
        for text in (template.text, *template.key_phrases)
    )
    return sorted({word for text in texts for word in _split_words(text)})


def _tokenize_column(text_col: str, vocabulary: Sequence[str]) -> Column:
    """Split a text column into words, normalised for ASCII case-insensitive matching against ``vocabulary``."""
    text = text_or_empty(text_col)
    if all(word.isascii() for word in vocabulary):
        # ``lower`` is much cheaper than ``translate``, and the Kelvin sign is the only non-ASCII letter it maps to plain ASCII.
        lowercased = F.lower(
            F.replace(
                text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}")
            )
        )
    else:
        lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowercased, _SEPARATOR_PATTERN), "")


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _compute_idf(
    masked_docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute each template word's IDF over the corpus, using an empty-string sentinel to count the documents."""
    words = masked_docs.select(F.explode(F.array_append("present", "")).alias("word"))
    doc_freqs = dict(words.groupBy("word").count().collect())
    return {
        word: math.log((doc_freqs.get("", 0) + 2) / (doc_freqs.get(word, 0) + 1))
        for word in _build_vocabulary(templates)
    }


def _build_rare_word_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        rarest_first = sorted(
            enumerate(_split_words(template.text)), key=lambda entry: -idf[entry[1]]
        )
        for offset, word in rarest_first[
            : min(_MAX_INDEXED_WORDS, max(2, 2 * len(rarest_first) // 3))
        ]:
            index[word].append({"template": template_id, "offset": offset})
    return index


def _compile_template(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words = _split_words(template.text)
    return {
        "label": template.label,
        "phrases": [
            f" {' '.join(_split_words(phrase))} "
            for phrase in template.key_phrases or (template.text,)
        ],
        "weight": sum(idf[word] for word in words),
        "words": [
            {"word": word, "offset": offset, "weight": idf[word]}
            for offset, word in enumerate(words)
        ],
    }


def _candidates(words: Column, index: Mapping[str, list[dict]]) -> Column:
    """Return the distinct ``(start, template)`` candidates supported by the postings of at least two words."""
    postings = _typed_literal(
        index, "map<string, array<struct<template: int, offset: int>>>"
    )

    def get_votes(position: Column) -> Column:
        return F.transform(
            postings[words[position]],
            lambda posting: F.struct(
                (position - posting["offset"]).alias("start"),
                posting["template"].alias("template"),
            ),
        )

    def find_repeated_votes(votes: Column) -> Column:
        return F.filter(
            votes,
            lambda vote, i: (vote == F.get(votes, i + 1))
            & ~vote.eqNullSafe(F.get(votes, i - 1)),
        )

    hit_positions = F.filter(
        F.sequence(F.lit(0), F.size(words)),
        lambda position: F.get(words, position).isin(list(index)),
    )
    return evaluate_once(
        F.sort_array(F.flatten(F.transform(hit_positions, get_votes))),
        find_repeated_votes,
    )


def _verify_match(
    words: Column, candidate: Column, compiled_templates: Column
) -> Column:
    """Return the scored match for a candidate, or null if a key phrase is missing from the surrounding passage."""
    template = compiled_templates[candidate["template"]]
    start = candidate["start"]
    passage_positions = F.sequence(
        start - _MAX_WORD_DRIFT, start + F.size(template["words"]) + _MAX_WORD_DRIFT - 1
    )
    passage = F.concat_ws(
        " ",
        F.lit(""),
        F.transform(passage_positions, lambda position: F.get(words, position)),
        F.lit(""),
    )
    missing_words = F.filter(
        template["words"],
        lambda expected: ~F.get(words, start + expected["offset"]).eqNullSafe(
            expected["word"]
        ),
    )
    missing_weight = F.aggregate(
        missing_words, F.lit(0.0), lambda acc, word: acc + word["weight"]
    )
    match = F.struct(
        candidate["template"].alias("template"),
        template["label"].alias("label"),
        start.cast("long").alias("start"),
        (1 - missing_weight / template["weight"]).alias("score"),
        (F.size(missing_words) == 0).alias("exact"),
    )
    return F.when(
        F.forall(template["phrases"], lambda phrase: F.contains(passage, phrase)), match
    )
