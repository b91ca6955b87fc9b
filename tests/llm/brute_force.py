"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

import numpy as np

Rows = Sequence[tuple[int | None, str | None]]


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def shingle_set(words: Sequence[str], width: int) -> set[tuple[str, ...]]:
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def _document_shingle_sets(rows: Rows, width: int) -> list[tuple[int | None, set]]:
    return [
        (
            doc_id,
            shingle_set(re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), width),
        )
        for doc_id, text in rows
    ]


def jaccard_links(rows: Rows, width: int, threshold_pct: int) -> list[tuple]:
    """Return ``(doc_id, n_links)`` for each row."""
    shingle_sets = [shingles for _, shingles in _document_shingle_sets(rows, width)]
    link_counts = Counter()
    for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= threshold_pct * (
            len(a) + len(b) - overlap
        ):
            link_counts.update([left, right])
    return [(doc_id, link_counts[index]) for index, (doc_id, _) in enumerate(rows)]


def jaccard_components(rows: Rows, width: int, threshold_pct: int) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id)`` for each row."""
    shingle_sets = _document_shingle_sets(rows, width)
    parent = {doc_id: doc_id for doc_id, _ in rows}

    def find_root(doc_id: int | None) -> int | None:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for (left, a), (right, b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            if 100 * (overlap := len(a & b)) >= threshold_pct * (
                len(a) + len(b) - overlap
            ):
                min_root, max_root = sorted([find_root(left), find_root(right)])
                parent[max_root] = min_root
    return [
        (doc_id, len(shingles), find_root(doc_id)) for doc_id, shingles in shingle_sets
    ]


def remove_repeated_spans(rows: Rows, min_length: int) -> list[tuple]:
    """Return ``(doc_id, n_bytes, removed spans, retained bytes)`` for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_span = {}
    for doc_id, data in sorted(
        (row for row in encoded if row[0] is not None), reverse=True
    ):
        min_doc_id_by_span.update(
            (data[start : start + min_length], doc_id)
            for start in range(len(data) - min_length + 1)
        )
    result = []
    for doc_id, data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and min_doc_id_by_span[data[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removal_mask.tolist().__getitem__
            )
            if is_removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        result.append(
            (
                doc_id,
                len(data),
                tuple((run[0], run[-1] + 1) for run in runs),
                retained_bytes,
            )
        )
    return result


def find_contained_items(
    docs: Rows, items: Rows, width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    """Return ``(doc_id, item_id, item_shingles, shared_shingles)`` for each pair meeting the containment threshold."""

    def to_shingles(text: str | None) -> set:
        return shingle_set(re.findall(r"[^\W_]+", (text or "").lower()), width)

    item_sets = [(item_id, to_shingles(text)) for item_id, text in set(items)]
    doc_sets = [(doc_id, to_shingles(text)) for doc_id, text in docs]
    pairs = (
        (doc_id, item_id, len(item), len(item & doc))
        for doc_id, doc in doc_sets
        for item_id, item in item_sets
        if item
    )
    return [pair for pair in pairs if 100 * pair[3] >= threshold_pct * pair[2]]


def find_license_mentions(text: str | None) -> tuple:
    """Return ``(n_words, match count, first start, last start, labels)`` for the phrases that name a licence."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    matches = [
        (start, label)
        for phrase, label in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_strict_pii(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character in "0123456789"]

    def passes_luhn(value: str) -> bool:
        doubled = (
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(number - 9 * (number > 9) for number in doubled) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def nearest(
    vectors: dict[int, Sequence[float]], query_ids: Sequence[int], k: int
) -> dict[int, list[tuple[float, int]]]:
    """Return the ``k`` nearest neighbours of each query as ``(distance, id)`` pairs, excluding the query itself."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    neighbours = defaultdict(list)
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - np.array(vectors[query_id], float), axis=1)
        neighbours[query_id] = sorted(
            pair for pair in zip(distances.tolist(), ids) if pair[1] != query_id
        )[:k]
    return neighbours
