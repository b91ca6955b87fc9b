"""Detect short benchmark items inside long documents using only DataFrame functions.

Fixed-length MinHash sketches estimate Jaccard similarity, which is near zero for a sentence
inside a book. Containment search needs sketches that scale with set size:

1. Items are bucketed by shingle count. Each keeps its k smallest shingle hashes, where k slightly
   exceeds the number of missing shingles allowed for the largest item in the bucket.
2. Each document keeps all hashes up to the maximum sketch value of the buckets whose items are
   small enough to be contained in it, so its sketch grows with its size.
3. An item is a candidate if its missing sketch hashes do not exceed its missing-shingle limit. This
   produces no false negatives, and a single common phrase is not enough to make a candidate.
4. Candidates are verified by counting their shared shingles.

Shingles are compared by 64-bit hashes. Items and matches are broadcast only if their measured size
allows. Otherwise, skewed keys (widely leaked items or heavily duplicated documents) are salted across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import column
from cohortscore.llm.corpus import evaluate_once, stored, text_key, text_or_empty
from cohortscore.operators.joins import join_lookup

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Maximum size ratio between the largest and smallest items in a size bucket.
_PARTITION_RATIO = 1.5
_EXTRA_SKETCH_HASHES = 2
_MIN_HASH_VALUE = -(2**63)


@dataclass(frozen=True)
class ContainmentRule:
    """An item matches a document containing at least ``threshold`` of its distinct ``width``-word shingles.

    Words are lower-cased runs of letters and digits. A text shorter than ``width`` words is a single
    shingle, so such an item must match the whole document. A text without words matches nothing.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError("width must be positive and threshold within (0, 1]")

    def shingles(self, text: Column) -> Column:
        """Return the shingle hashes of a text, including duplicates."""

        def hash_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.width, F.lit(0))
            )
            hashes = F.transform(
                starts,
                lambda i: F.xxhash64(*(F.get(words, i + n) for n in range(self.width))),
            )
            return F.when(F.size(words) > 0, hashes).otherwise(F.array())

        return evaluate_once(
            F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0), hash_shingles
        )

    def may_lose(self, shingle_count: Column) -> Column:
        """Return the maximum number of missing shingles allowed for an item with ``shingle_count`` shingles."""
        missing_fraction = 1 - Fraction(self.threshold).limit_denominator(10**6)
        return F.floor(
            shingle_count.cast("long")
            * missing_fraction.numerator
            / missing_fraction.denominator
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document row and matching item in ``benchmark_df(item_id, text)``.

    The columns are ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment``.
    Null and empty texts match nothing. Null ids are passed through and duplicate documents are each
    reported, while benchmark items are deduplicated. The result is empty if either input is empty.
    """
    candidate_docs_df, matches_df = _find_contained_items(
        docs_df.select(column(id_col).alias("doc_id"), _text(text_col)),
        benchmark_df,
        rule,
    )
    return join_lookup(
        candidate_docs_df.drop("text"), matches_df, ["text_key"], superset=matches_df
    ).select(
        "doc_id",
        "item_id",
        F.col("size").cast("long").alias("item_shingles"),
        F.col("shared").alias("shared_shingles"),
        (F.col("shared") / F.col("size")).alias("containment"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs_df`` that ``find_contamination`` would report, leaving the rest unchanged."""
    _, matches_df = _find_contained_items(
        docs_df.select(_text(text_col)), benchmark_df, rule
    )
    keyed_df = docs_df.select(
        F.struct("*").alias("row"), text_key(text_or_empty(text_col)).alias("text_key")
    )
    return join_lookup(
        keyed_df, matches_df.select("text_key").distinct(), ["text_key"], "left_anti"
    ).select("row.*")


def _text(text_col: str) -> Column:
    return text_or_empty(text_col).alias("text")


def _find_contained_items(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: ContainmentRule
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate documents and the verified matches per distinct text, both keyed by ``text_key``."""
    docs_df = docs_df.withColumn("text_key", text_key(F.col("text")))
    items_df = _build_item_sketches(benchmark_df, rule)
    candidates_df = stored(_candidates(docs_df, items_df, rule), "benchmark-candidates")
    candidate_docs_df = join_lookup(
        docs_df, candidates_df.select("text_key").distinct(), ["text_key"], "left_semi"
    )
    candidate_docs_df = stored(candidate_docs_df, "benchmark-suspects")

    texts_df = candidate_docs_df.select("text_key", "text").distinct()
    doc_hashes_df = texts_df.select(
        "text_key",
        F.explode(F.array_distinct(rule.shingles(F.col("text")))).alias("hash"),
    )
    item_hashes_df = items_df.select("item", "item_id", "size", "hashes")
    candidate_hashes_df = join_lookup(
        candidates_df, item_hashes_df, ["item"], superset=item_hashes_df
    ).select(
        *candidates_df.columns, "item_id", "size", F.explode("hashes").alias("hash")
    )
    shared_hashes_df = candidate_hashes_df.join(
        doc_hashes_df, ["text_key", "hash"], "left_semi"
    )
    overlap_df = shared_hashes_df.groupBy("text_key", "item", "item_id", "size").agg(
        F.count("*").alias("shared")
    )
    matches_df = overlap_df.filter(
        F.col("size") - F.col("shared") <= rule.may_lose(F.col("size"))
    )
    return candidate_docs_df, stored(matches_df, "benchmark-matches")


def _build_item_sketches(benchmark_df: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Compute the sorted hashes, size bucket and bottom-k sketch of each distinct item."""
    hashes = F.sort_array(F.array_distinct(rule.shingles(F.col("text"))))
    items_df = (
        benchmark_df.select("item_id", _text("text"))
        .filter(F.col("text").rlike(WORD_PATTERN))
        .distinct()
    )
    hashed_df = items_df.select("item_id", hashes.alias("hashes")).withColumn(
        "size", F.size("hashes")
    )
    size_bucket = F.ceil(F.log(_PARTITION_RATIO, "size"))
    sketch_size = (
        rule.may_lose(F.ceil(F.pow(F.lit(_PARTITION_RATIO), size_bucket)))
        + _EXTRA_SKETCH_HASHES
    )
    sketch = F.slice("hashes", 1, sketch_size.cast("int"))
    sketch_columns = {
        "item": F.monotonically_increasing_id(),
        "partition": size_bucket,
        "sketch": sketch,
    }
    return stored(hashed_df.withColumns(sketch_columns), "benchmark-items")


def _candidates(
    docs_df: DataFrame, items_df: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return the candidate ``(text_key, item)`` pairs that pass the sketch overlap filter."""
    max_missing = rule.may_lose(F.col("size"))
    # Size buckets grow geometrically, so at most 54 rows are collected.
    bucket_stats = (
        items_df.groupBy("partition")
        .agg(F.min(F.col("size") - max_missing), F.max(F.array_max("sketch")))
        .collect()
    )

    def build_sketch(hashes: Column) -> Column:
        bucket_cutoffs = (
            F.when(F.size(hashes) >= min_shingles, F.lit(max_hash))
            for _, min_shingles, max_hash in bucket_stats
        )
        max_cutoff = F.array_max(F.array(F.lit(_MIN_HASH_VALUE), *bucket_cutoffs))
        return F.array_distinct(
            evaluate_once(
                max_cutoff, lambda cutoff: F.filter(hashes, lambda x: x <= cutoff)
            )
        )

    probes_df = docs_df.select(
        "text_key",
        F.explode(evaluate_once(rule.shingles(F.col("text")), build_sketch)).alias(
            "hash"
        ),
    )
    postings_df = items_df.select(
        "item",
        (F.size("sketch") - max_missing).alias("needed"),
        F.explode("sketch").alias("hash"),
    )
    overlap_df = (
        join_lookup(probes_df, postings_df, ["hash"])
        .distinct()
        .groupBy("text_key", "item", "needed")
        .count()
    )
    return overlap_df.filter(F.col("count") >= F.col("needed")).select(
        "text_key", "item"
    )
