"""Predefined corpus queries over a directory with the tables ``documents``, ``embeddings`` and ``benchmark``.

Each query applies one operator to a whole table and summarises its output as flat columns.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscore.llm.decontamination import find_contamination
from cohortscore.llm.jaccard import near_duplicate_groups
from cohortscore.llm.language import fit_language_model, identify_languages
from cohortscore.llm.licenses import LICENSE_NAME_TEMPLATES, scan_licenses
from cohortscore.llm.neighbours import nearest_neighbours
from cohortscore.llm.packing import pack_documents
from cohortscore.llm.partenum import JaccardSimilarity
from cohortscore.llm.pii import find_pii, fit_pii_model
from cohortscore.llm.quality import fit_quality_model, score_quality
from cohortscore.llm.repeats import remove_repeats
from cohortscore.llm.token_counts import UnigramVocabulary, count_tokens
from cohortscore.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerSpec
from cohortscore.sources.tables import load_table


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of exact licence name matches."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    name_matches = F.filter(
        "matches",
        lambda match: match["exact"]
        & (match["template"] < len(LICENSE_NAME_TEMPLATES)),
    )
    return scan_licenses(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and keep flag, using a model trained only on heuristics."""
    docs = load_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation over a 32,000-piece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        _get_tokenizer_path("piece_bpe_32k.model")
    )
    return count_tokens(load_table(spark, data_dir, "documents"), vocabulary)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, by Euclidean distance, of each embedding whose id is a multiple of 100."""
    vectors = load_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
    return neighbours.withColumnRenamed("distance", "score").orderBy("query_id", "rank")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document piece in the packed 2,048-token training sequences."""
    return piece_manifest(
        pack_documents(load_table(spark, data_dir, "documents"), word_tokenizer())
    ).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans matched by strict rules."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = load_table(spark, data_dir, "documents")
    strict_spans = F.filter("spans", lambda span: span["certain"])
    return find_pii(docs, fit_pii_model(docs)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.9 on three-word shingles."""
    return near_duplicate_groups(
        load_table(spark, data_dir, "documents"), JaccardSimilarity(width=3, percent=90)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remaining text."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five id folds is excluded from training and flagged ``held_out``."""
    docs = load_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    predictions = identify_languages(docs, fit_language_model(docs.filter(fold != 0)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def word_tokenizer() -> TokenizerSpec:
    """Load the lower-case word-level BPE tokenizer for training sequences, with id 1 as the document separator."""
    return TokenizerSpec.from_file(
        _get_tokenizer_path("word_bpe_49k.json"), end_id=1, word_level=True
    )


def piece_manifest(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the piece's token ``ids`` and their checksum."""
    ids = F.col("ids").substr(
        F.col("offset") * TOKEN_ID_DTYPE.itemsize + 1,
        F.col("length") * TOKEN_ID_DTYPE.itemsize,
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    checksum = F.crc32(ids).alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def _get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
