"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and ``sf_dir``
is the input table directory. All stages except the last preserve their input columns. ``run`` materializes
each stage's output in the shared directory, so executor loss recomputes only part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscore.llm.corpus import stored
from cohortscore.llm.decontamination import drop_contaminated
from cohortscore.llm.jaccard import drop_near_duplicates
from cohortscore.llm.language import fit_language_model, filter_by_language_score
from cohortscore.llm.packing import pack_documents
from cohortscore.llm.pii import fit_pii_model, mask_pii
from cohortscore.llm.queries import piece_manifest, word_tokenizer
from cohortscore.sources.tables import load_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the labelled languages."""
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Duplicate IDs are reduced to one row. Rows with a null ID cannot be clustered and are all kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item's five-word shingles. Null and empty texts are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. No rows are dropped."""
    return mask_pii(docs, fit_pii_model(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per segment of a 2,048-token sequence, with its ``ids``. Null text yields only the EOS token."""
    return piece_manifest(pack_documents(docs, word_tokenizer()))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
