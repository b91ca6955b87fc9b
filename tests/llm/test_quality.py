from __future__ import annotations

from cohortscore.llm.quality import fit_quality_model, score_quality
from cohortscore.llm.queries import quality_scores
from cohortscore.sources.tables import load_table
from tests.llm.corpora import TextGenerator, to_multiset, documents, with_edge_case_rows

# Synthetic corruptions that produce low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!!! "),
    lambda text: text.replace(" ", " <|> "),
    lambda text: f"{text[:50]}\n" * 30,
)


def make_mixed_quality_texts(
    generator: TextGenerator, count: int
) -> list[tuple[str, bool]]:
    texts = [generator.sentences(generator.randint(3, 20)) for _ in range(count)]
    return [
        (TEXT_CORRUPTIONS[n % 12](text), False) if n % 12 < 3 else (text, True)
        for n, text in enumerate(texts)
    ]


def test_model_trained_without_labels_classifies_unseen_text(spark):
    generator = TextGenerator(2)
    train_rows = with_edge_case_rows(
        [text for text, _ in make_mixed_quality_texts(generator, 300)]
    )
    model = fit_quality_model(documents(spark, train_rows), training_texts=200)
    holdout = [
        *make_mixed_quality_texts(generator, 60),
        (generator.sentences(3000), True),
        (None, False),
        (" ", False),
    ]
    scored_df = score_quality(
        documents(spark, enumerate(text for text, _ in holdout)), model
    )
    assert to_multiset(scored_df.select("doc_id", "keep")) == to_multiset(
        enumerate(is_good for _, is_good in holdout)
    )

    train_scores = score_quality(documents(spark, train_rows), model).collect()
    assert to_multiset(row[:1] for row in train_scores) == to_multiset(
        row[:1] for row in train_rows
    ) and all(0 <= row.score <= 1 for row in train_scores)


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    predictions = (
        quality_scores(spark, data_dir)
        .join(load_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    keep_rate = predictions.groupby("quality")["keep"].mean()
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.1


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert score_quality(empty_df, fit_quality_model(empty_df)).collect() == []
