"""Small test corpora. All text here, including any personal data, is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscore.sources.tables import small_table

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "ka ko ku ta to tu ska sko rik ruk val vol nen non".split(),
    "south": "ma me mi la le li cio cia ño ña bel bal ses sas".split(),
    "east": "ша ше ши жа же жи до да ром рам лин лан вы ву".split(),
}

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = "score label hash key row text_key version spans component_id size count goes ids _salt".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 34 !!",
    "a\x00b \N{GLOWING STAR} e\N{COMBINING ACUTE ACCENT} İ K",
]


class TextGenerator(random.Random):
    def word(self, language: str = "north") -> str:
        return "".join(self.choices(SYLLABLES[language], k=self.randint(1, 4)))

    def words(self, count: int, language: str = "north") -> str:
        return " ".join(self.word(language) for _ in range(count))

    def sentences(self, count: int, language: str = "north") -> str:
        return " ".join(
            f"{self.words(self.randint(5, 14), language).capitalize()}."
            for _ in range(count)
        )

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with random word substitutions, deletions and insertions."""
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.randrange(len(words) + 1)
            words[index : index + self.randint(0, 1)] = [self.word()] * self.randint(
                0, 1
            )
        return " ".join(words)


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Number the texts from 0 and append edge-case texts, a duplicate row, a duplicate id, a null id and min/max ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, texts[2]),
        (None, texts[0]),
        (-(2**63), texts[3]),
        (2**63 - 1, texts[3]),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from the rows and add ``CLASHING_COLUMNS``."""
    return small_table(spark, rows, schema).withColumns(
        {name: F.lit("mine") for name in CLASHING_COLUMNS}
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("Python", "InArrow", "InPandas"))
