"""Small test corpora. All prose is synthetic, generated from syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_df, get_physical_plan

SYLLABLES = {
    "en": "th ing er an wh st ed ly ou ea".split(),
    "de": "sch ung keit ei ü ach pf tz ge ver".split(),
    "fr": "eau oi é que ment è ille ç eux re".split(),
}

# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "score threshold row key lot digest node bucket word n ids length offset spans stratum kept "
    "verdict part vector count label toxic quality good both"
).split()

TOKENIZER_EDGE_CASE_CHARS = " \n\t\x00\x1c\x85\u00a0\u2003\u3000aeété01'sl.=😀—語"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "123 !?",
    "😀 \x00 \u2028 é",
    "same text",
    "same text",
]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang])`` tuples and add `CONFLICTING_COLUMNS`."""
    docs_df = create_df(spark, "doc_id long, text string, lang string", rows).coalesce(
        2
    )
    return docs_df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]))
    return [*rows, rows[3], (None, "no id")]


def create_labels_df(
    spark: SparkSession, label_column: str, rows: list[tuple]
) -> DataFrame:
    return create_df(spark, f"doc_id long, {label_column} int", rows)


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def has_native_plan(df: DataFrame) -> bool:
    return not any(
        node in get_physical_plan(df)
        for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
