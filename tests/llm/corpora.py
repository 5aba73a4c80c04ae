"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from linepulse.sources.tables import create_small_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ru", "te", "sa", "no", "vi", "du", "pe"],
    "bb": ["zö", "sch", "ung", "ei", "ßer", "pf", "ach", "ü", "heit", "ge"],
    "cc": ["ción", "ñe", "llo", "que", "rr", "ado", "ez", "ja", "os", "í"],
}
# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = (
    "score predicted lang_pred row label shard block bucket starts ends kept data size count piece offset sequence_id "
    "turn draw others length_before pivot fingerprint dimensions rank `row.text`"
).split()
EDGE_CASE_TEXTS = [None, "", " \t\n ", "x", "\x00\x00", "😀 " * 40, "y" * 200_000]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of `rows` in up to three partitions, with extra columns to expose name collisions."""
    return (
        create_small_df(spark, rows, schema)
        .selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))
        .coalesce(3)
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def deduplicate_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Drop null IDs and keep the lexicographically greatest text per ID, like the operators that need unique IDs."""
    texts: dict[int, str] = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return dict(sorted(texts.items()))
