"""Builders for small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": ("sk", "ol", "fj", "ar", "ny", "gg", "ut", "vi"),
    "south": ("ma", "ló", "ri", "ña", "pe", "zo", "cu", "de"),
    "east": ("шо", "ка", "ли", "ну", "ве", "др", "ся", "то"),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id row doc tie range number position count first copy values member keeper salt content "
    "identity sender fingerprint label hash pool start ids leaks score spans shard slot n_tokens"
).split()

Doc = tuple[int | None, str | None]


def prose(seed: int, words: int = 60, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def edge_case_docs() -> list[Doc]:
    """Return docs with nulls, empty and huge texts, unusual Unicode, and duplicate ids and rows."""
    return [
        (1, prose(1)),
        (1, prose(1)),
        (2, prose(1).upper()),
        (3, None),
        (4, ""),
        (5, " \t\r\n"),
        (None, prose(2)),
        (None, prose(2)),
        (None, None),
        (6, prose(3)),
        (6, prose(4)),
        (-7, prose(5, 120_000)),
        (8, "a" * 70_001),
        (9, "İstanbul ΟΔΟΣ Straße e\u0301 \U0001f600 \x00 漢字\u00a0x\u2003y\x85z"),
        (2**62, "12345 !!! 678"),
    ]


def table(spark: SparkSession, docs: list[Doc], num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    df = spark.createDataFrame(docs, "doc_id long, text string").coalesce(
        num_partitions
    )
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, using a null-safe sort."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
