"""Small documents with everything that a corpus table may hold, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Columns whose names the operators use for themselves.
CLASHING = ("part", "key", "print", "node", "spans", "words", "start", "run", "places", "removed_by")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in CLASHING)


def frame(spark: SparkSession, rows: list[tuple[int | None, str | None]], lang: str | None = "en") -> DataFrame:
    """A documents table of (doc_id, text) rows, with clashing extra columns."""
    full = [(i, t, lang, "made-up", len(t or ""), *["x"] * len(CLASHING)) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA)


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def odd_rows(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Null and empty texts, ties, repeated rows, a long text, other scripts and white space of all kinds."""
    rng = random.Random(seed)
    base = sentence(rng, 120)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    return [
        (5, base), (9, base), (9, base), (3, near), (12, base.upper()),
        (1, None), (2, ""), (4, " \t\n\x0b\f\r "), (6, "one"), (7, "one two"),
        (8, "naïve Straße 東京   emoji 😀😀 é"), (10, sentence(rng, 30_000)),
        (11, "line\nline\n\nline \r\nlast"), (13, "a" * 5_000), (20, sentence(rng, 80)), (21, sentence(rng, 8)),
    ]
