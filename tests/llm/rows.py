"""Small tables for the tests; all texts, addresses and credentials are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, source string, start int, row long"


def table(spark, texts):
    """Documents of (doc_id, text) with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "made up", 7, 1) for i, t in texts], DOCS)


def sentence(rng: random.Random, size: int) -> str:
    return " ".join("".join(rng.choice("abcdeéñ") for _ in range(rng.randint(2, 7))) for _ in range(size))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, blank, repeated and very long rows."""
    long = sentence(random.Random(5), 30_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one two"), (5, "one two"), (5, "Another text of id five"),
            (None, "a text without id"), (6, long), (7, long), (8, "\U0001F600 İ K é\n\nx")]
