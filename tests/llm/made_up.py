"""Tables and texts made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, shard int, size string"
ODD = [(1, None, None, 0, "x"), (2, "", "a", 0, None), (None, "no id " * 30, "a", 0, "x"), (3, "  \n", None, None, "x"), (3, "  \n", None, None, "x")]


def table(spark, rows):
    """Rows with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, s, 0, "x") for i, t, s in rows], SCHEMA)


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdeilmnorstu", k=draw.randint(1, 8))) for _ in range(words))
