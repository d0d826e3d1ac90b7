"""Ranked search against a version that scores every document.

All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from strandline.llm import lexical, queries
from tests.llm.made_up import prose, table


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in found]


def plain_search(docs, items, count: int = 10) -> list[tuple]:
    counts = {i: Counter(terms(t)) for i, t in docs}
    counts = {i: c for i, c in counts.items() if c}
    number, length = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 100 - 75 + (75 * c.total() * number) // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:count], 1)]
    return out


@pytest.mark.parametrize("block_items", [lexical.BLOCK_ITEMS, 4])
def test_search_equals_a_plain_version(spark, monkeypatch, tmp_path, block_items):
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(lexical, "SCORE_CELLS", 90)
    draw = random.Random(12)
    words = prose(draw, 60).split() + ["Ähre", "ähre", "漢字", "x2", "2"]
    docs = [(i, draw.choice([" ", "-", "\n"]).join(draw.choices(words, k=draw.randint(0, 25)))) for i in range(200)]
    docs += [(1000 - i, "Equal texts, equal SCORES") for i in range(30)] + [(2000 + i, "scores equal. texts? equal!") for i in range(5)]
    docs += [(3000, None), (3001, "..."), (3002, "equal " * 3_000)]
    items = [(i, " ".join(draw.choices(words, k=9))) for i in range(8)] + [(8, "equal scores"), (9, None), (10, "unheard of"), (11, "equal equal texts")]
    table(spark, [(i, t, "a") for i, t in docs]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = [tuple(r) for r in queries.ranked_documents(spark, str(tmp_path)).collect()]
    assert sorted(got) == plain_search(docs, items)


def test_search_odd_rows(spark, odd_rows, no_rows):
    items = spark.createDataFrame([(None, "id no"), (1, "")], "item_id long, text string")
    assert lexical.search(odd_rows, items).count() == 0
    assert lexical.search(no_rows, items).count() == lexical.search(odd_rows, items.limit(0)).count() == 0
    twice = table(spark, [(3, "same words", "a"), (3, "same words", "a"), (4, "others", "a")])
    assert [r["doc_id"] for r in lexical.search(twice, spark.createDataFrame([(None, "words")], "item_id long, text string")).collect()] == [3, 3]
