"""Token alignment against a plain version that looks at every pair.

All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandline.llm import alignment, queries
from strandline.llm.codes import file_encoder
from tests.llm.made_up import prose, table


def test_galloping_counts_smaller_values():
    draw = np.random.default_rng(2)
    for n, m in ((0, 9), (9, 0), (1, 1), (4, 900), (700, 2_000), (2_000, 30)):
        short, long = (np.unique(draw.integers(0, 5_000, k)) for k in (n, m))
        assert alignment.gallop(short, long).tolist() == [sum(x < y for x in long) for y in short]


def plain_alignment(text: str | None, a, b) -> tuple[list, list, list, str]:
    """Tokens, links and groups by comparing the bytes of all tokens."""
    if not text:
        return [], [], [], ""
    ids_a = a.encode_texts([" " + text])[0]
    ids_b = b.encode(text)
    spell_b = [bytes([int(n[1:-1], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i in ids_b for n in [b.id_to_piece(i)]]
    spell_a = [a.token_bytes[i] for i in ids_a]
    if not b"".join(spell_a) == b"".join(spell_b) == (" " + text).encode():
        return [], [], [], ""
    places = []
    for spelling in (spell_a, spell_b):
        ends = np.cumsum([len(x) for x in spelling]).tolist()
        places.append(list(zip([0, *ends], ends)))
    links = [(x, y) for x, (s, e) in zip(ids_a, places[0]) for y, (t, f) in zip(ids_b, places[1]) if s < f and t < e]
    common = sorted({e for _, e in places[0]} & {e for _, e in places[1]})
    groups = []
    for low, high in zip([0, *common], common):
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, at) if low <= s and e <= high) for ids, at in zip((ids_a, ids_b), places)))
    return ids_a, ids_b, links, ";".join(groups)


def test_alignment_equals_a_plain_version(spark, tokenizers, monkeypatch, tmp_path):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(alignment, "BLOCK_BYTES", 2_000)
    paths = [os.path.join(tokenizers, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = file_encoder(paths[0]), SentencePieceProcessor(model_file=paths[1])
    draw = random.Random(9)
    texts = [None, "", " ", "   ", "a▁b", "<|endoftext|></s>", "x" * 300, "nul\x00l", "word " * 2_000]
    texts += ["".join(draw.choices(["Ab", "é", " ", "  ", "\n", "'s", "12", "!?", "　", "漢字", "🙂", "the", " and"], k=draw.randint(1, 40))) for _ in range(60)]
    texts += [prose(draw, 30) for _ in range(40)]
    docs = table(spark, [(i, t, "a") for i, t in enumerate(texts)])
    want = [plain_alignment(t, a, b) for t in texts]
    counts = Counter(pair for w in want for pair in w[2])
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["id"]: r for r in alignment.align(docs, *paths).collect()}
    assert len(got) == len(texts)
    for i, (ids_a, ids_b, links, groups) in enumerate(want):
        row = got[i]
        assert row["groups"] == groups, repr(texts[i])
        assert (row["n_a"], row["n_b"], row["n_links"], row["n_groups"]) == (len(ids_a), len(ids_b), len(links), groups.count("|"))
        assert (row["count_sum"], row["n_best"]) == (sum(counts[x] for x in links), sum(counts[x] == most[x[1]] for x in links))
    hashed = queries.aligned_tokens(spark, str(tmp_path))
    want_hash = docs.sparkSession.createDataFrame([(i, g) for i, (*_, g) in enumerate(want)], "doc_id long, g string")
    assert hashed.join(want_hash, "doc_id").where(F.col("groups_sha256") == F.when(F.col("g") == "", "").otherwise(F.sha2("g", 256))).count() == len(texts)


@pytest.mark.parametrize("number", [0, 3])
def test_alignment_odd_rows(spark, tokenizers, number):
    paths = [os.path.join(tokenizers, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = [(None, "no id", "a"), (3, "same", None), (3, "same", None)][:number]
    got = alignment.align(table(spark, rows), *paths).collect()
    assert sorted(str(r["id"]) for r in got) == sorted(str(r[0]) for r in rows)
