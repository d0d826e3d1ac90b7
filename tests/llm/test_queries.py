"""The corpus queries over a small data folder, column by column against plain
Python, and the pipeline that chains five operators.

All texts, labels and vectors here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from strandline.llm import queries, tokens
from tests.llm.made_up import prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> dict[int, str | None]:
    draw = random.Random(12)
    texts = {i: prose(draw, draw.randint(5, 120)) for i in range(10, 70)}
    for i in range(30, 50):  # one word marks the toxic ones
        texts[i] += " vilefoul " + prose(draw, 5) + " vilefoul"
    long = prose(draw, 9_000)
    texts |= {1: None, 2: "", 3: " \n", 4: "two words", 5: "two words", 70: texts[12], 71: texts[13] + " end", 72: long, 73: long[:20_000] + " été 漢字"}
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", [None, "b", "a", "c"][i % 4], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int("vilefoul" in texts[i])) for i in range(10, 70)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_token_round_trip(spark, folder, texts, tokenizers):
    import tiktoken

    ranks = tokens.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(queries.token_round_trip(spark, folder))
    for i, text in texts.items():
        ids = whole.encode_ordinary(text or "")
        assert got[i][1:] == (len(ids), sha256(",".join(map(str, ids)).encode()), sha256((text or "").encode()))


def test_stored_token_ids(spark, folder, texts, tokenizers):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    got, start = by_id(queries.stored_token_ids(spark, folder)), 0
    for i in sorted(texts):
        ids = array("I", [*whole.encode(texts[i] or "", add_special_tokens=False).ids, 0])
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_toxicity_scores(spark, folder, texts):
    got = by_id(queries.toxicity_scores(spark, folder))
    assert set(got) == set(texts)
    for i, r in got.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) == ("vilefoul" in (texts[i] or ""))


def test_repeats_removed(spark, folder, texts):
    got, seen = by_id(queries.repeats_removed(spark, folder)), set()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        assert got[i][1:5] == (len(data), int(gone.sum()), spans, sha256(kept))


def test_near_duplicate_documents(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = WORDS.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    component = {}
    for i in sorted(sets):  # no group here needs more than one link
        links = [j for j in component if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
        component[i] = component[links[0]] if links else i
    got = by_id(queries.near_duplicate_documents(spark, folder))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (len(sets[i]), c, c == i) for i, c in component.items()}
    assert (component[5], component[70]) == (4, 12)


def test_source_mixture(spark, folder, texts):
    got = by_id(queries.source_mixture(spark, folder))
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for i, text in texts.items():
        r = got[i]
        assert r["size"] == len(WORDS.findall(text or "")) and r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    want, open_, left = {}, dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), float(sum(sizes.values()))
    while True:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in share if share[s] > 3 * sizes[s]]
        if not full:
            break
        for s in full:
            want[s] = 3.0 * sizes[s]
            left -= want[s]
            del open_[s]
    want |= share
    assert target == pytest.approx(want)
    assert {r["source"]: r["source_size"] for r in got.values()} == sizes
    longest = max(len(WORDS.findall(t or "")) for t in texts.values())
    assert all(abs(taken[s] - want[s]) <= longest for s in want)
    assert by_id(queries.source_mixture(spark, folder)) == got


def test_document_shards(spark, folder, texts):
    got, slots = by_id(queries.document_shards(spark, folder)), defaultdict(list)
    for i, text in texts.items():
        r, data = got[i], (text or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 8, zlib.crc32(data), "key")
        assert 0 <= r["shard"] < 24 and r["grown_shard"] in (r["shard"], 24)
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_private_data_replaced_keeps_clean_documents(spark, folder, texts):
    got = by_id(queries.private_data_replaced(spark, folder))
    assert {i: r["text"] for i, r in got.items()} == texts


def test_vector_searches(spark, tmp_path):
    draw = np.random.default_rng(4)
    vectors = {i: draw.normal(size=8).astype(np.float32) for i in range(301)}
    vectors[7], vectors[8] = vectors[100].copy(), vectors[100].copy()  # ties
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(400, None), (500, [float("nan")] * 8), (600, [0.0] * 8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")

    near = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in queries.nearest_vectors(spark, str(tmp_path)).collect()}
    want = {}
    for q in (0, 100, 200, 300):
        away = sorted((float(np.linalg.norm(vectors[q].astype(float) - v.astype(float))), i) for i, v in vectors.items() if i != q)
        want |= {(q, k): (i, d) for k, (d, i) in enumerate(away[:10], 1)}
    assert set(near) == set(want)
    assert sum(near[k][0] == want[k][0] for k in want) >= 0.9 * len(want)
    assert [near[100, k] for k in (1, 2)] == [(7, 0.0), (8, 0.0)]

    whole = {i: np.floor(256 * v.astype(float)).astype(int) for i, v in vectors.items()} | {600: np.zeros(8, int)}
    best = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in queries.best_inner_products(spark, str(tmp_path)).collect()}
    want = {}
    for q in [i for i in whole if i % 50 == 0]:
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        want |= {(q, k): (i, -s) for k, (s, i) in enumerate(scores[:5], 1)}
    assert best == want


def test_pipeline(spark, folder, texts, tokenizers):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, folder)
    assert clean.columns == docs.columns
    assert set(by_id(clean)) == {i for i, t in texts.items() if "vilefoul" not in (t or "")}
    single = stages["near_duplicates"](spark, clean, folder)
    assert single.columns == docs.columns
    assert set(by_id(clean)) - set(by_id(single)) >= {70}
    assert {1, 2, 3, 12, 13, 72} <= set(by_id(single))
    coded = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in coded} <= set(by_id(single)) and any(r["doc_id"] == 72 for r in coded)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
