"""Operators on texts against brute force, exact round trips and odd rows.

All texts and personal data here are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandline.llm import codes, mixing, neardup, repeats, sharding, surrogates, tokens, toxicity
from tests.llm.made_up import prose, table

def test_encoding_equals_one_pass_over_the_text(spark, tokenizers):
    import tiktoken

    ranks = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    whole = tiktoken.Encoding("whole", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=tokens.read_ranks(ranks), special_tokens={})
    draw = random.Random(5)
    texts = ["".join(draw.choices(["a", "Zé", " ", "  ", "\n", "'re", "'", "12", "!?", "　", "漢字", "\x1f"], k=draw.randint(0, 400))) for _ in range(60)]
    texts += ["x" * 900, " " * 700, "a b" + " " * 300 + "c", "<|endoftext|>"]
    docs = table(spark, [(i, t, "a") for i, t in enumerate(texts)])
    coded = tokens.encode(docs, ranks, chunk=100, overlap=20)
    got = {r["id"]: r for r in coded.withColumn("bytes", tokens.decode("ids", ranks)).collect()}
    for i, text in enumerate(texts):
        assert got[i]["ids"] == whole.encode_ordinary(text), repr(text)
        assert bytes(got[i]["bytes"]) == text.encode()


def test_encoding_odd_rows(odd_rows, no_rows, tokenizers):
    ranks = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    got = [(r["id"], len(r["ids"])) for r in tokens.encode(odd_rows, ranks).collect()]
    assert len(got) == 5 and (1, 0) in got and (2, 0) in got
    assert tokens.encode(no_rows, ranks).count() == 0


def test_codes_address_any_token():
    ids = np.random.default_rng(1).integers(0, 70_000, 3_000).astype(np.uint32)
    ids[:5] = [0, 255, 256, 65_535, 65_536]
    levels = codes.pack(ids)
    assert len(levels) == 3
    assert (codes.unpack(levels) == ids).all()
    assert all(codes.token_at(levels, i) == ids[i] for i in range(0, 3_000, 7))


def test_stored_ids_come_back_in_order(spark, odd_rows, no_rows, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    coder = Tokenizer.from_file(path)
    texts = {9: "Some words, and more.", 4: "", 7: "a  b\n\nc"}
    codes.write_codes(table(spark, [(i, t, "a") for i, t in texts.items()]), str(tmp_path / "codes"), path)
    start = 0
    for row in codes.read_codes(spark.read.parquet(str(tmp_path / "codes"))).orderBy("id").collect():
        ids = [*coder.encode(texts[row["id"]], add_special_tokens=False).ids, 0]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    for name, rows, number in (("odd", odd_rows, 5), ("none", no_rows, 0)):
        codes.write_codes(rows, str(tmp_path / name), path)
        assert codes.read_codes(spark.read.schema(codes.SEGMENT.replace("ID", "bigint")).parquet(str(tmp_path / name))).count() == number


def test_tagger_finds_toxic_words_of_held_out_texts():
    draw = random.Random(3)
    bad = ["grobian", "grobians", "scumbo"]

    def text(label: int) -> str:
        words = prose(draw, 60).split()
        for _ in range(3 * label):
            words.insert(draw.randrange(len(words)), draw.choice(bad))
        return " ".join(words)

    rows = [(text(i % 2), i % 2) for i in range(600)]
    field = toxicity.fit(rows[:400])
    tagger = toxicity.Tagger(field)
    for held, label in rows[400:]:
        score, spans = tagger.tag(held)
        assert (score >= 0.5) == bool(label)
        assert {held[a:b] for a, b in spans} <= set(bad)


def test_skipping_plain_tokens_changes_no_marginal():
    field = toxicity.Field(np.array([[0.4, -1.0], [0.2, 0.7]]), -1.5, {"bad$": 3.0})
    words = "a b bad c bad bad d e f g bad h".split()
    emit = np.zeros((1, len(words), 2))
    emit[0, :, 1] = [-1.5 + (3.0 if w == "bad" else 0) for w in words]
    states, _ = toxicity._chain(field.moves, emit)
    places = [i for i, w in enumerate(words) if w == "bad"]
    assert np.allclose(toxicity.Tagger(field).marginals(places, [3.0] * len(places), len(words)), states[0, places, 1])


def test_toxicity_odd_rows(spark, odd_rows, no_rows):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    field = toxicity.fit_labels(odd_rows, labels)
    assert [r["score"] < 0.5 for r in toxicity.score_documents(odd_rows, field).collect()] == [True] * 5
    assert toxicity.drop_toxic(odd_rows, field).columns == odd_rows.columns
    assert toxicity.score_documents(no_rows, toxicity.fit_labels(no_rows, labels)).count() == 0


def test_surrogates_keep_format_and_identity(spark):
    text = "Mail Ann.Lee@mail.example.com or ANN.LEE@MAIL.EXAMPLE.COM, +1 (555) 010-1234, 4111 1111 1111 1111; Mrs. Smith at 10.1.2.3, password=abc123def456"
    docs = table(spark, [(1, text, "a"), (2, text, "a"), (3, "Nothing here.", "b"), (4, "Frau Meier und Mr. Smith, г-жа Иванова", "b")])
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(docs, "key").collect()}
    assert got[1] == got[2] != text and got[3] == "Nothing here."
    for secret in ("Ann.Lee", "010-1234", "4111 1111 1111 1111", "Smith", "10.1.2.3", "abc123def456"):
        assert secret not in got[1]
    first, second = got[1].split()[1], got[1].split()[3].rstrip(",")
    assert first.lower() == second.lower() and first.endswith(".com") and second.isupper()
    card = [int(c) for c in got[1].split("; ")[0].split(", ")[-1] if c.isdigit()]
    assert len(card) == 16 and sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(card)) % 10 == 0
    assert got[4].startswith("Frau ") and "г-жа " in got[4] and got[4].endswith("ова") and "Иванова" not in got[4]


def test_surrogates_stay_distinct(spark):
    mentions = spark.range(400).select(F.concat(F.lit("Mr. N"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("mention"))
    phones = spark.range(300).select(F.format_string("555-%03d-%03d", F.col("id") % 20, F.col("id")).alias("mention"))
    for rows, number in ((mentions, 400), (phones, 300)):
        got = surrogates.assign(rows, "key").collect()
        new = {r["replacement"] for r in got}
        assert len(got) == len(new) == number and not new & {r["mention"] for r in got}


def test_formats_with_little_room_get_longer(spark):
    addresses = spark.range(60).select(F.concat_ws("@", F.floor(F.col("id") / 10).cast("string"), F.concat((F.col("id") % 10).cast("string"), F.lit(".com"))).alias("mention"))
    got = surrogates.assign(addresses, "key").collect()
    new = {r["replacement"] for r in got}
    assert len(got) == len(new) == 60 and not new & {r["mention"] for r in got}
    assert all(n.endswith(".com") and "@" in n for n in new)


def test_whole_entities_of_any_script_are_replaced(spark):
    token = "eyJhbGciOi.eyJzdWIiOi." + "Ab9_" * 90
    texts = ["Write to müller@firma.de or josé@mail.com.", f"token={token} end", "version 1.2.3.4 at 10.20.30.40", "Κ. Παπαδόπουλος, Mr. Smith, Mr. John Smith and Dr. John Smith"]
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(table(spark, [(i, t, "a") for i, t in enumerate(texts)]), "key").collect()}
    assert not any(x in got[0] for x in ("müller", "ller@", "firma", "josé", "jos", "@mail"))
    assert got[1].endswith(" end") and len(got[1]) == len(texts[1]) and "Ab9_" not in got[1] and "eyJ" not in got[1]
    assert got[2].startswith("version 1.2.3.4 at ") and "10.20.30.40" not in got[2]
    greek, *others = got[3].replace(" and ", ", ").split(", ")
    assert all("Ͱ" <= c <= "Ͽ" for c in greek.split()[1])
    assert len({x.split()[-1] for x in others}) == 1 and others[1].split()[1:] == others[2].split()[1:] and "Smith" not in got[3]


def test_surrogates_odd_rows(odd_rows, no_rows):
    assert sorted(map(str, surrogates.replace_entities(odd_rows, "key").collect())) == sorted(map(str, odd_rows.collect()))
    assert surrogates.replace_entities(no_rows, "key").count() == 0


def brute_force_repeats(texts: dict[int, bytes], length: int) -> dict[int, bytes]:
    seen, kept = set(), {}
    for i in sorted(texts):
        data, gone = texts[i], set()
        for a in range(len(data) - length + 1):
            if data[a : a + length] in seen:
                gone.update(range(a, a + length))
            seen.add(data[a : a + length])
        kept[i] = bytes(x for a, x in enumerate(data) if a not in gone)
    return kept


@pytest.mark.parametrize("most", [repeats.MOST_STRETCHES, 1])
def test_repeats_equal_brute_force(spark, most, monkeypatch):
    draw = random.Random(8)
    passage, line = prose(draw, 60), prose(draw, 12)
    texts = ["é" * 400, "ab " * 90, "short", passage]
    texts += [f"{prose(draw, draw.randint(0, 30))} {line}\n{draw.choice([passage, passage[40:], ''])}{prose(draw, 20)}" for _ in range(40)]
    texts += texts[5:9]
    docs = table(spark, [(i, t, "a") for i, t in enumerate(texts)])
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (repeats.LENGTH, most))
    got = {r["id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()}
    assert got == brute_force_repeats({i: t.encode() for i, t in enumerate(texts)}, 100)


def test_repeats_keep_unique_texts_of_repeated_ids(spark):
    draw = random.Random(21)
    known, unique, other = (prose(draw, 60) for _ in range(3))
    docs = table(spark, [(1, known, "a"), (5, known, "a"), (5, unique, "a"), (5, unique, "a"), (9, unique + other, "a")])
    got = sorted((r["id"], bytes(r["kept"]).decode()) for r in repeats.remove_repeats(docs).collect())
    assert got == sorted([(1, known), (5, ""), (5, unique), (5, unique), (9, other)])


def test_repeats_odd_rows(odd_rows, no_rows):
    got = repeats.remove_repeats(odd_rows).collect()
    assert len(got) == 5 and sum(r["n_removed"] for r in got) == 0
    assert repeats.remove_repeats(no_rows).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(4)
    bases = [prose(draw, 80).split() for _ in range(6)]
    rows = []
    for i in range(90):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2, 4, 9])):
            words[draw.randrange(80)] = prose(draw, 1)
        rows.append((i * 3, " ".join(words), "a"))
    sets = {i: set(zip(*(t.split()[k:] for k in range(3)))) for i, t, _ in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r["id"]: r["component_id"] for r in neardup.near_duplicates(table(spark, rows), 3, 85).collect()}
    assert got == group


def test_near_duplicates_odd_rows(odd_rows, no_rows):
    got = {(r["id"], r["n_shingles"], r["component_id"]) for r in neardup.near_duplicates(odd_rows).collect()}
    assert {(1, 0, 1), (2, 0, 2), (3, 0, 3)} <= got and len(got) == 4
    assert neardup.drop_near_duplicates(odd_rows).count() == 5
    assert neardup.near_duplicates(no_rows).count() == 0


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 50)
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(1, 40), draw.choice("aaaaabc")) for i in range(900)] + [(900, "w", None)]
    mixed = mixing.mix(table(spark, rows)).collect()
    assert len(mixed) == 901 and max(r["copies"] for r in mixed) <= 3
    total = sum(r["size"] for r in mixed)
    targets = {r["source"]: r["target"] for r in mixed}
    assert abs(sum(targets.values()) - total) < 1e-6 * total and targets[None] == 3
    for source, target in targets.items():
        assert abs(sum(r["size"] * r["copies"] for r in mixed if r["source"] == source) - target) <= 20
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix(table(spark, rows)).collect()))


def test_mix_odd_rows(odd_rows, no_rows):
    mixed = mixing.mix(odd_rows)
    assert mixed.count() == 5
    assert mixing.repeat_documents(odd_rows, mixed).columns == odd_rows.columns
    assert mixing.mix(no_rows).count() == 0


def test_shards_move_only_into_the_new_one(spark, odd_rows, no_rows):
    docs = table(spark, [(i, "x", "a") for i in range(4_000)])
    rows = sharding.shard_documents(docs, 24).collect()
    moved = [r for r in rows if r["shard"] != r["grown_shard"]]
    assert {r["grown_shard"] for r in moved} == {24} and 80 < len(moved) < 260
    for shard in range(24):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 100 < len(slots) < 240
    assert sharding.shard_documents(odd_rows, 24).count() == 5
    assert sharding.shard_documents(no_rows, 24).count() == 0
