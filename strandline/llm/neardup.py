"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles.  Each register of its sketch holds
the smallest of exponentially distributed values, one per shingle, on a
logarithmic scale: registers of two sets merge by their maximum, and two sets
agree in a register about as often as they have shingles in common.

Documents that agree in all registers of a band become candidates.  Candidates
that hang together form clusters, which are compared in blocks: the joint
likelihood of two sketches rules most pairs out, and full sets confirm the rest.
Each block passes on only as many links as hold its documents together, so the
output stays small however many copies there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.components import components
from strandline.llm.pieces import distinct, sums, take_lists
from strandline.session import shared_dir

WORD = re.compile(r"[^ \t-\r]+")
LOWER = {i: i + 32 for i in range(65, 91)}
#: 24 bands of 5 registers miss a pair of similarity 0.85 once in a million
#: times, and one of 0.8 once in ten thousand times.
BANDS, BAND_ROWS = 24, 5
REGISTERS = BANDS * BAND_ROWS
#: The base of the scale.  It is fine enough for registers to agree by chance
#: in less than one of a thousand cases.
BASE = 1.001
#: Twice the log-likelihood by which a similarity may fall behind the best one.
LIKELY = 36.0
#: Shingles of the documents in a block.
BLOCK_SHINGLES = 1_500_000
KEPT_WORDS = 500_000


@lru_cache(maxsize=1)
def _factors() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20_210_101).integers(1, 2**32, (2, REGISTERS), np.uint32)
    return draw[0] | np.uint32(1), draw[1]


class Shingler:
    """Sets of 64-bit shingle hashes; keeps the hashes of words it has met."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        found = WORD.findall((text or "").translate(LOWER))
        known = self.known
        if len(known) > KEPT_WORDS:
            known.clear()
        for word in set(found).difference(known):
            known[word] = int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little")
        hashes = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
        span = min(self.words, len(hashes))
        if not span:
            return hashes
        joined = np.zeros(len(hashes) - span + 1, np.uint64)
        for i in range(span):
            joined = (joined ^ hashes[i : i + len(joined)]) * np.uint64(0x9E3779B97F4A7C15)
            joined ^= joined >> np.uint64(29)
        return distinct(joined * np.uint64(0xBF58476D1CE4E5B9))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set that isn't empty."""
    factor, offset = _factors()
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(hashes), 1024):
        mixed = hashes[start : start + 1024, None] * factor + offset
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        np.minimum(low, mixed.min(0), out=low)
    spaced = -np.log1p(-(low + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(spaced) / np.log(BASE)), 0, 65_535).astype(np.uint16)


def likely(registers: np.ndarray, sizes: np.ndarray, similarity: float, some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which pairs of ``some`` sets with ``others`` may reach ``similarity``, by
    the joint likelihood of their registers and set sizes."""
    a, b = registers[some, None], registers[others][None]
    more = (a > b).sum(2, dtype=np.int16).astype(np.float32)
    less = (a < b).sum(2, dtype=np.int16).astype(np.float32)
    same = REGISTERS - more - less
    share = (sizes[some, None] / (sizes[some, None] + sizes[others][None])).astype(np.float32)

    def fit(j: float) -> np.ndarray:
        only_a, only_b = share - (1 - share) * j, (1 - share) - share * j
        return more * np.log(np.maximum(only_a, 1e-4)) + less * np.log(np.maximum(only_b, 1e-4)) + same * np.log(j)

    best = fit(0.02)
    for j in (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8):
        np.maximum(best, fit(j), out=best)
    enough = np.minimum(share, 1 - share) * (1 + 1e-6) >= similarity * np.maximum(share, 1 - share)
    return enough & (2 * (best - fit(similarity)) <= LIKELY)


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the sets of a block into the same components as all
    pairs with 100 * intersection >= percent * union would.

    A set that is reached is only compared with those not reached yet.  Near
    copies are reached from the first of them, so memory and time grow with
    their number and not with its square.
    """
    sizes = np.array([len(x) for x in sets])
    registers = np.stack([sketch(x) for x in sets])
    _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marked, fresh = np.zeros(int(shingles.max(initial=-1)) + 1, bool), np.ones(len(sets), bool)
    out = []
    for first in range(len(sets)):
        if not fresh[first]:
            continue
        fresh[first], front = False, [first]
        while front and fresh.any():
            rest = np.flatnonzero(fresh)
            step = max(1, 4_000_000 // (len(rest) * REGISTERS))
            reached, front = front[:step], front[step:]
            for at, maybe in zip(reached, likely(registers, sizes, percent / 100, np.array(reached), rest)):
                near = rest[maybe & fresh[rest]]
                if not len(near):
                    continue
                own = shingles[ends[at] - sizes[at] : ends[at]]
                marked[own] = True
                common = sums(marked[take_lists(shingles, sizes, near)], np.concatenate([[0], np.cumsum(sizes[near])]))
                marked[own] = False
                new = near[100 * common >= percent * (sizes[at] + sizes[near] - common)].tolist()
                fresh[new] = False
                front += new
                out += [(at, x) for x in new]
    return out


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles have at
    least ``percent`` hundredths of their union in common; a text with fewer
    words is one shingle.  Words are runs without ASCII white space, with A to
    Z in lower case.  ``component_id`` is the smallest id that links lead to.
    Null, empty and blank texts are linked with nothing, their own copies
    included.  Ids must be whole numbers; rows that repeat an id are one
    document to the links, with the first of their texts in the order of bytes,
    and rows with a null id stay by themselves.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sizes, wholes, bands = [], [], []
            for text in batch.column(1).to_pylist():
                found = shingler(text)
                sizes.append(len(found))
                if len(found):
                    rows = sketch(found).reshape(BANDS, BAND_ROWS)
                    bands.append([int.from_bytes(blake2b(bytes([i]) + r.tobytes(), digest_size=8).digest(), "little", signed=True) for i, r in enumerate(rows)])
                    wholes.append(blake2b(found.tobytes(), digest_size=16).digest())
                else:
                    bands.append(None)
                    wholes.append(None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(wholes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "whole", "bands"])

    signed = texts.mapInArrow(signatures, "id long, n long, whole binary, bands array<long>").checkpoint()

    # Equal sets go on as one, the one of the smallest id.
    classes = signed.where("whole is not null and id is not null").groupBy("whole").agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands"), F.min("n").alias("n"))
    members = classes.select(F.col("first").alias("doc"), "n", F.explode("bands").alias("band"))
    heads = members.groupBy("band").agg(F.min("doc").alias("head"), F.count("*").alias("size")).where("size > 1").drop("size")
    pairs = members.join(heads, "band").where("doc <> head").select(F.col("doc").alias("a"), F.col("head").alias("b"))
    clusters = components(pairs)
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())

    # A cluster with more shingles than a block holds is compared block by
    # block; small clusters share a group.
    sized = clusters.join(classes.select(F.col("first").alias("node"), "n"), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.sum("n").alias("all_n"))
    groups = max(1, int((blocks.agg(F.sum("all_n")).first()[0] or 0) / BLOCK_SHINGLES * 4))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, "own").alias("i"), F.greatest(x, "own").alias("j")))
    cells = (
        sized.join(blocks, "component")
        .withColumn("own", own)
        .select("node", "component", "blocks", F.explode(others).alias("cell"))
        .withColumn("bin", F.when(F.col("blocks") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(groups))))
        .select("node", "component", "bin", "cell.i", "cell.j")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        shingler, out = Shingler(words), []
        for _, cluster in rows.groupby("component", sort=False):
            ids = cluster["node"].tolist()
            out += [(ids[a], ids[b]) for a, b in links([shingler(t) for t in cluster["text"]], percent)]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    one_each = texts.join(clusters.select(F.col("node").alias("id")), "id").groupBy("id").agg(F.min("text").alias("text"))
    compared = cells.join(one_each.withColumnRenamed("id", "node"), "node").groupBy("bin", "i", "j").applyInPandas(compare, "a long, b long")
    linked = components(compared)
    firsts = classes.select("whole", "first").join(linked.withColumnRenamed("node", "first"), "first", "left")
    found = firsts.select("whole", F.coalesce("component", "first").alias("component"))
    return signed.join(found, "whole", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are the first of their component, one each."""
    found = near_duplicates(docs, words, percent, id_col, text_col)
    later = found.where("component_id <> id").select(F.col("id").alias("__later")).distinct()
    return docs.join(later, docs[id_col] == F.col("__later"), "left_anti")
