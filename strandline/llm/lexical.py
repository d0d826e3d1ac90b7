"""Ranked lexical search with every distinct bag of terms scored once.

Only the terms of the searched items count, besides a document's length.
Documents are cut down to these terms, and those with the same term counts and
the same length factor are one class: they meet by a hash and are compared in
full.  Items score classes, not documents, and the best classes are expanded to
their members in ascending order of id.

Weights and scores are whole numbers, so equal documents have equal scores on
any machine.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from strandline.llm.pieces import runs, text_bytes
from strandline.session import run_dir

#: Letters and digits of ASCII and all bytes beyond it.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_IN_TERM = np.array([bool(TERM.fullmatch(bytes([b]))) for b in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Terms, repeats included, of the items that are searched at a time.  It bounds
#: what tasks get; more items take another pass.
BLOCK_TERMS = 1_000_000
#: Items searched at a time, and cells of the table of scores in a task.
BLOCK_ITEMS = 20_000
SCORE_CELLS = 4_000_000


def item_blocks(items: DataFrame) -> Iterator[list[tuple[Row, Counter]]]:
    """Items with their terms, in blocks of bounded size.  ``items`` has ``id``
    and ``text``."""
    block, size = [], 0
    for row in items.toLocalIterator():
        terms = Counter(TERM.findall((row["text"] or "").encode().lower()))
        if block and (size + terms.total() > BLOCK_TERMS or len(block) == BLOCK_ITEMS):
            yield block
            block, size = [], 0
        block.append((row, terms))
        size += terms.total()
    if block:
        yield block


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """For each text the number of its terms, and lists of those in the
    ``vocabulary``, as places there in ascending order, and of their counts."""
    data, offsets = text_bytes(texts)
    inside = np.concatenate([[False], _IN_TERM[data], [False]])
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (first | ~inside[:-1])[: len(inside) - 1])
    ends = np.flatnonzero(inside[:-1] & (first | ~inside[1:]))
    joined = pa.py_buffer(_LOWER[data[inside[1:-1]]])
    sizes = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    terms = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(sizes), joined])
    places = pc.fill_null(pc.index_in(terms, vocabulary), -1).to_numpy()
    bounds = np.searchsorted(starts, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    known = places >= 0
    keys, counts = np.unique(owner[known] << 32 | places[known], return_counts=True)
    cuts = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) << 32).astype(np.int32))
    lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (keys & 0xFFFFFFFF, counts)]
    return np.diff(bounds), *lists


class Scorer:
    """The ``count`` best classes of each item so far.

    ``postings`` has for each term the items with it, and ``weights`` the term's
    weight times its count in the item.
    """

    def __init__(self, items: int, ends: np.ndarray, postings: np.ndarray, weights: np.ndarray, count: int):
        self.items, self.ends, self.postings, self.weights, self.count = items, ends, postings, weights, count
        self.least = np.zeros(items, np.int64)
        self.best = np.zeros((0, 4), np.int64)

    def add(self, first: np.ndarray, bag: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Score classes with their smallest id, hash, length factor, and
        number of terms; ``terms`` and ``times`` are those of all in a row."""
        row = np.repeat(np.arange(len(first)), sizes)
        times = times.astype(np.int64)
        gain = 1_000_000_000 * times // (1_000 * times + 8 * m[row])
        starts, number = self.ends[terms], self.ends[terms + 1] - self.ends[terms]
        at = np.arange(int(number.sum())) + np.repeat(starts - (np.cumsum(number) - number), number)
        cell = np.repeat(row * self.items, number) + self.postings[at]
        part = np.repeat(gain, number) * self.weights[at]
        # Sums of doubles are exact below 2**53, so halves are summed apart.
        cells = len(first) * self.items
        high, low = np.bincount(cell, part >> 24, cells), np.bincount(cell, part & 0xFFFFFF, cells)
        score = ((high.astype(np.int64) << 24) + low.astype(np.int64)).reshape(len(first), self.items)
        which, item = np.nonzero((score > 0) & (score >= self.least))
        found = np.concatenate([self.best, np.column_stack([item, score[which, item], first[which], bag[which]])])
        found = found[np.lexsort((found[:, 3], found[:, 2], -found[:, 1], found[:, 0]))]
        rank = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
        self.best = found[rank < self.count]
        last = found[rank == self.count - 1]
        self.least[last[:, 0]] = last[:, 1]


def _search_block(docs: DataFrame, block: list[tuple[Row, Counter]], id_type: str, count: int) -> DataFrame:
    spark = docs.sparkSession
    words = sorted(set().union(*(terms for _, terms in block)))
    place = {w: i for i, w in enumerate(words)}
    vocabulary = spark.sparkContext.broadcast(words)

    def cut_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary.value, pa.binary())
        for batch in batches:
            for start, end in runs(batch.column(1)):
                n, terms, times = count_terms(batch.column(1).slice(start, end - start), known)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(n), terms, times], ["id", "n", "terms", "times"])

    path = run_dir(spark, "term-counts")
    schema = "id long, n long, terms array<int>, times array<int>"
    docs.mapInArrow(cut_down, schema).write.parquet(path)
    counted = spark.read.schema(schema).parquet(path).where("n > 0")
    with_terms, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    # Whole classes: the hash deals them out, and the full counts are compared.
    same = ["bag", "m", "terms", "times"]
    factor = F.expr(f"100 - 75 + (75 * n * {with_terms}L) div {max(total, 1)}L")
    bags = counted.where(F.size("terms") > 0).select("id", factor.alias("m"), "terms", "times").withColumn("bag", F.xxhash64("m", "terms", "times"))
    classes = bags.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("members"))
    class_path = run_dir(spark, "term-classes")
    classes.write.parquet(class_path)
    classes = spark.read.parquet(class_path)
    holding = dict(classes.select(F.explode("terms").alias("term"), "members").groupBy("term").agg(F.sum("members")).toLocalIterator())

    postings = sorted((place[w], i, n) for i, (_, terms) in enumerate(block) for w, n in terms.items())
    term, item, repeats = np.array(postings, np.int64).reshape(-1, 3).T
    weight = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(words))], np.int64)
    index = spark.sparkContext.broadcast((np.searchsorted(term, np.arange(len(words) + 1)), item, repeats * weight[term]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(len(block), *index.value, count)
        step = max(1, SCORE_CELLS // len(block))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                first, bag, m = (part.column(i).to_numpy() for i in range(3))
                terms, times = (part.column(i).flatten().to_numpy() for i in (3, 4))
                scorer.add(first, bag, m, pc.list_value_length(part.column(3)).to_numpy(), terms, times)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in scorer.best.T], ["item", "score", "first", "bag"])

    def best(found: DataFrame, *order: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), *order))
        return found.withColumn("rank", rank).where(F.col("rank") <= count)

    scored = classes.select("first", "bag", "m", "terms", "times").mapInArrow(score, "item long, score long, first long, bag long")
    # The best documents belong to as many classes at most: those that come
    # first by score and smallest id.
    winners = best(scored, "first", "bag").join(classes, ["first", "bag"]).select("item", "score", *same).checkpoint()
    members = bags.join(winners.select(*same).distinct(), same)
    order = F.row_number().over(Window.partitionBy(*same).orderBy("id"))
    members = members.withColumn("place", order).where(F.col("place") <= count).drop("place")
    names = spark.createDataFrame([(i, row["id"]) for i, (row, _) in enumerate(block)], f"item long, item_id {id_type}")
    found = best(winners.join(members, same), "id")
    return found.join(names, "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, count: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``count`` documents that score highest for each row of ``items``:
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A to Z in lower case.  A term's weight is the logarithm of its
    rarity in thousandths; it counts less the longer the document and the more
    often it was met there.  Documents without a common term have no score and
    no row.  Equal scores rank by ascending id, which must be a whole number;
    documents without an id take no part.  Rows that repeat a document or an
    item are one each.  Null texts have no terms, and empty tables no results.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    id_type = items.schema["id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for block in item_blocks(items):
        found = found.unionByName(_search_block(docs, block, id_type, count))
    return found
