"""Nearest and best-matching vectors, searched shard by shard.

``nearest`` builds a vantage-point tree in each shard.  ``best_products`` keys
vectors by their nearest pivot and their distance from it.  In both, shards
hold a bounded number of vectors and queries come in blocks of bounded size, so
tasks grow in number and not in size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.session import shared_dir

SHARD_ROWS = 8_192
QUERY_ROWS = 2_048
LEAF_ROWS = 128
#: Pivots of the index for inner products.
PIVOTS = 24
RESULT = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _in_blocks(vectors: DataFrame, queries: DataFrame, shards: int, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Give every shard of ``vectors`` each block of ``queries`` once."""
    own_block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    right = queries.withColumn("block", own_block).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    return vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))), right


def _best(found: DataFrame, count: int, order: Column) -> DataFrame:
    """The first ``count`` rows of each query, ranked from 1."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


class Nearest:
    """The ``count`` nearest candidates of each query found so far; ties go to
    the smaller id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, count: int):
        self.queries, self.ids, self.count = queries, ids, count
        self.squares = (queries**2).sum(1)
        self.distance = np.full((len(queries), count), np.inf)
        self.found = np.full((len(queries), count), np.iinfo(np.int64).max)

    def add(self, active: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Compare the queries ``active`` with all ``vectors``.  A quick
        product picks the pairs to measure exactly."""
        quick = self.squares[active, None] + (vectors**2).sum(1) - 2 * self.queries[active] @ vectors.T
        bound = self.distance[active, -1] ** 2
        row, column = np.nonzero((quick <= (bound * (1 + 1e-9) + 1e-9 * (1 + self.squares[active]))[:, None]) & (self.ids[active, None] != ids))
        if not len(row):
            return
        exact = np.sqrt(((self.queries[active[row]] - vectors[column]) ** 2).sum(1))
        touched = np.unique(row)
        owner = np.concatenate([row, np.repeat(touched, self.count)])
        distance = np.concatenate([exact, self.distance[active[touched]].ravel()])
        found = np.concatenate([ids[column], self.found[active[touched]].ravel()])
        order = np.lexsort((found, distance, owner))
        starts = np.searchsorted(owner[order], touched)
        best = order[starts[:, None] + np.arange(self.count)]
        self.distance[active[touched]], self.found[active[touched]] = distance[best], found[best]


class Tree:
    """A vantage-point tree: each node splits its vectors into a near and a
    far half by their distance from one of them."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids, self.point = vectors, ids, None
        if len(ids) <= LEAF_ROWS:
            return
        distance = np.sqrt(((vectors - vectors[0]) ** 2).sum(1))
        radius = float(np.median(distance))
        near = distance <= radius
        if near.all():
            return
        self.point, self.radius = vectors[0], radius
        self.near, self.far = Tree(vectors[near], ids[near]), Tree(vectors[~near], ids[~near])

    def search(self, best: Nearest, active: np.ndarray, strictness: float) -> None:
        """Search for the queries ``active``.  The other half is left out if
        the border is further away than ``strictness`` times the worst of the
        nearest found; 1 is exact."""
        if not len(active):
            return
        if self.point is None:
            best.add(active, self.vectors, self.ids)
            return
        beyond = np.sqrt(((best.queries[active] - self.point) ** 2).sum(1)) - self.radius
        for side, first, other in ((beyond <= 0, self.near, self.far), (beyond > 0, self.far, self.near)):
            own, gap = active[side], np.abs(beyond[side])
            first.search(best, own, strictness)
            other.search(best, own[gap <= strictness * best.distance[own, -1] * (1 + 1e-9)], strictness)


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    strictness: float = 0.5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: the ``count``
    rows of ``vectors`` at the smallest Euclidean distance from each row of
    ``queries``, but not the row of the query's own id.

    ``strictness`` 1 finds exactly the nearest; less searches fewer branches.
    Vectors that are null, empty, zero or hold null, infinite or undefined
    components take no part; vectors are compared with those of equal length.
    A repeated row is a candidate each time, and a repeated query keeps its
    nearest once.  Ties go to the smaller id.  Fewer candidates give fewer
    rows, and empty tables none.
    """

    def clean(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        some = F.exists(vector, lambda x: x != 0)
        return rows.where(usable(vector) & some & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("length"))

    left, right = clean(vectors), clean(queries).dropDuplicates(["id"])
    shards, blocks = left.count() // SHARD_ROWS + 1, right.count() // QUERY_ROWS + 1
    left = left.withColumn("shard", F.pmod(F.xxhash64(F.lit("shard"), "id"), F.lit(shards)).cast("int"))
    left, right = _in_blocks(left, right, shards, blocks)

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        best = Nearest(np.stack(asked["vector"]), asked["id"].to_numpy(), count)
        Tree(np.stack(rows["vector"]), rows["id"].to_numpy()).search(best, np.arange(len(asked)), strictness)
        row, place = np.nonzero(np.isfinite(best.distance))
        return pd.DataFrame({"query_id": best.ids[row], "vec_id": best.found[row, place], "score": best.distance[row, place]})

    keys = ["shard", "block", "length"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, RESULT)
    return _best(found, count, F.col("score").asc())


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component gives all vectors the length ``longest``; the largest
    inner product with a query is then at the smallest distance from it."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def best_products(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    scale: int = 256,
    pivots: int = PIVOTS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: the ``count``
    rows of ``vectors`` with the largest inner product with each row of
    ``queries``, but not the row of the query's own id.  The result is exact.

    Components are first turned into whole numbers, floor(``scale`` * x); sums
    of their squares must stay below 2**53.  Null, empty and not wholly finite
    vectors take no part; vectors are compared with those of equal length.
    Repeated rows are candidates each time, repeated queries count once, ties
    go to the smaller id, and empty tables give no rows.

    A first round searches the shard of each query's nearest pivot.  Its worst
    result bounds the distance at which better ones can lie, so the second
    round skips shards whose vectors are all nearer to or further from their
    pivot than that allows, and stops within the others in the same way.
    """
    spark = vectors.sparkSession
    shared_dir(spark)

    def clean(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        whole = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
        return rows.where(usable(vector) & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), F.size(vector).alias("length"))

    rows = clean(vectors).checkpoint()
    asked = clean(queries).dropDuplicates(["id"])
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    stats = {r["length"]: r for r in rows.groupBy("length").agg(F.count("*").alias("rows"), F.sqrt(F.max(square)).alias("longest")).collect()}
    out = None
    for length, stat in sorted(stats.items()):
        found = _best_of_length(rows.where(F.col("length") == length), asked.where(F.col("length") == length), count, pivots, stat["rows"], stat["longest"])
        out = found if out is None else out.unionByName(found)
    if out is None:
        out = spark.createDataFrame([], RESULT)
    return _best(out, count, F.col("score").desc()).withColumn("score", F.col("score").cast("long"))


def _best_of_length(rows: DataFrame, asked: DataFrame, count: int, pivots: int, number: int, longest: float) -> DataFrame:
    """The best products of vectors of one length, shard by shard."""
    sample = rows.orderBy(F.xxhash64(F.lit("pivot"), "id"), "id").limit(pivots).select("vector").collect()
    centres = _lift(np.array([r["vector"] for r in sample]), longest)

    def key(lift: bool):
        def nearest_pivot(batches):
            for batch in batches:
                plain = np.stack(batch["vector"]) if len(batch) else np.zeros((0, centres.shape[1] - 1))
                away = _distances(_lift(plain, longest) if lift else np.column_stack([plain, np.zeros(len(plain))]), centres)
                yield batch[["id", "vector"]].assign(pivot=away.argmin(1), away=away.min(1) if lift else list(away))

        return nearest_pivot

    parts = number // SHARD_ROWS + 1
    keyed = (
        rows.mapInPandas(key(True), "id long, vector array<double>, pivot int, away double")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        .checkpoint()
    )
    rings = keyed.groupBy("pivot", "part").agg(F.min("away").alias("low"), F.max("away").alias("high"))
    asked = asked.mapInPandas(key(False), "id long, vector array<double>, pivot int, away array<double>").checkpoint()
    blocks = asked.count() // QUERY_ROWS + 1

    def search(held: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(block):
            held = held.sort_values("away")
            table, away, ids = np.stack(held["vector"]), held["away"].to_numpy(), held["id"].to_numpy()
            for query, vector, at, bound in zip(block["id"], block["vector"], block["distance"], block["bound"]):
                best: list[tuple[float, int]] = []
                reach = vector @ vector + longest**2
                low = high = int(np.searchsorted(away, at))
                step = 64
                while low > 0 or high < len(ids):
                    # Rings on both sides of the query's own distance.
                    radius = np.sqrt(max(reach - 2 * bound, 0)) * (1 + 1e-9) + 1e-3
                    left = max(low - step, int(np.searchsorted(away, at - radius)), 0)
                    right = min(high + step, int(np.searchsorted(away, at + radius, "right")), len(ids))
                    if left >= low and right <= high:
                        break
                    for a, b in ((left, low), (high, right)):
                        if a < b:
                            score = table[a:b] @ vector
                            good = np.flatnonzero((score >= bound) & (ids[a:b] != query))
                            best += zip(-score[good], ids[a:b][good])
                    best = sorted(best)[:count]
                    bound = max(bound, -best[-1][0]) if len(best) == count else bound
                    low, high, step = min(low, left), max(high, right), 2 * step
                found += [(query, i, -s) for s, i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["pivot", "part", "block"]
    by_block = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    stored = keyed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(*keys)

    def visit(chosen: DataFrame) -> DataFrame:
        return stored.cogroup(chosen.groupBy(*keys)).applyInPandas(search, RESULT)

    home = by_block.select("id", "vector", "pivot", F.lit(0).alias("part"), "block", F.element_at("away", F.col("pivot") + 1).alias("distance"), F.lit(float("-inf")).alias("bound"))
    # A full list from one shard bounds what can still be among the best.
    first = visit(home.withColumn("bound", F.lit(-1e300))).groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("worst"))
    bounds = first.where(F.col("n") == count).select(F.col("query_id").alias("id"), "worst")
    known = by_block.join(bounds, "id", "left").withColumn("bound", F.coalesce("worst", F.lit(-1e300)))
    each = known.select("id", "vector", "block", "bound", F.posexplode("away").alias("pivot", "distance"))
    own = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    radius = F.sqrt(F.greatest(own + longest**2 - 2 * F.col("bound"), F.lit(0.0))) * (1 + 1e-9) + 1e-3
    near = each.withColumn("radius", radius).join(rings, "pivot").where("distance + radius >= low and distance - radius <= high")
    return visit(near.select("id", "vector", "pivot", "part", "block", "distance", "bound"))
