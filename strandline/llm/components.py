"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.session import shared_dir


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Move each node's neighbours to the smallest node next to it: the larger
    neighbours, or the node itself and the smaller ones."""
    if large:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = both.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for
    every node of ``edges`` (``a``, ``b``) that isn't the smallest itself.

    Edges may repeat and go either way; edges of a node to itself and edges
    with a null end are left out.  Stars around the smallest nodes grow until
    nothing moves, in a number of rounds that grows with the logarithm of the
    number of nodes.
    """
    shared_dir(edges.sparkSession)
    now = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        now = _star(_star(now, large=True), large=False).checkpoint()
        seen = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
