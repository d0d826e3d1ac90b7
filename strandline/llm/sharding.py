"""Stable shards for documents by jump consistent hashing.

A key walks through increasing shard numbers; each jump depends on the key and
the shard it stands on only.  With one more shard, a key either stays or jumps
into the new shard, so appending a shard moves the smallest possible share of
rows.  No ring or table of shards is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers; more rows are spread over more groups.
ROWS_PER_GROUP = 50_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of ``key``.  All null keys share one."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column) -> Column:
        draw = (F.pmod(F.xxhash64(key, at), F.lit(2**52)) + 1) / F.lit(float(2**52))
        return F.floor((at + 1) / draw).cast("long")

    def step(walk: Column, _: Column) -> Column:
        onward = F.struct(walk["next"].alias("at"), jump(walk["next"]).alias("next"))
        return F.when(walk["next"] < shards, onward).otherwise(walk)

    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step)["at"].cast("int")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``size`` (UTF-8 bytes and 8 for the
    id), ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard``
    is the shard with one more shard in use.  A null text counts as empty, rows
    with a null id go to one shard, repeated rows take a slot each, and an
    empty table gives an empty result.

    Slots are dealt in groups of a shard, each numbered by its own task and
    moved on by the number of rows in the groups before it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    groups = max(1, docs.count() // (shards * ROWS_PER_GROUP) + 1)
    placed = docs.select(
        F.col(id_col),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_shard(F.col(id_col), shards).alias("shard"),
        jump_shard(F.col(id_col), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("slot"), F.col(id_col)), F.lit(groups)).alias("part"),
    )
    counts = (
        docs.select(
            jump_shard(F.col(id_col), shards).alias("shard"),
            F.pmod(F.xxhash64(F.lit("slot"), F.col(id_col)), F.lit(groups)).alias("part"),
        )
        .groupBy("shard", "part")
        .agg(F.count("*").alias("rows"))
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy(id_col, "size", "text_crc32")
    return (
        placed.withColumn("number", F.row_number().over(within))
        .join(offsets, ["shard", "part"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"), "grown_shard")
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id") -> None:
    """Write whole rows of ``docs`` as Parquet, one folder per shard."""
    docs.withColumn("shard", jump_shard(F.col(id_col), shards)).write.partitionBy("shard").parquet(path)
