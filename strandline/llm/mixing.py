"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is 2.4 times its size needs 2.4 copies of each document.
Whole copies are taken outright.  The fractions are settled in pairs: mass
moves at random from one document to the other, by words, until one of them is
whole.  The source's sum never changes on the way, and each document keeps its
expected number of copies.  Groups of documents are settled in parallel; the
one open fraction that each leaves goes on to the next level of a tree.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.session import shared_dir

#: A run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Documents that one task settles at a time.
GROUP_ROWS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for rows of ``source`` and
    ``size``.

    Sources in code point order, null last, take ``weights`` in turn and share
    the sum of all sizes.  No target is above ``most`` times the source's
    size; what is left over is shared by weight among the others.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))).cast("int") + 1)
    weighted = total.withColumn("weight", turn).withColumn("full_at", F.col("source_size") * most / F.col("weight"))
    # Sources fill up in the order of full_at.  With those before it full, the
    # rest share what is left; a source is full if its share would exceed its bound.
    order = Window.partitionBy().orderBy("full_at", F.col("source").asc_nulls_last())
    earlier, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
    level = weighted.withColumn("level", left / F.sum("weight").over(onward))
    open_level = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(Window.partitionBy())
    share = F.least(F.col("source_size") * F.lit(float(most)), F.col("weight") * F.coalesce(open_level, F.col("full_at")))
    return level.select("source", "source_size", share.cast("double").alias("target"))


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle the fractions of one group in the order of ``draw``; at most one
    stays open."""
    rows = rows.sort_values(["draw", "id", "size"], kind="stable", na_position="last")
    size, part, copies = rows["size"].tolist(), rows["part"].tolist(), rows["copies"].tolist()
    draws = [((x >> 11) & (2**52 - 1)) / 2**52 for x in rows["draw"].tolist()]
    held = -1
    for i, p in enumerate(part):
        if p <= 0 or size[i] == 0:
            part[i] = 0.0
            continue
        if held < 0:
            held = i
            continue
        a, b = held, i
        up = min((1 - part[a]) * size[a], part[b] * size[b])
        down = min(part[a] * size[a], (1 - part[b]) * size[b])
        words = up if draws[i] * (up + down) < down else -down
        part[a] += words / size[a]
        part[b] -= words / size[b]
        held = -1
        for k in (a, b):
            if part[k] > 1 - 1e-9:
                copies[k] += 1
                part[k] = 0.0
            elif part[k] < 1e-9:
                part[k] = 0.0
            else:
                held = k
    return rows.assign(part=part, copies=copies)




def mix(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    most: int = MOST_COPIES,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` and ``copies`` (0 to ``most``).

    Null and empty texts have size 0 and take no part in the rounding.  A null
    source is a source of its own.  Repeated rows count as documents of their
    own.  The same rows and seed give the same copies again.  An empty table
    gives an empty result.
    """
    shared_dir(docs.sparkSession)
    id_type = docs.schema[id_col].dataType
    sizes = docs.select(
        F.col(id_col).cast("string").alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    groups = max(1, sizes.count() // GROUP_ROWS)
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "of")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    level = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", F.floor(ratio + 1e-12).cast("int"))
        .withColumn("part", F.greatest(ratio - F.col("copies"), F.lit(0.0)))
        .withColumn("draw", F.xxhash64(F.lit(seed), F.col("id")))
        .withColumn("node", F.pmod(F.xxhash64(F.lit("node"), F.col("id")), F.lit(groups)))
        .select("id", "source", "size", "source_size", "target", "copies", "part", "draw", "node")
    )
    done = []
    while True:
        settled = level.groupBy("source", "node").applyInPandas(settle, level.schema).checkpoint()
        if groups == 1:
            break
        done.append(settled.where("part = 0"))
        groups = -(-groups // GROUP_ROWS)
        level = settled.where("part > 0").withColumn("node", F.pmod("node", F.lit(groups)))
    # One fraction of a source may stay open; it goes to the nearer whole.
    out = settled.withColumn("copies", F.col("copies") + F.when(F.col("part") >= 0.5, 1).otherwise(0))
    for rows in done:
        out = out.unionByName(rows)
    return out.select(F.col("id").cast(id_type).alias("id"), "source", "size", "source_size", "target", "copies")


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` takes it.  Rows that
    share an id all take the largest number of copies among them."""
    copies = mixed.groupBy(F.col("id").alias("__mixed_id")).agg(F.max("copies").alias("__copies")).where("__copies > 0")
    columns = [docs[c] for c in docs.columns]
    return docs.join(copies, docs[id_col].eqNullSafe(F.col("__mixed_id"))).select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")
    ).drop("__copy")
