"""Interval joins on genomic coordinates.

Catalyst has no interval join: with no equality key it plans a nested loop,
and with only the contig it compares all pairs within a contig.  These
helpers split coordinates into fixed bins, equi-join on ``(contig, bin)`` and
apply the exact overlap test as a residual.  All coordinates are 1-based and
closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BIN = 10_000


def bin_of(pos, size: int = DEFAULT_BIN) -> Column:
    p = F.col(pos) if isinstance(pos, str) else pos
    return F.floor((p - 1) / size).cast("long")


def bins_of(start, end, size: int = DEFAULT_BIN) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.sequence(bin_of(s, size), bin_of(F.greatest(e, s), size))


def overlapping_semi(
    left: DataFrame,
    right: DataFrame,
    left_start: str,
    left_end: str,
    right_start: str,
    right_end: str,
    contig: str = "contig",
    size: int = DEFAULT_BIN,
    anti: bool = False,
    left_max_length: int | None = None,
) -> DataFrame:
    """Rows of ``left`` overlapping at least one row of ``right`` (or none, with
    ``anti``).  Each left row keeps its multiplicity: it is probed from the bin
    of its start only, and right rows are spread over every bin a
    left row starting there could overlap from (their span widened by the
    longest left row).  ``left_max_length`` states that bound (1 for
    points); otherwise one small aggregate measures it."""
    longest = left_max_length or left.agg(F.max(F.col(left_end) - F.col(left_start) + 1)).first()[0] or 1
    r = right.select(
        F.col(contig).alias("_r_contig"),
        F.col(right_start).alias("_r_start"),
        F.col(right_end).alias("_r_end"),
    ).where(F.col("_r_end") >= F.col("_r_start"))
    r = r.withColumn(
        "_r_bin", F.explode(bins_of(F.greatest(F.col("_r_start") - int(longest) + 1, F.lit(1)), F.col("_r_end"), size))
    ).distinct()
    lk = left.withColumn("_l_bin", bin_of(left_start, size))
    cond = (
        (lk[contig] == r["_r_contig"])
        & (lk["_l_bin"] == r["_r_bin"])
        & (lk[left_start] <= r["_r_end"])
        & (lk[left_end] >= r["_r_start"])
    )
    return lk.join(r, cond, "left_anti" if anti else "left_semi").drop("_l_bin")


def overlap_pairs(
    left: DataFrame,
    right: DataFrame,
    left_start: str,
    left_end: str,
    right_start: str,
    right_end: str,
    left_contig: str = "contig",
    right_contig: str = "contig",
    size: int = DEFAULT_BIN,
) -> DataFrame:
    """All overlapping (left, right) pairs, each exactly once.

    Both sides are exploded into the bins they cover; a pair is kept only in
    the bin holding ``greatest(left_start, right_start)``.  Column names of
    the two sides must not clash.
    """
    lk = left.withColumn("_l_bin", F.explode(bins_of(left_start, left_end, size)))
    rk = right.withColumn("_r_bin", F.explode(bins_of(right_start, right_end, size)))
    cond = (
        (lk[left_contig] == rk[right_contig])
        & (lk["_l_bin"] == rk["_r_bin"])
        & (lk[left_start] <= rk[right_end])
        & (lk[left_end] >= rk[right_start])
        & (bin_of(F.greatest(lk[left_start], rk[right_start]), size) == lk["_l_bin"])
    )
    return lk.join(rk, cond, "inner").drop("_l_bin", "_r_bin")
