"""CIGAR expressions.  A CIGAR is parsed once into
``array<struct<n:int, op:string>>`` and walked with higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REF_OPS = ("M", "D", "N", "=", "X")
READ_OPS = ("M", "I", "S", "=", "X")
ALIGNED_OPS = ("M", "=", "X")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ops(cigar) -> Column:
    """CIGAR text -> array of (n, op)."""
    parts = F.regexp_extract_all(_col(cigar), F.lit(r"(\d+[MIDNSHP=X])"), 1)
    return F.transform(
        parts,
        lambda t: F.struct(
            F.substring(t, F.lit(1), F.length(t) - 1).cast("int").alias("n"),
            F.substring(t, -1, 1).alias("op"),
        ),
    )


def _sum_ops(op_array: Column, kinds) -> Column:
    return F.aggregate(
        op_array, F.lit(0), lambda acc, o: acc + F.when(o["op"].isin(*kinds), o["n"]).otherwise(0)
    )


def ref_span(cigar) -> Column:
    """Reference bases covered by the alignment (M, D, N, =, X)."""
    return _sum_ops(ops(cigar), REF_OPS)


def read_length(cigar) -> Column:
    """Read bases described by the CIGAR (M, I, S, =, X)."""
    return _sum_ops(ops(cigar), READ_OPS)


def _clip_sum(text: Column) -> Column:
    nums = F.regexp_extract_all(text, F.lit(r"(\d+)"), 1)
    return F.aggregate(nums, F.lit(0), lambda acc, x: acc + x.cast("int"))


def leading_clip(cigar) -> Column:
    """Total length of the soft and hard clips at the start."""
    return _clip_sum(F.regexp_extract(_col(cigar), r"^((\d+[SH])*)", 1))


def trailing_clip(cigar) -> Column:
    """Total length of the soft and hard clips at the end."""
    return _clip_sum(F.regexp_extract(_col(cigar), r"((\d+[SH])*)$", 1))


def leading_soft_clip(cigar) -> Column:
    """Read bases at the start that are kept in SEQ but not aligned."""
    return F.coalesce(F.regexp_extract(_col(cigar), r"^(?:\d+H)?(\d+)S", 1).try_cast("int"), F.lit(0))


def trailing_soft_clip(cigar) -> Column:
    """Read bases at the end that are kept in SEQ but not aligned."""
    return F.coalesce(F.regexp_extract(_col(cigar), r"(\d+)S(?:\d+H)?$", 1).try_cast("int"), F.lit(0))


def blocks(cigar, pos) -> Column:
    """Reference blocks of a CIGAR walked from ``pos``.

    Returns ``array<struct<op, n, ref_start, read_start>>``: every operation
    with the 1-based reference position and the 0-based read offset where it
    begins.
    """
    start = F.struct(
        _col(pos).cast("long").alias("ref"),
        F.lit(0).alias("read"),
        F.array().cast("array<struct<op:string,n:int,ref_start:long,read_start:int>>").alias("out"),
    )

    def step(acc, o):
        item = F.struct(
            o["op"].alias("op"), o["n"].alias("n"), acc["ref"].alias("ref_start"), acc["read"].alias("read_start")
        )
        return F.struct(
            (acc["ref"] + F.when(o["op"].isin(*REF_OPS), o["n"]).otherwise(0)).alias("ref"),
            (acc["read"] + F.when(o["op"].isin(*READ_OPS), o["n"]).otherwise(0)).alias("read"),
            F.concat(acc["out"], F.array(item)).alias("out"),
        )

    return F.aggregate(ops(cigar), start, step, lambda acc: acc["out"])


def to_text(op_array: Column) -> Column:
    """array of (n, op) -> CIGAR text."""
    return F.array_join(F.transform(op_array, lambda o: F.concat(o["n"].cast("string"), o["op"])), "")
