"""Base-quality expressions over Phred+33 quality strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PHRED_OFFSET = 33


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phred(qual) -> Column:
    """Quality string -> array<int> of Phred scores."""
    return F.transform(F.split(_col(qual), ""), lambda ch: F.ascii(ch) - PHRED_OFFSET)


def _below_class(q: int) -> str:
    """A regex class matching quality characters whose score is below ``q``."""
    if q <= 0:
        return ""
    return f"[\\x{PHRED_OFFSET:02x}-\\x{PHRED_OFFSET + q - 1:02x}]"


def count_below(qual, q: int) -> Column:
    """Number of bases with quality below ``q`` (one regex pass, no arrays)."""
    c = _col(qual)
    if q <= 0:
        return F.lit(0)
    return F.length(c) - F.length(F.regexp_replace(c, _below_class(q), ""))


def count_at_least(qual, q: int) -> Column:
    """Number of bases with quality of at least ``q``."""
    c = _col(qual)
    if q <= 0:
        return F.length(c)
    return F.length(F.regexp_replace(c, _below_class(q), ""))


def sum_at_least(qual, q: int = 15) -> Column:
    """Sum of the base qualities that are at least ``q`` (the duplicate score)."""

    @F.arrow_udf("long")
    def total(quals: pa.Array) -> pa.Array:
        return _sums(quals, q)

    return total(_col(qual))


def _sums(quals: pa.Array, q: int) -> pa.Array:
    texts = pc.fill_null(quals, "")
    scores = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64) - PHRED_OFFSET
    upto = np.append(0, np.cumsum(np.where(scores >= q, scores, 0)))
    ends = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False)))
    return pa.array(np.diff(upto[ends]), pa.int64(), mask=quals.is_null().to_numpy(zero_copy_only=False))
