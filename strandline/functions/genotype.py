"""Expressions over VCF-style records: INFO values, allele classes and
genotype text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def info_double(key: str, info="info") -> Column:
    """INFO value as a double; missing, unparsable and NaN values are null."""
    v = _col(info)[key].try_cast("double")
    return F.when(~F.isnan(v), v)


def finite(v: Column) -> Column:
    """``v`` with NaN and infinities turned into null."""
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def real_alleles(alts="alts") -> Column:
    """ALTs without the spanning-deletion ``*`` and symbolic ``<...>`` alleles."""
    return F.filter(_col(alts), lambda a: (a != "*") & ~a.startswith("<"))


def variant_type(ref="ref", alts="alts") -> Column:
    """SNP, INDEL, MNP or MIXED from the allele lengths; null with no real ALT."""
    alleles = real_alleles(alts)
    r = F.length(_col(ref))
    return (
        F.when(F.size(alleles) == 0, F.lit(None).cast("string"))
        .when((r == 1) & F.forall(alleles, lambda a: F.length(a) == 1), F.lit("SNP"))
        .when(F.forall(alleles, lambda a: F.length(a) != r), F.lit("INDEL"))
        .when((r > 1) & F.forall(alleles, lambda a: F.length(a) == r), F.lit("MNP"))
        .otherwise(F.lit("MIXED"))
    )


def genotype_text(gt, phased, ref, alts) -> Column:
    """Alleles as bases joined by ``/`` (``|`` when phased), ``.`` when missing."""
    g = _col(gt)
    alleles = F.transform(
        g,
        lambda a: F.when(a < 0, F.lit("."))
        .when(a == 0, _col(ref))
        .otherwise(F.coalesce(F.get(_col(alts), a - 1), F.lit("."))),
    )
    joined = F.when(F.coalesce(_col(phased), F.lit(False)), F.array_join(alleles, "|")).otherwise(
        F.array_join(alleles, "/")
    )
    return F.when(g.isNotNull(), joined)


def int_list_text(values) -> Column:
    """array<int> -> comma-joined text (null stays null)."""
    v = _col(values)
    return F.when(v.isNotNull(), F.array_join(F.transform(v, lambda x: x.cast("string")), ",", "."))


def carries_alt(gt, allele: int = 1) -> Column:
    return F.coalesce(F.array_contains(_col(gt), F.lit(allele)), F.lit(False))


def read_share(ad) -> Column:
    """Within-sample ALT read share from AD: 0 when the last entry is 0, else
    last / (first + last), rounded half-even to three places."""
    a = _col(ad)
    first = F.get(a, 0)
    last = F.element_at(a, -1)
    share = F.when(last == 0, F.lit(0.0)).otherwise(F.try_divide(last.cast("double"), (first + last).cast("double")))
    return F.when(F.size(a) > 0, F.bround(share, 3))
