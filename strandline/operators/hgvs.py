"""HGVS text of insertions and deletions in coding sequences.

A change is written on the transcript's own strand and as far towards its end as
the sequence allows.  How far that is follows from one comparison: the sequence
from the change on against the same sequence behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.intervals import overlap_pairs
from ..functions.sequence import STOP, reverse_complement, translate

BASES = "^[ACGTNacgtn]+$"


def common_prefix(a: Column, b: Column) -> Column:
    """Number of letters with which both texts begin."""
    differs = F.array_position(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    return F.when(differs > 0, differs - 1).otherwise(F.length(a))


def from_letter(text: Column | str, n: Column) -> Column:
    """The text from its ``n``-th letter on."""
    return F.substring(text, n, F.length(text))


def changed_bases(records: DataFrame) -> DataFrame:
    """Add ``removed`` and ``added``, the letters that REF and ALT don't share,
    and ``first`` and ``last``, the places of the removed ones.  An insertion
    lies between ``last`` and ``first``.  For ``*`` and symbolic ALTs, and where
    REF and ALT are equal, all of REF counts."""
    plain = F.col("ref").rlike(BASES) & F.col("alt").rlike(BASES) & (F.upper("ref") != F.upper("alt"))
    ref, alt = F.upper("ref"), F.when(plain, F.upper("alt")).otherwise(F.lit(""))
    x = records.withColumn("_from", common_prefix(ref, alt) + 1)
    rest, new = from_letter(ref, F.col("_from")), from_letter(alt, F.col("_from"))
    x = x.withColumn("_tail", common_prefix(F.reverse(rest), F.reverse(new)))
    without_tail = lambda text: F.substring(text, F.lit(1), F.length(text) - F.col("_tail"))
    x = x.withColumn("removed", without_tail(rest)).withColumn("added", without_tail(new)).withColumn("first", F.col("pos") + F.col("_from") - 1)
    return x.withColumn("last", F.col("first") + F.length("removed") - 1).drop("_from", "_tail")


def _stretch(prefix: str, first: Column, last: Column, kind: Column | str) -> Column:
    end = F.when(last > first, F.concat(F.lit("_"), last.cast("string"))).otherwise(F.lit(""))
    return F.concat(F.lit(prefix), first.cast("string"), end, F.lit(kind) if isinstance(kind, str) else kind)


def _coding_text(x: DataFrame) -> DataFrame:
    """Add ``hgvs_c`` and ``cds_pos`` from the coding bases ``_k`` before a change."""
    k, gone, come = F.col("_k"), F.length("_gone"), F.length("_come")
    after = from_letter("cds_seq", k + 1)
    moved = F.when(come == 0, common_prefix(after, from_letter("cds_seq", k + gone + 1))).when(gone == 0, common_prefix(F.concat("_come", after), after)).otherwise(F.lit(0))
    x = x.withColumn("_moved", moved).withColumn("_at", k + F.col("_moved"))
    x = x.withColumn("_new", F.when(gone == 0, F.substring(F.concat("_come", after), F.col("_moved") + 1, come)).otherwise(F.col("_come")))
    at = F.col("_at")
    repeats = (at >= come) & (F.substring("cds_seq", at - come + 1, come) == F.col("_new"))
    text = (
        F.when(come == 0, _stretch("c.", at + 1, at + gone, "del"))
        .when(gone > 0, _stretch("c.", at + 1, at + gone, F.concat(F.lit("delins"), "_new")))
        .when(repeats, _stretch("c.", at - come + 1, at, "dup"))
        .otherwise(_stretch("c.", at, at + 1, F.concat(F.lit("ins"), "_new")))
    )
    return x.withColumn("hgvs_c", text).withColumn("cds_pos", F.when((gone == 0) & repeats, at - come + 1).when(gone == 0, at).otherwise(at + 1).cast("long"))


def _protein_text(x: DataFrame) -> DataFrame:
    """Add ``hgvs_p``: the first changed amino acid and the distance to the next
    stop where the frame shifts, else the amino acids lost and gained.  Without
    its start codon the protein is unknown (``p.M1?``)."""
    changed = F.concat(F.substring("cds_seq", F.lit(1), F.col("_k")), F.col("_come"), from_letter("cds_seq", F.col("_k") + F.length("_gone") + 1))
    to_stop = lambda protein: F.regexp_extract(protein, r"^[^*]*\*?", 0)
    x = x.withColumn("_old", to_stop(translate("cds_seq"))).withColumn("_prot", to_stop(translate(changed)))
    x = x.withColumn("_a", common_prefix(F.col("_old"), F.col("_prot")) + 1)
    a = F.col("_a")
    old, new = from_letter("_old", a), from_letter("_prot", a)
    x = x.withColumn("_tail", common_prefix(F.reverse(old), F.reverse(new)))
    lost, gained = (F.substring(t, F.lit(1), F.length(t) - F.col("_tail")) for t in (old, new))
    x = x.withColumn("_lost", lost).withColumn("_gained", gained)
    amino = lambda n: F.concat(F.substring("_old", n, F.lit(1)), n.cast("string"))
    span = lambda first, last: F.concat(F.lit("p."), amino(first), F.when(last > first, F.concat(F.lit("_"), amino(last))).otherwise(F.lit("")))
    n_lost, n_gained, first_new = F.length("_lost"), F.length("_gained"), F.substring("_prot", a, F.lit(1))
    shifts = (F.length("_come") - F.length("_gone")) % 3 != 0
    stop_after = F.when(F.col("_prot").endswith(STOP), (F.length("_prot") - a + 1).cast("string")).otherwise(F.lit("?"))
    repeats = (a > n_gained) & (F.substring("_old", a - n_gained, n_gained) == F.col("_gained"))
    text = (
        F.when(F.col("_old") == F.col("_prot"), F.lit("p.="))
        .when(first_new == STOP, F.when(F.substring("_old", a, F.lit(1)) != STOP, F.concat(F.lit("p."), amino(a), F.lit(STOP))))
        .when(a == 1, F.lit("p.M1?"))
        .when(shifts, F.concat(F.lit("p."), amino(a), first_new, F.lit("fs*"), stop_after))
        .when(n_gained == 0, F.concat(span(a, a + n_lost - 1), F.lit("del")))
        .when(n_lost > 0, F.concat(span(a, a + n_lost - 1), F.lit("delins"), F.col("_gained")))
        .when(repeats, F.concat(span(a - n_gained, a - 1), F.lit("dup")))
        .otherwise(F.concat(span(a - 1, a), F.lit("ins"), F.col("_gained")))
    )
    return x.withColumn("hgvs_p", F.coalesce(text, F.lit("")))


def coding_indels(records: DataFrame, segments: DataFrame) -> DataFrame:
    """``_rid, transcript_id, cds_pos, hgvs_c, hgvs_p`` of the insertions and
    deletions that lie within one coding segment of an intact transcript."""
    indels = records.where(F.col("ref").rlike(BASES) & F.col("alt").rlike(BASES) & (F.length("ref") != F.length("alt")))
    indels = changed_bases(indels.select("_rid", "contig", "pos", "ref", "alt"))
    indels = indels.withColumn("_low", F.least("first", "last")).withColumn("_high", F.greatest("first", "last"))
    parts = segments.where(F.col("check") == "ok").select(F.col("contig").alias("_sc"), "start", "end", "transcript_id", "strand", "cds_seq", "cds_length", "_before")
    x = overlap_pairs(indels, parts, "_low", "_high", "start", "end", right_contig="_sc").where("_low >= start and _high <= end")
    minus, before = F.col("strand") == "-", F.col("_before") + F.col("first") - F.col("start")
    own = lambda c: F.when(minus, reverse_complement(c)).otherwise(F.col(c))
    x = x.withColumn("_k", F.when(minus, F.col("cds_length") - before - F.length("removed")).otherwise(before).cast("int"))
    x = _protein_text(_coding_text(x.withColumn("_gone", own("removed")).withColumn("_come", own("added"))))
    return x.select("_rid", "transcript_id", "cds_pos", "hgvs_c", "hgvs_p")
