"""Selection on genes: diversity that changes amino acids against silent one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import CODON_BASES, CODON_TABLE

SILENT_EFFECTS = ("synonymous_variant", "stop_retained_variant")


def silent_changes(codon: str) -> int:
    """How many of a codon's nine single-base changes keep its amino acid."""
    changed = [codon[:i] + b + codon[i + 1 :] for i in range(3) for b in CODON_BASES if b != codon[i]]
    return sum(CODON_TABLE[c] == CODON_TABLE[codon] for c in changed)


def codon_sites(transcripts: DataFrame) -> DataFrame:
    """Add ``silent_sites`` and ``changing_sites``: over the bases of the coding
    sequence, the share of possible changes that are silent, and the rest.
    Codons with letters other than A, C, G and T don't count."""
    silent = F.create_map(*[F.lit(x) for codon in CODON_TABLE for x in (codon, silent_changes(codon))])
    counts = F.transform(F.regexp_extract_all("cds_seq", F.lit("(?s).{3}"), F.lit(0)), lambda codon: silent[codon])
    known = F.filter(counts, lambda n: n.isNotNull())
    total = F.aggregate(known, F.lit(0), lambda acc, n: acc + n)
    return transcripts.withColumn("silent_sites", total / 3.0).withColumn("changing_sites", (F.size(known) * 9 - total) / 3.0)


def gene_selection(effects: DataFrame, transcripts: DataFrame, callsets: DataFrame) -> DataFrame:
    """Diversity per site of silent and of changing variants, for every call set
    and transcript.  ``effects`` has one row per distinct record and transcript
    with the record's calls; a divisor of 0 gives null."""
    called = F.flatten(F.transform("calls", lambda c: F.filter(F.coalesce(c["gt"], F.array().cast("array<int>")), lambda a: a >= 0)))
    rows = effects.where(F.col("codon_ref").rlike("^[ACGT]{3}$") & F.col("codon_alt").rlike("^[ACGT]{3}$"))
    rows = rows.withColumn("_called", called).withColumn("_n", F.size("_called").cast("double")).withColumn("_c", F.size(F.filter("_called", lambda a: a > 0)))
    diversity = F.coalesce(F.try_divide(2 * F.col("_c") * (F.col("_n") - F.col("_c")), F.col("_n") * (F.col("_n") - 1)), F.lit(0.0))
    silent = F.col("effect").isin(*SILENT_EFFECTS)
    found = rows.groupBy("callset", "transcript_id").agg(F.sum(F.when(silent, diversity)).alias("_silent"), F.sum(F.when(~silent, diversity)).alias("_changing"))

    names = callsets.agg(F.collect_set("callset")).scalar()
    every = codon_sites(transcripts).select("transcript_id", "gene_id", "silent_sites", "changing_sites", names.alias("_names"))
    every = every.withColumn("callset", F.explode("_names")).drop("_names")
    per_site = lambda total, sites: F.try_divide(F.coalesce(total, F.lit(0.0)), sites)
    out = every.join(found, ["callset", "transcript_id"], "left")
    out = out.withColumn("pi_silent", per_site("_silent", "silent_sites")).withColumn("pi_changing", per_site("_changing", "changing_sites"))
    return out.select(
        "callset", "transcript_id", "gene_id", "silent_sites", "changing_sites", "pi_silent", "pi_changing", F.try_divide("pi_changing", "pi_silent").alias("ratio")
    )
