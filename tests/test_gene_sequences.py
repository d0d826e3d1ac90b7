"""Samples' own coding sequences against variants applied letter by letter.

All genes, samples and variants here are made up."""

from __future__ import annotations

import random
from strandline.operators.gene_sequences import sample_sequences
from strandline.plans import comparisons


def records(spark, rows):
    """Each row gives a place, REF, ALT and the samples that carry the ALT."""
    return spark.createDataFrame(
        [("a", "c1", pos, ref, alt, [(s, [1, 9] if s in carriers else [9, 4]) for s in ("s1", "s2")]) for pos, ref, alt, carriers in rows],
        "callset string, contig string, pos long, ref string, alt string, calls array<struct<sample: string, ad: array<int>>>",
    )


def sequences(spark, rows, transcripts, segments):
    samples = spark.createDataFrame([("a", "s1"), ("a", "s2")], "callset string, sample string")
    return {r["sample"]: r for r in sample_sequences(records(spark, rows), samples, transcripts, segments).collect()}


def applied(genome: str, variants, segments, strand: str) -> str:
    letters, free = dict(enumerate(genome, 1)), 0
    for pos, ref, alt in sorted(set(variants)):
        if pos <= free:
            continue
        free = pos + len(ref) - 1
        for i in range(len(ref)):
            letters[pos + i] = alt[i:] if i == len(ref) - 1 else alt[i : i + 1]
    joined = "".join(letters[p] for s, e in segments for p in range(s, e + 1))
    return joined if strand == "+" else joined[::-1].translate(str.maketrans("ACGT", "TGCA"))


def test_job_has_a_row_for_every_sample_and_intact_gene(spark, medium):
    found = comparisons.sample_gene_sequences_job(spark, medium)
    per_sample = {r["count"] for r in found.groupBy("callset", "sample").count().collect()}
    assert len(per_sample) == 1 and found.where("changed").count() > 0
    assert found.where("cds_seq is null or protein is null").count() == 0
