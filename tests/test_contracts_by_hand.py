"""Statistics and annotations with expected values worked out by hand.

All records here are made up."""

from __future__ import annotations

from strandline.operators import alignments as al
from strandline.operators import mapping_stats as ms
from strandline.operators import read_stats as rs
from strandline.plans import reference

ALN = "sample string, qname string, line_no long, flag int, contig string, pos long, mapq int, cigar string, mate_contig string, mate_pos long, tlen long, seq string, qual string"


def record(qname, line_no, flag, cigar="4M", pos=10):
    return ("s", qname, line_no, flag, "c1", pos, 60, cigar, None, None, 0, "ACGT", "IIII")


def test_read_bits_count_without_the_paired_bit(spark):
    aln = spark.createDataFrame([record("a", 1, 64), record("b", 2, 128 + 2), record("c", 3, 1 + 64 + 2), record("d", 4, 64 + 256), record("e", 5, 2 + 4)], ALN)
    row = ms.flagstat_counts(aln).first()
    assert (row["passed_read1"], row["passed_read2"], row["passed_proper"], row["passed_paired"]) == (2, 1, 2, 1)


def test_templates_without_a_cigar_count(spark):
    aln = spark.createDataFrame([record("a", 1, 0), record("b", 2, 0), record("c", 3, 0, None), record("d", 4, 4)], ALN)
    row = al.duplicate_rate(aln).first()
    assert (row["templates"], row["duplicates"]) == (3, 1)


def test_samples_without_kmers_keep_their_row(spark):
    reads = spark.createDataFrame([("short", "ACGT"), ("unclear", "ACGNNACGTN"), ("good", "ACGTACGTA")], "sample string, seq string")
    got = {r["sample"]: (r["total_kmers"], r["distinct_kmers"]) for r in rs.kmer_complexity(reads, k=5).collect()}
    assert got == {"short": (0, 0), "unclear": (0, 0), "good": (5, 4)}


def test_site_annotations_have_all_values(spark, medium):
    rows = reference.site_annotations(spark, medium).collect()
    assert rows and all(r["dp"] is not None and r["qd"] is not None for r in rows)
    for name in ("fs", "sor", "mq", "mqranksum", "readposranksum"):
        assert any(r[name] is not None for r in rows), name
