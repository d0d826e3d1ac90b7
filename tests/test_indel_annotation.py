"""HGVS text and places of insertions and deletions, worked by hand.

The genome and its transcripts are made up."""

from __future__ import annotations

from strandline.operators import annotation as ann
from strandline.operators.hgvs import coding_indels

#: ATG AAA AAA GCC GAT TGG CTT TAA: M K K A D W L stop
CDS = "ATGAAAAAAGCCGATTGGCTTTAA"
RECORDS = "_rid long, contig string, pos long, ref string, alt string"


def text_of(spark, strand, rows):
    cds = CDS if strand == "+" else CDS[::-1].translate(str.maketrans("ACGT", "TGCA"))
    segments = spark.createDataFrame(
        [("c1", 101, 100 + len(cds), "t", strand, CDS, len(CDS), 0, "ok")],
        "contig string, start long, end long, transcript_id string, strand string, cds_seq string, cds_length long, _before long, check string",
    )
    for _, _, pos, ref, _ in rows:
        assert cds[pos - 101 :].startswith(ref)
    got = coding_indels(spark.createDataFrame(rows, RECORDS), segments).collect()
    return {r["_rid"]: (r.hgvs_c, r.hgvs_p) for r in got}


def test_forward_strand(spark):
    got = text_of(spark, "+", [
        (1, "c1", 103, "GA", "G"),  # one A of six, written as the last
        (2, "c1", 103, "GAAA", "G"),
        (3, "c1", 103, "G", "GA"),
        (4, "c1", 112, "C", "CTTT"),
        (5, "c1", 112, "C", "CGAT"),
        (6, "c1", 112, "CGAT", "C"),
        (7, "c1", 112, "CGATTGG", "CTTT"),
        (8, "c1", 112, "C", "CTAA"),
        (10, "c1", 101, "AT", "A"),
        (9, "c1", 124, "A", "AC"),  # behind the last coding base
    ])
    assert got == {
        1: ("c.9del", "p.A4Pfs*?"),
        2: ("c.7_9del", "p.K3del"),
        3: ("c.9dup", "p.A4Sfs*?"),
        4: ("c.12_13insTTT", "p.A4_D5insF"),
        5: ("c.13_15dup", "p.D5dup"),
        6: ("c.13_15del", "p.D5del"),
        7: ("c.13_18delinsTTT", "p.D5_W6delinsF"),
        8: ("c.12_13insTAA", "p.D5*"),
        10: ("c.2del", "p.M1?"),
    }


def test_reverse_strand(spark):
    # TTA AAG CCA ATC GGC TTT TTT CAT
    got = text_of(spark, "-", [(1, "c1", 115, "CT", "C"), (2, "c1", 109, "AATC", "A"), (3, "c1", 109, "A", "AATC")])
    assert {k: v[0] for k, v in got.items()} == {1: "c.9del", 2: "c.13_15del", 3: "c.13_15dup"}
    assert (got[2][1], got[3][1]) == ("p.D5del", "p.D5dup")


def test_places_by_changed_bases(spark):
    exons = [(101, 120), (151, 170)]
    models = spark.createDataFrame(
        [("t", "g", "c1", "+", 101, 170, exons, [(101, 105)], []), ("u", "h", "c1", "-", 40_001, 40_100, [(40_001, 40_100)], [], [])],
        "transcript_id string, gene_id string, contig string, strand string, start long, end long, "
        "exons array<struct<s: long, e: long>>, utr5 array<struct<s: long, e: long>>, utr3 array<struct<s: long, e: long>>",
    )
    rows = [
        (1, "c1", 110, "A", "C"),
        (2, "c1", 120, "AGT", "A"),  # removes the first intron bases, not the exon's last
        (3, "c1", 150, "GAC", "G"),  # anchored in the intron, removes exon bases
        (4, "c1", 120, "A", "AT"),  # between exon and intron
        (5, "c1", 135, "A", "AT"),
        (6, "c1", 105, "A", "AT"),  # between UTR and coding exon
        (7, "c1", 102, "A", "C"),
        (8, "c1", 170, "A", "AT"),
        (9, "c1", 90, "AC", "A"),
        (10, "c1", 20_000, "A", "C"),
        (11, "c1", 90_000, "A", "C"),
        (12, "c2", 5, "A", "C"),
        (13, "c1", 116, "ACGTACGT", "A"),  # exon and splice site
        (14, "c1", 151, "C", "*"),
    ]
    got = ann.locate_variants(spark.createDataFrame(rows, RECORDS), models).collect()
    assert {r["_rid"]: (r.location, r["rank"], r.distance, r.gene_id) for r in got} == {
        1: ("exon", 1, None, "g"),
        2: ("splice_site", 1, None, "g"),
        3: ("exon", 2, None, "g"),
        4: ("splice_region", 1, None, "g"),
        5: ("intron", 1, None, "g"),
        6: ("exon", 1, None, "g"),
        7: ("5_prime_UTR", 1, None, "g"),
        8: ("downstream", None, 1, "g"),
        9: ("upstream", None, 10, "g"),
        10: ("intergenic", None, None, "g-h"),
        11: ("intergenic", None, None, "h-"),
        12: ("intergenic", None, None, None),
        13: ("splice_site", 1, None, "g"),
        14: ("exon", 2, None, "g"),
    }
