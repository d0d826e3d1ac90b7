"""Distances, axes of variation, selection and supplied sequences against plain
Python.  All samples, genes and sequences here are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strandline.operators import population, selection, supplied
from strandline.sources.text import fasta_tiles

SCHEMA = (
    "callset string, contig string, pos long, id string, ref string, alt string, qual double, filters array<string>, "
    "calls array<struct<sample: string, gt: array<int>, ad: array<int>>>, info map<string,string>"
)


def snps(spark, rows, callset="x"):
    """Each row gives the allele depths by sample."""
    return spark.createDataFrame(
        [(callset, "c1", pos, None, "A", "C", 1.0, [], [(s, None, ad) for s, ad in row.items()], {"AC": "1"}) for pos, row in enumerate(rows)], SCHEMA
    )


def drawn(seed, samples=7, records=60):
    draw = random.Random(seed)
    depth = lambda: draw.choice([None, [0, 0], [draw.randint(0, 9), draw.randint(0, 9)]])
    rows = []
    for _ in range(records):
        names = [f"s{i}" for i in range(samples)]
        draw.shuffle(names)  # calls may come in any order
        rows.append({s: depth() for s in names})
    return rows


def shares(rows, names):
    share = lambda ad: ad[1] / sum(ad) if ad and sum(ad) else np.nan
    return np.array([[share(row[s]) for s in names] for row in rows])


def distances(spark, table, block=population.BLOCK):
    rows = population.sample_distances(table, population.samples_in_order(table), block).collect()
    return {(r.callset, r.sample_a, r.sample_b): (r.sites, r.distance) for r in rows}


def test_distance_of_two_mixed_samples(spark):
    table = snps(spark, [{"a": [4, 4], "b": [0, 5]}, {"a": [3, 0], "b": [2, 0]}])
    assert distances(spark, table.unionByName(table)) == {("x", "a", "b"): (2, 0.25)}


@pytest.mark.parametrize("block", [3, 512])
def test_distances_equal_a_loop_over_pairs(spark, block):
    rows = drawn(1)
    rows[0]["s1"] = [1, 2]
    alone = snps(spark, [{"a": [1, 1], "b": None}], "y")
    got = distances(spark, snps(spark, rows).unionByName(alone), block)
    assert got.pop(("y", "a", "b")) == (0, None)
    names = [f"s{i}" for i in range(7)]
    p = shares(rows, names)
    assert len(got) == 21
    for (_, a, b), (sites, distance) in got.items():
        x, y = p[:, names.index(a)], p[:, names.index(b)]
        each = x * (1 - y) + y * (1 - x)
        assert sites == np.count_nonzero(~np.isnan(each)) and distance == pytest.approx(np.nanmean(each))


@pytest.mark.parametrize("block", [3, 512])
def test_axes_give_back_the_products_of_samples(spark, block):
    rows = drawn(2)
    table = snps(spark, rows).unionByName(snps(spark, [{"a": [1, 1], "b": [2, 2]}], "even"))
    got = population.main_axes(table, population.samples_in_order(table), block).collect()
    assert {r.callset for r in got} == {"x"}  # a call set without variance has no axes
    names = [f"s{i}" for i in range(7)]
    p = shares(rows, names)
    centred = np.nan_to_num(p - np.nanmean(p, axis=1, keepdims=True))
    matrix = centred.T @ centred
    axes = np.zeros((7, max(r.component for r in got)))
    for r in got:
        axes[names.index(r["sample"]), r.component - 1] = r.coordinate
    assert np.allclose(axes @ axes.T, matrix)
    share = {r.component: r.variance_share for r in got}
    assert np.allclose([share[c] for c in sorted(share)], (axes**2).sum(axis=0) / np.trace(matrix))
    assert sorted(share.values(), reverse=True) == [share[c] for c in sorted(share)]


def test_silent_and_changing_sites(spark):
    table = spark.createDataFrame([("ATGAAATAA",), ("ATGANATAA",)], "cds_seq string")
    rows = {r.cds_seq: (r.silent_sites, r.changing_sites) for r in selection.codon_sites(table).collect()}
    assert rows["ATGAAATAA"] == (pytest.approx(1), pytest.approx(8))
    assert rows["ATGANATAA"] == (pytest.approx(2 / 3), pytest.approx(16 / 3))


def test_gene_selection(spark):
    transcripts = spark.createDataFrame([("g.1", "g", "ATGAAATAA"), ("h.1", "h", "ATGATGATG")], "transcript_id string, gene_id string, cds_seq string")
    calls = [("a", [0, 1]), ("b", [0, 0]), ("c", [-1, -1]), ("d", None)]
    effects = spark.createDataFrame(
        [("x", "g.1", "AAA", "AAG", "synonymous_variant", calls), ("x", "g.1", "AAA", "ACA", "missense_variant", calls[:1]), ("x", "g.1", "AAA", "AGA", "missense_variant", calls[2:])],
        "callset string, transcript_id string, codon_ref string, codon_alt string, effect string, calls array<struct<sample: string, gt: array<int>>>",
    )
    callsets = spark.createDataFrame([("x",), ("x",), ("y",)], "callset string")
    rows = {(r.callset, r.transcript_id): r for r in selection.gene_selection(effects, transcripts, callsets).collect()}
    assert len(rows) == 4
    r = rows["x", "g.1"]
    assert (r.pi_silent, r.pi_changing, r.ratio) == (pytest.approx(0.5), pytest.approx(1 / 8), pytest.approx(0.25))
    assert (rows["y", "g.1"].pi_silent, rows["y", "g.1"].ratio) == (0, None)
    assert (rows["y", "h.1"].pi_silent, rows["y", "h.1"].pi_changing) == (None, 0)


def test_supplied_sequences(spark):
    long = "".join(random.Random(3).choices("ACGT", k=2500))
    transcripts = spark.createDataFrame(
        [("t1", "t1", "ATGAAATAA", "MK*"), ("t2", "t2", long, "M" * 1000 + "*"), ("t3", None, "ATG", "M")],
        "transcript_id string, protein_id string, cds_seq string, protein string",
    )
    changed = long[:2100] + ("A" if long[2100] != "A" else "C") + long[2101:]
    given = [">t1 cds", "atgac", "ATAA", ">t1", "ATGAAATAA", ">t1", "ATGAAA", ">t1-p1", "MK", ">t1-p1", "MKL*", ">t2", changed, ">t2-p1", "M" * 1000 + "*", ">t2-p1", "M" * 999 + "*", ">other", "ACGT", ">t3"]
    files = spark.createDataFrame([(1, "a.fasta")], "file_id long, name string")
    lines = spark.createDataFrame([(1, i, line) for i, line in enumerate(given, 1)], "file_id long, line_no long, line string")
    tiles, expected = fasta_tiles(files, lines), supplied.expected_sequences(transcripts)
    got = {(r.transcript_id, r.kind, r.header_line): (r.status, r.first_difference) for r in supplied.compare_supplied(tiles, expected).collect()}
    assert got == {
        ("t1", "cds", 1): ("different", 5),
        ("t1", "cds", 4): ("same", None),
        ("t1", "cds", 6): ("different", 7),
        ("t1", "protein", 8): ("same", None),
        ("t1", "protein", 10): ("different", 3),
        ("t2", "cds", 12): ("different", 2101),
        ("t2", "protein", 14): ("same", None),
        ("t2", "protein", 16): ("different", 1000),
        ("t3", "cds", None): ("missing", None),
        ("t3", "protein", None): ("missing", None),
    }
    assert [tuple(r) for r in supplied.unknown_sequences(tiles, expected).collect()] == [(1, 18, "other")]
