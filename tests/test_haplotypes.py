"""Local haplotypes: planted variants, chances against a plain recursion, phase.

All genomes and reads here are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from strandline.plans.alignments import assembled_calls
from strandline.operators import mapping_stats as ms
from strandline.plans.common import Genome
from strandline.sources.genome import Contig, attach_base

ALN = "sample string, qname string, flag int, contig string, pos long, mapq int, cigar string, seq string, qual string"


def planted(spark, variants, seed=5):
    """Reads of two chromosomes, the second with ``variants`` (place, REF length,
    new bases, chromosome), aligned without gaps where these leave them whole."""
    draw = random.Random(seed)
    genome = "".join(draw.choices("ACGT", k=3000))
    rows, expected = [], {}
    for chromosome in (0, 1):
        edits = [v for v in variants if v[3] in (chromosome, 2)]
        text, coords, at = "", [], 1
        for pos, n, new, _ in sorted(edits):
            text += genome[at - 1 : pos - 1] + new
            coords += [*range(at, pos), *([pos] * len(new))]
            at = pos + n
            expected[pos] = (genome[pos - 1 : pos - 1 + n], new)
        text, coords = text + genome[at - 1 :], coords + [*range(at, 3001)]
        for i in range(0, len(text) - 100, 7):
            start, last = coords[i], coords[i + 99]
            gap = last - start - 99
            inside = next((p - start + 1 for p, n, new, _ in sorted(edits) if start <= p and p + n <= last and n != len(new)), None)
            cigar = "100M"
            if gap and inside:
                cigar = f"{inside}M{gap}D{100 - inside}M" if gap > 0 else f"{inside}M{-gap}I{100 - inside + gap}M"
            rows.append(("s", f"{chromosome}-{i}", 0, "c1", start, 60, cigar, text[i : i + 100], "I" * 100))
    tiles = spark.createDataFrame([("c1", k, genome[k : k + 1000]) for k in (0, 1000, 2000)], "contig string, tile_start long, seq string")
    return spark.createDataFrame(rows, ALN), Genome(tiles, 1000, [Contig("c1", 0, 3000)]), genome, expected


def base_other_than(base: str) -> str:
    return "CGTA"["ACGT".index(base)]


@pytest.fixture(scope="module")
def called(spark):
    probe = planted(spark, [])[2]
    snp = lambda pos, c: (pos, 1, base_other_than(probe[pos - 1]), c)
    deletion = (1500, 8, probe[1499], 1)
    insertion = (2200, 1, probe[2199] + "GATTACA", 2)
    variants = [snp(700, 1), snp(730, 1), snp(760, 0), deletion, snp(1530, 1), insertion]
    aln, g, genome, expected = planted(spark, variants)
    piles = attach_base(ms.pileup(aln), g.tiles, g.tile, "contig", "pos", "ref_base")
    calls = assembled_calls(aln, piles, g).collect()
    return genome, variants, {r["pos"]: r for r in calls if r["gt"] != [0, 0]}


def replaced(genome: str, pos: int, ref: str, alt: str) -> str:
    assert genome[pos - 1 : pos - 1 + len(ref)] == ref
    return genome[: pos - 1] + alt + genome[pos - 1 + len(ref) :]


def test_planted_variants_come_back(called):
    genome, variants, calls = called
    want = {replaced(genome, pos, genome[pos - 1 : pos - 1 + n], new): [0, 1] if c < 2 else [1, 1] for pos, n, new, c in variants}
    got = {replaced(genome, r["pos"], r["ref"], r["alt"]): r["gt"] for r in calls.values()}
    assert got == want
    assert all(r["gq"] >= 20 and sum(r["ad"]) > 10 for r in calls.values())


def test_calls_on_shared_reads_are_phased(called):
    _, _, calls = called
    assert [calls[p]["pgt"] for p in (700, 730, 760)] == ["0|1", "0|1", "1|0"]
    assert len({calls[p]["pid"] for p in (700, 730, 760)}) == 1 and calls[730]["ps"] == 700
    near = [r for p, r in calls.items() if 1450 < p < 1600]
    assert len(near) == 2 and {r["pgt"] for r in near} == {"0|1"}
    assert next(r for p, r in calls.items() if p > 2000)["pgt"] is None
