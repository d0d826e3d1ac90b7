"""Comparisons of samples and joint genotyping, on small tables worked by hand."""

from __future__ import annotations

import glob
import tempfile

import pytest
from strandline.operators import mapping_stats as ms

CALL = "struct<sample:string,gt:array<int>,phased:boolean,ad:array<int>,dp:int,gq:int,pgt:string,pid:string,pl:array<int>,ps:long>"


def call(sample, gt=None, ad=None, pl=None):
    return (sample, gt, False, ad, sum(ad) if ad else None, None, None, None, pl, None)


def gvcf(spark, rows):
    rows = [(c[0], "c1", pos, pos, ref, alts, c) for pos, ref, alts, c in rows]
    return spark.createDataFrame(rows, f"sample string, contig string, pos long, end long, ref string, alts array<string>, call {CALL}")


RUNS = "sample string, contig string, bin long, first long, last long, depth long"


def test_region_coverage_counts_empty_regions_and_contigs(spark):
    runs = spark.createDataFrame([("a", "c1", 0, 1, 10, 10), ("a", "c1", 0, 11, 12, 1)], RUNS)
    regions = [("c1", 5, 15, "x"), ("c1", 5, 15, "x"), ("c1", 3, 3, "empty"), ("nowhere", 0, 4, None)]
    rows = ms.coverage_by_region(runs, spark.createDataFrame(regions, "contig string, start0 long, end long, name string"), runs).collect()
    got = sorted((r.contig, r.bases, r.mean_depth, r.pct_1x, r.pct_10x, r.pct_20x) for r in rows if r.bases)
    assert got == [("c1", 10, 5.2, 0.7, 0.5, 0.0)] * 2 + [("nowhere", 4, 0.0, 0.0, 0.0, 0.0)]
    assert [r.mean_depth for r in rows if not r.bases] == [None]
