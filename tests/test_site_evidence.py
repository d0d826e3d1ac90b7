"""Site annotations from made-up alignments, and the rules that need them."""

from __future__ import annotations

import math

import pytest


def fisher(rf, rr, af, ar):
    """Two-sided p by counting every table with the same margins."""
    ref, alt, fwd = rf + rr, af + ar, rf + af
    ways = {k: math.comb(ref, k) * math.comb(alt, fwd - k) for k in range(max(0, fwd - alt), min(ref, fwd) + 1)}
    return sum(w for w in ways.values() if w <= ways[rf] * (1 + 1e-7)) / sum(ways.values())


def test_workflow_annotates_its_sites(spark, medium, tmp_path):
    from strandline.plans.pipeline import call_cohort

    call_cohort(spark, medium, out=str(tmp_path))
    records = spark.read.parquet(f"{tmp_path}/cohort").collect()
    assert records and all({"QD", "FS", "SOR", "MQ"} <= r["info"].keys() for r in records)
