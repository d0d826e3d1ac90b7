"""Base counts of made-up reads."""

from __future__ import annotations

from pyspark.sql import functions as F

from strandline.operators.mapping_stats import PILE_BIN, pileup


def test_counts_across_bins_with_deletions_and_poor_bases(spark):
    first = PILE_BIN - 1
    rows = [
        ("s", 0, "c", first, 60, "2M1D2M", "ACgN", "IIII"),
        ("s", 0, "c", first, 60, "5M", "AAAAA", "I#III"),
        ("s", 0, "c", first, 60, "1S2M", "TCC", None),
        ("t", 0, "c", 1, 10, "1M", "A", "I"),
    ]
    aln = spark.createDataFrame(rows, "sample string, flag int, contig string, pos long, mapq int, cigar string, seq string, qual string")
    counts = {(r.sample, r.pos): (r.a, r.c, r.g, r.t, r.n, r["del"]) for r in pileup(aln).collect()}
    assert counts == {
        ("s", first): (2, 0, 0, 0, 0, 0), ("s", first + 1): (0, 1, 0, 0, 0, 0), ("s", first + 2): (1, 0, 0, 0, 0, 1),
        ("s", first + 3): (1, 0, 1, 0, 0, 0), ("s", first + 4): (1, 0, 0, 0, 1, 0),
    }


def test_no_row_per_base_is_aggregated(spark, capsys):
    aln = spark.range(1000).select(
        F.lit("s").alias("sample"), F.lit(0).alias("flag"), F.lit("c").alias("contig"), (F.col("id") * 10 + 1).alias("pos"), F.lit(60).alias("mapq"),
        F.lit("100M").alias("cigar"), F.repeat(F.lit("A"), 100).alias("seq"), F.repeat(F.lit("I"), 100).alias("qual"),
    )
    piles = pileup(aln)
    assert piles.agg(F.sum("a")).first()[0] == 100_000
    # a hash table of all positions in a task would grow with the reads it holds
    piles.explain()
    plan = capsys.readouterr().out
    assert "FlatMapGroupsInArrow" in plan and "Aggregate" not in plan


def test_positions_are_counted_in_as_many_tasks_as_shuffles_have(spark):
    aln = spark.range(100).select(
        F.lit("s").alias("sample"), F.lit(0).alias("flag"), F.lit("c").alias("contig"), (F.col("id") * PILE_BIN + 1).alias("pos"), F.lit(60).alias("mapq"),
        F.lit("4M").alias("cigar"), F.lit("ACGT").alias("seq"), F.lit("IIII").alias("qual"),
    )
    piles = pileup(aln)
    assert piles.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert piles.count() == 400
