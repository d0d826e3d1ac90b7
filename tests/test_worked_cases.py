"""Worked cases with small tables built in the test (all values are made up
for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from strandline.functions.genotype import read_share
from strandline.functions.quality import sum_at_least
from strandline.operators import alignments as al
from strandline.operators import filtering as flt
from strandline.operators import mapping_stats as ms
from strandline.operators import normalize as norm
from strandline.operators.read_stats import raw_read_stats
from strandline.sources.fastq import sample_manifest
from strandline.sources.genome import Contig

CALL = "struct<sample:string,gt:array<int>,phased:boolean,ad:array<int>,dp:int,gq:int,pgt:string,pid:string,pl:array<int>,ps:long>"
SITE = f"callset string, contig string, pos long, id string, ref string, alts array<string>, qual double, filters array<string>, info map<string,string>, calls array<{CALL}>"


def test_read_share_cases(spark):
    rows = [([10, 5], 0.333), ([0, 7], 1.0), ([15, 1], 0.062), ([4, 3, 2], 0.333), ([10, 0], 0.0), ([0, 0], 0.0), ([2999, 1], 0.0), (None, None)]
    df = spark.createDataFrame([(a,) for a, _ in rows], "ad array<int>")
    got = [r[0] for r in df.select(read_share("ad")).collect()]
    assert got == [e for _, e in rows]


def _site(spark, ref, alts, info, qual=50.0, calls=None):
    return spark.createDataFrame([("cs", "c1", 5, None, ref, alts, qual, None, info, calls or [])], SITE)


def test_hard_filter_rule_lists(spark):
    snp = _site(spark, "A", ["T"], {"SOR": "4", "FS": "100", "MQ": "30"})
    tagged, _ = flt.hard_filter_by_type(snp)
    assert tagged.first()["filters"] == ["FS60", "MQ40", "SOR3"]
    as_wired, _ = flt.hard_filter_by_type(snp, snp_rules=flt.INDEL_RULES)
    assert as_wired.first()["filters"] == []
    edge = _site(spark, "A", ["T"], {"QD": "2.0", "FS": "60"}, qual=30.0)
    assert flt.hard_filter_by_type(edge)[0].first()["filters"] == []
    low = _site(spark, "A", ["T"], {"QD": "1.9", "FS": "250", "MQRankSum": "NaN"})
    assert flt.hard_filter_by_type(low)[0].first()["filters"] == ["FS60", "QD2"]
    assert flt.hard_filter_by_type(low, snp_rules=flt.INDEL_RULES)[0].first()["filters"] == ["FS200", "QD2"]


def test_manifest_names(spark):
    files = spark.createDataFrame(
        [(1, "up/K7_S3_L001_R2_001.fastq.gz"), (2, "up/iso.1_R1.fastq.gz"), (3, "up/x_2.fastq.gz"), (4, "up/sheet.csv"), (5, "up/odd.fastq.gz")],
        "file_id long, path string",
    )
    got = {r["file_id"]: (r["sample"], r["lane"], r["mate"]) for r in sample_manifest(files).collect()}
    assert got == {1: ("K7", 1, 2), 2: ("iso.1", None, 1), 3: ("x", None, 2), 5: (None, None, None)}


def _reads(spark, seq, quals):
    qual = "".join(chr(q + 33) for q in quals)
    return spark.createDataFrame([("s", 1, "r", 1, 1, seq, qual)], "sample string, mate int, read_id string, file_id long, record_no long, seq string, qual string")


def test_raw_stats_mean_of_file_means(spark):
    stats = spark.createDataFrame([("s", 1, 2, 2, 3.0, 4), ("s", 2, 1, 10, 10.0, 10)], "sample string, mate int, num_seqs long, min_len long, avg_len double, max_len long")
    r = raw_read_stats(stats).first()
    assert (r["reads_raw_total"], r["reads_raw_len_min"], r["reads_raw_len_avg"], r["reads_raw_len_max"]) == (3, 2, 6.5, 10)


def test_depth_with_deletion(spark):
    aln = spark.createDataFrame([("s", "c1", 1, "5M", 0), ("s", "c1", 3, "2M1D2M", 0)], "sample string, contig string, pos long, cigar string, flag int")
    got = sorted((r["pos"], r["depth"]) for r in ms.depth(aln, bin_size=4).collect())
    assert got == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 1), (6, 1), (7, 1)]


def test_split_multiallelic_example(spark):
    calls = [{"sample": "x", "gt": [1, 2], "phased": False, "ad": [1, 4, 6], "dp": 11, "gq": 9, "pgt": None, "pid": None, "pl": [90, 50, 40, 30, 0, 60], "ps": None}]
    site = _site(spark, "A", ["C", "G"], {"AC": "1,1"}, calls=calls)
    rows = {r["alt"]: r["calls"][0] for r in norm.split_multiallelic(site).collect()}
    assert (rows["C"]["gt"], rows["C"]["ad"], rows["C"]["pl"]) == ([1, 0], [1, 4], [90, 50, 40])
    assert (rows["G"]["gt"], rows["G"]["ad"], rows["G"]["pl"]) == ([0, 1], [1, 6], [90, 30, 60])


def _tiles(spark, seq):
    return spark.createDataFrame([("c1", 0, seq[:4]), ("c1", 4, seq[4:])], "contig string, tile_start long, seq string")


def test_left_align_example_and_idempotence(spark):
    tiles = _tiles(spark, "GCACACAT")
    site = norm.split_multiallelic(_site(spark, "ACA", ["A"], {"AC": "1"}))
    once = norm.left_align(site, tiles, 4, flank=2)
    r = once.first()
    assert (r["pos"], r["ref"], r["alt"]) == (1, "GCA", "G")
    twice = norm.left_align(once.drop("orig_pos", "orig_ref", "orig_alt"), tiles, 4, flank=2).first()
    assert (twice["pos"], twice["ref"], twice["alt"]) == (1, "GCA", "G")


def test_variant_ids(spark):
    assert norm.set_variant_ids(_site(spark, "A", ["T"], {})).first()["id"] == "c1:5:5:A:T"


def test_duplicates_share_unclipped_start(spark):
    schema = "sample string, qname string, flag int, contig string, pos long, mapq int, cigar string, qual string, line_no long"
    q = "I" * 10
    aln = spark.createDataFrame([("s", "a", 0, "c1", 100, 60, "10M", q, 1), ("s", "b", 0, "c1", 103, 60, "3S7M", "5" * 10, 2)], schema)
    marks = {r["qname"]: r["is_duplicate"] for r in al.mark_duplicates(aln).collect()}
    assert marks == {"a": False, "b": True}


def test_duplicates_are_marked_in_two_passes(spark):
    schema = "sample string, qname string, flag int, contig string, pos long, mapq int, cigar string, qual string, line_no long"
    rows = [("s", f"q{i}", 0, "c1", 100 + i // 2, 60, "10M", "I" * 10, i) for i in range(20)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    marked = al.mark_duplicates(spark.createDataFrame(rows, schema).mapInArrow(counted, schema)).where("is_duplicate")
    assert marked.count() == 10
    assert read.value <= 2 * len(rows)


def test_quality_sum_of_odd_texts(spark):
    quals = ["I5./0", "", None, "é0", "!!!"]
    df = spark.createDataFrame([(q,) for q in quals], "qual string")
    assert [r[0] for r in df.select(sum_at_least("qual", 15)).collect()] == [40 + 20 + 15, 0, None, 200 + 15, 0]


def test_clean_alignments_clips_past_end(spark):
    schema = "sample string, contig string, pos long, flag int, cigar string, mapq int, line_no long"
    aln = spark.createDataFrame([("s", "c1", 95, 0, "2H10M3S", 60, 1), ("s", None, None, 4, None, 7, 2)], schema)
    got = {r["line_no"]: (r["cigar"], r["mapq"]) for r in al.clean_alignments(aln, [Contig("c1", 0, 100)]).collect()}
    assert got == {1: ("2H6M7S", 60), 2: (None, 0)}


def test_no_cartesian_product_in_plans(spark, medium):
    from strandline.plans import alignments, variants

    for df in (alignments.coverage_by_region(spark, medium), variants.known_site_overlap(spark, medium)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_infinite_annotations_leave_the_mean_alone(spark):
    values = ["1", "3", "inf", "NaN", None]
    sites = spark.createDataFrame([("ctg1", i, {"QD": v}) for i, v in enumerate(values)], "contig string, pos long, info map<string,string>")
    got = flt.recalibration_features(sites, sites.where("pos = 1"), "SNP").orderBy("pos").collect()
    assert [r["z_qd"] for r in got] == [-1.0, 1.0, float("inf"), None, None]
    assert [r["in_resource"] for r in got] == [False, True, False, False, False]
