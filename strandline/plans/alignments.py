"""Alignment jobs: duplicate marking, mapping statistics and the per-record
queries they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alignments as al
from ..operators import mapping_stats as ms
from ..operators.normalize import repartitioned
from ..sources.tables import load
from .common import Genome, genome, output_dir, read_as, write_by_sample


def _aln(spark: SparkSession, folder: str) -> DataFrame:
    return al.dedup(load(spark, folder, "alignments"))


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def fix_mates(spark: SparkSession, folder: str) -> DataFrame:
    """Mate fields, TLEN and mate score filled from each record's mate."""
    return al.fix_mates(_aln(spark, folder)).select(
        "sample", "line_no", "flag", "contig", "pos", "mate_contig", "mate_pos", "tlen", "ms"
    )


def clean_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """CIGARs clipped at contig ends; MAPQ 0 for unmapped records."""
    g = genome(spark, folder)
    return al.clean_alignments(_aln(spark, folder), g.contigs).select("sample", "line_no", "cigar", "mapq")


def add_mate_tags(spark: SparkSession, folder: str) -> DataFrame:
    """MC and MQ tags from each primary record's mapped mate."""
    return al.add_mate_tags(_aln(spark, folder)).select("sample", "line_no", "mc", "mq")


def mark_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate status of every record."""
    return al.mark_duplicates(_aln(spark, folder)).select("sample", "line_no", "qname", "is_duplicate")


def duplicate_rate_by_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Templates, duplicate templates and their share per sample."""
    return al.duplicate_rate(_aln(spark, folder)).select("sample", "templates", "duplicates", "dup_share")


def remove_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Records left after keeping the first template of each signature."""
    return al.remove_duplicates(_aln(spark, folder)).select("sample", "line_no", "qname")


def remove_optical_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Records left after removing optical duplicate templates."""
    return al.remove_optical_duplicates(_aln(spark, folder)).select("sample", "line_no", "qname")


def sort_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's coordinate-order rank of every record."""
    g = genome(spark, folder)
    return al.sort_alignments(_aln(spark, folder), g.contigs, _partitions(spark)).select("sample", "line_no", "sort_rank")


def marked_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Records after duplicate marking, optical duplicate removal and mate tags."""
    aln = _aln(spark, folder)
    tpl = norm_materialize(al.duplicate_templates(al.templates(aln)))
    # whole templates are removed, so the mates of all others are still there
    kept = al.flag_duplicates(aln, tpl).join(al.optical_templates(tpl), ["sample", "qname"], "left_anti")
    return al.add_mate_tags(kept)


def mark_duplicates_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mark PCR duplicates, remove optical ones, add MC/MQ tags and sort.

    Writes the sorted records partitioned by sample (``sorted``) and
    duplicate metrics per sample (``metrics``); returns the records with
    ``is_duplicate`` and ``sort_rank`` (genome order, then position, ties in
    line order)."""
    g = genome(spark, folder)
    base = output_dir(spark, "mark_duplicates_job", out)
    recs = marked_alignments(spark, folder)
    recs = recs.withColumn("tags", F.map_concat(F.map_filter("tags", lambda k, v: ~k.isin("MC", "MQ")), F.map_from_entries(
        F.filter(F.array(F.struct(F.lit("MC").alias("k"), F.col("mc").alias("v")), F.struct(F.lit("MQ").alias("k"), F.col("mq").alias("v"))), lambda e: e["v"].isNotNull())
    )))
    ranked = al.sort_alignments(recs.drop("mc", "mq"), g.contigs, _partitions(spark), strand=False)
    ranked.write.mode("overwrite").partitionBy("sample").parquet(f"{base}/sorted")
    stored = read_as(spark, f"{base}/sorted", ranked)
    stored.groupBy("sample").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("is_duplicate").alias("duplicates"),
    ).write.mode("overwrite").parquet(f"{base}/metrics")
    return stored.select("sample", "line_no", "qname", "flag", "contig", "pos", "is_duplicate", "sort_rank")


def idxstats(spark: SparkSession, folder: str) -> DataFrame:
    """Length, mapped and unmapped records per sample and contig."""
    g = genome(spark, folder)
    return ms.idxstats(_aln(spark, folder), g.contigs)


def flagstat(spark: SparkSession, folder: str) -> DataFrame:
    """Flag counts per sample, split by the QC bit."""
    return ms.flagstat(_aln(spark, folder))


def depth(spark: SparkSession, folder: str) -> DataFrame:
    """Per-base read depth of every sample."""
    return ms.depth(_aln(spark, folder))


def coverage_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Mean depth and 1x/10x/20x coverage per sample and target region."""
    aln = _aln(spark, folder)
    return ms.coverage_by_region(ms.usable_depth_runs(aln), load(spark, folder, "target_regions"), aln)


def approx_depth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """10th, 50th and 90th depth percentiles inside the target regions."""
    regions = load(spark, folder, "target_regions")
    samples = _aln(spark, folder).select("sample").distinct()
    return ms.depth_quantiles(depth(spark, folder), regions, samples)


def insert_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs per sample, orientation and insert size (up to median + 10 MAD)."""
    hist = ms.insert_histogram(ms.insert_pairs(_aln(spark, folder)))
    m = ms.insert_size_metrics(hist).select("sample", "orientation", "median", "mad")
    return hist.join(m, ["sample", "orientation"]).where(F.col("insert_size") <= F.col("median") + 10 * F.col("mad")).select(
        "sample", "orientation", "insert_size", "count"
    )


def insert_size_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Insert size distribution summary per sample and orientation."""
    return ms.insert_size_metrics(ms.insert_histogram(ms.insert_pairs(_aln(spark, folder))))


def approx_insert_size_median(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs and an approximate median insert size per sample."""
    pairs = ms.insert_pairs(_aln(spark, folder))
    return pairs.groupBy("sample").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("insert_size", 0.5, 10000).cast("long").alias("median_approx"),
    )


def read_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Primary reads per sample, mate and length."""
    return ms.read_length_histogram(_aln(spark, folder))


def merge_target_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Calling regions united into disjoint intervals per contig."""
    return ms.merge_intervals(load(spark, folder, "target_regions")).select("contig", "start0", "end", "n_source", "names")


def mapping_qc_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every mapping statistic of the marked alignments, plus the per-sample
    summary of QC-passed mapped, duplicate and unmapped records.

    The marked records are written once (``marked``) and every statistic is
    computed from that table: ``idxstats``, ``flagstat``, ``depth``,
    ``insert_size_metrics``, ``insert_size_histogram``, ``alignment_summary``
    and ``read_length_histogram``.  Samples whose records all failed quality
    control have zeros."""
    g = genome(spark, folder)
    base = output_dir(spark, "mapping_qc_job", out)
    marked_alignments(spark, folder).write.mode("overwrite").parquet(f"{base}/marked")
    aln = spark.read.parquet(f"{base}/marked")
    ms.idxstats(aln, g.contigs).write.mode("overwrite").parquet(f"{base}/idxstats")
    ms.flagstat(aln).write.mode("overwrite").parquet(f"{base}/flagstat")
    ms.depth(aln).write.mode("overwrite").partitionBy("sample").parquet(f"{base}/depth")
    hist = ms.insert_histogram(ms.insert_pairs(aln))
    ms.insert_size_metrics(hist).write.mode("overwrite").parquet(f"{base}/insert_size_metrics")
    hist.write.mode("overwrite").parquet(f"{base}/insert_size_histogram")
    ms.read_length_histogram(aln).write.mode("overwrite").parquet(f"{base}/read_length_histogram")
    ms.alignment_summary(aln).write.mode("overwrite").parquet(f"{base}/alignment_summary")
    passed = ~al.bit(al.QC_FAIL)
    return aln.groupBy(F.col("sample").alias("sample_id")).agg(
        F.count_if(passed & ~al.bit(al.UNMAPPED)).alias("reads_mapped_total"),
        F.count_if(passed & al.bit(al.DUPLICATE)).alias("reads_mapped_duplicates"),
        F.count_if(passed & al.bit(al.UNMAPPED)).alias("reads_mapped_unmapped"),
    )


# Reference SQL (DuckDB) stating what the queries above return, over the
# input tables registered as views under their names.

_FLAG_COUNTS = """
  count(*) AS total,
  count_if((flag & 2304) = 0) AS primary,
  count_if((flag & 256) <> 0) AS secondary,
  count_if((flag & 2048) <> 0) AS supplementary,
  count_if((flag & 1024) <> 0) AS duplicates,
  count_if((flag & 4) = 0) AS mapped,
  count_if((flag & 2304) = 0 AND (flag & 1) <> 0) AS paired,
  count_if((flag & 2304) = 0 AND (flag & 64) <> 0) AS read1,
  count_if((flag & 2304) = 0 AND (flag & 128) <> 0) AS read2,
  count_if((flag & 2304) = 0 AND (flag & 2) <> 0 AND (flag & 4) = 0) AS proper,
  count_if((flag & 2304) = 0 AND (flag & 1) <> 0 AND (flag & 12) = 0) AS both_mapped,
  count_if((flag & 2304) = 0 AND (flag & 1) <> 0 AND (flag & 4) = 0 AND (flag & 8) <> 0) AS singletons,
  count_if((flag & 2304) = 0 AND (flag & 1) <> 0 AND (flag & 12) = 0 AND mate_contig IS NOT NULL AND mate_contig <> contig) AS mate_other_contig,
  count_if((flag & 2304) = 0 AND (flag & 1) <> 0 AND (flag & 12) = 0 AND mate_contig IS NOT NULL AND mate_contig <> contig AND mapq >= 5) AS mate_other_contig_q5"""

FLAGSTAT_SQL = f"""WITH a AS (SELECT DISTINCT ON (sample, line_no) * FROM alignments),
s AS (SELECT DISTINCT sample FROM a),
q AS (SELECT * FROM (VALUES ('passed'), ('failed')) v(qc)),
c AS (SELECT sample, CASE WHEN (flag & 512) <> 0 THEN 'failed' ELSE 'passed' END AS qc, {_FLAG_COUNTS}
      FROM a GROUP BY ALL)
SELECT s.sample, q.qc,
  coalesce(total, 0) AS total, coalesce("primary", 0) AS "primary", coalesce(secondary, 0) AS secondary,
  coalesce(supplementary, 0) AS supplementary, coalesce(duplicates, 0) AS duplicates, coalesce(mapped, 0) AS mapped,
  coalesce(paired, 0) AS paired, coalesce(read1, 0) AS read1, coalesce(read2, 0) AS read2, coalesce(proper, 0) AS proper,
  coalesce(both_mapped, 0) AS both_mapped, coalesce(singletons, 0) AS singletons,
  coalesce(mate_other_contig, 0) AS mate_other_contig, coalesce(mate_other_contig_q5, 0) AS mate_other_contig_q5
FROM s CROSS JOIN q LEFT JOIN c ON c.sample = s.sample AND c.qc = q.qc"""

IDXSTATS_SQL = """WITH a AS (SELECT DISTINCT ON (sample, line_no) * FROM alignments),
t AS (SELECT DISTINCT ON (contig, tile_start) contig, length(seq) AS n FROM genome_tiles),
g AS (SELECT contig, CAST(sum(n) AS BIGINT) AS length FROM t GROUP BY contig UNION ALL SELECT '*', 0),
s AS (SELECT DISTINCT sample FROM a),
c AS (SELECT sample, coalesce(contig, '*') AS contig,
        count_if(contig IS NOT NULL AND (flag & 4) = 0) AS mapped,
        count_if(contig IS NULL OR (flag & 4) <> 0) AS unmapped
      FROM a GROUP BY ALL)
SELECT s.sample, g.contig, g.length, CAST(coalesce(c.mapped, 0) AS BIGINT) AS mapped, CAST(coalesce(c.unmapped, 0) AS BIGINT) AS unmapped
FROM s CROSS JOIN g LEFT JOIN c ON c.sample = s.sample AND c.contig = g.contig"""

READ_LENGTH_HISTOGRAM_SQL = """SELECT sample, CASE WHEN (flag & 64) <> 0 THEN 1 WHEN (flag & 128) <> 0 THEN 2 END AS mate,
  CAST(length(seq) AS BIGINT) AS read_length, count(*) AS count
FROM (SELECT DISTINCT ON (sample, line_no) * FROM alignments)
WHERE (flag & 2304) = 0 AND (flag & 512) = 0 AND seq IS NOT NULL
GROUP BY ALL"""

MERGE_TARGET_REGIONS_SQL = """WITH r AS (SELECT * FROM target_regions WHERE "end" > start0),
m AS (SELECT *, max("end") OVER (PARTITION BY contig ORDER BY start0, "end" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r),
i AS (SELECT *, sum(CASE WHEN prev IS NULL OR start0 > prev THEN 1 ELSE 0 END) OVER (PARTITION BY contig ORDER BY start0, "end" ROWS UNBOUNDED PRECEDING) AS island FROM m)
SELECT contig, min(start0) AS start0, max("end") AS "end", count(*) AS n_source,
  array_to_string(list_sort(list_distinct(list(name))), ',') AS names
FROM i GROUP BY contig, island"""


def pileup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-base allele and deletion counts of usable reads, with the genome base."""
    from ..sources.genome import attach_base

    g = genome(spark, folder)
    # rows are sorted to find copies: many tasks keep what each one sorts small
    piles = ms.pileup(al.dedup(repartitioned(load(spark, folder, "alignments"), ["sample", "line_no"])))
    out = attach_base(piles, g.tiles, g.tile, "contig", "pos", "ref_base")
    return out.select("sample", "contig", "pos", "ref_base", "a", "c", "g", "t", "n", "del")


def active_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Padded, merged regions of non-reference evidence for local assembly."""
    return ms.active_regions(pileup(spark, folder))


def _target_pileup(spark: SparkSession, folder: str) -> DataFrame:
    from ..functions.intervals import overlapping_semi

    piles = pileup(spark, folder).withColumn("_e", F.col("pos"))
    regions = load(spark, folder, "target_regions").withColumn("_s", F.col("start0") + 1)
    return overlapping_semi(piles, regions, "pos", "_e", "_s", "end", left_max_length=1).drop("_e")


def genotype_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Diploid genotype calls with GT, AD, DP, GQ and PL at every pileup position."""
    from ..operators import calling

    return calling.genotype_likelihoods(pileup(spark, folder))


def reference_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Hom-ref runs inside the target regions compressed into GQ-banded blocks."""
    from ..operators import calling

    calls = norm_materialize(calling.genotype_likelihoods(_target_pileup(spark, folder)))
    return calling.reference_blocks(calls)


def _windows_and_reads(aln: DataFrame, piles: DataFrame, g: Genome) -> tuple[DataFrame, DataFrame]:
    """Windows over the evidence against the reference in ``piles``, and the
    reads that touch them."""
    from ..operators import haplotypes as hp

    regions = norm_materialize(ms.active_regions(piles, insertions=ms.insertion_counts(aln)))
    windows = norm_materialize(hp.assembly_windows(regions, g.tiles, g.tile))
    return windows, norm_materialize(hp.window_reads(aln, windows))


def assembled_calls(aln: DataFrame, piles: DataFrame, g: Genome) -> DataFrame:
    """Genotypes and phase of all variants on local haplotypes."""
    from ..operators import haplotypes as hp

    windows, reads = _windows_and_reads(aln, piles, g)
    found = norm_materialize(hp.assemble_haplotypes(reads, windows))
    return hp.haplotype_genotypes(norm_materialize(hp.weigh_reads(reads, found)), found)


def assemble_haplotypes(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's candidate haplotypes of the windows with evidence against
    the reference inside the target regions, with their variants."""
    from ..operators import haplotypes as hp

    windows, reads = _windows_and_reads(_aln(spark, folder), _target_pileup(spark, folder), genome(spark, folder))
    return hp.assemble_haplotypes(reads, windows)


def phase_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls on local haplotypes with PGT, PID and PS where reads link them."""
    calls = assembled_calls(_aln(spark, folder), norm_materialize(pileup(spark, folder)), genome(spark, folder))
    return calls.where(F.col("gt") != F.array(F.lit(0), F.lit(0)))


def call_sample_gvcfs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-sample gVCF records (variant calls and reference blocks) inside
    the target regions, written partitioned by sample (``gvcf``).  Insertions,
    deletions and phase come from local haplotypes."""
    from ..operators import calling

    base = output_dir(spark, "call_sample_gvcfs", out)
    piles = norm_materialize(_target_pileup(spark, folder))
    assembled = assembled_calls(_aln(spark, folder), piles, genome(spark, folder))
    calls = norm_materialize(calling.with_assembled(calling.genotype_likelihoods(piles), assembled))
    records = calling.gvcf_records(calls, calling.reference_blocks(calls))
    write_by_sample(records, f"{base}/gvcf")
    return read_as(spark, f"{base}/gvcf", records).select("sample", "contig", "pos", "end", "ref", "alts", "call")


def norm_materialize(df: DataFrame) -> DataFrame:
    from ..operators.normalize import materialize

    return materialize(df)


def alignment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reads, aligned bases, mismatch, indel and chimera rates and strand
    balance per sample and mate category."""
    return ms.alignment_summary(_aln(spark, folder))

ADD_MATE_TAGS_SQL = """WITH a AS (SELECT DISTINCT ON (sample, line_no) *, (flag & 2304) = 0 AS prim FROM alignments),
t AS (
  SELECT sample, qname,
    count_if(prim) AS np,
    count_if(prim AND (flag & 64) <> 0) AS n1,
    count_if(prim AND (flag & 128) <> 0) AS n2,
    first(struct_pack(flag := flag, cigar := cigar, mapq := mapq)) FILTER (WHERE prim AND (flag & 64) <> 0) AS r1,
    first(struct_pack(flag := flag, cigar := cigar, mapq := mapq)) FILTER (WHERE prim AND (flag & 128) <> 0) AS r2
  FROM a GROUP BY sample, qname
),
j AS (
  SELECT a.sample, a.line_no,
    a.prim AND t.np = 2 AND t.n1 = 1 AND t.n2 = 1 AND (((a.flag & 64) <> 0) <> ((a.flag & 128) <> 0)) AS valid,
    CASE WHEN (a.flag & 64) <> 0 THEN t.r2 ELSE t.r1 END AS mate
  FROM a JOIN t ON a.sample = t.sample AND a.qname = t.qname
)
SELECT sample, line_no,
  CASE WHEN valid AND (mate.flag & 4) = 0 THEN mate.cigar END AS mc,
  CASE WHEN valid AND (mate.flag & 4) = 0 THEN CAST(mate.mapq AS VARCHAR) END AS mq
FROM j"""
