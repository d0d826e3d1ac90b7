"""Read alignment and the whole workflow, FASTQ files to the per-sample
allele-frequency report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alignments as al
from ..operators import calling, cohort
from ..operators import filtering as flt
from ..operators import mapping_stats as ms
from ..operators import normalize as norm
from ..operators import reads as rd
from ..operators.aligner import place_reads
from ..operators.genome_prep import seed_candidates, seed_table
from ..operators.site_evidence import annotate_sites
from ..functions.intervals import overlapping_semi
from ..sources import fastq
from ..sources.genome import attach_base
from ..sources.tables import load
from .alignments import assembled_calls
from .common import genome, output_dir, read_as
from .reference import scored_modes
from .variants import allele_frequency_report

TRIMMERS = ("windowed", "default")
DUPLICATE_METHODS = ("mark", "remove")
FILTER_METHODS = ("hard", "learned")


def _cleaned_pairs(reads: DataFrame, trimmer: str) -> DataFrame:
    """Reads of both mates that survive cleaning (unpaired survivors are
    set aside and not aligned)."""
    if trimmer == "windowed":
        return rd.trim_windowed(reads).where(F.col("status") == "paired")
    tails = rd.cut_tail(reads).drop("new_length", "_q")
    pairs = norm.materialize(rd.add_insert_length(rd.pair_reads(tails)))
    pairs = rd.trim_adapters(pairs, rd.detect_adapters(pairs))
    ok = rd.filter_reason("seq1", "qual1").isNull() & rd.filter_reason("seq2", "qual2").isNull() & F.col("file_id1").isNotNull() & F.col("file_id2").isNotNull()
    kept = pairs.where(ok)
    one = kept.select("sample", "read_id", F.lit(1).alias("mate"), F.col("seq1").alias("seq"), F.col("qual1").alias("qual"))
    two = kept.select("sample", "read_id", F.lit(2).alias("mate"), F.col("seq2").alias("seq"), F.col("qual2").alias("qual"))
    return one.unionByName(two)


def aligned_records(spark: SparkSession, folder: str, trimmer: str = "windowed") -> DataFrame:
    """Cleaned read pairs placed on the genome, mates fixed, records past
    contig ends clipped; ``line_no`` numbers the records per run."""
    g = genome(spark, folder)
    reads = fastq.valid_reads(load(spark, folder, "fastq_files"), load(spark, folder, "reads"))
    pairs = norm.materialize(_cleaned_pairs(reads, trimmer).select("sample", "read_id", "mate", "seq", "qual"))
    cands = seed_candidates(pairs, seed_table(g.tiles))
    placed = norm.materialize(place_reads(pairs, cands, g.tiles, g.tile, g.contigs).withColumn("line_no", F.monotonically_increasing_id()))
    fixed = al.fix_mates(placed).drop("ms")
    return al.clean_alignments(fixed, g.contigs)


def align_reads_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Map each sample's cleaned read pairs, fix mates, clip at contig ends
    and store the alignments partitioned by sample (``alignments``)."""
    base = output_dir(spark, "align_reads_job", out)
    records = aligned_records(spark, folder)
    records.write.mode("overwrite").partitionBy("sample").parquet(f"{base}/alignments")
    return read_as(spark, f"{base}/alignments", records)


def call_cohort(
    spark: SparkSession,
    folder: str,
    trimmer: str = "windowed",
    duplicates: str = "mark",
    filtering: str = "hard",
    out: str | None = None,
    models: dict | None = None,
) -> DataFrame:
    """FASTQ files to the per-sample allele-frequency report: clean, align,
    mark or remove duplicates, call per sample inside the target regions,
    merge and genotype the cohort, annotate its sites from the alignments,
    normalise, filter by rules or by the learned model, and report.  Each stage is written under the output
    folder, so every later stage starts from a short plan.  ``models`` sets the
    mixtures of the learned model."""
    if trimmer not in TRIMMERS:
        raise ValueError(f"trimmer must be one of {TRIMMERS}, not {trimmer!r}")
    if duplicates not in DUPLICATE_METHODS:
        raise ValueError(f"duplicates must be one of {DUPLICATE_METHODS}, not {duplicates!r}")
    if filtering not in FILTER_METHODS:
        raise ValueError(f"filtering must be one of {FILTER_METHODS}, not {filtering!r}")
    g = genome(spark, folder)
    base = output_dir(spark, "call_cohort", out)
    aligned_records(spark, folder, trimmer).write.mode("overwrite").parquet(f"{base}/alignments")
    aln = spark.read.parquet(f"{base}/alignments")
    deduped = al.mark_duplicates(aln) if duplicates == "mark" else al.remove_duplicates(aln)
    deduped.write.mode("overwrite").parquet(f"{base}/deduplicated")
    aln = spark.read.parquet(f"{base}/deduplicated")
    piles = attach_base(ms.pileup(aln), g.tiles, g.tile, "contig", "pos", "ref_base").withColumn("_e", F.col("pos"))
    regions = load(spark, folder, "target_regions").withColumn("_s", F.col("start0") + 1)
    piles = overlapping_semi(piles, regions, "pos", "_e", "_s", "end", left_max_length=1).drop("_e")
    piles = norm.materialize(piles)
    calls = norm.materialize(calling.with_assembled(calling.genotype_likelihoods(piles), assembled_calls(aln, piles, g)))
    calling.gvcf_records(calls, calling.reference_blocks(calls)).write.mode("overwrite").parquet(f"{base}/gvcf")
    gvcf = spark.read.parquet(f"{base}/gvcf")
    samples = sorted(r["sample"] for r in gvcf.select("sample").distinct().collect())
    combined = norm.materialize(cohort.combine_gvcfs(gvcf, samples))
    genotyped = norm.materialize(cohort.joint_genotype(combined).withColumn("callset", F.lit("cohort")))
    annotate_sites(genotyped, aln).write.mode("overwrite").parquet(f"{base}/cohort")
    records = norm.normalize(spark.read.parquet(f"{base}/cohort"), g.tiles, g.tile)
    if filtering == "hard":
        passing = flt.keep_passing(flt.tag_by_type(records))
    else:
        from ..operators import recalibration as rc

        passing = flt.keep_passing(rc.apply_recalibration(scored_modes(spark, records, folder, models)))
    report = allele_frequency_report(passing)
    report.write.mode("overwrite").parquet(f"{base}/report")
    return spark.read.parquet(f"{base}/report")


def call_cohort_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The whole workflow with the default choices (windowed trimmer,
    duplicate marking, rule-based filters)."""
    return call_cohort(spark, folder)
