"""Read statistics: per-file and per-sample summaries of raw and trimmed
reads, a trimming-style quality report and library complexity.  All are
aggregations with map-side partial aggregation, so a hot sample costs one
partial row per task before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.quality import count_at_least


def fastq_file_stats(manifest: DataFrame, reads: DataFrame) -> DataFrame:
    """Per named file: record count and min, mean (one decimal, half-even)
    and max read length; files without records get zeros."""
    distinct = reads.dropDuplicates(["file_id", "record_no"]).select("file_id", F.length("seq").alias("_len"))
    per_file = distinct.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("num_seqs"),
        F.min("_len").cast("long").alias("min_len"),
        F.avg("_len").alias("_avg"),
        F.max("_len").cast("long").alias("max_len"),
    )
    named = manifest.where(F.col("sample").isNotNull()).select("file_id", "sample", "mate")
    j = named.join(per_file, "file_id", "left")
    return j.select(
        "file_id",
        "sample",
        "mate",
        F.coalesce("num_seqs", F.lit(0)).cast("long").alias("num_seqs"),
        F.coalesce("min_len", F.lit(0)).cast("long").alias("min_len"),
        F.coalesce(F.bround("_avg", 1), F.lit(0.0)).alias("avg_len"),
        F.coalesce("max_len", F.lit(0)).cast("long").alias("max_len"),
    )


def raw_read_stats(file_stats: DataFrame) -> DataFrame:
    """Per sample: summed counts, min of minima, unweighted mean of the file
    means and max of maxima (every lane and mate file counts once)."""
    return file_stats.groupBy(F.col("sample").alias("id")).agg(
        F.sum("num_seqs").cast("long").alias("reads_raw_total"),
        F.min("min_len").cast("long").alias("reads_raw_len_min"),
        F.avg("avg_len").alias("reads_raw_len_avg"),
        F.max("max_len").cast("long").alias("reads_raw_len_max"),
    )


def trimmed_read_stats(trimmed: DataFrame) -> DataFrame:
    """Paired and unpaired summaries per sample, inner-joined on sample.

    Groups are ``(sample, mate, status)``; per sample and status the counts
    are summed, lengths take min and max, and the mean is the unweighted
    mean of the groups' means (each rounded half-even to one decimal)."""
    g = trimmed.groupBy("sample", "mate", "status").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.length("seq")).alias("mn"),
        F.max(F.length("seq")).alias("mx"),
        F.bround(F.avg(F.length("seq")), 1).alias("avg"),
    )

    def side(status: str, prefix: str) -> DataFrame:
        return (
            g.where(F.col("status") == status)
            .groupBy(F.col("sample").alias("id"))
            .agg(
                F.sum("n").cast("long").alias(f"{prefix}_total"),
                F.min("mn").cast("long").alias(f"{prefix}_len_min"),
                F.avg("avg").alias(f"{prefix}_len_avg"),
                F.max("mx").cast("long").alias(f"{prefix}_len_max"),
            )
        )

    return side("paired", "reads_trim").join(side("unpaired", "reads_unpaired"), "id", "inner")


def read_quality_report(reads: DataFrame) -> DataFrame:
    """Per sample: reads, bases, Q20 and Q30 bases, GC share and reads that
    failed the instrument's filter."""
    gc = F.length("seq") - F.length(F.regexp_replace("seq", "[GCgc]", ""))
    failed = F.coalesce(F.col("header").rlike(r"^\S*\s+[^:]*:Y"), F.lit(False))
    return (
        reads.select(
            "sample",
            F.length("seq").alias("_len"),
            count_at_least("qual", 20).alias("_q20"),
            count_at_least("qual", 30).alias("_q30"),
            gc.alias("_gc"),
            failed.alias("_failed"),
        )
        .groupBy("sample")
        .agg(
            F.count(F.lit(1)).alias("reads"),
            F.sum("_len").cast("long").alias("bases"),
            F.sum("_q20").cast("long").alias("q20_bases"),
            F.sum("_q30").cast("long").alias("q30_bases"),
            F.sum("_gc").alias("_gc"),
            F.count_if("_failed").alias("failed_filter"),
        )
        .withColumn("gc_content", F.when(F.col("bases") > 0, F.col("_gc") / F.col("bases")))
        .select("sample", "reads", "bases", "q20_bases", "q30_bases", "gc_content", "failed_filter")
    )


def kmer_complexity(reads: DataFrame, k: int = 25, rsd: float = 0.004) -> DataFrame:
    """Per sample: exact count of ``k``-mer occurrences without ``N`` and an
    HLL++ estimate of distinct ``k``-mers.  Sketches merge map-side, so only
    one sketch per sample and task is shuffled.  Samples without a ``k``-mer
    count 0."""
    n = F.length("seq") - k + 1
    starts = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    clean = F.filter(F.transform(starts, lambda i: F.substring("seq", i, k)), lambda kmer: ~kmer.contains("N"))
    kmers = reads.select("sample", F.explode_outer(clean).alias("kmer"))
    return kmers.groupBy("sample").agg(
        F.count("kmer").alias("total_kmers"),
        F.approx_count_distinct("kmer", rsd).alias("distinct_kmers"),
    )
