"""Per-sample gVCF records: the sample map of the cohort merge and the
stretches no record covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.genome import Contig


def gvcf_sample_map(gvcf: DataFrame, manifest: DataFrame) -> DataFrame:
    """Samples of the gVCF records that are also in the FASTQ manifest, in
    byte order of the name, with their count of distinct records."""
    known = manifest.where(F.col("sample").isNotNull()).select("sample").distinct()
    counts = gvcf.dropDuplicates().groupBy("sample").agg(F.count(F.lit(1)).alias("n_records"))
    kept = counts.join(known, "sample", "left_semi")
    # one row per sample of the cohort: a single ordered partition is small
    return kept.withColumn("sample_rank", F.row_number().over(Window.orderBy("sample")).cast("int")).select(
        "sample", "sample_rank", "n_records"
    )


def coverage_gaps(gvcf: DataFrame, contigs: list[Contig]) -> DataFrame:
    """Per sample and genome contig, maximal runs of positions ``1..length``
    covered by none of the sample's records (``pos..end``)."""
    names = F.array(*[F.struct(F.lit(c.name).alias("contig"), F.lit(c.length).cast("long").alias("length")) for c in contigs])
    lengths = {c.name: c.length for c in contigs}
    length_of = F.create_map(*[x for n, v in lengths.items() for x in (F.lit(n), F.lit(v))])
    r = gvcf.select("sample", "contig", "pos", "end").distinct().where(F.col("contig").isin(list(lengths)))
    r = r.withColumn("_len", length_of[F.col("contig")].cast("long"))
    w = Window.partitionBy("sample", "contig").orderBy("pos", "end")
    prev = F.coalesce(F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    r = r.withColumn("_prev", prev)
    inner = r.where(F.col("pos") > F.col("_prev") + 1).select(
        "sample", "contig", (F.col("_prev") + 1).alias("gap_start"), F.least(F.col("pos") - 1, F.col("_len")).alias("gap_end")
    )
    last = r.groupBy("sample", "contig").agg(F.max("end").alias("_last"), F.first("_len").alias("_len"))
    tail = last.where(F.col("_last") < F.col("_len")).select(
        "sample", "contig", (F.col("_last") + 1).alias("gap_start"), F.col("_len").alias("gap_end")
    )
    seen = r.select("sample", "contig").distinct()
    every = gvcf.select("sample").distinct().select("sample", F.inline(names))
    empty = every.join(seen, ["sample", "contig"], "left_anti").select(
        "sample", "contig", F.lit(1).cast("long").alias("gap_start"), F.col("length").alias("gap_end")
    )
    gaps = inner.unionByName(tail).unionByName(empty).where(F.col("gap_end") >= F.col("gap_start"))
    return gaps.withColumn("length", F.col("gap_end") - F.col("gap_start") + 1)
