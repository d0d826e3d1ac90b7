"""Jobs that compare samples with each other and with themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import annotation as ann
from ..operators import comparisons as cmp
from ..operators import mapping_stats as ms
from ..operators.gene_sequences import sample_sequences
from ..operators.normalize import materialize
from ..operators.population import main_axes, sample_distances, samples_in_order
from ..operators.selection import gene_selection
from ..sources.tables import load
from .common import genome, output_dir
from .variants import filtered_records


def _passing_snps(spark: SparkSession, folder: str) -> DataFrame:
    _, passing = filtered_records(spark, folder)
    return passing.where(F.col("type") == "SNP")


def gene_copy_number_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Copy number of each gene per sample, to find amplified or deleted genes."""
    aln = load(spark, folder, "alignments").dropDuplicates(["sample", "line_no"])
    path = output_dir(spark, "gene_copy_number_job", out)
    cmp.gene_copy_number(ms.usable_depth_runs(aln), load(spark, folder, "features"), aln).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sample_identity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of each sample's reads with its genotypes, to find swapped or
    contaminated samples before the cohort merge."""
    aln = load(spark, folder, "alignments").dropDuplicates(["sample", "line_no"])
    return cmp.sample_identity(ms.pileup(aln), load(spark, folder, "gvcf_calls"), aln)


def within_sample_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Diversity within each sample against that of its call set."""
    return cmp.within_sample_diversity(_passing_snps(spark, folder))


def sample_gene_sequences_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every sample's own coding sequence and protein of each intact gene, to
    compare resistance and vaccine-target haplotypes between samples.  Passing
    records whose REF matches the genome are applied where more than half of a
    sample's reads have the ALT."""
    g, features = genome(spark, folder), load(spark, folder, "features")
    intact = materialize(ann.build_transcripts(features, g.tiles, g.tile).where(F.col("check") == "ok"))
    segments = ann.coding_segments(features, g.tiles, g.tile).join(intact.select("transcript_id"), "transcript_id", "left_semi")
    _, passing = filtered_records(spark, folder)
    names = load(spark, folder, "variant_sites").select("callset", F.transform("calls", lambda c: c["sample"]).alias("names"))
    samples = names.distinct().select("callset", F.explode("names").alias("sample")).distinct()
    path = output_dir(spark, "sample_gene_sequences_job", out)
    sample_sequences(passing.where("ref_ok"), samples, intact, segments.select("transcript_id", "contig", "start", "end", "bases")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sample_relatedness_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Genetic distance of every two samples of a call set, to find repeated
    samples, clones and close relatives.  It compares the samples' read shares
    at passing SNPs, not their genotypes, so mixed infections count as such."""
    samples = materialize(samples_in_order(load(spark, folder, "variant_sites")))
    path = output_dir(spark, "sample_relatedness_job", out)
    sample_distances(_passing_snps(spark, folder), samples).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def population_structure_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Place of every sample on the main axes of its call set's variation, to
    show populations, outliers and batch effects."""
    samples = materialize(samples_in_order(load(spark, folder, "variant_sites")))
    path = output_dir(spark, "population_structure_job", out)
    main_axes(_passing_snps(spark, folder), samples).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def gene_selection_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Amino-acid-changing against silent diversity of each intact gene, to find
    genes under selection such as vaccine targets and drug-resistance genes."""
    g, features = genome(spark, folder), load(spark, folder, "features")
    intact = materialize(ann.build_transcripts(features, g.tiles, g.tile).where(F.col("check") == "ok"))
    effects = ann.predict_effects(cmp.distinct_records(_passing_snps(spark, folder)), ann.segment_offsets(features, intact))
    path = output_dir(spark, "gene_selection_job", out)
    gene_selection(effects, intact, load(spark, folder, "variant_sites")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
