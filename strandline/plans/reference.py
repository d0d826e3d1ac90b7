"""Reference preparation, the effect database, effect prediction and
gVCF bookkeeping jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.intervals import overlapping_semi
from ..operators import annotation as ann
from ..operators import filtering as flt
from ..operators import gvcf as gv
from ..operators import normalize as norm
from ..operators.alignments import mark_duplicates
from ..operators.genome_prep import seed_table as seed_table_op
from ..operators.hgvs import coding_indels
from ..operators.site_evidence import annotate_from_calls, annotate_sites
from ..operators.supplied import compare_supplied, expected_sequences, unknown_sequences
from ..sources import fastq
from ..sources import gff
from ..sources.genome import sequence_dictionary
from ..sources.tables import load
from ..sources.text import fasta_tiles
from ..sources.tsv import write_tsv, write_wide
from . import reads as reads_plans
from . import variants as vjobs
from .common import genome, output_dir, read_as, write_by_sample


def parse_gff(spark: SparkSession, folder: str) -> DataFrame:
    """Annotation lines with parsed attributes, ID and Parent."""
    return gff.parse_gff(load(spark, folder, "features")).select(
        "contig", "source", "type", "start", "end", "score", "strand", "phase", "attributes", "id", "parent"
    )


def gff_to_bed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """10-column BED rows of lines mentioning protein_coding_gene, written as
    tab-separated text in order of contig, start and end."""
    rows = gff.gff_to_bed(load(spark, folder, "features")).orderBy("contig", "start0", "end")
    write_tsv(rows, output_dir(spark, "gff_to_bed", out), header=False)
    return rows


def harmonize_protein_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Protein ids renamed so that protein and CDS names join."""
    return ann.harmonize_protein_ids(load(spark, folder, "features")).select("transcript_id", "protein_source_id", "protein_id")


def sequence_dictionary_table(spark: SparkSession, folder: str) -> DataFrame:
    """Name, genome order, length and MD5 of every contig."""
    g = genome(spark, folder)
    return sequence_dictionary(g.tiles, g.contigs).select("contig", "contig_idx", "length", "md5")


def prepare_reference(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the sequence dictionary (``dictionary``), the gene BED export
    (``genes.bed``, sorted, tab-separated without header) and the genome as
    tiles partitioned by contig and sorted by position (``tiles``); returns
    the dictionary."""
    g = genome(spark, folder)
    base = output_dir(spark, "prepare_reference", out)
    sequence_dictionary(g.tiles, g.contigs).write.mode("overwrite").parquet(f"{base}/dictionary")
    bed = gff.gff_to_bed(load(spark, folder, "features")).orderBy("contig", "start0", "end")
    write_tsv(bed, f"{base}/genes.bed", header=False)
    g.tiles.repartition("contig").sortWithinPartitions("contig", "tile_start").write.mode("overwrite").partitionBy("contig").parquet(
        f"{base}/tiles"
    )
    return spark.read.parquet(f"{base}/dictionary").select("contig", "contig_idx", "length", "md5")


def transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """The transcript table of the effect database, without writing it."""
    g = genome(spark, folder)
    return ann.build_transcripts(load(spark, folder, "features"), g.tiles, g.tile)


def build_transcripts_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the effect database: write the transcript table and fail when a
    protein id does not name a transcript."""
    base = output_dir(spark, "build_transcripts_job", out)
    transcripts(spark, folder).write.mode("overwrite").parquet(f"{base}/transcripts")
    stored = spark.read.parquet(f"{base}/transcripts")
    bad = ann.unjoined_protein_ids(stored).select("transcript_id", "protein_id").limit(5).collect()
    if bad:
        raise ValueError(f"protein ids do not join transcripts: {[(r[0], r[1]) for r in bad]}")
    return stored


def check_transcripts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compare the spliced coding sequences and proteins with those supplied as
    FASTA files, before the effect database is used.  Writes the comparison
    (``checks``) and the supplied sequences of no known transcript (``unknown``);
    returns the comparison."""
    base = output_dir(spark, "check_transcripts", out)
    supplied = fasta_tiles(load(spark, folder, "text_files"), load(spark, folder, "text_lines"))
    expected = norm.materialize(expected_sequences(transcripts(spark, folder)))
    unknown_sequences(supplied, expected).write.mode("overwrite").parquet(f"{base}/unknown")
    compare_supplied(supplied, expected).write.mode("overwrite").parquet(f"{base}/checks")
    return spark.read.parquet(f"{base}/checks")


def predict_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Codon effects of single-base substitutions on checked transcripts."""
    features = load(spark, folder, "features")
    tx = transcripts(spark, folder)
    segs = ann.segment_offsets(features, tx)
    split = norm.split_multiallelic(load(spark, folder, "variant_sites"))
    snvs = split.where(F.upper("ref").rlike("^[ACGT]$") & F.upper("alt").rlike("^[ACGT]$"))
    out = ann.predict_effects(snvs, segs)
    return out.select(
        "callset", "contig", "pos", "ref", "alt", "transcript_id", "cds_pos", "codon_ref", "codon_alt", "aa_change", "effect", "impact"
    )


def seed_table(spark: SparkSession, folder: str) -> DataFrame:
    """19-mer positions of the genome without over-frequent k-mers."""
    g = genome(spark, folder)
    return seed_table_op(g.tiles)


def restrict_to_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Variant records overlapping a target region."""
    sites = load(spark, folder, "variant_sites").withColumn("_end", F.col("pos") + F.length("ref") - 1)
    regions = load(spark, folder, "target_regions").withColumn("_s", F.col("start0") + 1)
    kept = overlapping_semi(sites, regions, "pos", "_end", "_s", "end")
    return kept.select("callset", "contig", "pos", "ref", "alts")


def gene_variant_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Per protein-coding gene and call set: passing records in its span and
    the samples carrying any of them."""
    genes = gff.parse_gff(load(spark, folder, "features")).where(F.col("type") == "protein_coding_gene")
    genes = genes.select(F.col("id").alias("gene_id"), F.col("contig").alias("_gc"), F.col("start").alias("_gs"), F.col("end").alias("_ge")).distinct()
    _, passing = vjobs.filtered_records(spark, folder)
    recs = passing.select("callset", "contig", "pos", "calls")
    from ..functions.intervals import overlap_pairs

    recs = recs.withColumn("_pe", F.col("pos"))
    pairs = overlap_pairs(recs, genes, "pos", "_pe", "_gs", "_ge", left_contig="contig", right_contig="_gc")
    n = pairs.groupBy("gene_id", "callset", "contig").agg(F.count(F.lit(1)).alias("n_records"))
    carriers = pairs.select("gene_id", "callset", F.inline("calls")).where(F.array_contains("gt", 1))
    c = carriers.groupBy("gene_id", "callset").agg(F.countDistinct("sample").alias("n_carriers"))
    return n.join(c, ["gene_id", "callset"], "left").select(
        "gene_id", "callset", "contig", "n_records", F.coalesce("n_carriers", F.lit(0)).alias("n_carriers")
    )


def recalibration_features(spark: SparkSession, folder: str) -> DataFrame:
    """Resource labels and standardised annotations of SNPs and indels."""
    sites = load(spark, folder, "variant_sites")
    known = load(spark, folder, "known_sites")
    parts = [flt.recalibration_features(flt.select_variants(sites, m), known, m) for m in ("SNP", "INDEL")]
    return parts[0].unionByName(parts[1]).select(
        "callset", "contig", "pos", "ref", "alts", "mode", "in_resource", "z_qd", "z_dp", "z_fs", "z_sor", "z_mq"
    )


def gvcf_sample_map(spark: SparkSession, folder: str) -> DataFrame:
    """Samples entering the cohort merge, in name order."""
    manifest = fastq.sample_manifest(load(spark, folder, "fastq_files"))
    return gv.gvcf_sample_map(load(spark, folder, "gvcf_calls"), manifest)


def gvcf_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Genome stretches no gVCF record of a sample covers."""
    g = genome(spark, folder)
    return gv.coverage_gaps(load(spark, folder, "gvcf_calls"), g.contigs).select("sample", "contig", "gap_start", "gap_end", "length")


# Reference SQL (DuckDB) stating what the queries above return, over the
# input tables registered as views under their names.

RESTRICT_TO_INTERVALS_SQL = """SELECT v.callset, v.contig, v.pos, v.ref, v.alts FROM variant_sites v
WHERE EXISTS (SELECT 1 FROM target_regions r
              WHERE r.contig = v.contig AND v.pos <= r."end" AND v.pos + length(v.ref) - 1 >= r.start0 + 1)"""

HARMONIZE_PROTEIN_IDS_SQL = r"""WITH c AS (
  SELECT DISTINCT
    trim(regexp_extract(attrs, '(^|;)\s*Parent\s*=([^;]*)', 2)) AS transcript_id,
    trim(regexp_extract(attrs, '(^|;)\s*protein_source_id\s*=([^;]*)', 2)) AS protein_source_id
  FROM features WHERE type = 'CDS'
)
SELECT transcript_id, protein_source_id,
  CASE WHEN strpos(protein_source_id, '1-p1') > 0
       THEN substr(protein_source_id, 1, strpos(protein_source_id, '1-p1') - 1) || '1' || substr(protein_source_id, strpos(protein_source_id, '1-p1') + 4)
       ELSE protein_source_id END AS protein_id
FROM c"""

GVCF_SAMPLE_MAP_SQL = f"""WITH {reads_plans.MANIFEST_CTE},
s AS (SELECT sample, count(*) AS n_records FROM (SELECT DISTINCT * FROM gvcf_calls) GROUP BY sample)
SELECT sample, CAST(row_number() OVER (ORDER BY sample) AS INTEGER) AS sample_rank, n_records
FROM s WHERE sample IN (SELECT sample FROM manifest WHERE sample IS NOT NULL)"""


def scored_modes(spark: SparkSession, records: DataFrame, folder: str, models: dict | None = None) -> DataFrame:
    """VQSLOD of the SNP and indel records.  ``models`` has the
    :class:`~strandline.operators.recalibration.Mixtures` of each mode."""
    from ..operators import recalibration as rc

    known = load(spark, folder, "known_sites")
    parts = []
    for mode in ("INDEL", "SNP"):
        feats = norm.materialize(flt.recalibration_features(flt.select_variants(records, mode), known, mode))
        parts.append(rc.recalibrate(feats, (models or rc.MODELS)[mode]))
    return parts[0].unionByName(parts[1])


def recalibrate(spark: SparkSession, folder: str, models: dict | None = None) -> DataFrame:
    """VQSLOD of every SNP and indel record from the good and bad mixtures."""
    scored = scored_modes(spark, load(spark, folder, "variant_sites"), folder, models)
    return scored.select("callset", "contig", "pos", "ref", "alts", "mode", "in_resource", "vqslod")


def tranches(spark: SparkSession, folder: str, models: dict | None = None) -> DataFrame:
    """VQSLOD cut-offs per truth-sensitivity level with known/novel counts and Ti/Tv."""
    from ..operators import recalibration as rc

    scored = norm.materialize(scored_modes(spark, load(spark, folder, "variant_sites"), folder, models))
    return rc.tranches(scored.where(F.col("mode") == "SNP"), "SNP").unionByName(rc.tranches(scored.where(F.col("mode") == "INDEL"), "INDEL"))


def apply_recalibration(spark: SparkSession, folder: str, models: dict | None = None) -> DataFrame:
    """Records tagged below the VQSLOD cut-offs (indels -2.0, SNPs 0.0); all kept."""
    from ..operators import recalibration as rc

    scored = scored_modes(spark, load(spark, folder, "variant_sites"), folder, models)
    return rc.apply_recalibration(scored).select("callset", "contig", "pos", "ref", "alts", "mode", "vqslod", "filters")


def learned_filter_job(spark: SparkSession, folder: str, out: str | None = None, models: dict | None = None) -> DataFrame:
    """Learned branch over the normalised cohort: score indels then SNPs,
    tag records below the cut-offs (``tagged``) and keep the passing ones
    (``passing``, returned)."""
    from ..operators import recalibration as rc

    base = output_dir(spark, "learned_filter_job", out)
    records = vjobs.normalized_records(spark, folder)
    tagged = rc.apply_recalibration(scored_modes(spark, records, folder, models))
    tagged.write.mode("overwrite").parquet(f"{base}/tagged")
    stored = spark.read.parquet(f"{base}/tagged")
    passing = flt.keep_passing(stored)
    passing.write.mode("overwrite").parquet(f"{base}/passing")
    return spark.read.parquet(f"{base}/passing").select("callset", "contig", "pos", "ref", "alt", "mode", "vqslod")


def locate_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Location of each split record relative to transcripts within 5 kb."""
    models = ann.transcript_models(load(spark, folder, "features"))
    split = norm.split_multiallelic(load(spark, folder, "variant_sites")).select("callset", "contig", "pos", "ref", "alt")
    return ann.locate_variants(split, models)


def _cohort_samples(spark: SparkSession, folder: str) -> list[str]:
    """Sample names of the cohort merge in rank order (one row per sample)."""
    return [r["sample"] for r in gvcf_sample_map(spark, folder).orderBy("sample_rank").collect()]


def combine_gvcfs(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort sites with every sample's call, alleles united and AD/PL remapped."""
    from ..operators import cohort

    samples = _cohort_samples(spark, folder)
    gvcf = load(spark, folder, "gvcf_calls").where(F.col("sample").isin(samples))
    return cohort.combine_gvcfs(gvcf, samples).select("contig", "pos", "ref", "site_alts", "calls")


def joint_genotype(spark: SparkSession, folder: str) -> DataFrame:
    """Jointly genotyped cohort records with QUAL, AC, AN and AF (QUAL >= 30)."""
    from ..operators import cohort

    return cohort.joint_genotype(combine_gvcfs(spark, folder))


def joint_genotyping_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the samples of the sample map inside the target regions into a
    cohort store (``store``, Parquet by contig) and genotype it into one cohort VCF (``records`` and
    ``vcf`` shards)."""
    from ..operators import cohort
    from ..sources.vcf import write_vcf

    g = genome(spark, folder)
    base = output_dir(spark, "joint_genotyping_job", out)
    sites = combine_gvcfs(spark, folder).withColumn("_end", F.col("pos") + F.length("ref") - 1)
    regions = load(spark, folder, "target_regions").withColumn("_start", F.col("start0") + 1)
    sites = overlapping_semi(sites, regions, "pos", "_end", "_start", "end").drop("_end")
    sites.write.mode("overwrite").partitionBy("contig").parquet(f"{base}/store")
    store = read_as(spark, f"{base}/store", sites)
    records = annotate_from_calls(cohort.joint_genotype(store).withColumn("callset", F.lit("cohort")))
    records.write.mode("overwrite").parquet(f"{base}/records")
    stored = spark.read.parquet(f"{base}/records")
    write_vcf(stored, f"{base}/vcf", g.contigs)
    return stored


def site_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """DP, QD, FS, SOR, MQ, MQRankSum and ReadPosRankSum of each cohort site,
    from the reads of the samples that carry an ALT; null where they can't tell."""
    records = norm.materialize(joint_genotype(spark, folder))
    aln = mark_duplicates(load(spark, folder, "alignments").dropDuplicates(["sample", "line_no"]))
    names = ("DP", "QD", "FS", "SOR", "MQ", "MQRankSum", "ReadPosRankSum")
    return annotate_sites(records, aln).select("contig", "pos", "ref", "alts", *[F.col("info")[n].cast("double").alias(n.lower()) for n in names])


def incremental_gvcf_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Add newly arrived samples to the cohort store and re-genotype.

    The store keeps each sample's de-duplicated gVCF records in its own
    partition (``store/sample=<s>``); a ledger (``samples``) lists the
    samples already stored.  New samples of the sample map are written with
    dynamic partition overwrite (a restart rewrites only their partitions),
    then appended to the ledger; earlier samples are never rewritten.  The
    cohort is then merged from the store and genotyped (``records``)."""
    from ..operators import cohort

    base = output_dir(spark, "incremental_gvcf_merge", out)
    ledger = f"{base}/samples"
    wanted = _cohort_samples(spark, folder)
    try:
        stored_names = {r["sample"] for r in spark.read.parquet(ledger).collect()}
    except Exception as exc:  # first run: no ledger yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        stored_names = set()
    new = [s for s in wanted if s not in stored_names]
    if new:
        fresh = load(spark, folder, "gvcf_calls").where(F.col("sample").isin(new)).dropDuplicates()
        write_by_sample(fresh, f"{base}/store", partitionOverwriteMode="dynamic")
        spark.createDataFrame([(s,) for s in new], "sample string").write.mode("append").parquet(ledger)
    samples = sorted(stored_names | set(new))
    store = read_as(spark, f"{base}/store", load(spark, folder, "gvcf_calls")).where(F.col("sample").isin(samples))
    cohort.joint_genotype(cohort.combine_gvcfs(store, samples)).write.mode("overwrite").parquet(f"{base}/records")
    return spark.read.parquet(f"{base}/records")


def annotated_records(spark: SparkSession, folder: str, records: DataFrame) -> DataFrame:
    """Split records with ``ann``: location and coding effects against the
    effect database, collected most severe first."""
    features = load(spark, folder, "features")
    keyed = norm.materialize(records.withColumn("_rid", F.monotonically_increasing_id()))
    models = ann.transcript_models(features)
    located = ann.locate_variants(keyed.select("_rid", "contig", "pos", "ref", "alt"), models)
    segs = ann.segment_offsets(features, transcripts(spark, folder))
    snvs = keyed.select("_rid", "contig", "pos", "ref", "alt").where(F.upper("ref").rlike("^[ACGT]$") & F.upper("alt").rlike("^[ACGT]$"))
    effects = ann.predict_effects(snvs, segs)
    return ann.collect_annotations(keyed, ann.annotation_entries(located, effects, coding_indels(keyed, segs)))


def annotate_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each split record with its ANN text: all annotations, most severe first."""
    split = norm.split_multiallelic(load(spark, folder, "variant_sites"))
    return annotated_records(spark, folder, split).select("callset", "contig", "pos", "ref", "alt", "ann")


def split_annotation(spark: SparkSession, folder: str) -> DataFrame:
    """The exported site table with ANN replaced by its first annotation's sixteen fields."""
    passing = vjobs.passing_split_records(spark, folder)
    annotated = annotated_records(spark, folder, passing)
    return ann.split_annotation(annotated.select("callset", "contig", "pos", "ref", "alt", "type", "ann"))


def annotate_variants_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Annotate the passing normalised variants and write the wide per-site
    table of each call set (site columns, the sixteen annotation columns,
    then ``<sample>.<FIELD>``) as tab-separated text (``wide/<callset>``).
    Returns the annotated site rows."""
    from ..operators import reports
    from ..sources.vcf import callset_samples

    base = output_dir(spark, "annotate_variants_job", out)
    _, passing = vjobs.filtered_records(spark, folder)
    annotated = annotated_records(spark, folder, passing)
    annotated.write.mode("overwrite").parquet(f"{base}/annotated")
    stored = spark.read.parquet(f"{base}/annotated")
    site = ["contig", "pos", "ref", "alt", "type"]
    for callset, names in sorted(callset_samples(stored).items()):
        part = reports.sample_columns(stored.where(F.col("callset") == callset))
        part = ann.split_annotation(part.select(*[F.col(c).alias({"contig": "CHROM"}.get(c, c.upper())) for c in site], "ann", "samples"))
        write_wide(part, [c for c in part.columns if c != "samples"], reports.CALL_FIELDS, names, f"{base}/wide/{callset}")
    return ann.split_annotation(stored.select("callset", "contig", "pos", "ref", "alt", "type", "ann"))


def seed_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate loci of every read from k-mer seeds shared with the genome."""
    from ..operators.genome_prep import seed_candidates as candidates

    reads = fastq.valid_reads(load(spark, folder, "fastq_files"), load(spark, folder, "reads"))
    return candidates(reads, seed_table(spark, folder))

GVCF_COVERAGE_GAPS_SQL = """WITH t AS (SELECT DISTINCT ON (contig, tile_start) contig, length(seq) AS n FROM genome_tiles),
len AS (SELECT contig, CAST(sum(n) AS BIGINT) AS length FROM t GROUP BY contig),
r AS (SELECT DISTINCT sample, contig, pos, "end" FROM gvcf_calls WHERE contig IN (SELECT contig FROM len)),
w AS (SELECT r.sample, r.contig, r.pos, r."end", l.length,
        coalesce(max(r."end") OVER (PARTITION BY r.sample, r.contig ORDER BY r.pos, r."end" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev
      FROM r JOIN len l ON l.contig = r.contig),
inner_gaps AS (SELECT sample, contig, prev + 1 AS gap_start, least(pos - 1, length) AS gap_end FROM w WHERE pos > prev + 1),
tail AS (SELECT sample, contig, max("end") + 1 AS gap_start, any_value(length) AS gap_end
         FROM w GROUP BY sample, contig HAVING max("end") < any_value(length)),
s AS (SELECT DISTINCT sample FROM gvcf_calls),
empty AS (SELECT s.sample, l.contig, 1 AS gap_start, l.length AS gap_end FROM s CROSS JOIN len l
          WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.sample = s.sample AND r.contig = l.contig)),
gaps AS (SELECT * FROM inner_gaps UNION ALL SELECT * FROM tail UNION ALL SELECT * FROM empty)
SELECT sample, contig, gap_start, gap_end, gap_end - gap_start + 1 AS length FROM gaps WHERE gap_end >= gap_start"""
