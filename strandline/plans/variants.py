"""Cohort VCF jobs: normalisation, rule-based filtering and the final
per-sample allele-frequency report, plus the table-level queries they are
built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.genotype import genotype_text, int_list_text, read_share
from ..operators import filtering as flt
from ..operators import normalize as norm
from ..operators import reports
from ..sources.genome import contig_index
from ..sources.tables import load
from ..sources.tsv import write_tsv, write_wide
from ..sources.vcf import callset_samples, write_vcf
from .common import genome, output_dir

SITE = ["callset", "contig", "pos", "ref"]


def _sites(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "variant_sites")


# ---------------------------------------------------------------- normalisation


def split_multiallelic(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record and ALT, with AC, GT, AD and PL subset to that ALT."""
    out = norm.split_multiallelic(_sites(spark, folder))
    calls = F.transform("calls", lambda c: F.struct(c["sample"].alias("sample"), c["gt"].alias("gt"), c["ad"].alias("ad"), c["pl"].alias("pl")))
    return out.select(*SITE, "alt", "alt_index", "ac", calls.alias("calls"))


def left_align(spark: SparkSession, folder: str) -> DataFrame:
    """Each split record shifted to its leftmost equivalent position."""
    g = genome(spark, folder)
    out = norm.left_align(norm.split_multiallelic(_sites(spark, folder)), g.tiles, g.tile)
    return out.select("callset", "contig", "orig_pos", "orig_ref", "orig_alt", "pos", "ref", "alt")


def check_ref(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with the genome's bases under its REF and whether they agree."""
    g = genome(spark, folder)
    out = norm.check_ref(_sites(spark, folder), g.tiles, g.tile)
    return out.select(*SITE, "genome_ref", "ref_ok")


def set_variant_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with ID ``CHROM:POS:POS:REF:ALT``."""
    return norm.set_variant_ids(_sites(spark, folder)).select(*SITE, "alts", "id")


def drop_monomorphic(spark: SparkSession, folder: str) -> DataFrame:
    """Records with some ALT carried (an INFO AC entry above 0)."""
    return norm.drop_monomorphic(_sites(spark, folder)).select(*SITE, "alts")


def normalized_records(spark: SparkSession, folder: str) -> DataFrame:
    g = genome(spark, folder)
    return norm.normalize(_sites(spark, folder), g.tiles, g.tile)


def normalize_cohort_vcf(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Normalise the cohort VCF and write it as ordered, compressed VCF shards.

    Split, left-align, check REF (warn: mismatches are logged and kept), set
    IDs and drop monomorphic records.  Writes ``records`` (Parquet) and
    ``vcf`` (text shards) under the output folder and returns the records.
    """
    g = genome(spark, folder)
    base = output_dir(spark, "normalize_cohort_vcf", out)
    records = norm.normalize(_sites(spark, folder), g.tiles, g.tile)
    records.write.mode("overwrite").parquet(f"{base}/records")
    stored = spark.read.parquet(f"{base}/records")
    norm.log_ref_mismatches(stored)
    write_vcf(stored, f"{base}/vcf", g.contigs)
    return stored.select("callset", "contig", "pos", "id", "ref", "alt", "ac", "ref_ok")


# ---------------------------------------------------------------- rule-based filtering


def select_variants(spark: SparkSession, folder: str) -> DataFrame:
    """SNP and INDEL records, each with its type."""
    sites = _sites(spark, folder)
    both = flt.select_variants(sites, "SNP").unionByName(flt.select_variants(sites, "INDEL"))
    return both.select(*SITE, "alts", "type")


def _tagged(sites: DataFrame, snp_rules=flt.SNP_RULES) -> DataFrame:
    return flt.tag_by_type(sites, snp_rules=snp_rules)


def hard_filter(spark: SparkSession, folder: str) -> DataFrame:
    """SNP and INDEL records tagged with every rule they fail."""
    return _tagged(_sites(spark, folder)).select(*SITE, "alts", "type", "filters")


def hard_filter_as_wired(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`hard_filter`, but SNPs are filtered with the indel list."""
    return _tagged(_sites(spark, folder), snp_rules=flt.INDEL_RULES).select(*SITE, "alts", "type", "filters")


def merge_variants(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tagged SNPs and indels in one table, written in genome order."""
    g = genome(spark, folder)
    path = output_dir(spark, "merge_variants", out)
    merged = _tagged(_sites(spark, folder)).orderBy(contig_index("contig", g.contigs), "pos")
    merged.select(*SITE, "alts", "type", "filters").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def keep_passing(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged records without any filter tag."""
    return flt.keep_passing(_tagged(_sites(spark, folder))).select(*SITE, "alts", "type")


def passing_split_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split records (one ALT each) that pass the rule-based filters, with calls."""
    split = norm.split_multiallelic(_sites(spark, folder))
    return flt.keep_passing(_tagged(split))


def filtered_records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Normalised records tagged by the rule-based filters, and the passing ones."""
    tagged = _tagged(normalized_records(spark, folder))
    return tagged, flt.keep_passing(tagged)


def hard_filter_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rule-based branch over the normalised cohort: select SNPs and indels,
    tag them, merge in genome order, keep passing records and count both.

    Writes ``tagged``, ``passing`` and ``variant_counts`` under the output
    folder; returns the passing records.
    """
    g = genome(spark, folder)
    base = output_dir(spark, "hard_filter_job", out)
    tagged, _ = filtered_records(spark, folder)
    order = contig_index("contig", g.contigs)
    tagged.repartitionByRange(order, "pos").sortWithinPartitions(order, "pos").write.mode("overwrite").parquet(f"{base}/tagged")
    stored = spark.read.parquet(f"{base}/tagged")
    passing = flt.keep_passing(stored)
    passing.write.mode("overwrite").parquet(f"{base}/passing")
    passed = spark.read.parquet(f"{base}/passing")
    flt.variant_counts(stored, passed).write.mode("overwrite").parquet(f"{base}/variant_counts")
    return passed.select("callset", "contig", "pos", "ref", "alt", "type")


def variant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """SNP and INDEL records of the normalised cohort before and after the rule-based filters."""
    tagged, passing = filtered_records(spark, folder)
    return flt.variant_counts(tagged, passing)


# ---------------------------------------------------------------- reports


def to_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record and sample call, genotype fields as text."""
    out = reports.to_long(_sites(spark, folder))
    return out.select(*SITE, "alts", "sample_name", "gt", "ad", "dp", "gq", "pgt", "pid", "pl", "ps")


def alt_allele_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Each call's ALT read share from its allele depths."""
    out = reports.alt_allele_freq(_sites(spark, folder))
    return out.select(*SITE, "alts", "sample_name", "ad", "alt_allele_freq")


def variants_to_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Passing split records as a site table with per-sample text fields, also
    exported as one wide tab-separated table per call set (``wide/<callset>``)."""
    base = output_dir(spark, "variants_to_table", out)
    passing_split_records(spark, folder).write.mode("overwrite").parquet(f"{base}/records")
    stored = spark.read.parquet(f"{base}/records")
    write_wide_tables(stored, f"{base}/wide")
    return reports.sample_columns(stored).select(*SITE, "alt", "type", "samples")


def sample_call_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per call set and sample: calls, missing, het, hom-alt and missing rate."""
    return reports.sample_call_summary(_sites(spark, folder)).select(
        "callset", "sample", "calls", "missing", "het", "hom_alt", "missing_rate"
    )


def cohort_allele_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Genotype-counted AC, AN and AF per split record, with INFO AF."""
    out = reports.cohort_allele_frequency(norm.split_multiallelic(_sites(spark, folder)))
    return out.select(*SITE, "alt", F.col("ac_gt").alias("ac"), "an", "af", "info_af")


def titv_by_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per call set and sample: Ti/Tv among passing normalised SNPs it carries."""
    _, passing = filtered_records(spark, folder)
    snps = passing.where(F.col("type") == "SNP")
    return reports.titv_by_sample(snps).select("callset", "sample", "transitions", "transversions", "titv")


def known_site_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per call set and type: passing records found among known sites."""
    _, passing = filtered_records(spark, folder)
    known = load(spark, folder, "known_sites")
    return reports.known_site_overlap(passing, known).select("callset", "type", "records", "known", "novel_share")


def write_wide_tables(records: DataFrame, out: str) -> None:
    """One table per call set: site columns, then ``<sample>.<FIELD>``."""
    columns = ["CHROM", "POS", "REF", "ALT", "TYPE"]
    renamed = dict(zip(("contig", "pos", "ref", "alt", "type"), columns))
    for callset, names in sorted(callset_samples(records).items()):
        part = reports.sample_columns(records.where(F.col("callset") == callset)).withColumnsRenamed(renamed)
        write_wide(part, columns, reports.CALL_FIELDS, names, f"{out}/{callset}")


def allele_frequency_report(passing: DataFrame) -> DataFrame:
    """One row per passing record and call with a non-zero ALT read share."""
    x = passing.select("callset", "contig", "pos", "ref", "alt", "alts", F.inline("calls"))
    out = x.select(
        "callset",
        F.col("sample").alias("sample_name"),
        "contig",
        "pos",
        "ref",
        "alt",
        genotype_text("gt", "phased", "ref", "alts").alias("gt"),
        int_list_text("ad").alias("ad"),
        "dp",
        "gq",
        read_share("ad").alias("alt_allele_freq"),
    )
    return out.where(F.col("alt_allele_freq").isNotNull() & (F.col("alt_allele_freq") != 0))


def allele_frequency_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The final report: which passing variants each sample carries and at what
    within-sample read share.

    Writes the wide per-site table of each call set (``wide/<callset>``) and
    then the long report (``report``), both tab-separated with ``NA`` for
    missing values, the report sorted by sample, position, contig, REF and
    ALT.  Returns the report rows.
    """
    base = output_dir(spark, "allele_frequency_job", out)
    _, passing = filtered_records(spark, folder)
    passing.write.mode("overwrite").parquet(f"{base}/passing")
    stored = spark.read.parquet(f"{base}/passing")
    write_wide_tables(stored, f"{base}/wide")
    report = allele_frequency_report(stored).orderBy("sample_name", "pos", "contig", "ref", "alt")
    write_tsv(report, f"{base}/report")
    return report


def allele_frequency_records(spark: SparkSession, folder: str) -> DataFrame:
    """The final report's rows, computed without writing anything."""
    _, passing = filtered_records(spark, folder)
    return allele_frequency_report(passing)


# Reference SQL (DuckDB) stating what the queries above return, over the
# input tables registered as views under their names.

SET_VARIANT_IDS_SQL = """SELECT callset, contig, pos, ref, alts,
  concat_ws(':', contig, CAST(pos AS VARCHAR), CAST(pos AS VARCHAR), ref, array_to_string(alts, ',')) AS id
FROM variant_sites"""

DROP_MONOMORPHIC_SQL = """SELECT callset, contig, pos, ref, alts FROM variant_sites
WHERE coalesce(list_bool_or(list_transform(string_split(info['AC'], ','), lambda x: coalesce(TRY_CAST(x AS INTEGER) > 0, false))), false)"""

ALT_ALLELE_FREQ_SQL = """SELECT callset, contig, pos, ref, alts, c.sample AS sample_name, c.ad AS ad,
  CASE WHEN c.ad IS NULL OR len(c.ad) = 0 THEN NULL
       WHEN c.ad[-1] = 0 THEN 0.0
       ELSE CAST(round_even(CAST(c.ad[-1] AS DOUBLE) / (c.ad[1] + c.ad[-1]), 3) AS DOUBLE) END AS alt_allele_freq
FROM (SELECT *, unnest(calls) AS c FROM variant_sites)"""

SAMPLE_CALL_SUMMARY_SQL = """WITH c AS (SELECT callset, unnest(calls) AS c FROM variant_sites),
g AS (SELECT callset, c.sample AS sample, c.gt AS gt, (c.gt IS NULL OR list_contains(c.gt, -1)) AS missing FROM c)
SELECT callset, sample, count(*) AS calls, count_if(missing) AS missing,
  count_if(NOT missing AND gt[1] <> gt[2]) AS het,
  count_if(NOT missing AND gt[1] = gt[2] AND gt[1] > 0) AS hom_alt,
  count_if(missing) / count(*) AS missing_rate
FROM g GROUP BY callset, sample"""

_TYPE_EXPR = """CASE
    WHEN len(a) = 0 THEN NULL
    WHEN length(ref) = 1 AND list_bool_and(list_transform(a, lambda x: length(x) = 1)) THEN 'SNP'
    WHEN list_bool_and(list_transform(a, lambda x: length(x) <> length(ref))) THEN 'INDEL'
    WHEN length(ref) > 1 AND list_bool_and(list_transform(a, lambda x: length(x) = length(ref))) THEN 'MNP'
    ELSE 'MIXED' END"""

TYPED_CTE = f"""typed AS (
  SELECT *, {_TYPE_EXPR} AS type
  FROM (SELECT *, list_filter(alts, lambda x: x <> '*' AND NOT starts_with(x, '<')) AS a FROM variant_sites)
)"""

SELECT_VARIANTS_SQL = f"WITH {TYPED_CTE} SELECT callset, contig, pos, ref, alts, type FROM typed WHERE type IN ('SNP', 'INDEL')"


def _num(key: str) -> str:
    if key == "QUAL":
        return "CASE WHEN isnan(qual) THEN NULL ELSE qual END"
    v = f"TRY_CAST(info['{key}'] AS DOUBLE)"
    return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"


def _rules_sql(rules) -> str:
    parts = [f"CASE WHEN {_num(r.key)} {r.op} {r.threshold} THEN '{r.name}' END" for r in rules]
    return "[" + ", ".join(parts) + "]"


HARD_FILTER_CTE = f"""{TYPED_CTE},
tagged AS (
  SELECT callset, contig, pos, ref, alts, type,
    list_sort(list_distinct(list_filter(
      list_concat(coalesce(filters, []::VARCHAR[]),
        CASE WHEN type = 'SNP' THEN {_rules_sql(flt.SNP_RULES)} ELSE {_rules_sql(flt.INDEL_RULES)} END),
      lambda x: x IS NOT NULL))) AS filters
  FROM typed WHERE type IN ('SNP', 'INDEL')
)"""

HARD_FILTER_SQL = f"WITH {HARD_FILTER_CTE} SELECT * FROM tagged"

KEEP_PASSING_SQL = f"WITH {HARD_FILTER_CTE} SELECT callset, contig, pos, ref, alts, type FROM tagged WHERE len(filters) = 0"

CHECK_REF_SQL = """WITH g AS (
  SELECT contig, string_agg(upper(seq), '' ORDER BY tile_start) AS s
  FROM (SELECT DISTINCT ON (contig, tile_start) * FROM genome_tiles) GROUP BY contig
)
SELECT v.callset, v.contig, v.pos, v.ref,
  coalesce(substr(g.s, v.pos, length(v.ref)), '') AS genome_ref,
  upper(v.ref) = coalesce(substr(g.s, v.pos, length(v.ref)), '') AS ref_ok
FROM variant_sites v LEFT JOIN g ON g.contig = v.contig"""

TO_LONG_SQL = """SELECT callset, contig, pos, ref, alts, c.sample AS sample_name,
  CASE WHEN c.gt IS NULL THEN NULL
       WHEN coalesce(c.phased, false) THEN array_to_string(
         list_transform(c.gt, lambda a: CASE WHEN a < 0 THEN '.' WHEN a = 0 THEN ref ELSE coalesce(alts[a], '.') END), '|')
       ELSE array_to_string(
         list_transform(c.gt, lambda a: CASE WHEN a < 0 THEN '.' WHEN a = 0 THEN ref ELSE coalesce(alts[a], '.') END), '/') END AS gt,
  CASE WHEN c.ad IS NULL THEN NULL ELSE array_to_string(c.ad, ',') END AS ad,
  c.dp AS dp, c.gq AS gq, c.pgt AS pgt, c.pid AS pid,
  CASE WHEN c.pl IS NULL THEN NULL ELSE array_to_string(c.pl, ',') END AS pl,
  c.ps AS ps
FROM (SELECT *, unnest(calls) AS c FROM variant_sites)"""

COHORT_ALLELE_FREQUENCY_SQL = """WITH s AS (SELECT *, unnest(generate_series(1, len(alts))) AS k FROM variant_sites),
c AS (
  SELECT callset, contig, pos, ref, alts[k] AS alt,
    CAST(coalesce(list_sum(list_transform(calls, lambda c: coalesce(len(list_filter(c.gt, lambda a: a = k)), 0))), 0) AS BIGINT) AS ac,
    CAST(coalesce(list_sum(list_transform(calls, lambda c: coalesce(len(list_filter(c.gt, lambda a: a <> -1)), 0))), 0) AS BIGINT) AS an,
    TRY_CAST(string_split(info['AF'], ',')[k] AS DOUBLE) AS info_af
  FROM s
)
SELECT callset, contig, pos, ref, alt, ac, an, CASE WHEN an > 0 THEN ac / an END AS af, info_af FROM c"""
