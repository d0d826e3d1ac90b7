"""Variant selection and filtering: allele classes, rule-based (hard)
filters, the ordered merge, the keep-passing step, the counts, and the
learned (recalibration) branch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.genotype import finite, info_double, variant_type


@dataclass(frozen=True)
class Rule:
    """A filter rule: the record fails ``name`` when ``value op threshold``."""

    name: str
    key: str
    op: str
    threshold: float

    def fails(self) -> Column:
        v = F.col("qual") if self.key == "QUAL" else info_double(self.key)
        if self.key == "QUAL":
            v = F.when(~F.isnan(v), v)
        return {"<": v < self.threshold, ">": v > self.threshold}[self.op]


# Default rule lists of the rule-based branch: rule name, INFO key (QUAL is
# the record's quality), comparison, threshold.
SNP_RULES = (
    Rule("DP1", "DP", "<", 1.0),
    Rule("QD2", "QD", "<", 2.0),
    Rule("QUAL30", "QUAL", "<", 30.0),
    Rule("SOR3", "SOR", ">", 3.0),
    Rule("FS60", "FS", ">", 60.0),
    Rule("MQ40", "MQ", "<", 40.0),
    Rule("MQRankSum-12.5", "MQRankSum", "<", -12.5),
    Rule("ReadPosRankSum-8", "ReadPosRankSum", "<", -8.0),
)
INDEL_RULES = (
    Rule("DP1", "DP", "<", 1.0),
    Rule("QD2", "QD", "<", 2.0),
    Rule("QUAL30", "QUAL", "<", 30.0),
    Rule("FS200", "FS", ">", 200.0),
    Rule("ReadPosRankSum-20", "ReadPosRankSum", "<", -20.0),
)

VARIANT_TYPES = ("SNP", "INDEL")


def classify(df: DataFrame) -> DataFrame:
    """Add ``type``: SNP, INDEL, MNP, MIXED or null."""
    return df.withColumn("type", variant_type("ref", "alts"))


def select_variants(df: DataFrame, kind: str) -> DataFrame:
    """Records of one type (``SNP`` or ``INDEL``); other types fall out."""
    if kind not in VARIANT_TYPES:
        raise ValueError(f"type must be SNP or INDEL, not {kind!r}")
    return classify(df).where(F.col("type") == kind)


def tag_failures(rules) -> Column:
    """Sorted, distinct names of the failed rules (empty array when none)."""
    return F.array_compact(F.array(*[F.when(r.fails(), F.lit(r.name)) for r in rules]))


def hard_filter(df: DataFrame, rules) -> DataFrame:
    """Add every failed rule name to ``filters``; no record is removed.  A
    missing, unparsable or NaN value fails no rule; comparisons are strict."""
    existing = F.coalesce(F.col("filters"), F.array().cast("array<string>"))
    return df.withColumn("filters", F.array_sort(F.array_distinct(F.concat(existing, tag_failures(rules)))))


def hard_filter_by_type(df: DataFrame, snp_rules=SNP_RULES, indel_rules=INDEL_RULES) -> tuple[DataFrame, DataFrame]:
    """Tagged SNP and INDEL records.  Passing ``indel_rules`` as ``snp_rules``
    filters SNPs with the indel list."""
    return (
        hard_filter(select_variants(df, "SNP"), snp_rules),
        hard_filter(select_variants(df, "INDEL"), indel_rules),
    )


def tag_by_type(df: DataFrame, snp_rules=SNP_RULES, indel_rules=INDEL_RULES) -> DataFrame:
    """SNP and INDEL records tagged by the rules of their type, in one pass."""
    typed = classify(df).where(F.col("type").isin(*VARIANT_TYPES))
    failed = F.when(F.col("type") == "SNP", tag_failures(snp_rules)).otherwise(tag_failures(indel_rules))
    existing = F.coalesce(F.col("filters"), F.array().cast("array<string>"))
    return typed.withColumn("filters", F.array_sort(F.array_distinct(F.concat(existing, failed))))


def merge_variants(*parts: DataFrame) -> DataFrame:
    """Union of tagged records with no de-duplication."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keep_passing(df: DataFrame) -> DataFrame:
    """Records with no filter tag (null or empty ``filters``)."""
    return df.where(F.col("filters").isNull() | (F.size("filters") == 0))


def variant_counts(raw: DataFrame, passed: DataFrame) -> DataFrame:
    """One row: SNP and INDEL records before and after filtering, computed with
    one conditional aggregate over the union of both tables."""
    both = raw.select("type", F.lit(False).alias("_pass")).unionByName(passed.select("type", F.lit(True).alias("_pass")))

    def n(kind, is_pass):
        return F.count_if((F.col("type") == kind) & (F.col("_pass") == is_pass)).cast("long")

    return both.agg(
        n("SNP", False).alias("snps_raw"),
        n("SNP", True).alias("snps_pass"),
        n("INDEL", False).alias("indels_raw"),
        n("INDEL", True).alias("indels_pass"),
    )


RECALIBRATION_KEYS = ("QD", "DP", "FS", "SOR", "MQ")


def recalibration_features(records: DataFrame, known: DataFrame, mode: str) -> DataFrame:
    """Label records found in the known-site resource (same contig and pos)
    and standardise QD, DP, FS, SOR and MQ over the mode's rows with finite
    values (population SD; an SD of 0 gives z 0).  The means and deviations
    come from one partial aggregate; the ten numbers are model parameters
    and return to the plan as literals."""
    sites = known.select("contig", "pos").distinct().withColumn("in_resource", F.lit(True))
    x = records.withColumn("mode", F.lit(mode))
    for k in RECALIBRATION_KEYS:
        x = x.withColumn(f"_v_{k}", info_double(k))
    stats = x.agg(
        *[F.avg(finite(F.col(f"_v_{k}"))).alias(f"_m_{k}") for k in RECALIBRATION_KEYS],
        *[F.stddev_pop(finite(F.col(f"_v_{k}"))).alias(f"_s_{k}") for k in RECALIBRATION_KEYS],
    ).first()
    for k in RECALIBRATION_KEYS:
        v, m, s = F.col(f"_v_{k}"), F.lit(stats[f"_m_{k}"]).cast("double"), F.lit(stats[f"_s_{k}"]).cast("double")
        x = x.withColumn(f"z_{k.lower()}", F.when(v.isNull(), F.lit(None)).when(s == 0, F.lit(0.0)).otherwise((v - m) / s))
    x = x.join(sites, ["contig", "pos"], "left").withColumn("in_resource", F.coalesce("in_resource", F.lit(False)))
    return x.drop(*[f"_v_{k}" for k in RECALIBRATION_KEYS])
