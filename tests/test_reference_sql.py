"""Each query with an exact definition is compared with its reference SQL,
run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from strandline.plans import alignments, reads, reference, variants

from .conftest import assert_same_rows

CASES = [
    (reads.sample_manifest, reads.SAMPLE_MANIFEST_SQL),
    (reads.fastq_file_stats, reads.FASTQ_FILE_STATS_SQL),
    (reads.raw_read_stats, reads.RAW_READ_STATS_SQL),
    (alignments.flagstat, alignments.FLAGSTAT_SQL),
    (alignments.idxstats, alignments.IDXSTATS_SQL),
    (alignments.read_length_histogram, alignments.READ_LENGTH_HISTOGRAM_SQL),
    (alignments.merge_target_regions, alignments.MERGE_TARGET_REGIONS_SQL),
    (reference.gvcf_sample_map, reference.GVCF_SAMPLE_MAP_SQL),
    (reference.restrict_to_intervals, reference.RESTRICT_TO_INTERVALS_SQL),
    (reference.harmonize_protein_ids, reference.HARMONIZE_PROTEIN_IDS_SQL),
    (variants.set_variant_ids, variants.SET_VARIANT_IDS_SQL),
    (variants.drop_monomorphic, variants.DROP_MONOMORPHIC_SQL),
    (variants.alt_allele_freq, variants.ALT_ALLELE_FREQ_SQL),
    (variants.sample_call_summary, variants.SAMPLE_CALL_SUMMARY_SQL),
    (variants.select_variants, variants.SELECT_VARIANTS_SQL),
    (variants.hard_filter, variants.HARD_FILTER_SQL),
    (variants.keep_passing, variants.KEEP_PASSING_SQL),
    (reads.read_quality_report, reads.READ_QUALITY_REPORT_SQL),
    (reads.pair_reads, reads.PAIR_READS_SQL),
    (reads.filter_reads, reads.FILTER_READS_SQL),
    (alignments.add_mate_tags, alignments.ADD_MATE_TAGS_SQL),
    (variants.check_ref, variants.CHECK_REF_SQL),
    (variants.to_long, variants.TO_LONG_SQL),
    (variants.cohort_allele_frequency, variants.COHORT_ALLELE_FREQUENCY_SQL),
    (reference.gvcf_coverage_gaps, reference.GVCF_COVERAGE_GAPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, medium, query, sql):
    assert_same_rows(query(spark, medium), sql, medium)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)
