"""Jobs that load text files of partner laboratories into typed tables.

Each job reads ``text_files`` and ``text_lines`` of a data folder, writes the
typed table and, beside it, the lines it set aside with the reason, and returns
the table as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import text
from ..sources.tables import load
from .common import output_dir


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "text_files"), load(spark, folder, "text_lines")


def _store(spark: SparkSession, base: str, table: DataFrame, aside: DataFrame | None = None) -> DataFrame:
    if aside is not None:
        aside.write.mode("overwrite").parquet(f"{base}/quarantine")
    table.write.mode("overwrite").parquet(f"{base}/table")
    return spark.read.parquet(f"{base}/table")


def import_vcf_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Calls of VCF files, one row per record and sample."""
    records = text.vcf_records(*_tables(spark, folder))
    return _store(spark, output_dir(spark, "import_vcf_text", out), text.vcf_calls(records), text.malformed(records))


def import_sam_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Alignment records of SAM files."""
    records = text.sam_records(*_tables(spark, folder))
    return _store(spark, output_dir(spark, "import_sam_text", out), text.sound(records), text.malformed(records))


def import_fastq_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Reads of FASTQ files."""
    records = text.fastq_records(*_tables(spark, folder))
    aside = records.where(F.col("reason").isNotNull())
    return _store(spark, output_dir(spark, "import_fastq_text", out), text.sound(records), aside)


def import_fasta_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sequences of FASTA files in tiles of 1000 letters."""
    return _store(spark, output_dir(spark, "import_fasta_text", out), text.fasta_tiles(*_tables(spark, folder)))


def import_interval_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Intervals of BED and GFF3 files in one coordinate system."""
    records = text.interval_records(*_tables(spark, folder))
    return _store(spark, output_dir(spark, "import_interval_text", out), text.sound(records), text.malformed(records))
