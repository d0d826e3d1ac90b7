"""Named Parquet tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Only the columns a plan uses are read: Catalyst prunes
the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "fastq_files",
    "reads",
    "alignments",
    "genome_tiles",
    "features",
    "target_regions",
    "known_sites",
    "gvcf_calls",
    "variant_sites",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
