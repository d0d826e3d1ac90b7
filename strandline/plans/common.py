"""Loading helpers shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir
from ..sources.genome import Contig, header_and_tile
from ..sources.tables import load


@dataclass
class Genome:
    tiles: DataFrame
    tile: int
    contigs: list[Contig]


def genome(spark: SparkSession, folder: str) -> Genome:
    tiles = load(spark, folder, "genome_tiles").dropDuplicates(["contig", "tile_start"])
    contigs, size = header_and_tile(tiles)
    return Genome(tiles, size, contigs)


def output_dir(spark: SparkSession, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else run_dir(spark, job)


def read_as(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A table written from ``like``, with its types.  Without them Spark would
    guess those of partition columns, and sample ``0042`` would become 42."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_by_sample(records: DataFrame, path: str, **options: str) -> None:
    """Write ``sample=<s>`` folders in place of what is there.  Each sample and
    contig goes to one task; else each task would leave a small file for every
    sample."""
    records.repartition("sample", "contig").write.mode("overwrite").options(**options).partitionBy("sample").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)
