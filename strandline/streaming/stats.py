"""Streaming raw-read statistics and alignment flag counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mapping_stats as ms
from ..operators import read_stats as rs
from ..sources import fastq
from ..sources.tables import load, table_path
from ..plans.common import output_dir

#: New files that one micro-batch takes at most; the rest wait for the next one.
FILES_PER_TRIGGER = 256


def _stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int) -> DataFrame:
    schema = load(spark, folder, name).schema
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", f"{name}.parquet")
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
        if _is_file(spark, table_path(folder, name))
        else spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(table_path(folder, name))
    )


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def read_length_parts(spark: SparkSession, folder: str, base: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Stream the reads; each micro-batch adds per-file partial length
    statistics under ``parts/batch=<id>``.  Records of files that the manifest
    doesn't list yet are kept too: it is only joined when results are read."""
    reads = _stream_table(spark, folder, "reads", files_per_trigger)
    unique = reads.select("file_id", "record_no", F.length("seq").alias("len")).dropDuplicates(["file_id", "record_no"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("n"), F.min("len").alias("mn"), F.max("len").alias("mx"), F.sum("len").alias("total")
        )
        part.write.mode("overwrite").parquet(f"{base}/parts/batch={batch_id}")

    _run(unique.writeStream.foreachBatch(per_batch), f"{base}/checkpoint")


def raw_stats_from_parts(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Current per-sample raw read statistics from the partial aggregates."""
    manifest = fastq.sample_manifest(load(spark, folder, "fastq_files"))
    try:
        parts = spark.read.parquet(f"{base}/parts")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Unable to infer schema" not in str(exc):
            raise
        parts = spark.createDataFrame([], "file_id long, n long, mn int, mx int, total long")
    per_file = parts.groupBy("file_id").agg(
        F.sum("n").alias("num_seqs"), F.min("mn").alias("min_len"), F.max("mx").alias("max_len"), F.sum("total").alias("_total")
    )
    named = manifest.where(F.col("sample").isNotNull()).select("file_id", "sample", "mate")
    stats = named.join(per_file, "file_id", "left").select(
        "file_id",
        "sample",
        "mate",
        F.coalesce("num_seqs", F.lit(0)).cast("long").alias("num_seqs"),
        F.coalesce("min_len", F.lit(0)).cast("long").alias("min_len"),
        F.coalesce(F.bround(F.col("_total") / F.col("num_seqs"), 1), F.lit(0.0)).alias("avg_len"),
        F.coalesce("max_len", F.lit(0)).cast("long").alias("max_len"),
    )
    return rs.raw_read_stats(stats)


def streaming_fastq_stats(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep per-sample raw read statistics current as records arrive; rerun
    with the same ``out`` to resume from the checkpoint."""
    base = output_dir(spark, "streaming_fastq_stats", out)
    read_length_parts(spark, folder, base)
    return raw_stats_from_parts(spark, folder, base)


def flagstat_parts(spark: SparkSession, folder: str, base: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Stream the alignment records; each micro-batch adds per-sample
    partial flag counts under ``parts/batch=<id>``."""
    aln = _stream_table(spark, folder, "alignments", files_per_trigger)
    unique = aln.dropDuplicates(["sample", "line_no"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ms.flagstat_counts(batch).write.mode("overwrite").parquet(f"{base}/parts/batch={batch_id}")

    _run(unique.writeStream.foreachBatch(per_batch), f"{base}/checkpoint")


def flagstat_from_parts(spark: SparkSession, base: str) -> DataFrame:
    parts = spark.read.parquet(f"{base}/parts").drop("batch")
    cols = [c for c in parts.columns if c != "sample"]
    wide = parts.groupBy("sample").agg(*[F.sum(c).alias(c) for c in cols])
    return ms.flagstat_rows(wide)


def streaming_flagstat(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Maintain per-sample flag counts while alignment records stream in."""
    base = output_dir(spark, "streaming_flagstat", out)
    flagstat_parts(spark, folder, base)
    return flagstat_from_parts(spark, base)
