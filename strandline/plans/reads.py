"""FASTQ jobs: ingestion, read statistics and both read-cleaning chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import read_stats as rs
from ..operators import reads as rd
from ..operators.normalize import materialize
from ..sources import fastq
from ..sources.tables import load
from .common import output_dir, path_exists, read_as

#: Records of one FASTQ file that a task writes.
RECORDS_PER_TASK = 5_000_000
READ_COLUMNS = ["sample", "mate", "read_id", "file_id", "record_no", "seq", "qual"]


def _files(spark, folder):
    return load(spark, folder, "fastq_files")


def _reads(spark, folder):
    return load(spark, folder, "reads")


def valid_reads(spark: SparkSession, folder: str) -> DataFrame:
    """The validated read table, computed without writing it."""
    return fastq.valid_reads(_files(spark, folder), _reads(spark, folder))


def sample_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """FASTQ files with sample, lane and mate from their names."""
    return fastq.sample_manifest(_files(spark, folder))


def ingest_fastq(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load every named FASTQ file's records into one validated read table.

    All files that the ``ingested`` ledger doesn't list are written in one job:
    valid records to ``reads/sample=<s>/file_id=<f>``, others with the reason to
    ``quarantine/file_id=<f>``.  Then the ledger gets their ids.  A run that
    stops in between leaves whole file folders, and the next one replaces just
    these, whichever files have arrived since; no file counts twice.  Files the
    name rules leave out are listed in ``skipped``.
    """
    base = output_dir(spark, "ingest_fastq", out)
    files = _files(spark, folder)
    fastq.skipped_files(files).write.mode("overwrite").parquet(f"{base}/skipped")
    named = fastq.sample_manifest(files).where(F.col("sample").isNotNull()).select("file_id")
    ledger = f"{base}/ingested"
    if path_exists(spark, ledger):
        named = named.join(read_as(spark, ledger, named), "file_id", "left_anti")
    named = materialize(named)
    parsed = fastq.parse_reads(files.join(named, "file_id", "left_semi"), _reads(spark, folder))
    valid = parsed.where(F.col("reason").isNull()).select(*READ_COLUMNS)
    invalid = parsed.where(F.col("reason").isNotNull()).select("file_id", "record_no", "header", "seq", "qual", "reason")
    _write_files(valid, f"{base}/reads", "sample", "file_id")
    _write_files(invalid, f"{base}/quarantine", "file_id")
    named.write.mode("append").parquet(ledger)
    return read_as(spark, f"{base}/reads", valid)


def _write_files(records: DataFrame, path: str, *folders: str) -> None:
    """Write the records of each FASTQ file to its own folder, in place of what
    is there.  A task takes up to ``RECORDS_PER_TASK`` records of a file."""
    part = F.expr(f"record_no div {RECORDS_PER_TASK}")
    records.repartition("file_id", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)


def fastq_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Record count and length range of every named FASTQ file."""
    return rs.fastq_file_stats(fastq.sample_manifest(_files(spark, folder)), _reads(spark, folder))


def raw_read_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Raw read summary per sample from the per-file statistics."""
    return rs.raw_read_stats(fastq_file_stats(spark, folder))


def read_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads, bases, Q20/Q30 bases, GC share and instrument failures per sample."""
    return rs.read_quality_report(valid_reads(spark, folder))


def approx_distinct_kmers(spark: SparkSession, folder: str) -> DataFrame:
    """25-mer occurrences and estimated distinct 25-mers per sample."""
    return rs.kmer_complexity(valid_reads(spark, folder))


def pair_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Both mates of each read on one row."""
    return rd.pair_reads(valid_reads(spark, folder)).select(
        "sample", "read_id", "file_id1", "record_no1", "seq1", "qual1", "file_id2", "record_no2", "seq2", "qual2"
    )


def cut_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Reads cut at the 3' end by a 4-base window of mean quality 20."""
    return rd.cut_tail(valid_reads(spark, folder)).select("file_id", "record_no", "seq", "qual", "new_length")


def trim_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Reads with bases of quality under 3 stripped from both ends."""
    return rd.trim_ends(valid_reads(spark, folder)).select("file_id", "record_no", "seq", "qual")


def sliding_window_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Reads cut at the first 4-base window of mean quality under 15."""
    return rd.sliding_window_trim(valid_reads(spark, folder)).select("file_id", "record_no", "seq", "qual")


def filter_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or fail each read, with the reason."""
    return rd.filter_reads(valid_reads(spark, folder)).select("file_id", "record_no", "passed", "reason")


def windowed_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Survivors of the alternative cleaning chain, labelled paired or unpaired."""
    return rd.trim_windowed(valid_reads(spark, folder)).select(*READ_COLUMNS, "status")


def _write_fastq(reads: DataFrame, path: str) -> None:
    """Write gzip FASTQ by sample, status and mate.  A folder's reads go to one
    task, or several by ``RECORDS_PER_TASK``, so the files don't multiply with
    the tasks."""
    keys = ["sample", "status", "mate"]
    dealt = reads.repartition(*keys, F.expr(f"record_no div {RECORDS_PER_TASK}"))
    _fastq_text(dealt).write.mode("overwrite").partitionBy(*keys).option("compression", "gzip").text(path)


def _fastq_text(df: DataFrame) -> DataFrame:
    return df.select(
        "sample",
        "mate",
        "status",
        F.concat_ws("\n", F.concat(F.lit("@"), "read_id", F.lit("/"), F.col("mate").cast("string")), "seq", F.lit("+"), "qual").alias(
            "value"
        ),
    )


def trim_reads_windowed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Alternative read cleaning, written as gzip FASTQ per sample, status
    and mate (``fastq/sample=/status=/mate=``) with per-sample counts
    (``counts``).  Returns the surviving reads."""
    base = output_dir(spark, "trim_reads_windowed", out)
    survivors = windowed_reads(spark, folder)
    survivors.write.mode("overwrite").parquet(f"{base}/reads")
    stored = spark.read.parquet(f"{base}/reads")
    _write_fastq(stored, f"{base}/fastq")
    stored.groupBy("sample").agg(
        F.count_if(F.col("status") == "paired").alias("paired"),
        F.count_if(F.col("status") == "unpaired").alias("unpaired"),
        F.sum(F.length("seq")).alias("bases"),
    ).write.mode("overwrite").parquet(f"{base}/counts")
    return stored.select(*READ_COLUMNS, "status")


def trimmed_read_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Paired and unpaired read summaries per sample after cleaning."""
    return rs.trimmed_read_stats(windowed_reads(spark, folder))


def _tail_cut_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of reads without their poor tails, with the length of fragments
    shorter than a read.  Stored once, as both detection and cutting read it."""
    tails = rd.cut_tail(valid_reads(spark, folder)).drop("new_length")
    path = output_dir(spark, "tail_cut_pairs", None)
    rd.add_insert_length(rd.pair_reads(tails)).write.parquet(path)
    return spark.read.parquet(path)


def detect_adapters(spark: SparkSession, folder: str) -> DataFrame:
    """The adapter that each sample's reads run into, per mate."""
    return rd.detect_adapters(_tail_cut_pairs(spark, folder))


def _default_pairs(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _tail_cut_pairs(spark, folder)
    return rd.trim_adapters(pairs, rd.detect_adapters(pairs))


def trim_adapters(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with adapter read-through cut by mate overlap or the detected adapter."""
    return _default_pairs(spark, folder).select(
        "sample", "read_id", "file_id1", "record_no1", "seq1", "qual1", "file_id2", "record_no2", "seq2", "qual2", "adapter_trimmed"
    )


def default_trimmed_reads(spark: SparkSession, folder: str) -> DataFrame:
    """The default cleaning chain: 3' window cut, adapter removal and read
    filters; each read labelled paired, unpaired or dropped."""
    pairs = _default_pairs(spark, folder)
    sides = []
    for m, other in ((1, 2), (2, 1)):
        side = pairs.where(F.col(f"file_id{m}").isNotNull()).select(
            "sample",
            "read_id",
            F.lit(m).alias("mate"),
            F.col(f"file_id{m}").alias("file_id"),
            F.col(f"record_no{m}").alias("record_no"),
            F.col(f"seq{m}").alias("seq"),
            F.col(f"qual{m}").alias("qual"),
            rd.filter_reason(f"seq{m}", f"qual{m}").alias("reason"),
            F.when(F.col(f"file_id{other}").isNotNull(), rd.filter_reason(f"seq{other}", f"qual{other}")).alias("_mate_reason"),
            F.col(f"file_id{other}").isNotNull().alias("_has_mate"),
        )
        sides.append(side)
    both = sides[0].unionByName(sides[1])
    status = (
        F.when(F.col("reason").isNotNull(), F.lit("dropped"))
        .when(F.col("_has_mate") & F.col("_mate_reason").isNull(), F.lit("paired"))
        .otherwise(F.lit("unpaired"))
    )
    return both.withColumn("status", status).drop("_mate_reason", "_has_mate")


def trim_reads_default(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Default read cleaning, written like :func:`trim_reads_windowed`;
    dropped reads are kept in the returned table with their reason."""
    base = output_dir(spark, "trim_reads_default", out)
    labelled = default_trimmed_reads(spark, folder)
    labelled.write.mode("overwrite").parquet(f"{base}/reads")
    stored = spark.read.parquet(f"{base}/reads")
    _write_fastq(stored.where(F.col("status") != "dropped"), f"{base}/fastq")
    return stored.select(*READ_COLUMNS, "status", "reason")


# Reference SQL (DuckDB) stating what the queries above return, over the
# input tables registered as views under their names.

MANIFEST_CTE = r"""
manifest AS (
  SELECT file_id, path, stem, fields,
    CASE WHEN len(fields) >= 4 THEN fields[1]
         WHEN regexp_matches(stem, '_R?[12]$') THEN regexp_extract(stem, '^(.*)_R?[12]$', 1) END AS sample,
    CASE WHEN len(fields) >= 4 AND regexp_matches(fields[3], '^L[0-9]+$') THEN TRY_CAST(fields[3][2:] AS INTEGER) END AS lane,
    CASE WHEN len(fields) >= 4 THEN TRY_CAST(NULLIF(regexp_extract(fields[4], '([0-9])', 1), '') AS INTEGER)
         WHEN regexp_matches(stem, '_R?[12]$') THEN TRY_CAST(regexp_extract(stem, '_R?([12])$', 1) AS INTEGER) END AS mate
  FROM (
    SELECT file_id, path, stem, string_split(stem, '_') AS fields
    FROM (
      SELECT file_id, path, name[1:length(name) - 9] AS stem
      FROM (SELECT file_id, path, regexp_extract(path, '([^/]*)$', 1) AS name FROM fastq_files)
      WHERE suffix(name, '.fastq.gz')
    )
  )
)"""

SAMPLE_MANIFEST_SQL = f"WITH {MANIFEST_CTE} SELECT file_id, path, sample, lane, mate FROM manifest"

FILE_STATS_CTE = f"""{MANIFEST_CTE},
records AS (SELECT DISTINCT ON (file_id, record_no) file_id, record_no, length(seq) AS len FROM reads),
file_stats AS (
  SELECT m.file_id, m.sample, m.mate,
    CAST(count(r.len) AS BIGINT) AS num_seqs,
    CAST(coalesce(min(r.len), 0) AS BIGINT) AS min_len,
    CAST(coalesce(round_even(avg(r.len), 1), 0) AS DOUBLE) AS avg_len,
    CAST(coalesce(max(r.len), 0) AS BIGINT) AS max_len
  FROM manifest m LEFT JOIN records r ON r.file_id = m.file_id
  WHERE m.sample IS NOT NULL
  GROUP BY m.file_id, m.sample, m.mate
)"""

FASTQ_FILE_STATS_SQL = f"WITH {FILE_STATS_CTE} SELECT * FROM file_stats"

RAW_READ_STATS_SQL = f"""WITH {FILE_STATS_CTE}
SELECT sample AS id, CAST(sum(num_seqs) AS BIGINT) AS reads_raw_total, min(min_len) AS reads_raw_len_min,
  avg(avg_len) AS reads_raw_len_avg, max(max_len) AS reads_raw_len_max
FROM file_stats GROUP BY sample"""

VALID_READS_CTE = f"""{MANIFEST_CTE},
distinct_reads AS (SELECT DISTINCT ON (file_id, record_no) * FROM reads),
valid AS (
  SELECT m.sample, m.mate, r.file_id, r.record_no, r.header, upper(r.seq) AS seq, r.qual,
    regexp_replace(split_part(regexp_replace(r.header, '^@', ''), ' ', 1), '/[12]$', '') AS read_id
  FROM distinct_reads r JOIN manifest m ON m.file_id = r.file_id
  WHERE m.sample IS NOT NULL AND r.seq IS NOT NULL AND r.qual IS NOT NULL
    AND length(r.qual) = length(r.seq) AND regexp_full_match(r.seq, '[ACGTNacgtn]*')
)"""

READ_QUALITY_REPORT_SQL = rf"""WITH {VALID_READS_CTE}
SELECT sample, count(*) AS reads, sum(length(seq)) AS bases,
  sum(length(regexp_replace(qual, '[!-4]', '', 'g'))) AS q20_bases,
  sum(length(regexp_replace(qual, '[!->]', '', 'g'))) AS q30_bases,
  sum(length(seq) - length(regexp_replace(seq, '[GC]', '', 'g'))) / sum(length(seq)) AS gc_content,
  count_if(regexp_matches(header, '^\S*\s+[^:]*:Y')) AS failed_filter
FROM valid GROUP BY sample"""

PAIR_READS_SQL = f"""WITH {VALID_READS_CTE},
m1 AS (SELECT sample, read_id, file_id AS file_id1, record_no AS record_no1, seq AS seq1, qual AS qual1 FROM valid WHERE mate = 1),
m2 AS (SELECT sample, read_id, file_id AS file_id2, record_no AS record_no2, seq AS seq2, qual AS qual2 FROM valid WHERE mate = 2)
SELECT coalesce(m1.sample, m2.sample) AS sample, coalesce(m1.read_id, m2.read_id) AS read_id,
  file_id1, record_no1, seq1, qual1, file_id2, record_no2, seq2, qual2
FROM m1 FULL OUTER JOIN m2 ON m1.sample = m2.sample AND m1.read_id = m2.read_id"""

FILTER_READS_SQL = f"""WITH {VALID_READS_CTE}
SELECT file_id, record_no, reason IS NULL AS passed, reason FROM (
  SELECT file_id, record_no,
    CASE WHEN (length(qual) - length(regexp_replace(qual, '[!-/]', '', 'g'))) * 100 > length(seq) * 40 THEN 'low_quality'
         WHEN length(seq) - length(replace(seq, 'N', '')) > 5 THEN 'too_many_n'
         WHEN length(seq) < 15 THEN 'too_short' END AS reason
  FROM valid
)"""
