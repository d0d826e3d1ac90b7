"""FASTQ uploads: the file manifest and the validated read table.

The upload area is listed as ``fastq_files (file_id, path, ...)``; the
records of every file are in ``reads (file_id, record_no, header, seq,
qual)``.  Sample, lane and mate come from file names only; nothing is
renamed, so every lane of a sample is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FASTQ_SUFFIX = ".fastq.gz"


def file_name(path="path") -> Column:
    return F.regexp_extract(F.col(path), r"([^/]*)$", 1)


def sample_manifest(files: DataFrame) -> DataFrame:
    """``file_id, path, sample, lane, mate`` for every ``*.fastq.gz`` file.

    A name with four or more ``_`` fields gives the sample (field 1), the
    lane (digits of field 3 when it reads ``L<digits>``) and the mate (the
    digit of field 4).  Other names must end in ``_R1``, ``_R2``, ``_1`` or
    ``_2`` before the suffix; the sample is what comes before.  Names
    matching neither rule keep a null sample and mate.
    """
    name = file_name()
    stem = F.substring(name, F.lit(1), F.length(name) - len(FASTQ_SUFFIX))
    fields = F.split(stem, "_")
    long_form = F.size(fields) >= 4
    f3, f4 = F.get(fields, 2), F.get(fields, 3)
    short_sample = F.regexp_extract(stem, r"^(.*)_R?[12]$", 1)
    short_mate = F.regexp_extract(stem, r"_R?([12])$", 1)
    is_short = stem.rlike(r"_R?[12]$")
    mate_long = F.nullif(F.regexp_extract(f4, r"(\d)", 1), F.lit(""))
    return (
        files.where(name.endswith(FASTQ_SUFFIX))
        .select(
            "file_id",
            "path",
            F.when(long_form, F.get(fields, 0)).when(is_short, short_sample).alias("sample"),
            F.when(long_form & f3.rlike(r"^L\d+$"), F.substring(f3, 2, 100).try_cast("int")).alias("lane"),
            F.when(long_form, mate_long.try_cast("int")).when(is_short, short_mate.try_cast("int")).alias("mate"),
        )
    )


def read_id(header="header") -> Column:
    """Header without ``@``, cut at the first space, without ``/1`` or ``/2``."""
    h = F.regexp_replace(F.col(header), r"^@", "")
    return F.regexp_replace(F.split(h, " ").getItem(0), r"/[12]$", "")


def failed_instrument_filter(header="header") -> Column:
    """True when the header's comment marks the read as failing the
    instrument's filter (``<mate>:Y:...``)."""
    return F.coalesce(F.col(header).rlike(r"^\S*\s+[^:]*:Y"), F.lit(False))


def invalid_reason(seq="seq", qual="qual") -> Column:
    s, q = F.col(seq), F.col(qual)
    return (
        F.when(s.isNull(), F.lit("no_sequence"))
        .when(q.isNull(), F.lit("no_quality"))
        .when(F.length(q) != F.length(s), F.lit("quality_length"))
        .when(~s.rlike(r"^[ACGTNacgtn]*$"), F.lit("bad_base"))
    )


def parse_reads(files: DataFrame, reads: DataFrame) -> DataFrame:
    """Every distinct record of a named FASTQ file, with sample, mate,
    read id, upper-cased sequence and ``reason`` (null when valid).

    Copies of a record share ``(file_id, record_no)`` and are dropped with a
    shuffle on that key; the manifest side is one row per file.
    """
    manifest = sample_manifest(files).where(F.col("sample").isNotNull()).select("file_id", "sample", "mate")
    distinct = reads.dropDuplicates(["file_id", "record_no"])
    j = distinct.join(manifest, "file_id", "inner")
    return j.select(
        "sample",
        "mate",
        read_id().alias("read_id"),
        "file_id",
        "record_no",
        F.upper("seq").alias("seq"),
        "qual",
        "header",
        invalid_reason().alias("reason"),
    )


def valid_reads(files: DataFrame, reads: DataFrame) -> DataFrame:
    """The validated read table (``reason`` is null)."""
    return parse_reads(files, reads).where(F.col("reason").isNull()).drop("reason")


def skipped_files(files: DataFrame) -> DataFrame:
    """Listed files that the name rules leave out, with the reason."""
    m = sample_manifest(files).select("file_id", F.col("sample").isNull().alias("_unnamed"))
    j = files.join(m, "file_id", "left")
    return j.where(F.col("_unnamed").isNull() | F.col("_unnamed")).select(
        "file_id",
        "path",
        F.when(F.col("_unnamed").isNull(), F.lit("not_fastq")).otherwise(F.lit("unrecognised_name")).alias("reason"),
    )
