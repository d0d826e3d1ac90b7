"""Spliced sequences of transcripts against those supplied as FASTA files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import STOP

#: Ending of a protein's name; the rest is the protein id of its transcript.
PROTEIN_ENDING = "-p1"
SEQUENCE = ["file_id", "header_line"]


def expected_sequences(transcripts: DataFrame) -> DataFrame:
    """``transcript_id, kind, name, letters``: what each transcript's coding
    sequence and protein are, and the names they are supplied under."""
    protein = F.regexp_replace("protein", r"\*\z", "")
    kinds = F.array(
        F.struct(F.lit("cds").alias("kind"), F.col("transcript_id").alias("name"), F.col("cds_seq").alias("letters")),
        F.struct(F.lit("protein").alias("kind"), F.concat("protein_id", F.lit(PROTEIN_ENDING)).alias("name"), protein.alias("letters")),
    )
    # a transcript whose own name has the ending can't be meant by it
    meant = (F.col("kind") == "protein") | ~F.col("name").endswith(PROTEIN_ENDING)
    return transcripts.select("transcript_id", F.inline(kinds)).withColumn("name", F.when(meant, F.col("name")))


def compare_supplied(tiles: DataFrame, expected: DataFrame) -> DataFrame:
    """Where each supplied sequence first differs from its transcript's.

    ``tiles`` are pieces of the supplied sequences, compared one by one, so no
    sequence has to be put together.  Case and one final ``*`` don't matter.
    Transcripts for which nothing was supplied are ``missing``."""
    key = ["transcript_id", "kind"]
    pieces = tiles.withColumnRenamed("contig", "name").join(expected, "name")
    pieces = pieces.withColumn("seq", F.upper("seq")).withColumn("_own", F.expr("substring(letters, int(tile_start) + 1, length(seq))"))
    differs = F.zip_with(F.split("seq", ""), F.split("_own", ""), lambda x, y: ~x.eqNullSafe(y))
    pieces = pieces.withColumn("_at", F.when(F.col("seq") != F.col("_own"), F.col("tile_start") + F.array_position(differs, True)))
    end = F.col("tile_start") + F.length("seq")
    found = pieces.groupBy(*key, *SEQUENCE).agg(
        F.min("_at").alias("_at"),
        F.max(F.struct(end.alias("end"), F.col("seq").endswith(STOP).cast("long").alias("stop"))).alias("_last"),
        F.max(F.length("letters")).cast("long").alias("_size"),
    )
    size = F.col("_last")["end"] - F.col("_last")["stop"]
    first = F.when(F.col("_at") <= size, F.col("_at")).when(size < F.col("_size"), size + 1)
    found = found.select(*key, *SEQUENCE, first.alias("first_difference"))
    status = F.when(F.col("file_id").isNull(), F.lit("missing")).when(F.col("first_difference").isNull(), F.lit("same")).otherwise(F.lit("different"))
    return expected.select(*key).join(found, key, "left").select(*key, *SEQUENCE, status.alias("status"), F.col("first_difference").cast("long"))


def unknown_sequences(tiles: DataFrame, expected: DataFrame) -> DataFrame:
    """``file_id, header_line, name`` of supplied sequences that belong to no transcript."""
    names = tiles.select(*SEQUENCE, F.col("contig").alias("name")).distinct()
    return names.join(expected.select("name"), "name", "left_anti").select(*SEQUENCE, "name")
