"""Each sample's own coding sequences: its variants applied to the genome.

A sample's records are few beside the genome, so only coding segments that one
of them touches are rewritten; all others keep the reference's bases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.genotype import read_share
from ..functions.intervals import overlap_pairs
from ..functions.sequence import reverse_complement, translate

SAMPLE = ["callset", "sample"]


def carried_variants(records: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Records that each sample applies to its genome: those with an ALT read
    share above ``min_share``, in the order of place, REF and ALT, without those
    whose REF overlaps that of one already applied."""
    calls = records.select("callset", "contig", "pos", F.upper("ref").alias("ref"), F.upper("alt").alias("alt"), F.inline("calls"))
    carried = calls.where(read_share("ad") > min_share).select(*SAMPLE, "contig", "pos", "ref", "alt").distinct()
    # Only records that overlap in a chain can rule each other out.
    last = F.col("pos") + F.length("ref") - 1
    in_order = Window.partitionBy(*SAMPLE, "contig").orderBy("pos", "ref", "alt")
    reached = F.max(last).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    chains = carried.withColumn("_new", F.coalesce(F.col("pos") > reached, F.lit(True)).cast("int"))
    chains = chains.withColumn("_chain", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = F.array_sort(F.collect_list(F.struct("pos", "ref", "alt")))
    kept = F.aggregate(
        rows,
        F.slice(rows, 1, 0),
        lambda acc, r: F.when((F.size(acc) > 0) & (F.element_at(acc, -1)["pos"] + F.length(F.element_at(acc, -1)["ref"]) > r["pos"]), acc).otherwise(F.concat(acc, F.array(r))),
    )
    return chains.groupBy(*SAMPLE, "contig", "_chain").agg(kept.alias("_kept")).select(*SAMPLE, "contig", F.inline("_kept"))


def _rewritten(start: Column, bases: Column, variants: Column) -> Column:
    """The bases of a segment with its variants applied.  ALT bases replace REF
    bases from the left; ALT bases beyond them follow REF's last base."""
    end = start + F.length(bases) - 1

    def apply(acc: Column, v: Column) -> Column:
        last = v["pos"] + F.length(v["ref"]) - 1
        skipped = F.greatest(start - v["pos"], F.lit(0)).cast("int")
        taken = F.when(last <= end, F.length(v["alt"])).otherwise((end - v["pos"] + 1).cast("int")) - skipped
        before = F.substr(bases, (acc["at"] - start + 1).cast("int"), F.greatest(v["pos"] - acc["at"], F.lit(0)).cast("int"))
        text = F.concat(acc["text"], before, F.substr(v["alt"], skipped + 1, F.greatest(taken, F.lit(0))))
        return F.struct(text.alias("text"), F.greatest(last + 1, acc["at"]).alias("at"))

    begin = F.struct(F.lit("").alias("text"), start.alias("at"))
    rest = lambda acc: F.concat(acc["text"], F.when(acc["at"] <= end, F.substr(bases, (acc["at"] - start + 1).cast("int"))).otherwise(""))
    return F.aggregate(variants, begin, apply, rest)


def sample_sequences(records: DataFrame, samples: DataFrame, transcripts: DataFrame, segments: DataFrame) -> DataFrame:
    """The coding sequence and protein of every sample and transcript.

    ``records`` are one-ALT records with ``calls``, ``samples`` the pairs of
    ``callset`` and ``sample``, ``transcripts`` comes from
    :func:`strandline.operators.annotation.build_transcripts`, and ``segments``
    has ``transcript_id``, ``contig``, ``start``, ``end`` and the genome's
    ``bases`` of each coding segment."""
    applied = carried_variants(records).withColumn("_last", F.col("pos") + F.length("ref") - 1).withColumnRenamed("contig", "_contig")
    touched = overlap_pairs(applied, segments, "pos", "_last", "start", "end", left_contig="_contig")
    per_segment = touched.groupBy(*SAMPLE, "transcript_id", "start", "end").agg(
        F.first("bases").alias("bases"), F.array_sort(F.collect_list(F.struct("pos", "ref", "alt"))).alias("variants")
    )
    own = per_segment.select(*SAMPLE, "transcript_id", "start", "end", _rewritten(F.col("start"), F.col("bases"), F.col("variants")).alias("own"))
    changed = own.select(*SAMPLE, "transcript_id").distinct()
    pieces = changed.join(segments, "transcript_id").join(own, [*SAMPLE, "transcript_id", "start", "end"], "left")
    ordered = F.array_sort(F.collect_list(F.struct("start", "end", F.coalesce("own", "bases").alias("b"))))
    joined = pieces.groupBy(*SAMPLE, "transcript_id").agg(F.array_join(F.transform(ordered, lambda x: x["b"]), "").alias("_forward"))
    # The result has a row for each of these pairs, changed or not.
    x = samples.crossJoin(transcripts.select("transcript_id", "gene_id", "strand", F.col("cds_seq").alias("_ref_seq"), F.col("protein").alias("_ref_protein")))
    x = x.join(joined, [*SAMPLE, "transcript_id"], "left")
    sequence = F.when(F.col("strand") == "-", reverse_complement("_forward")).otherwise(F.col("_forward"))
    x = x.withColumn("cds_seq", F.coalesce(sequence, "_ref_seq")).withColumn("changed", F.col("cds_seq") != F.col("_ref_seq"))
    protein = F.when(F.col("changed"), translate("cds_seq")).otherwise(F.col("_ref_protein"))
    return x.select(*SAMPLE, "transcript_id", "gene_id", "changed", "cds_seq", protein.alias("protein"))
