"""Mapping statistics over alignment records: contig and flag counts,
per-base depth, insert sizes, read lengths and coverage of target regions.

Distributions are first reduced to histograms (counts per value), which
are small whatever the data size; medians, MADs, modes and quantiles are
then read off cumulative counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cigar as cg
from ..functions.intervals import DEFAULT_BIN, bin_of, bins_of
from ..sources.genome import Contig, contig_length
from .alignments import (
    DUPLICATE,
    FIRST,
    MATE_REVERSE,
    MATE_UNMAPPED,
    PAIRED,
    PROPER,
    QC_FAIL,
    REVERSE,
    SECOND,
    SECONDARY,
    SUPPLEMENTARY,
    UNMAPPED,
    bit,
    is_primary,
)
from .normalize import repartitioned


def samples_by_contig(aln: DataFrame, contigs: list[Contig], extra: tuple[str, ...] = ()) -> DataFrame:
    """Every sample with records paired with every contig name of the
    genome header (plus ``extra`` names), built by exploding a literal list:
    no join."""
    names = [c.name for c in contigs] + list(extra)
    return aln.select("sample").distinct().select("sample", F.explode(F.array(*[F.lit(n) for n in names])).alias("contig"))


def idxstats(aln: DataFrame, contigs: list[Contig]) -> DataFrame:
    """Per sample and contig (plus ``*``): length, mapped and unmapped records."""
    key = F.coalesce(F.col("contig"), F.lit("*"))
    counts = aln.groupBy("sample", key.alias("contig")).agg(
        F.count_if(F.col("contig").isNotNull() & ~bit(UNMAPPED)).alias("mapped"),
        F.count_if(F.col("contig").isNull() | bit(UNMAPPED)).alias("unmapped"),
    )
    base = samples_by_contig(aln, contigs, ("*",))
    return base.join(counts, ["sample", "contig"], "left").select(
        "sample",
        "contig",
        F.coalesce(contig_length("contig", contigs), F.lit(0)).cast("long").alias("length"),
        F.coalesce("mapped", F.lit(0)).cast("long").alias("mapped"),
        F.coalesce("unmapped", F.lit(0)).cast("long").alias("unmapped"),
    )


FLAGSTAT_COLUMNS = (
    "total",
    "primary",
    "secondary",
    "supplementary",
    "duplicates",
    "mapped",
    "paired",
    "read1",
    "read2",
    "proper",
    "both_mapped",
    "singletons",
    "mate_other_contig",
    "mate_other_contig_q5",
)


def flagstat_conditions() -> dict[str, Column]:
    prim = is_primary()
    mapped = ~bit(UNMAPPED)
    paired = prim & bit(PAIRED)
    both = paired & mapped & ~bit(MATE_UNMAPPED)
    other = both & F.col("mate_contig").isNotNull() & (F.col("mate_contig") != F.col("contig"))
    return {
        "total": F.lit(True),
        "primary": prim,
        "secondary": bit(SECONDARY),
        "supplementary": bit(SUPPLEMENTARY),
        "duplicates": bit(DUPLICATE),
        "mapped": mapped,
        "paired": paired,
        "read1": prim & bit(FIRST),
        "read2": prim & bit(SECOND),
        "proper": prim & bit(PROPER) & mapped,
        "both_mapped": both,
        "singletons": paired & mapped & bit(MATE_UNMAPPED),
        "mate_other_contig": other,
        "mate_other_contig_q5": other & (F.col("mapq") >= 5),
    }


def flagstat_counts(aln: DataFrame) -> DataFrame:
    """Per sample, one column per QC class and count (``passed_total``, ...):
    a single aggregation with conditional counts.  Partial results of
    several batches add up column by column."""
    conds = flagstat_conditions()
    failed = bit(QC_FAIL)
    aggs = []
    for qc, sel in (("passed", ~failed), ("failed", failed)):
        for name in FLAGSTAT_COLUMNS:
            aggs.append(F.count_if(sel & conds[name]).alias(f"{qc}_{name}"))
    return aln.groupBy("sample").agg(*aggs)


def flagstat_rows(wide: DataFrame) -> DataFrame:
    """Unstack the per-sample counts into a ``passed`` and a ``failed`` row."""
    rows = F.array(
        *[
            F.struct(F.lit(qc).alias("qc"), *[F.col(f"{qc}_{n}").cast("long").alias(n) for n in FLAGSTAT_COLUMNS])
            for qc in ("passed", "failed")
        ]
    )
    return wide.select("sample", F.inline(rows))


def flagstat(aln: DataFrame) -> DataFrame:
    """Per sample, one ``passed`` and one ``failed`` (QC bit) row of flag
    counts; both rows exist even when empty."""
    return flagstat_rows(flagstat_counts(aln))


# ------------------------------------------------------------------ depth


def aligned_blocks(aln: DataFrame, kinds=cg.ALIGNED_OPS) -> DataFrame:
    """``sample, contig, start, end`` for every CIGAR operation of ``kinds``."""
    x = aln.where(F.col("cigar").isNotNull() & F.col("pos").isNotNull())
    x = x.select("sample", "contig", F.inline(cg.blocks("cigar", "pos")))
    x = x.where(F.col("op").isin(*kinds))
    return x.select("sample", "contig", F.col("ref_start").alias("start"), (F.col("ref_start") + F.col("n") - 1).alias("end"))


def depth_runs(blocks: DataFrame, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Runs of equal depth, ``sample, contig, bin, first, last, depth``, from
    closed intervals ``sample, contig, start, end``.

    Each interval is cut at bin borders and becomes a +1 and a -1 event;
    events are summed per position (partial aggregation), a running sum
    per ``(sample, contig, bin)`` gives the depth between consecutive
    events.  No run crosses a bin's border.  A window partition is one bin, so its size is bounded by the bin and the depth.
    """
    b = blocks.where(F.col("end") >= F.col("start")).withColumn("_bin", F.explode(bins_of("start", "end", bin_size)))
    lo = F.greatest(F.col("start"), F.col("_bin") * bin_size + 1)
    hi = F.least(F.col("end"), (F.col("_bin") + 1) * bin_size)
    b = b.select("sample", "contig", "_bin", lo.alias("s"), hi.alias("e"))
    events = b.select("sample", "contig", "_bin", F.col("s").alias("pos"), F.lit(1).alias("d")).unionByName(
        b.select("sample", "contig", "_bin", (F.col("e") + 1).alias("pos"), F.lit(-1).alias("d"))
    )
    summed = events.groupBy("sample", "contig", "_bin", "pos").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("sample", "contig", "_bin").orderBy("pos")
    runs = summed.withColumn("depth", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_next", F.lead("pos").over(w)
    )
    runs = runs.where((F.col("depth") > 0) & F.col("_next").isNotNull())
    return runs.select(
        "sample", "contig", F.col("_bin").alias("bin"), F.col("pos").alias("first"), (F.col("_next") - 1).alias("last"), F.col("depth").cast("long")
    )


def usable_depth_runs(aln: DataFrame, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Depth runs of records without 0x4, 0x100, 0x200 and 0x400; M, = and X
    operations count, deletions do not."""
    usable = aln.where(~bit(UNMAPPED | SECONDARY | QC_FAIL | DUPLICATE))
    return depth_runs(aligned_blocks(usable), bin_size)


def depth(aln: DataFrame, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Per-base depth: each position of the depth runs."""
    return usable_depth_runs(aln, bin_size).select("sample", "contig", F.explode(F.sequence("first", "last")).alias("pos"), "depth")


def merge_intervals(regions: DataFrame) -> DataFrame:
    """Union overlapping or touching half-open intervals ``[start0, end)``
    per contig (gaps and islands over a running maximum).  Returns
    ``contig, start0, end, n_source, names``."""
    r = regions.where(F.col("end") > F.col("start0"))
    w = Window.partitionBy("contig").orderBy("start0", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    r = r.withColumn("_new", F.when(prev_end.isNull() | (F.col("start0") > prev_end), 1).otherwise(0))
    r = r.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return r.groupBy("contig", "_island").agg(
        F.min("start0").alias("start0"),
        F.max("end").alias("end"),
        F.count(F.lit(1)).alias("n_source"),
        F.array_join(F.array_sort(F.collect_set("name")), ",").alias("names"),
    ).drop("_island")


def depth_in_regions(depth_rows: DataFrame, regions: DataFrame, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Depth rows paired with the region rows ``(contig, start0, end, name)``
    containing them (``start0 < pos <= end``); binned equi-join."""
    r = regions.select("contig", "start0", "end", "name").distinct()
    r = r.withColumn("_bin", F.explode(bins_of(F.col("start0") + 1, F.col("end"), bin_size))).withColumnRenamed("contig", "_rc")
    d = depth_rows.withColumn("_dbin", bin_of("pos", bin_size))
    cond = (d["contig"] == r["_rc"]) & (d["_dbin"] == r["_bin"]) & (d["pos"] > r["start0"]) & (d["pos"] <= r["end"])
    return d.join(r, cond).drop("_rc", "_bin", "_dbin")


def runs_in_regions(runs: DataFrame, regions: DataFrame, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Each run with the regions ``(contig, start0, end, ...)`` it overlaps and
    the number of ``bases`` they share; binned equi-join."""
    r = regions.where(F.col("end") > F.col("start0")).withColumn("bin", F.explode(bins_of(F.col("start0") + 1, F.col("end"), bin_size)))
    bases = F.least("last", "end") - F.greatest(F.col("first"), F.col("start0") + 1) + 1
    return runs.join(r, ["contig", "bin"]).withColumn("bases", bases).where(F.col("bases") > 0)


def sample_regions(samples: DataFrame, regions: DataFrame) -> DataFrame:
    """Every region for every sample, on contigs without reads too.  Only the
    contigs' names reach the driver."""
    contigs = F.array(*[F.lit(r["contig"]) for r in regions.select("contig").distinct().collect()]).cast("array<string>")
    return samples.select("sample").distinct().withColumn("contig", F.explode(contigs)).join(regions, "contig")


def coverage_by_region(runs: DataFrame, regions: DataFrame, samples: DataFrame) -> DataFrame:
    """Per sample and region row: bases, mean depth and shares covered at 1,
    10 and 20 reads (positions without depth count as 0).  Shares of an empty
    region are null."""
    key = ["contig", "start0", "end", "name"]
    covered = lambda least: F.sum(F.when(F.col("depth") >= least, F.col("bases")))
    found = runs_in_regions(runs, regions.select(*key).distinct()).groupBy("sample", *key).agg(
        F.sum(F.col("depth") * F.col("bases")).alias("mean_depth"),
        *[covered(least).alias(f"pct_{least}x") for least in (1, 10, 20)],
    )
    # names may be null, which a plain join on them would miss
    rows = sample_regions(samples, regions.select(*key)).withColumn("_name", F.struct("name")).drop("name")
    found = found.withColumn("_name", F.struct("name")).drop("name")
    bases = F.col("end") - F.col("start0")
    share = lambda c: F.try_divide(F.coalesce(F.col(c), F.lit(0)), bases).cast("double").alias(c)
    return rows.join(found, ["sample", "contig", "start0", "end", "_name"], "left").select(
        "sample", "contig", "start0", "end", "_name.name", bases.cast("long").alias("bases"), *map(share, ("mean_depth", "pct_1x", "pct_10x", "pct_20x"))
    )


def histogram_quantile(hist: DataFrame, group: list[str], value: str, count: str, total: Column, q: float) -> DataFrame:
    """Smallest ``value`` whose cumulative count reaches ``q * total``."""
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    c = hist.withColumn("_cum", F.sum(count).over(w))
    c = c.where(F.col("_cum") >= F.ceil(total * q))
    return c.groupBy(*group).agg(F.min(value).alias(f"q{int(round(q * 100))}"))


def depth_quantiles(depth_rows: DataFrame, regions: DataFrame, samples: DataFrame, qs=(0.1, 0.5, 0.9)) -> DataFrame:
    """Per sample, depth quantiles over every distinct target position
    (positions without reads count as depth 0), read exactly off a depth
    histogram; returns ``sample, positions, p10, p50, p90``."""
    merged = merge_intervals(regions).select("contig", "start0", "end", F.lit("m").alias("name"))
    total = int(merged.agg(F.sum(F.col("end") - F.col("start0"))).first()[0] or 0)
    inside = depth_in_regions(depth_rows, merged)
    hist = inside.groupBy("sample", "depth").agg(F.count(F.lit(1)).alias("cnt"))
    covered = hist.groupBy("sample").agg(F.sum("cnt").alias("_cov"))
    zeros = samples.select("sample").distinct().join(covered, "sample", "left").select(
        "sample", F.lit(0).cast("long").alias("depth"), (F.lit(total) - F.coalesce("_cov", F.lit(0))).alias("cnt")
    )
    full = hist.unionByName(zeros.where(F.col("cnt") > 0))
    out = samples.select("sample").distinct().withColumn("positions", F.lit(total).cast("long"))
    for q in qs:
        col = f"p{int(round(q * 100))}"
        part = histogram_quantile(full, ["sample"], "depth", "cnt", F.lit(total), q).withColumnRenamed(f"q{int(round(q * 100))}", col)
        out = out.join(part, "sample", "left")
    return out


def insert_pairs(aln: DataFrame) -> DataFrame:
    """One row per counted pair (its second-of-pair record): paired, both
    mapped, primary, not duplicate, TLEN not 0; with size and orientation."""
    r = aln.where(
        bit(SECOND) & bit(PAIRED) & ~bit(UNMAPPED) & ~bit(MATE_UNMAPPED) & is_primary() & ~bit(DUPLICATE) & (F.col("tlen") != 0)
    )
    rev, mrev = bit(REVERSE), bit(MATE_REVERSE)
    end = F.col("pos") + cg.ref_span("cigar") - 1
    fr = F.when(rev, F.col("mate_pos") < end).otherwise(F.col("pos") < F.col("pos") + F.col("tlen"))
    orient = F.when(rev == mrev, F.lit("TANDEM")).when(fr, F.lit("FR")).otherwise(F.lit("RF"))
    return r.select("sample", orient.alias("orientation"), F.abs("tlen").cast("long").alias("insert_size"))


def insert_histogram(pairs: DataFrame, min_pct: float | None = 0.05) -> DataFrame:
    """``sample, orientation, insert_size, count``; orientations holding
    under ``min_pct`` of a sample's pairs are dropped."""
    hist = pairs.groupBy("sample", "orientation", "insert_size").agg(F.count(F.lit(1)).alias("count"))
    if min_pct is None:
        return hist
    per_o = hist.groupBy("sample", "orientation").agg(F.sum("count").alias("_o"))
    per_s = per_o.groupBy("sample").agg(F.sum("_o").alias("_s"))
    keep = per_o.join(per_s, "sample").where(F.col("_o") >= F.col("_s") * min_pct).select("sample", "orientation")
    return hist.join(keep, ["sample", "orientation"])


def _median_from_hist(hist: DataFrame, group: list[str], value: str) -> DataFrame:
    """Median (mean of the two middle values for an even count) per group."""
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    c = hist.withColumn("_cum", F.sum("count").over(w)).withColumn("_n", F.sum("count").over(Window.partitionBy(*group)))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    return c.groupBy(*group).agg(
        F.min(F.when(F.col("_cum") >= lo_rank, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi_rank, F.col(value))).alias("_hi"),
    ).select(*group, ((F.col("_lo") + F.col("_hi")) / 2.0).alias("median"))


def insert_size_metrics(hist: DataFrame) -> DataFrame:
    """Count, median, MAD, mode, extremes, and mean and SD (n - 1) over sizes
    up to median + 10 MAD, per sample and orientation, from the histogram."""
    g = ["sample", "orientation"]
    med = _median_from_hist(hist, g, "insert_size")
    dev = hist.join(med, g).withColumn("_dev", F.abs(F.col("insert_size") - F.col("median")))
    dev_hist = dev.groupBy(*g, "_dev").agg(F.sum("count").alias("count"))
    mad = _median_from_hist(dev_hist, g, "_dev").withColumnRenamed("median", "mad")
    basic = hist.groupBy(*g).agg(
        F.sum("count").alias("pairs"),
        F.min("insert_size").alias("min"),
        F.max("insert_size").alias("max"),
        F.max(F.struct("count", (-F.col("insert_size")).alias("neg"))).alias("_mode"),
    )
    x = hist.join(med, g).join(mad, g)
    x = x.where(F.col("insert_size") <= F.col("median") + 10 * F.col("mad"))
    away = F.col("insert_size") - F.col("median").cast("double")
    moments = x.groupBy(*g).agg(
        F.sum("count").alias("_n"),
        F.sum(F.col("count") * away).alias("_s1"),
        F.sum(F.col("count") * away * away).alias("_s2"),
    )
    out = basic.join(med, g).join(mad, g).join(moments, g, "left")
    mean = F.col("median") + F.col("_s1") / F.col("_n")
    var = (F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("_n")) / (F.col("_n") - 1)
    return out.select(
        *g,
        F.col("pairs").cast("long"),
        F.col("median").cast("double"),
        F.col("mad").cast("double"),
        (-F.col("_mode")["neg"]).cast("long").alias("mode"),
        F.col("min").cast("long"),
        F.col("max").cast("long"),
        mean.cast("double").alias("mean"),
        F.when(F.col("_n") > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("sd"),
    )


def read_length_histogram(aln: DataFrame) -> DataFrame:
    """Primary QC-passed records per sample, mate and read length."""
    r = aln.where(is_primary() & ~bit(QC_FAIL) & F.col("seq").isNotNull())
    mate = F.when(bit(FIRST), F.lit(1)).when(bit(SECOND), F.lit(2))
    return r.groupBy("sample", mate.alias("mate"), F.length("seq").cast("long").alias("read_length")).agg(
        F.count(F.lit(1)).alias("count")
    )


#: Positions whose bases are counted together; it bounds a task's memory.
PILE_BIN = 5_000
PILE_COUNTS = ("a", "c", "g", "t", "n", "del")
_KINDS = np.full(256, len(PILE_COUNTS), np.int64)
_KINDS[np.frombuffer(b"ACGTN-", np.uint8)] = range(len(PILE_COUNTS))


def pileup(aln: DataFrame, min_bq: int = 10, min_mapq: int = 20) -> DataFrame:
    """Per sample, contig and position: counts of A, C, G, T, N and deletions
    from usable records (mapped, primary, not duplicate, not QC-failed,
    MAPQ >= ``min_mapq``, with CIGAR and sequence); bases below ``min_bq``
    are not counted.  Rows with every count 0 are left out.

    Aligned stretches are dealt by sample and bin, and each bin is counted in
    one array, so no task holds a row or a table entry for every base."""
    usable = aln.where(
        ~bit(UNMAPPED | SECONDARY | SUPPLEMENTARY | DUPLICATE | QC_FAIL)
        & (F.col("mapq") >= min_mapq)
        & F.col("cigar").isNotNull()
        & F.col("seq").isNotNull()
    )
    ops = usable.select("sample", "contig", "seq", "qual", F.inline(cg.blocks("cigar", "pos"))).where(
        F.col("op").isin(*cg.ALIGNED_OPS, "D") & (F.col("n") > 0)
    )
    n, begin = F.col("n").cast("int"), (F.col("read_start") + 1).cast("int")
    # exactly n letters each; blanks stand for what a short SEQ or QUAL lacks
    part = lambda text: F.rpad(F.substring(F.coalesce(text, F.lit("")), begin, n), n, " ")
    is_del = F.col("op") == "D"
    ops = ops.select(
        "sample", "contig", F.explode_outer(bins_of("ref_start", F.col("ref_start") + n - 1, PILE_BIN)).alias("bin"), F.col("ref_start").cast("long").alias("start"), n.alias("n"),
        F.when(is_del, F.repeat(F.lit("-"), n)).otherwise(F.upper(part(F.col("seq")))).alias("bases"),
        F.when(is_del, F.repeat(F.lit("~"), n)).otherwise(part(F.col("qual"))).alias("quals"),
    )

    def count(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        sample, contig, number = (k.as_py() for k in key)
        positions, counts = _count_bases(blocks, None if number is None else number * PILE_BIN + 1, min_bq)
        same = lambda value: pa.array([value] * len(positions), pa.string())
        return pa.table([same(sample), same(contig), positions, *(pa.array(c) for c in counts.T)], names=["sample", "contig", "pos", *PILE_COUNTS])

    counted = ", ".join(f"`{c}` long" for c in PILE_COUNTS)
    return repartitioned(ops, ["sample", "contig", "bin"]).groupBy("sample", "contig", "bin").applyInArrow(count, f"sample string, contig string, pos long, {counted}")


def _count_bases(blocks: pa.Table, first: int | None, min_bq: int) -> tuple[pa.Array, np.ndarray]:
    """Positions of one bin, which begins at ``first``, and their counts in the
    order of ``PILE_COUNTS``.  Blocks without a place share the position null."""
    letters = lambda name: np.frombuffer("".join(blocks[name].to_pylist()).encode("ascii", "replace"), np.uint8)
    n = blocks["n"].to_numpy()
    kind = _KINDS[letters("bases")]
    counts = (kind < len(PILE_COUNTS)) & (letters("quals").astype(np.int16) - 33 >= min_bq)
    if first is None:
        at = np.zeros(len(kind), np.int64)
    else:
        at = np.arange(len(kind)) + np.repeat(blocks["start"].to_numpy() - first - (np.cumsum(n) - n), n)
        counts &= (at >= 0) & (at < PILE_BIN)
    table = np.bincount(at[counts] * len(PILE_COUNTS) + kind[counts], minlength=PILE_BIN * len(PILE_COUNTS)).reshape(PILE_BIN, -1)
    seen = np.flatnonzero(table.any(1))
    return pa.array([None] * len(seen) if first is None else seen + first, pa.int64()), table[seen]


def insertion_counts(aln: DataFrame, min_mapq: int = 20) -> DataFrame:
    """Per sample, contig and position: usable records with bases inserted
    behind it (``ins``), which a pileup doesn't show."""
    usable = aln.where(~bit(UNMAPPED | SECONDARY | SUPPLEMENTARY | DUPLICATE | QC_FAIL) & (F.col("mapq") >= min_mapq) & F.col("cigar").contains("I"))
    ops = usable.select("sample", "contig", F.inline(cg.blocks("cigar", "pos"))).where("op = 'I'")
    return ops.groupBy("sample", "contig", (F.col("ref_start") - 1).alias("pos")).agg(F.count("*").alias("ins"))


def active_regions(
    piles: DataFrame, padding: int = 100, min_size: int = 100, min_share: float = 0.2, min_alt: int = 2, insertions: DataFrame | None = None
) -> DataFrame:
    """Positions whose non-reference evidence (bases other than the genome
    base, plus deletions) reaches ``min_alt`` reads and ``min_share`` of the
    depth, padded by ``padding`` and merged per sample and contig (gaps and
    islands over a running maximum in 10 kb-bin-free form: one window per
    sample and contig over the few active positions).  ``insertions``, from
    :func:`insertion_counts`, count as evidence too.  Regions shorter than
    ``min_size`` are widened around their centre."""
    depth = F.col("a") + F.col("c") + F.col("g") + F.col("t") + F.col("n") + F.col("del")
    ref_count = (
        F.when(F.col("ref_base") == "A", F.col("a"))
        .when(F.col("ref_base") == "C", F.col("c"))
        .when(F.col("ref_base") == "G", F.col("g"))
        .when(F.col("ref_base") == "T", F.col("t"))
        .otherwise(F.lit(0))
    )
    alt = depth - ref_count
    if insertions is not None:
        piles = piles.join(insertions, ["sample", "contig", "pos"], "left")
        alt = alt + F.coalesce("ins", F.lit(0))
    act = piles.where((alt >= min_alt) & (alt >= depth * min_share)).select(
        "sample", "contig", F.greatest(F.col("pos") - padding, F.lit(1)).alias("start"), (F.col("pos") + padding).alias("end")
    )
    w = Window.partitionBy("sample", "contig").orderBy("start", "end")
    prev = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    act = act.withColumn("_new", F.when(prev.isNull() | (F.col("start") > prev + 1), 1).otherwise(0))
    act = act.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    regions = act.groupBy("sample", "contig", "_island").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("active_positions")
    )
    short = F.col("end") - F.col("start") + 1 < min_size
    centre = F.floor((F.col("start") + F.col("end")) / 2)
    return regions.select(
        "sample",
        "contig",
        F.when(short, F.greatest(centre - min_size // 2, F.lit(1))).otherwise(F.col("start")).cast("long").alias("start"),
        F.when(short, F.greatest(centre - min_size // 2, F.lit(1)) + min_size - 1).otherwise(F.col("end")).cast("long").alias("end"),
        "active_positions",
    )


def alignment_summary(aln: DataFrame) -> DataFrame:
    """Per sample and mate category (``FIRST_OF_PAIR``, ``SECOND_OF_PAIR``,
    and ``PAIR`` for both, from one ``rollup``): primary reads, aligned
    reads and bases, mismatch rate (NM minus indel bases, per aligned base),
    indel rate (indel operations per aligned base), chimera rate (both-mapped
    pairs with the mate on another contig) and strand balance (share of
    aligned reads on the forward strand)."""
    prim = aln.where(is_primary() & ~bit(QC_FAIL))
    mapped = ~bit(UNMAPPED) & F.col("cigar").isNotNull()
    ops = cg.ops("cigar")
    x = prim.select(
        "sample",
        F.when(bit(FIRST), F.lit("FIRST_OF_PAIR")).when(bit(SECOND), F.lit("SECOND_OF_PAIR")).otherwise(F.lit("UNPAIRED")).alias("category"),
        mapped.alias("_mapped"),
        F.when(mapped, F.aggregate(ops, F.lit(0).cast("long"), lambda acc, o: acc + F.when(o["op"].isin(*cg.ALIGNED_OPS), o["n"]).otherwise(0))).alias("_aligned"),
        F.when(mapped, F.aggregate(ops, F.lit(0).cast("long"), lambda acc, o: acc + F.when(o["op"].isin("I", "D"), o["n"]).otherwise(0))).alias("_indel_bases"),
        F.when(mapped, F.size(F.filter(ops, lambda o: o["op"].isin("I", "D")))).alias("_indels"),
        F.col("tags")["NM"].try_cast("long").alias("_nm"),
        (mapped & bit(PAIRED) & ~bit(MATE_UNMAPPED) & F.col("mate_contig").isNotNull() & (F.col("mate_contig") != F.col("contig"))).alias("_chimeric"),
        (mapped & bit(PAIRED) & ~bit(MATE_UNMAPPED)).alias("_both"),
        (mapped & ~bit(REVERSE)).alias("_forward"),
    )
    agg = x.rollup("sample", "category").agg(
        F.count(F.lit(1)).alias("total_reads"),
        F.count_if("_mapped").alias("aligned_reads"),
        F.sum("_aligned").alias("aligned_bases"),
        F.sum(F.greatest(F.col("_nm") - F.col("_indel_bases"), F.lit(0))).alias("_mismatches"),
        F.sum("_indels").alias("_indel_ops"),
        F.count_if("_chimeric").alias("_chim"),
        F.count_if("_both").alias("_pairs"),
        F.count_if("_forward").alias("_fwd"),
    )
    agg = agg.where(F.col("sample").isNotNull())
    return agg.select(
        "sample",
        F.coalesce(F.col("category"), F.lit("PAIR")).alias("category"),
        "total_reads",
        "aligned_reads",
        F.coalesce("aligned_bases", F.lit(0)).alias("aligned_bases"),
        F.try_divide(F.col("_mismatches").cast("double"), F.col("aligned_bases")).alias("mismatch_rate"),
        F.try_divide(F.col("_indel_ops").cast("double"), F.col("aligned_bases")).alias("indel_rate"),
        F.try_divide(F.col("_chim").cast("double"), F.col("_pairs")).alias("chimera_rate"),
        F.try_divide(F.col("_fwd").cast("double"), F.col("aligned_reads")).alias("strand_balance"),
    )
