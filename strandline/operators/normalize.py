"""Normalisation of cohort variant records: split multiallelic records,
left-align indels, check REF against the genome, set IDs and drop
monomorphic records.

Records carry ``contig, pos, id, ref, alts, qual, filters, info, calls`` (and
any extra columns, such as ``callset``, which pass through).  After
:func:`split_multiallelic` every record also has ``alt`` and ``alt_index`` and
``alts`` holds just that ALT.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.genome import genome_windows

log = logging.getLogger(__name__)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared folder, so
    later steps neither re-plan nor recompute what came before."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def repartitioned(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` dealt by ``keys`` over as many tasks as shuffles have.  Without
    the number, Spark merges tasks of little data, also where these take long."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), *keys)


def _kth(text: Column, k: Column) -> Column:
    return F.get(F.split(text, ","), k - 1)


def split_multiallelic(df: DataFrame) -> DataFrame:
    """One record per ALT (``*`` included), with AC, AF, GT, AD and PL subset.

    GT maps allele k to 1 and other ALTs to 0 (missing stays -1); AD becomes
    ``[AD[0], AD[k]]``; PL keeps genotypes (0,0), (0,k), (k,k), read at index
    ``j(j+1)/2 + i`` for alleles ``i <= j``.
    """
    x = df.select("*", F.posexplode("alts").alias("_k0", "_alt"))
    k = F.col("_k0") + 1
    ac = _kth(F.col("info")["AC"], k)
    af = _kth(F.col("info")["AF"], k)
    tri = (k * (k + 1) / 2).cast("int")

    def subset(c: Column) -> Column:
        gt = F.transform(c["gt"], lambda a: F.when(a == k, 1).when(a < 0, a).otherwise(0))
        ad = F.when(c["ad"].isNotNull(), F.array(F.get(c["ad"], 0), F.get(c["ad"], k)))
        pl = F.when(c["pl"].isNotNull(), F.array(F.get(c["pl"], 0), F.get(c["pl"], tri), F.get(c["pl"], tri + k)))
        return c.withField("gt", gt).withField("ad", ad).withField("pl", pl)

    kept = F.map_filter("info", lambda key, v: ~key.isin("AC", "AF"))
    added = F.map_from_entries(
        F.filter(
            F.array(F.struct(F.lit("AC").alias("key"), ac.alias("value")), F.struct(F.lit("AF").alias("key"), af.alias("value"))),
            lambda e: e["value"].isNotNull(),
        )
    )
    return (
        x.withColumn("alt", F.col("_alt"))
        .withColumn("alt_index", k.cast("int"))
        .withColumn("ac", ac.try_cast("int"))
        .withColumn("alts", F.array(F.col("_alt")))
        .withColumn("info", F.map_concat(kept, added))
        .withColumn("calls", F.transform("calls", subset))
        .drop("_k0", "_alt")
    )


def _right_trim_step(fs: Column, flank: Column):
    def step(acc, _i):
        ref, alt, pos = acc["ref"], acc["alt"], acc["pos"]
        same = (
            (F.length(ref) > 0)
            & (F.length(alt) > 0)
            & (F.upper(F.substring(ref, -1, 1)) == F.upper(F.substring(alt, -1, 1)))
            & (F.upper(ref) != F.upper(alt))
        )
        go = ~acc["done"] & same
        both_long = (F.length(ref) >= 2) & (F.length(alt) >= 2)
        can_shift = pos > 1
        has_flank = (pos - 1) >= fs
        base = F.substring(flank, (pos - 1 - fs + 1).cast("int"), 1)
        shrink = go & both_long
        shift = go & ~both_long & can_shift & has_flank
        short = go & ~both_long & can_shift & ~has_flank
        r_cut = F.substring(ref, F.lit(1), F.length(ref) - 1)
        a_cut = F.substring(alt, F.lit(1), F.length(alt) - 1)
        return F.struct(
            F.when(shift, pos - 1).otherwise(pos).alias("pos"),
            F.when(shrink, r_cut).when(shift, F.concat(base, r_cut)).otherwise(ref).alias("ref"),
            F.when(shrink, a_cut).when(shift, F.concat(base, a_cut)).otherwise(alt).alias("alt"),
            (acc["done"] | ~go | (~shrink & ~shift)).alias("done"),
            (acc["short"] | short).alias("short"),
        )

    return step


def _left_trim(pos: Column, ref: Column, alt: Column) -> Column:
    """Drop shared leading bases while both alleles keep at least one base."""
    m = F.least(F.length(ref), F.length(alt)) - 1
    idx = F.when(m > 0, F.sequence(F.lit(1), m)).otherwise(F.array().cast("array<int>"))
    n = F.aggregate(
        idx,
        F.struct(F.lit(0).alias("n"), F.lit(False).alias("stop")),
        lambda acc, i: F.struct(
            F.when(
                ~acc["stop"] & (F.upper(F.substring(ref, i, 1)) == F.upper(F.substring(alt, i, 1))), acc["n"] + 1
            ).otherwise(acc["n"]).alias("n"),
            (acc["stop"] | (F.upper(F.substring(ref, i, 1)) != F.upper(F.substring(alt, i, 1)))).alias("stop"),
        ),
        lambda acc: acc["n"],
    )
    return F.struct(
        (pos + n).alias("pos"),
        F.substring(ref, n + 1, F.length(ref)).alias("ref"),
        F.substring(alt, n + 1, F.length(alt)).alias("alt"),
    )


def _align_pass(df: DataFrame, tiles: DataFrame, tile: int, width: int | None) -> DataFrame:
    fs = F.greatest(F.col("pos") - width, F.lit(1)) if width else F.lit(1).cast("long")
    keyed = df.withColumn("_fs", fs.cast("long")).withColumn("_fe", F.col("pos") - 1)
    win = genome_windows(
        keyed.select("contig", F.col("_fs").alias("w_start"), F.col("_fe").alias("w_end")), tiles, tile
    )
    j = keyed.join(
        win.withColumnRenamed("w_start", "_fs").withColumnRenamed("w_end", "_fe"), ["contig", "_fs", "_fe"], "left"
    ).withColumn("_flank", F.coalesce("bases", F.lit(""))).drop("bases")
    steps = F.length("ref") + F.length("alt") + (F.col("pos") - F.col("_fs")) + 1
    init = F.struct(
        F.col("pos").alias("pos"),
        F.col("ref").alias("ref"),
        F.col("alt").alias("alt"),
        F.lit(False).alias("done"),
        F.lit(False).alias("short"),
    )
    state = F.aggregate(F.sequence(F.lit(1), steps.cast("int")), init, _right_trim_step(F.col("_fs"), F.col("_flank")))
    return j.withColumn("_st", state).drop("_fs", "_fe", "_flank")


def left_align(df: DataFrame, tiles: DataFrame, tile: int, flank: int = 100) -> DataFrame:
    """Shift each single-ALT record to its leftmost equivalent position and trim
    shared bases (``*`` and symbolic ALTs pass unchanged).

    Adds ``orig_pos, orig_ref, orig_alt`` and rewrites ``pos, ref, alt, alts``.
    A flank of ``flank`` genome bases before each record is fetched first;
    the few records whose shift runs out of flank are redone with a wide
    flank and then with the whole contig prefix, so the result never depends
    on the flank size.  Each pass is checkpointed, which keeps the plan small.
    """
    base = (
        df.withColumn("orig_pos", F.col("pos"))
        .withColumn("orig_ref", F.col("ref"))
        .withColumn("orig_alt", F.col("alt"))
    )
    same_end = F.upper(F.substring("ref", -1, 1)) == F.upper(F.substring("alt", -1, 1))
    movable = (
        (F.col("alt") != "*")
        & ~F.col("alt").startswith("<")
        & (F.length("ref") > 0)
        & (F.length("alt") > 0)
        & same_end
        & (F.upper("ref") != F.upper("alt"))
    )
    settled = base.where(~F.coalesce(movable, F.lit(False)))
    todo = base.where(movable)
    done_parts = [
        settled.withColumn("_st", F.struct(F.col("pos").alias("pos"), F.col("ref").alias("ref"), F.col("alt").alias("alt")))
    ]
    for width in (flank, 1000 * flank, None):
        p = _align_pass(todo, tiles, tile, width)
        if width is None:
            done_parts.append(p.withColumn("_st", F.struct(F.col("_st")["pos"], F.col("_st")["ref"], F.col("_st")["alt"])))
            break
        p = materialize(p)
        done_parts.append(
            p.where(~F.col("_st")["short"]).withColumn("_st", F.struct(F.col("_st")["pos"], F.col("_st")["ref"], F.col("_st")["alt"]))
        )
        todo = p.where(F.col("_st")["short"]).drop("_st")
    aligned = done_parts[0]
    for extra in done_parts[1:]:
        aligned = aligned.unionByName(extra)
    trimmed = aligned.withColumn("_lt", _left_trim(F.col("_st")["pos"], F.col("_st")["ref"], F.col("_st")["alt"]))
    out = (
        trimmed.withColumn("pos", F.col("_lt")["pos"])
        .withColumn("ref", F.col("_lt")["ref"])
        .withColumn("alt", F.col("_lt")["alt"])
        .drop("_st", "_lt")
    )
    return out.withColumn("alts", F.array(F.col("alt")))


def check_ref(df: DataFrame, tiles: DataFrame, tile: int, mode: str = "warn") -> DataFrame:
    """Compare REF with the genome.

    Adds ``genome_ref`` (upper-cased genome bases over REF's length, shorter at
    a contig end) and ``ref_ok``.  Modes: ``warn`` keeps every record (the
    count of mismatches is logged by the jobs), ``exclude`` drops mismatches,
    ``fix`` replaces REF with the genome bases, ``exit`` raises on the first
    mismatch when the plan runs.
    """
    if mode not in ("warn", "exclude", "fix", "exit"):
        raise ValueError(f"unknown check_ref mode {mode!r}")
    keyed = df.withColumn("w_start", F.col("pos")).withColumn("w_end", F.col("pos") + F.length("ref") - 1)
    win = genome_windows(keyed.select("contig", "w_start", "w_end"), tiles, tile)
    j = keyed.join(win, ["contig", "w_start", "w_end"], "left").withColumn(
        "genome_ref", F.coalesce(F.col("bases"), F.lit(""))
    )
    j = j.withColumn("ref_ok", F.upper("ref") == F.col("genome_ref")).drop("w_start", "w_end", "bases")
    if mode == "exclude":
        return j.where("ref_ok")
    if mode == "fix":
        return j.withColumn("ref", F.when(F.col("ref_ok"), F.col("ref")).otherwise(F.col("genome_ref")))
    if mode == "exit":
        return j.withColumn(
            "ref_ok",
            F.when(F.col("ref_ok"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("REF mismatch at "), F.col("contig"), F.lit(":"), F.col("pos").cast("string")))
            ),
        )
    return j


def log_ref_mismatches(checked: DataFrame, examples: int = 10) -> int:
    """Log a warning for records whose REF disagrees with the genome."""
    bad = checked.where(~F.col("ref_ok"))
    n = bad.count()
    if n:
        sample = [f"{r['contig']}:{r['pos']}" for r in bad.select("contig", "pos").limit(examples).collect()]
        log.warning("%d records have a REF that disagrees with the genome, e.g. %s", n, ", ".join(sample))
    return n


def set_variant_ids(df: DataFrame) -> DataFrame:
    """ID becomes ``CHROM:POS:POS:REF:ALT`` (ALTs joined by commas)."""
    return df.withColumn(
        "id",
        F.concat_ws(":", F.col("contig"), F.col("pos").cast("string"), F.col("pos").cast("string"), F.col("ref"), F.array_join("alts", ",")),
    )


def has_alt_count(info="info") -> Column:
    col = F.col(info) if isinstance(info, str) else info
    return F.coalesce(F.exists(F.split(col["AC"], ","), lambda x: x.try_cast("int") > 0), F.lit(False))


def drop_monomorphic(df: DataFrame) -> DataFrame:
    """Keep records where some INFO AC entry is an integer above 0."""
    return df.where(has_alt_count())


def normalize(df: DataFrame, tiles: DataFrame, tile: int, check_mode: str = "warn") -> DataFrame:
    """Split, left-align, check REF, set IDs and drop monomorphic records."""
    out = split_multiallelic(df)
    out = materialize(left_align(out, tiles, tile))
    out = check_ref(out, tiles, tile, mode=check_mode)
    out = set_variant_ids(out)
    return drop_monomorphic(out)
