"""Alignment records: mate fixing, cleaning, duplicate marking and removal,
mate tags and coordinate sorting.

Records follow the SAM model (``sample, qname, flag, contig, pos, mapq,
cigar, mate_contig, mate_pos, tlen, seq, qual, tags, line_no``); ``(sample,
line_no)`` identifies a record and exact copies are dropped first.  Work is
keyed by template ``(sample, qname)`` or by duplicate signature, both of
which are small groups, so a hot sample spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from ..functions import cigar as cg
from ..functions.quality import sum_at_least
from ..sources.genome import Contig, contig_index, contig_length
from .normalize import materialize

PAIRED, PROPER, UNMAPPED, MATE_UNMAPPED = 0x1, 0x2, 0x4, 0x8
REVERSE, MATE_REVERSE, FIRST, SECOND = 0x10, 0x20, 0x40, 0x80
SECONDARY, QC_FAIL, DUPLICATE, SUPPLEMENTARY = 0x100, 0x200, 0x400, 0x800


def bit(flag: int) -> Column:
    return (F.col("flag").bitwiseAND(flag)) != 0


def dedup(aln: DataFrame) -> DataFrame:
    """Drop exact copies: rows sharing ``(sample, line_no)`` are copies."""
    return aln.dropDuplicates(["sample", "line_no"])


def is_primary() -> Column:
    return ~bit(SECONDARY) & ~bit(SUPPLEMENTARY)


def _template_window():
    return Window.partitionBy("sample", "qname")


def _with_mates(aln: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Attach ``_r1`` and ``_r2``: the template's first and second primary
    records as structs of ``fields``, and ``_valid`` when the template has
    exactly those two primary records."""
    w = _template_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prim = is_primary()
    rec = F.struct(*[c.alias(k) for k, c in fields.items()])
    x = aln.withColumn("_prim", prim)
    x = (
        x.withColumn("_np", F.sum(F.when(F.col("_prim"), 1).otherwise(0)).over(w))
        .withColumn("_n1", F.sum(F.when(F.col("_prim") & bit(FIRST), 1).otherwise(0)).over(w))
        .withColumn("_n2", F.sum(F.when(F.col("_prim") & bit(SECOND), 1).otherwise(0)).over(w))
        .withColumn("_r1", F.first(F.when(F.col("_prim") & bit(FIRST), rec), ignorenulls=True).over(w))
        .withColumn("_r2", F.first(F.when(F.col("_prim") & bit(SECOND), rec), ignorenulls=True).over(w))
    )
    valid = F.col("_prim") & (F.col("_np") == 2) & (F.col("_n1") == 1) & (F.col("_n2") == 1) & (bit(FIRST) != bit(SECOND))
    x = x.withColumn("_valid", valid)
    x = x.withColumn("_self", F.when(bit(FIRST), F.col("_r1")).otherwise(F.col("_r2"))).withColumn(
        "_mate", F.when(bit(FIRST), F.col("_r2")).otherwise(F.col("_r1"))
    )
    return x.drop("_np", "_n1", "_n2", "_r1", "_r2")


def fix_mates(aln: DataFrame) -> DataFrame:
    """Fill mate fields of both primary records of each template from the
    other: position (an unmapped record with a mapped mate takes the mate's
    place), mate strand and unmapped bits, proper-pair bit, TLEN and the mate
    score ``ms`` (sum of the mate's base qualities of at least 15)."""
    x = aln.withColumn("_span", F.when(F.col("cigar").isNotNull(), cg.ref_span("cigar"))).withColumn(
        "_score", F.when(is_primary(), sum_at_least("qual", 15))
    )
    x = _with_mates(
        x,
        {"flag": F.col("flag"), "contig": F.col("contig"), "pos": F.col("pos"), "span": F.col("_span"), "score": F.col("_score")},
    )
    s, m = F.col("_self"), F.col("_mate")
    s_mapped = (s["flag"].bitwiseAND(UNMAPPED)) == 0
    m_mapped = (m["flag"].bitwiseAND(UNMAPPED)) == 0
    x = x.withColumn("_s_contig", F.when(~s_mapped & m_mapped, m["contig"]).otherwise(s["contig"]))
    x = x.withColumn("_s_pos", F.when(~s_mapped & m_mapped, m["pos"]).otherwise(s["pos"]))
    x = x.withColumn("_m_contig", F.when(~m_mapped & s_mapped, s["contig"]).otherwise(m["contig"]))
    x = x.withColumn("_m_pos", F.when(~m_mapped & s_mapped, s["pos"]).otherwise(m["pos"]))
    flag = F.col("flag").bitwiseAND(~(MATE_REVERSE | MATE_UNMAPPED))
    flag = flag.bitwiseOR(F.when(m["flag"].bitwiseAND(REVERSE) != 0, MATE_REVERSE).otherwise(0))
    flag = flag.bitwiseOR(F.when(~m_mapped, MATE_UNMAPPED).otherwise(0))
    flag = F.when(s_mapped & m_mapped, flag).otherwise(flag.bitwiseAND(~PROPER))
    same = s_mapped & m_mapped & (s["contig"] == m["contig"])
    left = F.least(s["pos"], m["pos"])
    right = F.greatest(s["pos"] + s["span"] - 1, m["pos"] + m["span"] - 1)
    size = right - left + 1
    self_left = (s["pos"] < m["pos"]) | ((s["pos"] == m["pos"]) & bit(FIRST))
    tlen = F.when(same, F.when(self_left, size).otherwise(-size)).otherwise(F.lit(0))
    v = F.col("_valid")
    return x.select(
        *[c for c in aln.columns if c not in ("flag", "contig", "pos", "mate_contig", "mate_pos", "tlen")],
        F.when(v, flag).otherwise(F.col("flag")).alias("flag"),
        F.when(v, F.col("_s_contig")).otherwise(F.col("contig")).alias("contig"),
        F.when(v, F.col("_s_pos")).otherwise(F.col("pos")).alias("pos"),
        F.when(v, F.col("_m_contig")).otherwise(F.col("mate_contig")).alias("mate_contig"),
        F.when(v, F.col("_m_pos")).otherwise(F.col("mate_pos")).alias("mate_pos"),
        F.when(v, tlen.cast("long")).otherwise(F.col("tlen")).alias("tlen"),
        F.when(v, m["score"]).alias("ms"),
    )


def add_mate_tags(aln: DataFrame) -> DataFrame:
    """``mc`` (mate CIGAR) and ``mq`` (mate MAPQ as text) for primary
    records whose mate is mapped; null otherwise."""
    x = _with_mates(aln, {"flag": F.col("flag"), "cigar": F.col("cigar"), "mapq": F.col("mapq")})
    m = F.col("_mate")
    ok = F.col("_valid") & ((m["flag"].bitwiseAND(UNMAPPED)) == 0)
    return x.withColumn("mc", F.when(ok, m["cigar"])).withColumn("mq", F.when(ok, m["mapq"].cast("string"))).drop(
        "_prim", "_valid", "_self", "_mate"
    )


def _clip_step(limit: Column):
    def step(acc, o):
        n, op = o["n"], o["op"]
        avail = limit - acc["ref"]
        clipping = acc["clip"] > 0
        is_h = op == "H"
        aligned = op.isin(*cg.ALIGNED_OPS)
        ref_only = op.isin("D", "N")
        leading_h = is_h & (F.size(acc["out"]) == 0) & (acc["ref"] == 0) & ~clipping
        fits = ~clipping & (avail >= n)
        partial = ~clipping & (avail > 0) & (avail < n)
        keep_whole = (aligned & fits) | (ref_only & fits) | (~is_h & ~aligned & ~ref_only & ~clipping & (avail > 0)) | leading_h
        piece = F.struct(avail.cast("int").alias("n"), op.alias("op"))
        out = F.when(keep_whole, F.concat(acc["out"], F.array(o))).when(aligned & partial, F.concat(acc["out"], F.array(piece))).otherwise(acc["out"])
        ref = (
            F.when(aligned & fits, acc["ref"] + n)
            .when(aligned & partial, limit)
            .when(ref_only & fits, acc["ref"] + n)
            .when(ref_only, F.greatest(acc["ref"], limit))
            .otherwise(acc["ref"])
        )
        read_clip = F.when(aligned & partial, n - avail).when(
            (aligned | op.isin("I", "S", "=")) & ~keep_whole & ~partial, n
        ).otherwise(0)
        tail_h = F.when(is_h & ~leading_h, acc["tail_h"] + n).otherwise(acc["tail_h"])
        return F.struct(ref.alias("ref"), (acc["clip"] + read_clip).alias("clip"), out.alias("out"), tail_h.alias("tail_h"))

    return step


def clip_past_end(cigar: Column, pos: Column, length: Column) -> Column:
    """CIGAR rewritten to end at the contig's last base: read bases past it
    become one soft clip (merged with a trailing one); hard clips stay
    outermost."""
    limit = (length - pos + 1).cast("long")
    init = F.struct(
        F.lit(0).cast("long").alias("ref"),
        F.lit(0).cast("long").alias("clip"),
        F.array().cast("array<struct<n:int,op:string>>").alias("out"),
        F.lit(0).cast("long").alias("tail_h"),
    )

    def finish(acc):
        out = acc["out"]
        last = F.element_at(out, -1)
        out = F.when((F.size(out) > 0) & last["op"].isin("D", "N"), F.slice(out, 1, F.size(out) - 1)).otherwise(out)
        clip = F.when(acc["clip"] > 0, F.array(F.struct(acc["clip"].cast("int").alias("n"), F.lit("S").alias("op")))).otherwise(
            F.array().cast("array<struct<n:int,op:string>>")
        )
        hard = F.when(acc["tail_h"] > 0, F.array(F.struct(acc["tail_h"].cast("int").alias("n"), F.lit("H").alias("op")))).otherwise(
            F.array().cast("array<struct<n:int,op:string>>")
        )
        return cg.to_text(F.concat(out, clip, hard))

    return F.aggregate(cg.ops(cigar), init, _clip_step(limit), finish)


def clean_alignments(aln: DataFrame, contigs: list[Contig]) -> DataFrame:
    """Soft-clip mapped records that run past their contig's end and set MAPQ
    0 on unmapped records."""
    length = contig_length("contig", contigs)
    x = aln.withColumn("_len", length).withColumn("_span", F.when(F.col("cigar").isNotNull(), cg.ref_span("cigar")))
    over = ~bit(UNMAPPED) & F.col("_len").isNotNull() & (F.col("pos") + F.col("_span") - 1 > F.col("_len"))
    return (
        x.withColumn("cigar", F.when(over, clip_past_end(F.col("cigar"), F.col("pos"), F.col("_len"))).otherwise(F.col("cigar")))
        .withColumn("mapq", F.when(bit(UNMAPPED), F.lit(0)).otherwise(F.col("mapq")))
        .drop("_len", "_span")
    )


# ------------------------------------------------------------------ duplicates


def templates(aln: DataFrame) -> DataFrame:
    """One row per template with mapped primary records: ``sig`` (ordered
    pair of unclipped 5' ends, or one end for a lone read), ``paired``,
    ``score`` and ``first_line`` (its smallest line number over all records)."""
    mapped = ~bit(UNMAPPED) & is_primary() & F.col("cigar").isNotNull()
    rev = bit(REVERSE)
    five = F.when(rev, F.col("pos") + cg.ref_span("cigar") - 1 + cg.trailing_clip("cigar")).otherwise(F.col("pos") - cg.leading_clip("cigar"))
    ends = aln.select(
        "sample",
        "qname",
        "line_no",
        F.when(mapped, F.struct(F.col("contig").alias("contig"), five.cast("long").alias("five"), rev.alias("reverse"))).alias("end"),
        F.when(mapped, F.coalesce(sum_at_least("qual", 15), F.lit(0))).alias("score"),
    )
    t = ends.groupBy("sample", "qname").agg(
        F.array_sort(F.collect_list("end")).alias("_ends"), F.sum("score").alias("score"), F.min("line_no").alias("first_line")
    ).where(F.size("_ends") > 0)
    paired = F.size("_ends") >= 2
    sig = F.struct(F.get(F.col("_ends"), 0).alias("a"), F.when(paired, F.get(F.col("_ends"), 1)).alias("b"))
    return t.select("sample", "qname", "score", paired.alias("paired"), sig.alias("sig"), "first_line")


def duplicate_templates(tpl: DataFrame) -> DataFrame:
    """Templates with ``marked``: among pairs of one signature the highest
    score stays unmarked; a lone read is marked when a pair has a mate at its
    end or another lone read there scores higher.  Keepers come from a
    partial aggregate (``max`` of score and name), which splits hot
    signatures across tasks.  Templates are stored once, as they are compared
    with each other several times."""
    tpl = materialize(tpl)
    pairs = tpl.where("paired")
    lone = tpl.where(~F.col("paired"))
    keep_pair = pairs.groupBy("sample", "sig").agg(F.max(F.struct("score", "qname")).alias("_keep"))
    p = pairs.join(keep_pair, ["sample", "sig"]).withColumn("marked", F.col("qname") != F.col("_keep")["qname"]).drop("_keep")
    pair_ends = pairs.select("sample", F.explode(F.array(F.col("sig")["a"], F.col("sig")["b"])).alias("_end")).distinct()
    pair_ends = pair_ends.withColumn("_pair_here", F.lit(True))
    lone = lone.withColumn("_end", F.col("sig")["a"])
    keep_lone = lone.groupBy("sample", "_end").agg(F.max(F.struct("score", "qname")).alias("_keep"))
    q = (
        lone.join(keep_lone, ["sample", "_end"])
        .join(pair_ends, ["sample", "_end"], "left")
        .withColumn("marked", F.coalesce(F.col("_pair_here"), F.lit(False)) | (F.col("qname") != F.col("_keep")["qname"]))
        .drop("_keep", "_end", "_pair_here")
    )
    return p.unionByName(q)


def mark_duplicates(aln: DataFrame) -> DataFrame:
    """Every record with ``is_duplicate`` and the flag's 0x400 bit set on
    mapped records of marked templates (other bits unchanged)."""
    return flag_duplicates(aln, duplicate_templates(templates(aln)))


def flag_duplicates(aln: DataFrame, tpl: DataFrame) -> DataFrame:
    """The records as :func:`mark_duplicates` gives them, by the marks of
    :func:`duplicate_templates`."""
    marked = tpl.where("marked").select("sample", "qname", F.lit(True).alias("_dup"))
    x = aln.join(marked, ["sample", "qname"], "left")
    dup = F.coalesce(F.col("_dup"), F.lit(False)) & ~bit(UNMAPPED)
    return (
        x.withColumn("is_duplicate", dup)
        .withColumn("flag", F.when(F.col("is_duplicate"), F.col("flag").bitwiseOR(DUPLICATE)).otherwise(F.col("flag").bitwiseAND(~DUPLICATE)))
        .drop("_dup")
    )


def duplicate_rate(aln: DataFrame) -> DataFrame:
    """Per sample: templates with a mapped primary record, marked ones and their
    share.  Templates without a CIGAR count, but can't be told to be duplicates."""
    mapped = aln.where(~bit(UNMAPPED) & is_primary()).select("sample", "qname").distinct()
    marked = duplicate_templates(templates(aln)).where("marked").select("sample", "qname", "marked")
    return (
        mapped.join(marked, ["sample", "qname"], "left")
        .groupBy("sample")
        .agg(F.count(F.lit(1)).alias("templates"), F.count("marked").alias("duplicates"))
        .withColumn("dup_share", F.col("duplicates") / F.col("templates"))
    )


def remove_duplicates(aln: DataFrame) -> DataFrame:
    """Keep the first template (smallest line number) per signature; drop
    every record of the others.  Unmapped templates are all kept."""
    t = templates(aln)
    keep = t.groupBy("sample", "sig", "paired").agg(F.min(F.struct("first_line", "qname")).alias("_keep"))
    dropped = t.join(keep, ["sample", "sig", "paired"]).where(F.col("qname") != F.col("_keep")["qname"]).select("sample", "qname")
    return aln.join(dropped, ["sample", "qname"], "left_anti")


def tile_position(qname="qname") -> Column:
    f = F.split(F.col(qname), ":")
    return F.struct(
        F.get(f, 2).alias("flowcell"),
        F.get(f, 3).alias("lane"),
        F.get(f, 4).alias("tile"),
        F.get(f, 5).try_cast("long").alias("x"),
        F.get(f, 6).try_cast("long").alias("y"),
    )


def optical_templates(tpl: DataFrame, pixels: int = 100) -> DataFrame:
    """Marked templates lying within ``pixels`` in x and y of another
    template of their duplicate group on the same flow cell, lane and tile.

    A grid of ``pixels + 1`` cells turns the proximity test into an
    equi-join on ``(group, tile, cell)`` against the 3 x 3 neighbouring
    cells, with the exact distance as a residual; no group is expanded into
    all its pairs.
    """
    cell = pixels + 1
    t = tpl.withColumn("_t", tile_position()).where(F.col("_t")["x"].isNotNull() & F.col("_t")["y"].isNotNull())
    key = ["sample", "sig", "_fc", "_lane", "_tile"]
    t = t.select(
        "sample",
        "qname",
        "sig",
        "marked",
        F.col("_t")["flowcell"].alias("_fc"),
        F.col("_t")["lane"].alias("_lane"),
        F.col("_t")["tile"].alias("_tile"),
        F.col("_t")["x"].alias("_x"),
        F.col("_t")["y"].alias("_y"),
    )
    right = t.select(
        *key,
        F.col("qname").alias("_oq"),
        F.col("_x").alias("_ox"),
        F.col("_y").alias("_oy"),
        F.floor(F.col("_x") / cell).alias("_cx"),
        F.floor(F.col("_y") / cell).alias("_cy"),
    )
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    left = t.where("marked").withColumn("_o", F.explode(offsets))
    left = left.withColumn("_cx", F.floor(F.col("_x") / cell) + F.col("_o")["dx"]).withColumn(
        "_cy", F.floor(F.col("_y") / cell) + F.col("_o")["dy"]
    )
    j = left.join(right, key + ["_cx", "_cy"])
    near = j.where(
        (F.col("_oq") != F.col("qname")) & (F.abs(F.col("_x") - F.col("_ox")) <= pixels) & (F.abs(F.col("_y") - F.col("_oy")) <= pixels)
    )
    return near.select("sample", "qname").distinct()


def remove_optical_duplicates(aln: DataFrame, pixels: int = 100) -> DataFrame:
    """Drop every record of optical duplicate templates."""
    optical = optical_templates(duplicate_templates(templates(aln)), pixels)
    return aln.join(optical, ["sample", "qname"], "left_anti")


# ------------------------------------------------------------------ sorting


def rank_in_order(df: DataFrame, group: str, keys: list[Column], partitions: int) -> DataFrame:
    """Add ``sort_rank``: 1-based place of each row within ``group`` in the
    order of ``keys`` (which must make rows unique).

    Rows are range-partitioned on ``(group, keys)`` -- the sampled bounds
    split even a hot group over many tasks -- and sorted within partitions.
    The row's place in its partition comes from
    ``monotonically_increasing_id``; a small table of per-partition counts
    (partitions x groups rows) gives each partition's offset.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    x = df.select("*", *[k.alias(n) for k, n in zip(keys, names)])
    x = x.repartitionByRange(partitions, group, *names).sortWithinPartitions(group, *names)
    x = x.withColumn("_mid", F.monotonically_increasing_id())
    x = x.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_loc", F.col("_mid").bitwiseAND((1 << 33) - 1))
    # Range bounds are sampled anew in each run, so places and counts must come
    # from one stored copy.
    shared_dir(df.sparkSession)
    x = x.checkpoint()
    stats = x.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_loc").alias("_min"))
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = x.join(stats, ["_pid", group])
    return out.withColumn("sort_rank", (F.col("_before") + F.col("_loc") - F.col("_min") + 1).cast("long")).drop(
        "_mid", "_pid", "_loc", "_n", "_min", "_before", *names
    )


def coordinate_keys(contigs: list[Contig], strand: bool = True) -> list[Column]:
    """Genome order (unplaced last, by line number), then position, then
    forward before reverse (optional), then line number."""
    idx = contig_index("contig", contigs)
    placed = F.col("contig").isNotNull()
    keys = [F.when(placed, F.coalesce(idx, F.lit(len(contigs)))).otherwise(F.lit(len(contigs) + 1)), F.when(placed, F.col("pos")).otherwise(F.lit(0))]
    if strand:
        keys.append(F.when(placed, bit(REVERSE).cast("int")).otherwise(F.lit(0)))
    keys.append(F.col("line_no"))
    return keys


def sort_alignments(aln: DataFrame, contigs: list[Contig], partitions: int, strand: bool = True) -> DataFrame:
    """Each sample's records in coordinate order with ``sort_rank``."""
    return rank_in_order(aln, "sample", coordinate_keys(contigs, strand), partitions)
