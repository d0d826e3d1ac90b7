"""The reference genome as fixed-size tiles: ``contig, tile_start (0-based), seq``.

Small per-contig facts (names, order, lengths) form the sequence header and
are the only genome data that reaches the driver.  Base lookups are joins on
``(contig, tile_start)``; Spark broadcasts the tile side only when its
measured size is under the broadcast threshold and otherwise shuffles it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def natural_order_key(contig) -> Column:
    """Sort key putting ``ctg2`` before ``ctg10`` and ``ctgM`` after ``ctg14``:
    the name's non-digit prefix, then its trailing number, then the name."""
    c = _col(contig)
    return F.struct(
        F.regexp_extract(c, r"^(.*?)(\d*)$", 1).alias("prefix"),
        F.regexp_extract(c, r"^(.*?)(\d*)$", 2).try_cast("long").alias("number"),
        c.alias("name"),
    )


@dataclass(frozen=True)
class Contig:
    name: str
    index: int
    length: int


def contig_lengths(tiles: DataFrame) -> DataFrame:
    """``contig, length``: bases per contig (soft-masked and N bases count)."""
    return tiles.groupBy("contig").agg(F.sum(F.length("seq")).cast("long").alias("length"))


def contig_header(tiles: DataFrame, order: list[str] | None = None) -> list[Contig]:
    """The genome's contigs in genome order.

    ``order`` gives the order explicitly; otherwise contigs sort naturally by
    name (``ctg1`` .. ``ctg14``, then ``ctgM``).
    """
    return header_and_tile(tiles, order)[0]


def header_and_tile(tiles: DataFrame, order: list[str] | None = None) -> tuple[list[Contig], int]:
    """The contig header and the full tile length, from one small aggregate."""
    rows = (
        tiles.groupBy("contig")
        .agg(F.sum(F.length("seq")).cast("long").alias("length"), F.max(F.length("seq")).alias("tile"))
        .collect()
    )
    lengths = {r["contig"]: int(r["length"]) for r in rows}
    size = max([int(r["tile"]) for r in rows] or [1])
    if order is None:
        import re

        def key(name):
            m = re.match(r"^(.*?)(\d*)$", name)
            return (m.group(1), m.group(2) == "", int(m.group(2)) if m.group(2) else 0, name)

        names = sorted(lengths, key=key)
    else:
        names = [n for n in order if n in lengths] + sorted(set(lengths) - set(order))
    return [Contig(n, i, lengths[n]) for i, n in enumerate(names)], size


def contig_index(contig, header: list[Contig]) -> Column:
    """0-based genome order of ``contig`` (null when it is not in the genome)."""
    pairs = []
    for c in header:
        pairs += [F.lit(c.name), F.lit(c.index)]
    return F.create_map(*pairs)[_col(contig)] if pairs else F.lit(None).cast("int")


def contig_length(contig, header: list[Contig]) -> Column:
    pairs = []
    for c in header:
        pairs += [F.lit(c.name), F.lit(c.length)]
    return F.create_map(*pairs)[_col(contig)] if pairs else F.lit(None).cast("long")


def header_table(spark, header: list[Contig]) -> DataFrame:
    return spark.createDataFrame(
        [(c.name, c.index, c.length) for c in header], "contig string, contig_idx int, length long"
    )


def tile_size(tiles: DataFrame) -> int:
    """Length of a full tile (the last tile of a contig may be shorter)."""
    value = tiles.agg(F.max(F.length("seq"))).first()[0]
    return int(value or 1)


def sequence_dictionary(tiles: DataFrame, header: list[Contig]) -> DataFrame:
    """``contig, contig_idx, length, md5``: the MD5 is taken over the upper-cased
    bases in tile order.  The genome is a fixed reference table, so one
    contig's bases in one task is bounded by the genome, not by the data."""
    pieces = F.array_sort(F.collect_list(F.struct("tile_start", F.upper("seq").alias("seq"))))
    return (
        tiles.groupBy("contig")
        .agg(
            F.sum(F.length("seq")).cast("long").alias("length"),
            F.md5(F.array_join(F.transform(pieces, lambda p: p["seq"]), "")).alias("md5"),
        )
        .select("contig", contig_index("contig", header).cast("int").alias("contig_idx"), "length", "md5")
    )


def attach_base(df: DataFrame, tiles: DataFrame, size: int, contig: str, pos: str, out: str) -> DataFrame:
    """Add ``out``: the upper-cased genome base at 1-based ``pos``."""
    t = tiles.select(F.col("contig").alias("_t_contig"), F.col("tile_start").alias("_t_start"), F.upper("seq").cast("binary").alias("_t_seq"))
    keyed = df.withColumn("_tile", F.floor((F.col(pos) - 1) / size).cast("long") * size)
    joined = keyed.join(
        t, (keyed[contig] == t["_t_contig"]) & (keyed["_tile"] == t["_t_start"]), "left"
    )
    # of bytes, unlike letters, one is found without counting those before it
    base = F.substring(F.col("_t_seq"), (F.col(pos) - F.col("_t_start")).cast("int"), F.lit(1)).cast("string")
    return joined.withColumn(out, F.when(F.col(pos) >= 1, F.nullif(base, F.lit("")))).drop(
        "_tile", "_t_contig", "_t_start", "_t_seq"
    )


def genome_windows(windows: DataFrame, tiles: DataFrame, size: int) -> DataFrame:
    """Bases of distinct windows ``(contig, w_start, w_end)`` (1-based, closed).

    Returns ``contig, w_start, w_end, bases`` with the upper-cased bases,
    shortened where the contig ends; windows wholly outside the genome have
    no row, so callers join the result back with a left join.  Windows are de-duplicated first, each
    is split into the tiles it touches, and the pieces are joined back in
    order, so windows of any length work.
    """
    w = windows.select("contig", "w_start", "w_end").where(F.col("w_end") >= F.col("w_start")).distinct()
    w = w.withColumn("_ws", F.greatest(F.col("w_start"), F.lit(1))).where(F.col("w_end") >= 1)
    exploded = w.withColumn(
        "_tile",
        F.explode(
            F.sequence(
                F.floor((F.col("_ws") - 1) / size).cast("long") * size,
                F.floor((F.col("w_end") - 1) / size).cast("long") * size,
                F.lit(size).cast("long"),
            )
        ),
    )
    t = tiles.select(F.col("contig").alias("_t_contig"), F.col("tile_start").alias("_t_start"), F.col("seq").alias("_t_seq"))
    j = exploded.join(t, (exploded["contig"] == t["_t_contig"]) & (exploded["_tile"] == t["_t_start"]), "inner")
    lo = F.greatest(F.col("_ws"), F.col("_t_start") + 1)
    hi = F.least(F.col("w_end"), F.col("_t_start") + F.length("_t_seq"))
    piece = F.substring(F.col("_t_seq"), (lo - F.col("_t_start")).cast("int"), (hi - lo + 1).cast("int"))
    parts = j.select("contig", "w_start", "w_end", F.col("_t_start"), F.upper(piece).alias("_piece"))
    return parts.groupBy("contig", "w_start", "w_end").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_t_start", "_piece"))), lambda p: p["_piece"]), ""
        ).alias("bases")
    )


def with_bases(df: DataFrame, tiles: DataFrame, size: int, longest: int, out: str = "bases") -> DataFrame:
    """Add ``out``: the upper-cased bases of each row's window ``contig,
    w_start, w_end`` (1-based, closed, from 1 on, of at most ``longest`` bases),
    shortened where the contig ends.  Rows outside the genome are left out.

    Each tile is stored with as many tiles behind it as a window may reach, so
    rows are looked up once and need no grouping."""
    behind = F.explode(F.sequence(F.lit(0), F.lit(-(-longest // size))))
    t = tiles.select("contig", "tile_start", F.upper("seq").alias("_seq"), behind.alias("_behind"))
    t = t.groupBy(F.col("contig").alias("_t_contig"), (F.col("tile_start") - F.col("_behind") * size).alias("_t_start")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("tile_start", "_seq"))), lambda p: p["_seq"]), "").cast("binary").alias("_t_seq")
    )
    tile = F.floor((F.col("w_start") - 1) / size).cast("long") * size
    x = df.withColumn("_tile", tile).join(t.where(F.col("_t_start") >= 0), (F.col("contig") == F.col("_t_contig")) & (F.col("_tile") == F.col("_t_start")))
    # of bytes, unlike letters, a part is found without counting those before it
    bases = F.substring("_t_seq", (F.col("w_start") - F.col("_t_start")).cast("int"), (F.col("w_end") - F.col("w_start") + 1).cast("int"))
    return x.withColumn(out, bases.cast("string")).drop("_tile", "_t_contig", "_t_start", "_t_seq")
