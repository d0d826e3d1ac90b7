"""Readers for text formats: VCF, SAM, FASTQ, FASTA, BED and GFF3.

Files arrive as rows: ``files (file_id, name)`` names them and ``lines
(file_id, line_no, line)`` holds their lines.  Every reader takes the files of
its format by the ending of their name and works line by line, so a large file
is spread over many tasks; only headers are looked up per file.

Readers return every record with a ``reason``, which is null for a sound one.
``sound`` and ``malformed`` tell the two apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.maps import map_of_last
from .gff import parse_attributes

#: Letters of a sequence tile.
TILE = 1000
#: Lines of a FASTA file that one window looks at.
BLOCK_LINES = 4096
DIGITS = r"^\d+\z"
INTEGER = r"^[+-]?\d+\z"


def lines_of(files: DataFrame, lines: DataFrame, *endings: str) -> DataFrame:
    """``file_id, line_no, line`` and ``ending`` of the files with one of these
    endings, without a trailing carriage return."""
    ending = F.regexp_extract("name", r"\.([^.]*)\z", 1)
    wanted = files.select("file_id", ending.alias("ending")).where(F.col("ending").isin(*endings))
    return lines.join(wanted, "file_id").select("file_id", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"), "ending")


def sound(records: DataFrame) -> DataFrame:
    """Records without a fault."""
    return records.where(F.col("reason").isNull()).drop("reason", "line")


def malformed(records: DataFrame) -> DataFrame:
    """``file_id, line_no, line, reason`` of the lines set aside."""
    return records.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")


def _text(value: Column, missing: str = ".") -> Column:
    return F.when(value != missing, value)


def _number(value: Column) -> Column:
    """Text as a double; null where it isn't a plain number."""
    return F.when(~value.rlike(r"[\d.][dDfF]\z|\s"), value).try_cast("double")


def _whole(value: Column, kind: str) -> Column:
    return F.when(value.rlike(INTEGER), value).try_cast(kind)


# ---------------------------------------------------------------------- VCF


def _info(text: Column) -> Column:
    parts = F.filter(F.split(text, ";"), lambda p: (p != "") & (p != "."))
    return map_of_last(
        F.transform(
            parts,
            lambda p: F.struct(
                F.substring_index(p, "=", 1).alias("key"),
                F.when(p.contains("="), F.regexp_extract(p, r"(?s)^[^=]*=(.*)\z", 1)).otherwise(F.lit("true")).alias("value"),
            ),
        )
    )


def vcf_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of VCF files that should be records, with their ``fields`` and
    the file's ``samples``.  The first ``#CHROM`` line of a file names its
    samples and sets its number of fields."""
    text = lines_of(files, lines, "vcf")
    header = text.where(F.col("line").startswith("#CHROM")).groupBy("file_id").agg(F.min_by("line", "line_no").alias("_header"))
    header = header.select("file_id", F.split("_header", "\t").alias("_names"))
    records = text.where((F.col("line") != "") & ~F.col("line").startswith("#")).join(header, "file_id", "left")
    records = records.withColumn("fields", F.split("line", "\t"))
    reason = (
        F.when(F.col("_names").isNull(), F.lit("no_header"))
        .when(F.size("fields") != F.size("_names"), F.lit("field_count"))
        .when(~F.coalesce(F.get("fields", F.lit(1)).rlike(DIGITS), F.lit(False)), F.lit("position"))
    )
    samples = F.slice("_names", F.lit(10), F.greatest(F.size("_names") - 9, F.lit(0)))
    return records.select("file_id", "line_no", "line", "fields", samples.alias("samples"), reason.alias("reason"))


def vcf_calls(records: DataFrame) -> DataFrame:
    """One row per sound VCF record and sample, typed.  Missing values are
    null; a call's values are found by the record's own FORMAT."""
    site = [F.get("fields", F.lit(i)) for i in range(9)]
    rows = sound(records).select(
        "file_id",
        "line_no",
        _text(site[0]).alias("contig"),
        site[1].try_cast("long").alias("pos"),
        _text(site[2]).alias("id"),
        _text(site[3]).alias("ref"),
        F.when(site[4] == ".", F.array().cast("array<string>")).otherwise(F.split(site[4], ",")).alias("alts"),
        _number(site[5]).alias("qual"),
        F.when(site[6] == "PASS", F.array().cast("array<string>")).when(site[6] != ".", F.split(site[6], ";")).alias("filters"),
        _info(site[7]).alias("info"),
        F.split(site[8], ":").alias("_format"),
        "samples",
        F.slice("fields", F.lit(10), F.size("samples")).alias("_calls"),
    )
    rows = rows.select("*", F.posexplode("samples").alias("_i", "sample")).withColumn("_values", F.split(F.get("_calls", "_i"), ":"))

    def value(key: str) -> Column:
        place = F.array_position("_format", key).cast("int")
        return F.when(place > 0, _text(F.get("_values", place - 1)))

    def numbers(key: str) -> Column:
        return F.transform(F.split(value(key), ","), lambda x: _whole(x, "int"))

    alleles = F.transform(F.split(value("GT"), r"[/|]"), lambda a: F.when(a == ".", F.lit(-1)).otherwise(_whole(a, "int")))
    return rows.select(
        "file_id", "line_no", "sample", "contig", "pos", "id", "ref", "alts", "qual", "filters", "info",
        alleles.alias("gt"),
        F.coalesce(value("GT").contains("|"), F.lit(False)).alias("phased"),
        numbers("AD").alias("ad"),
        _whole(value("DP"), "int").alias("dp"),
        _whole(value("GQ"), "int").alias("gq"),
        numbers("PL").alias("pl"),
        value("PGT").alias("pgt"),
        value("PID").alias("pid"),
        _whole(value("PS"), "long").alias("ps"),
    )


# ---------------------------------------------------------------------- SAM

SAM_NUMBERS = {1: ("flag", "int"), 3: ("pos", "long"), 4: ("mapq", "int"), 7: ("mate_pos", "long"), 8: ("tlen", "long")}


def sam_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Alignment records of SAM files.  The sample is that of the record's read
    group in the header of its file."""
    text = lines_of(files, lines, "sam")
    tag = lambda name: F.regexp_extract("line", rf"\t{name}:([^\t]*)", 1)
    groups = text.where(F.col("line").rlike(r"^@RG\t")).select("file_id", "line_no", tag("ID").alias("_group"), _text(tag("SM"), "").alias("_sample"))
    groups = groups.groupBy("file_id", "_group").agg(F.min_by("_sample", "line_no").alias("sample"))
    field = lambda i: F.get("_f", F.lit(i))
    records = text.where((F.col("line") != "") & ~F.col("line").startswith("@")).withColumn("_f", F.split("line", "\t"))
    for i, (name, kind) in SAM_NUMBERS.items():
        records = records.withColumn(name, _whole(field(i), kind))
    reason = F.when(F.size("_f") < 11, F.lit("field_count"))
    for name, _ in SAM_NUMBERS.values():
        reason = reason.when(F.col(name).isNull(), F.lit(name))
    further = F.filter(F.slice("_f", F.lit(12), F.greatest(F.size("_f") - 11, F.lit(0))), lambda t: t.rlike("^..:.:"))
    tags = map_of_last(F.transform(further, lambda t: F.struct(F.substring(t, 1, 2).alias("key"), F.substring(t, F.lit(6), F.length(t)).alias("value"))))
    records = records.withColumn("reason", reason).withColumn("tags", tags).withColumn("_group", F.col("tags")["RG"])
    return records.join(groups, ["file_id", "_group"], "left").select(
        "file_id", "line_no", "sample",
        field(0).alias("qname"),
        "flag",
        _text(field(2), "*").alias("contig"),
        F.nullif("pos", F.lit(0)).alias("pos"),
        "mapq",
        _text(field(5), "*").alias("cigar"),
        _text(F.when(field(6) == "=", field(2)).otherwise(field(6)), "*").alias("mate_contig"),
        F.nullif("mate_pos", F.lit(0)).alias("mate_pos"),
        "tlen",
        _text(field(9), "*").alias("seq"),
        _text(field(10), "*").alias("qual"),
        "tags", "line", "reason",
    )


# -------------------------------------------------------------------- FASTQ


def fastq_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of FASTQ files: each four lines by their number, whatever the
    lines begin with."""
    text = lines_of(files, lines, "fastq")
    part = lambda i: F.max(F.when(F.col("line_no") % 4 == i, F.col("line")))
    records = text.groupBy("file_id", F.expr("(line_no + 3) div 4").alias("record_no")).agg(
        part(1).alias("header"), part(2).alias("seq"), part(3).alias("_separator"), part(0).alias("qual")
    )
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ("header", "seq", "_separator", "qual")])
    reason = (
        F.when(missing, F.lit("missing_line"))
        .when(~F.col("header").startswith("@"), F.lit("header"))
        .when(~F.col("_separator").startswith("+"), F.lit("separator"))
        .when(F.length("seq") != F.length("qual"), F.lit("quality_length"))
    )
    return records.select("file_id", "record_no", "header", "seq", "qual", reason.alias("reason"))


# -------------------------------------------------------------------- FASTA


def fasta_tiles(files: DataFrame, lines: DataFrame, tile: int = TILE, block: int = BLOCK_LINES) -> DataFrame:
    """Sequences of FASTA files in tiles of ``tile`` letters.

    Where a line lies in its sequence follows from running totals.  They are
    taken within blocks of lines first and then over the blocks of a file, so
    that no task needs a whole file."""
    text = lines_of(files, lines, "fasta").withColumn("_block", F.expr(f"line_no div {block}"))
    is_header = F.col("line").startswith(">")
    text = text.select(
        "file_id", "line_no", "_block",
        F.when(~is_header, F.regexp_replace("line", r"\s+", "")).alias("_letters"),
        F.when(is_header, F.regexp_extract("line", r"^>(\S*)", 1)).alias("_name"),
    )
    so_far = Window.partitionBy("file_id", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.coalesce(F.length("_letters"), F.lit(0)).cast("long")
    text = text.withColumn("_end", F.sum(size).over(so_far))
    start = F.struct(F.col("line_no").alias("header_line"), F.col("_name").alias("contig"), F.col("_end").alias("at"))
    start = F.when(F.col("_name").isNotNull(), start)
    inside = text.withColumn("_own", F.last(start, ignorenulls=True).over(so_far))

    earlier = Window.partitionBy("file_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = inside.groupBy("file_id", "_block").agg(F.max("_end").alias("_size"), F.max("_own").alias("_last"))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    last = F.when(F.col("_last").isNotNull(), F.col("_last").withField("at", F.col("_last")["at"] + F.col("_before")))
    blocks = blocks.select("file_id", "_block", "_before", F.last(last, ignorenulls=True).over(earlier).alias("_carried"))

    own = F.when(F.col("_own").isNotNull(), F.col("_own").withField("at", F.col("_own")["at"] + F.col("_before")))
    placed = inside.where(F.length("_letters") > 0).join(blocks, ["file_id", "_block"]).withColumn("_s", F.coalesce(own, "_carried"))
    placed = placed.where(F.col("_s").isNotNull()).select(
        "file_id", "_s.header_line", "_s.contig", "_letters",
        (F.col("_before") + F.col("_end") - F.length("_letters") - F.col("_s")["at"]).alias("_from"),
    )
    room = (F.lit(tile) - F.col("_from") % tile).cast("int")
    rest = F.substring("_letters", room + 1, F.length("_letters"))
    pieces = F.concat(F.array(F.substring("_letters", F.lit(1), room)), F.regexp_extract_all(rest, F.lit(f".{{1,{tile}}}"), F.lit(0)))
    pieces = placed.select("file_id", "header_line", "contig", "_from", F.posexplode(pieces).alias("_i", "_piece"))
    tile_start = (F.expr(f"_from div {tile}") + F.col("_i")) * tile
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_from", "_piece"))), lambda p: p["_piece"]), "")
    return pieces.groupBy("file_id", "header_line", "contig", tile_start.alias("tile_start")).agg(joined.alias("seq"))


# ---------------------------------------------------------------- intervals


def interval_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Intervals of BED and GFF3 files, 0-based and half-open."""
    text = lines_of(files, lines, "bed", "gff3")
    is_bed = F.col("ending") == "bed"
    sequences = text.where(~is_bed & (F.col("line") == "##FASTA")).groupBy("file_id").agg(F.min("line_no").alias("_stop"))
    records = text.where((F.col("line") != "") & ~F.col("line").startswith("#") & ~(is_bed & F.col("line").rlike(r"^\s*(track|browser)(\s|\z)")))
    records = records.join(sequences, "file_id", "left").where(F.col("_stop").isNull() | (F.col("line_no") < F.col("_stop")))
    records = records.withColumn("_f", F.split("line", "\t"))

    def either(bed: int | None, gff: int | None) -> Column:
        pick = lambda i: F.lit(None).cast("string") if i is None else F.get("_f", F.lit(i))
        return F.when(is_bed, pick(bed)).otherwise(pick(gff))

    bound = lambda value: F.when(value.rlike(DIGITS), value).try_cast("long")
    records = records.withColumn("start0", bound(either(1, 3)) - F.when(is_bed, 0).otherwise(1)).withColumn("end", bound(either(2, 4)))
    reason = (
        F.when(F.size("_f") < F.when(is_bed, 3).otherwise(9), F.lit("field_count"))
        .when(F.col("start0").isNull() | F.col("end").isNull(), F.lit("bounds"))
        .when(F.col("end") < F.col("start0"), F.lit("end_before_start"))
    )
    strand = either(5, 6)
    records = records.withColumn("attributes", parse_attributes(_text(either(None, 8))))
    return records.select(
        "file_id", "line_no",
        _text(either(0, 0)).alias("contig"),
        "start0", "end",
        _text(F.when(is_bed, either(3, None)).otherwise(F.col("attributes")["ID"])).alias("name"),
        _number(either(4, 5)).alias("score"),
        F.when(strand.isin("+", "-"), strand).alias("strand"),
        _text(either(None, 2)).alias("type"),
        "attributes", "line", reason.alias("reason"),
    )
