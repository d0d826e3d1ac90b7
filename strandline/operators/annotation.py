"""The effect database and coding-effect prediction.

Transcripts are built by joining mRNA lines to their CDS children on the
``Parent`` attribute, fetching the segments' bases from the genome tiles,
splicing them in coordinate order and reverse-complementing minus-strand
transcripts.  Variants are placed on CDS segments with a binned interval
join; codons are read from the spliced sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.intervals import DEFAULT_BIN, bin_of, bins_of, overlap_pairs, overlapping_semi
from ..functions.sequence import START_CODON, STOP, amino_acid, complement, reverse_complement, translate
from ..sources.genome import genome_windows
from ..sources.gff import parse_gff
from .hgvs import changed_bases


def first_replaced(text, old: str, new: str):
    """``text`` with the first occurrence of ``old`` replaced by ``new``."""
    c = F.col(text) if isinstance(text, str) else text
    i = F.instr(c, old)
    return F.when(i > 0, F.concat(F.substring(c, F.lit(1), i - 1), F.lit(new), F.substring(c, i + len(old), F.lit(1 << 30)))).otherwise(c)


def harmonize_protein_ids(features: DataFrame) -> DataFrame:
    """Distinct ``(transcript_id, protein_source_id)`` of CDS lines with
    ``protein_id``: the first ``1-p1`` replaced by ``1``."""
    cds = parse_gff(features).where(F.col("type") == "CDS")
    x = cds.select(F.col("parent").alias("transcript_id"), F.col("attributes")["protein_source_id"].alias("protein_source_id")).distinct()
    return x.withColumn("protein_id", first_replaced("protein_source_id", "1-p1", "1"))


def cds_segments(features: DataFrame) -> DataFrame:
    """Distinct CDS lines of mRNA transcripts: ``transcript_id, gene_id,
    contig, strand, start, end, protein_source_id``."""
    g = parse_gff(features.dropDuplicates())
    mrna = g.where(F.col("type") == "mRNA").select(
        F.col("id").alias("transcript_id"), F.col("parent").alias("gene_id"), "contig", "strand", F.col("start").alias("t_start"), F.col("end").alias("t_end")
    )
    cds = g.where(F.col("type") == "CDS").select(
        F.col("parent").alias("transcript_id"), F.col("start"), F.col("end"), F.col("attributes")["protein_source_id"].alias("protein_source_id")
    )
    return mrna, cds


def coding_segments(features: DataFrame, tiles: DataFrame, tile: int) -> DataFrame:
    """The CDS segments of every mRNA with the genome's ``bases`` there."""
    mrna, cds = cds_segments(features)
    seg = cds.join(mrna.select("transcript_id", "contig"), "transcript_id")
    win = genome_windows(seg.select("contig", F.col("start").alias("w_start"), F.col("end").alias("w_end")), tiles, tile)
    return seg.join(win.withColumnRenamed("w_start", "start").withColumnRenamed("w_end", "end"), ["contig", "start", "end"], "left")


def build_transcripts(features: DataFrame, tiles: DataFrame, tile: int) -> DataFrame:
    """One row per mRNA: spliced CDS sequence, translation and a check
    (``ok``, or the first of ``frame``, ``start``, ``stop``,
    ``internal_stop``)."""
    mrna, _ = cds_segments(features)
    seg = coding_segments(features, tiles, tile)
    per_t = seg.groupBy("transcript_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_cds"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "end", F.coalesce("bases", F.lit("")).alias("b")))), lambda s: s["b"]), "").alias("_fwd"),
        F.min("protein_source_id").alias("protein_source_id"),
    )
    t = mrna.join(per_t, "transcript_id", "left")
    cds_seq = F.when(F.col("strand") == "-", reverse_complement(F.coalesce("_fwd", F.lit("")))).otherwise(F.coalesce("_fwd", F.lit("")))
    t = t.withColumn("cds_seq", cds_seq).withColumn("protein", translate(F.col("cds_seq")))
    n = F.length("cds_seq")
    last_codon = F.substring("cds_seq", F.greatest(n - 2, F.lit(1)), 3)
    body = F.substring("protein", F.lit(1), F.length("protein") - 1)
    check = (
        F.when(n % 3 != 0, F.lit("frame"))
        .when(F.substring("cds_seq", 1, 3) != START_CODON, F.lit("start"))
        .when((n < 3) | (amino_acid(last_codon) != STOP), F.lit("stop"))
        .when(body.contains(STOP), F.lit("internal_stop"))
        .otherwise(F.lit("ok"))
    )
    return t.select(
        "transcript_id",
        "gene_id",
        first_replaced("protein_source_id", "-p1", "").alias("protein_id"),
        "contig",
        "strand",
        F.coalesce("n_cds", F.lit(0)).cast("int").alias("n_cds"),
        n.cast("long").alias("cds_length"),
        "cds_seq",
        "protein",
        check.alias("check"),
    )


def unjoined_protein_ids(transcripts: DataFrame) -> DataFrame:
    """Transcripts whose protein id names no transcript."""
    ids = transcripts.select(F.col("transcript_id").alias("protein_id"))
    return transcripts.where(F.col("protein_id").isNotNull()).join(ids, "protein_id", "left_anti")


def segment_offsets(features: DataFrame, transcripts: DataFrame) -> DataFrame:
    """CDS segments of transcripts with the number of coding bases before
    each segment in forward coordinates (window per transcript: a few rows)."""
    mrna, cds = cds_segments(features)
    seg = cds.join(transcripts.select("transcript_id", "contig", "strand", "cds_seq", "cds_length", "check"), "transcript_id")
    w = Window.partitionBy("transcript_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return seg.withColumn("_before", F.coalesce(F.sum(F.col("end") - F.col("start") + 1).over(w), F.lit(0)))


def predict_effects(snvs: DataFrame, segments: DataFrame, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Codon change of single-base substitutions inside coding segments of
    transcripts whose check is ``ok``; one row per record and transcript."""
    seg = segments.where(F.col("check") == "ok").select(
        F.col("contig").alias("_sc"), "start", "end", "transcript_id", "strand", "cds_seq", "cds_length", "_before"
    )
    seg = seg.withColumn("_bin", F.explode(bins_of("start", "end", bin_size)))
    v = snvs.withColumn("_vbin", bin_of("pos", bin_size))
    j = v.join(seg, (v["contig"] == seg["_sc"]) & (v["_vbin"] == seg["_bin"]) & (v["pos"] >= seg["start"]) & (v["pos"] <= seg["end"]))
    fwd = F.col("_before") + (F.col("pos") - F.col("start")) + 1
    minus = F.col("strand") == "-"
    j = j.withColumn("cds_pos", F.when(minus, F.col("cds_length") - fwd + 1).otherwise(fwd).cast("long"))
    alt_base = F.when(minus, complement(F.col("alt"))).otherwise(F.upper("alt"))
    codon_no = F.floor((F.col("cds_pos") - 1) / 3).cast("int") + 1
    offset = ((F.col("cds_pos") - 1) % 3).cast("int")
    j = j.withColumn("_codon_no", codon_no).withColumn("codon_ref", F.substring("cds_seq", (F.col("_codon_no") - 1) * 3 + 1, 3))
    j = j.withColumn("codon_alt", F.overlay(F.col("codon_ref"), alt_base, offset + 1, F.lit(1)))
    j = j.withColumn("_aa_ref", amino_acid(F.col("codon_ref"))).withColumn("_aa_alt", amino_acid(F.col("codon_alt")))
    ref_aa, alt_aa = F.col("_aa_ref"), F.col("_aa_alt")
    effect = (
        F.when((F.col("_codon_no") == 1) & (ref_aa == "M") & (alt_aa != "M"), F.lit("start_lost"))
        .when((ref_aa == STOP) & (alt_aa != STOP), F.lit("stop_lost"))
        .when((ref_aa != STOP) & (alt_aa == STOP), F.lit("stop_gained"))
        .when((ref_aa == STOP) & (alt_aa == STOP), F.lit("stop_retained_variant"))
        .when(ref_aa == alt_aa, F.lit("synonymous_variant"))
        .otherwise(F.lit("missense_variant"))
    )
    j = j.withColumn("effect", effect)
    impact = F.when(F.col("effect").isin("start_lost", "stop_lost", "stop_gained"), F.lit("HIGH")).when(
        F.col("effect") == "missense_variant", F.lit("MODERATE")
    ).otherwise(F.lit("LOW"))
    return j.withColumn("impact", impact).withColumn(
        "aa_change", F.concat(ref_aa, F.col("_codon_no").cast("string"), alt_aa)
    ).drop("_sc", "_bin", "_vbin", "_codon_no", "_aa_ref", "_aa_alt")


def transcript_models(features: DataFrame) -> DataFrame:
    """One row per transcript (mRNA) with its span, strand, gene and sorted
    exon and UTR segments (a transcript has a handful, so collecting them
    per transcript is bounded)."""
    g = parse_gff(features.dropDuplicates())
    mrna = g.where(F.col("type") == "mRNA").select(
        F.col("id").alias("transcript_id"), F.col("parent").alias("gene_id"), "contig", "strand", "start", "end"
    )
    parts = g.where(F.col("type").isin("exon", "five_prime_UTR", "three_prime_UTR")).select(
        F.col("parent").alias("transcript_id"), "type", F.struct(F.col("start").alias("s"), F.col("end").alias("e")).alias("seg")
    )
    segs = parts.groupBy("transcript_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("type") == "exon", F.col("seg")))).alias("exons"),
        F.collect_list(F.when(F.col("type") == "five_prime_UTR", F.col("seg"))).alias("utr5"),
        F.collect_list(F.when(F.col("type") == "three_prime_UTR", F.col("seg"))).alias("utr3"),
    )
    return mrna.join(segs, "transcript_id", "left")


def neighbour_genes(models: DataFrame) -> DataFrame:
    """Stretches between genes: ``_gc, _gap_start, _gap_end, _between``, the
    last one of a contig open (null ``_gap_end``).  ``_between`` names the genes
    on both sides as ``a-b``."""
    along = Window.partitionBy("contig").orderBy("start", "end", "transcript_id")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    furthest = F.max(F.struct("end", "gene_id")).over(so_far)
    x = models.select("contig", "start", furthest.alias("_left"), F.lead("start").over(along).alias("_next"), F.lead("gene_id").over(along).alias("_right"), F.row_number().over(along).alias("_n"), "gene_id")
    name = lambda left, right: F.concat(F.coalesce(left, F.lit("")), F.lit("-"), F.coalesce(right, F.lit("")))
    left = F.col("_left")
    behind = F.struct((left["end"] + 1).alias("s"), (F.col("_next") - 1).alias("e"), name(left["gene_id"], F.col("_right")).alias("g"))
    ahead = F.when(F.col("_n") == 1, F.struct(F.lit(1).cast("long").alias("s"), (F.col("start") - 1).alias("e"), name(F.lit(None), F.col("gene_id")).alias("g")))
    gaps = x.select(F.col("contig").alias("_gc"), F.explode(F.array_compact(F.array(ahead, behind))).alias("_g"))
    return gaps.select("_gc", F.col("_g.s").alias("_gap_start"), F.col("_g.e").alias("_gap_end"), F.col("_g.g").alias("_between")).where(
        F.col("_gap_end").isNull() | (F.col("_gap_end") >= F.col("_gap_start"))
    )


def locate_variants(records: DataFrame, models: DataFrame, flank: int = 5000, splice: int = 2, splice_region: int = 8, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Place each record relative to every transcript within ``flank``
    bases: ``upstream``/``downstream`` (by strand, with distance),
    ``5_prime_UTR``/``3_prime_UTR``, ``exon`` (with rank in transcript
    order), ``splice_site`` (intron base within ``splice`` of an exon),
    ``splice_region`` (within ``splice_region``), ``intron`` (with rank).

    The bases that a record changes decide, not the one that anchors it; an
    insertion lies in what surrounds it on both sides.  A record that reaches
    from an exon into a splice site counts as the latter.  Records near no
    transcript are ``intergenic``, with the genes on both sides as ``gene_id``.
    Transcript spans widened by the flank are joined on ``(contig, bin)``."""
    m = models.select(
        F.col("contig").alias("_mc"), "transcript_id", "gene_id", "strand", F.col("start").alias("_ts"), F.col("end").alias("_te"),
        "exons", "utr5", "utr3",
        F.greatest(F.col("start") - flank, F.lit(1)).alias("_fs"), (F.col("end") + flank).alias("_fe"),
    )
    r = changed_bases(records).withColumn("_low", F.least("first", "last")).withColumn("_high", F.greatest("first", "last"))
    pairs = overlap_pairs(r, m, "_low", "_high", "_fs", "_fe", left_contig="contig", right_contig="_mc", size=bin_size)
    # only the part within the transcript counts
    pairs = pairs.withColumn("_f", F.greatest("first", "_ts")).withColumn("_l", F.least("last", "_te"))
    first, last = F.col("_f"), F.col("_l")
    minus = F.col("strand") == "-"
    n_ex = F.size("exons")
    touches = lambda s, e: (first <= e) & (last >= s)
    within = lambda x: touches(x["s"], x["e"]) & (first >= x["s"]) & (last <= x["e"])
    in_exon = F.exists("exons", within)
    ex_idx = F.array_position(F.transform("exons", lambda e: touches(e["s"], e["e"])), True)
    at_splice = F.exists(
        "exons",
        lambda e: ((e["e"] < F.col("_te")) & touches(e["e"] + 1, e["e"] + splice)) | ((e["s"] > F.col("_ts")) & touches(e["s"] - splice, e["s"] - 1)),
    )
    far = F.lit(1 << 30).cast("long")
    near = F.aggregate("exons", far, lambda acc, e: F.least(acc, F.when(last < e["s"], e["s"] - last).when(first > e["e"], first - e["e"]).otherwise(far)))
    intron_idx = F.size(F.filter("exons", lambda e: e["e"] < first))
    before, after = F.col("last") < F.col("_ts"), F.col("first") > F.col("_te")
    upstream = F.when(minus, after).otherwise(before)
    dist = F.when(before, F.greatest(F.col("_ts") - F.col("_high"), F.lit(1))).when(after, F.greatest(F.col("_low") - F.col("_te"), F.lit(1)))
    location = (
        F.when(before | after, F.when(upstream, F.lit("upstream")).otherwise(F.lit("downstream")))
        .when(F.exists("utr5", within), F.lit("5_prime_UTR"))
        .when(F.exists("utr3", within), F.lit("3_prime_UTR"))
        .when(~in_exon & at_splice, F.lit("splice_site"))
        .when(ex_idx > 0, F.lit("exon"))
        .when(near <= splice_region, F.lit("splice_region"))
        .otherwise(F.lit("intron"))
    )
    rank = F.when(~before & ~after & (ex_idx > 0), F.when(minus, n_ex - ex_idx + 1).otherwise(ex_idx)).when(
        ~before & ~after & (n_ex > 0), F.when(minus, n_ex - intron_idx).otherwise(intron_idx)
    )
    located = pairs.select(
        *records.columns, "transcript_id", "gene_id", location.alias("location"), rank.cast("int").alias("rank"), dist.cast("long").alias("distance")
    )
    spans = models.select("contig", F.greatest(F.col("start") - flank, F.lit(1)).alias("_fs"), (F.col("end") + flank).alias("_fe"))
    alone = overlapping_semi(r, spans, "_low", "_high", "_fs", "_fe", size=bin_size, anti=True)
    # a contig has few gaps between genes, each with its place among them
    gaps = neighbour_genes(models).groupBy("_gc").agg(F.array_sort(F.collect_list(F.struct("_gap_start", "_between"))).alias("_gaps"))
    alone = alone.join(gaps, F.col("contig") == F.col("_gc"), "left")
    gap = F.try_element_at(F.filter("_gaps", lambda g: g["_gap_start"] <= F.col("_low")), F.lit(-1))
    intergenic = alone.select(
        *records.columns,
        F.lit(None).cast("string").alias("transcript_id"),
        gap["_between"].alias("gene_id"),
        F.lit("intergenic").alias("location"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("long").alias("distance"),
    )
    return located.unionByName(intergenic)


ANN_FIELDS = (
    "Allele",
    "Annotation",
    "Annotation_Impact",
    "Gene_Name",
    "Gene_ID",
    "Feature_Type",
    "Feature_ID",
    "Transcript_BioType",
    "Rank",
    "HGVS.c",
    "HGVS.p",
    "cDNA.pos",
    "CDS.pos",
    "AA.pos",
    "Distance",
    "Errors",
)
IMPACT_ORDER = ("HIGH", "MODERATE", "LOW", "MODIFIER")


def annotation_entries(located: DataFrame, effects: DataFrame, indels: DataFrame) -> DataFrame:
    """One ANN entry per record (``_rid``) and transcript: the location term
    (coding terms from ``effects`` for substitutions, frame terms for indels
    in exons), its impact, and HGVS text (``c.`` on the coding strand and
    one-letter ``p.``) of changes in coding sequence."""
    own = lambda c: F.when(F.col("strand") == "-", complement(F.col(c))).otherwise(F.upper(c))
    coding = F.concat(F.lit("c."), F.col("cds_pos").cast("string"), own("ref"), F.lit(">"), own("alt"))
    protein = F.concat(F.lit("p."), F.col("aa_change"))
    e = effects.select("_rid", "transcript_id", "cds_pos", coding.alias("hgvs_c"), protein.alias("hgvs_p"), "effect", "impact")
    j = located.join(e.unionByName(indels, allowMissingColumns=True), ["_rid", "transcript_id"], "left")
    diff = F.length("alt") - F.length("ref")
    loc = F.col("location")
    term = (
        F.when(F.col("effect").isNotNull(), F.col("effect"))
        .when(loc == "exon", F.when(diff % 3 != 0, F.lit("frameshift_variant")).when(diff > 0, F.lit("inframe_insertion")).when(diff < 0, F.lit("inframe_deletion")).otherwise(F.lit("exon_variant")))
        .when(loc == "upstream", F.lit("upstream_gene_variant"))
        .when(loc == "downstream", F.lit("downstream_gene_variant"))
        .when(loc == "intron", F.lit("intron_variant"))
        .when(loc == "splice_site", F.lit("splice_site_variant"))
        .when(loc == "splice_region", F.lit("splice_region_variant"))
        .when(loc == "5_prime_UTR", F.lit("5_prime_UTR_variant"))
        .when(loc == "3_prime_UTR", F.lit("3_prime_UTR_variant"))
        .otherwise(F.lit("intergenic_region"))
    )
    impact = (
        F.when(F.col("impact").isNotNull(), F.col("impact"))
        .when(term.isin("frameshift_variant", "splice_site_variant"), F.lit("HIGH"))
        .when(term.isin("inframe_insertion", "inframe_deletion", "exon_variant"), F.lit("MODERATE"))
        .when(term == "splice_region_variant", F.lit("LOW"))
        .otherwise(F.lit("MODIFIER"))
    )
    fields = [
        F.col("alt"),
        term,
        impact,
        F.coalesce(F.col("gene_id"), F.lit("")),
        F.coalesce(F.col("gene_id"), F.lit("")),
        F.when(F.col("transcript_id").isNotNull(), F.lit("transcript")).otherwise(F.lit("intergenic_region")),
        F.coalesce(F.col("transcript_id"), F.lit("")),
        F.when(F.col("transcript_id").isNotNull(), F.lit("protein_coding")).otherwise(F.lit("")),
        F.coalesce(F.col("rank").cast("string"), F.lit("")),
        F.coalesce("hgvs_c", F.lit("")),
        F.coalesce("hgvs_p", F.lit("")),
        F.lit(""),
        F.coalesce(F.col("cds_pos").cast("string"), F.lit("")),
        F.coalesce(F.floor((F.col("cds_pos") + 2) / 3).cast("string"), F.lit("")),
        F.coalesce(F.col("distance").cast("string"), F.lit("")),
        F.lit(""),
    ]
    order = F.array_position(F.array(*[F.lit(x) for x in IMPACT_ORDER]), impact)
    return j.select("_rid", order.alias("_order"), F.coalesce(F.col("transcript_id"), F.lit("")).alias("_tid"), F.concat_ws("|", *fields).alias("entry"))


def collect_annotations(records: DataFrame, entries: DataFrame) -> DataFrame:
    """``ann``: every entry of a record, most severe first (then transcript)."""
    per = entries.groupBy("_rid").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_order", "_tid", "entry"))), lambda e: e["entry"]), ",").alias("ann")
    )
    return records.join(per, "_rid", "left")


def split_annotation(df: DataFrame, ann: str = "ann") -> DataFrame:
    """Replace ``ann`` with the sixteen fields of its first annotation
    (missing fields are empty strings)."""
    first = F.split(F.coalesce(F.split(F.col(ann), ",").getItem(0), F.lit("")), r"\|")
    cols = [F.coalesce(F.get(first, i), F.lit("")).alias(name) for i, name in enumerate(ANN_FIELDS)]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != ann], *cols)
