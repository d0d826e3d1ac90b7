"""Gene annotation (GFF3) lines with their attribute text parsed into a map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.maps import map_of_last


def percent_decode(value: Column) -> Column:
    """Percent-decode as UTF-8 (``%2C`` -> ``,``); ``+`` stays a plus sign and
    a malformed escape leaves the value as it was."""
    decoded = F.try_url_decode(F.regexp_replace(value, r"\+", "%2B"))
    return F.coalesce(decoded, value)


def parse_attributes(attrs: Column) -> Column:
    """``key=value;...`` text -> map.  Parts are split at their first ``=``,
    keys and values are trimmed, values percent-decoded; parts without ``=``
    are skipped and a repeated key keeps its last value."""
    parts = F.filter(F.split(attrs, ";"), lambda p: (F.trim(p) != "") & p.contains("="))
    entries = F.transform(
        parts,
        lambda p: F.struct(
            F.trim(F.substring_index(p, "=", 1)).alias("key"),
            percent_decode(F.trim(F.regexp_extract(p, r"^[^=]*=(.*)$", 1))).alias("value"),
        ),
    )
    return map_of_last(entries)


def parse_gff(features: DataFrame) -> DataFrame:
    """Every annotation line with ``attributes`` (map), ``id`` and ``parent``."""
    x = features.withColumn("attributes", parse_attributes(F.col("attrs")))
    return x.withColumn("id", F.col("attributes")["ID"]).withColumn("parent", F.col("attributes")["Parent"])


def gff_line(features: DataFrame) -> Column:
    """The nine GFF fields joined by tabs (null score and phase as ``.``)."""
    return F.concat_ws(
        "\t",
        F.col("contig"),
        F.col("source"),
        F.col("type"),
        F.col("start").cast("string"),
        F.col("end").cast("string"),
        F.coalesce(F.col("score").cast("string"), F.lit(".")),
        F.col("strand"),
        F.coalesce(F.col("phase").cast("string"), F.lit(".")),
        F.col("attrs"),
    )


def gff_to_bed(features: DataFrame, feature: str = "protein_coding_gene", exact_type: bool = False) -> DataFrame:
    """10-column BED rows of the lines mentioning ``feature`` anywhere in the
    line (or, with ``exact_type``, of that type only)."""
    keep = (F.col("type") == feature) if exact_type else gff_line(features).contains(feature)
    x = features.where(keep)
    return x.select(
        "contig",
        (F.col("start") - 1).alias("start0"),
        "end",
        F.coalesce(parse_attributes(F.col("attrs"))["ID"], F.lit(".")).alias("name"),
        F.coalesce(F.col("score").cast("string"), F.lit(".")).alias("score"),
        "strand",
        "source",
        "type",
        F.coalesce(F.col("phase").cast("string"), F.lit(".")).alias("phase"),
        "attrs",
    )
