"""Samples of a call set against each other: the distance of every two, and the
main axes of their variation.

Both are sums over records for every pair of samples.  The read shares of a
record form a vector with one place for each sample of its call set.  Tasks
multiply matrices of many such vectors, so no row stands for two samples at one
record.  Large call sets are cut into blocks of samples, and a task holds the
sums of a few pairs of blocks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .comparisons import alt_share, distinct_records

#: Samples of a block.
BLOCK = 512
#: Pairs of blocks whose sums a task holds before it hands them on.
HELD = 32
#: Axes of variation to report, and the least share of all variance of one.
AXES = 10
LEAST_SHARE = 1e-6


def samples_in_order(sites: DataFrame) -> DataFrame:
    """``callset`` and ``names``: the samples in its calls, in byte order."""
    lists = sites.select("callset", F.transform("calls", lambda c: c["sample"]).alias("names")).distinct()
    return lists.select("callset", F.explode("names").alias("name")).groupBy("callset").agg(F.array_sort(F.collect_set("name")).alias("names"))


def share_vectors(snps: DataFrame, samples: DataFrame) -> DataFrame:
    """``callset, shares`` of every distinct record: the ALT read share of each
    sample in the order of ``names``, null where a sample has none."""
    records = distinct_records(snps).join(samples, "callset")
    in_order = F.transform("calls", lambda c: c["sample"]).eqNullSafe(F.col("names"))
    call_of = lambda name: F.get(F.filter("calls", lambda c: c["sample"] == name), F.lit(0))
    calls = F.when(in_order, F.col("calls")).otherwise(F.transform("names", call_of))
    return records.select("callset", F.transform(calls, alt_share).alias("shares"))


def read_differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Summed chances that a read of one sample differs from one of the other."""
    alt_l, alt_r = np.nan_to_num(left), np.nan_to_num(right)
    ref_l, ref_r = np.nan_to_num(1 - left), np.nan_to_num(1 - right)
    return alt_l.T @ ref_r + ref_l.T @ alt_r


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.nan_to_num(left).T @ np.nan_to_num(right)


def pair_sums(vectors: DataFrame, measure, block: int = BLOCK) -> DataFrame:
    """``callset, a, b, sites, total`` for every two places ``a <= b`` of the
    vectors: the records where both have a value, and the sum of ``measure``."""
    blocks = f"sequence(0, (size(shares) - 1) div {block})"
    pairs = f"explode(flatten(transform({blocks}, i -> transform(filter({blocks}, j -> j >= i), j -> struct(i as i, j as j)))))"
    full = F.transform("shares", lambda s: F.coalesce(s, F.lit(float("nan"))))
    rows = vectors.where(F.size("shares") > 0).select("callset", full.alias("shares"), F.expr(pairs).alias("_p"))
    part = lambda k: F.slice("shares", F.col("_p")[k] * block + 1, block)
    rows = rows.select("callset", "_p.i", "_p.j", part("i").alias("left"), part("j").alias("right"))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, list[np.ndarray]] = {}

        def hand_on():
            for (callset, i, j), (sites, total) in held.items():
                yield pd.DataFrame({"callset": callset, "a": np.arange(len(sites)) + i * block, "first": j * block, "sites": list(sites), "total": list(total)})
            held.clear()

        for batch in batches:
            for key, group in batch.groupby(["callset", "i", "j"], sort=False):
                left, right = np.stack(group["left"]), np.stack(group["right"])
                new = [products(np.where(np.isnan(left), 0.0, 1.0), np.where(np.isnan(right), 0.0, 1.0)), measure(left, right)]
                held[key] = [x + y for x, y in zip(held[key], new)] if key in held else new
                if len(held) > HELD:
                    yield from hand_on()
        yield from hand_on()

    partial = rows.mapInPandas(summed, "callset string, a int, first int, sites array<double>, total array<double>")
    # sums of one sample meet as arrays, and are only then taken apart
    partial = partial.repartition("callset", "a").select("callset", "a", "first", F.posexplode(F.arrays_zip("sites", "total")).alias("_k", "_s"))
    partial = partial.select("callset", "a", (F.col("first") + F.col("_k")).alias("b"), "_s.sites", "_s.total").where("a <= b")
    return partial.groupBy("callset", "a", "b").agg(F.sum("sites").cast("long").alias("sites"), F.sum("total").alias("total"))


def sample_distances(snps: DataFrame, samples: DataFrame, block: int = BLOCK) -> DataFrame:
    """Mean chance over the records that a read of one sample differs from a
    read of the other, for every two samples of a call set.  Two samples
    without a common record have 0 ``sites`` and no distance."""
    sums = pair_sums(share_vectors(snps, samples), read_differences, block)
    pairs = samples.select("callset", "names", F.posexplode("names").alias("a", "sample_a"))
    pairs = pairs.select("callset", "a", "sample_a", F.posexplode("names").alias("b", "sample_b")).where("a < b")
    return pairs.join(sums, ["callset", "a", "b"], "left").select(
        "callset", "sample_a", "sample_b", F.coalesce("sites", F.lit(0)).cast("long").alias("sites"), F.try_divide("total", "sites").alias("distance")
    )


def main_axes(snps: DataFrame, samples: DataFrame, block: int = BLOCK) -> DataFrame:
    """Coordinates of every sample on the first principal axes of its call set.

    Shares are taken relative to their record's mean, and a missing one counts
    as the mean.  A call set without any variance has no rows.  One task solves
    the matrix of a call set, which takes 8 bytes for every two samples,
    whatever the number of records."""
    known = F.filter("shares", lambda s: s.isNotNull())
    mean = F.try_divide(F.aggregate(known, F.lit(0.0), lambda acc, s: acc + s), F.size(known))
    vectors = share_vectors(snps, samples).withColumn("_mean", mean)
    vectors = vectors.select("callset", F.transform("shares", lambda s: s - F.col("_mean")).alias("shares"))

    def solve(sums: pd.DataFrame) -> pd.DataFrame:
        n = int(sums["b"].max()) + 1
        matrix = np.zeros((n, n))
        matrix[sums["b"], sums["a"]] = sums["total"]  # the solver reads the lower half
        trace = np.trace(matrix)
        values, vectors = np.linalg.eigh(matrix)
        first = [k for k in np.argsort(-values)[:AXES] if trace > 0 and values[k] >= LEAST_SHARE * trace]
        found = [
            pd.DataFrame({"a": np.arange(n), "component": c, "coordinate": vectors[:, k] * np.sqrt(values[k]), "variance_share": values[k] / trace})
            for c, k in enumerate(first, 1)
        ]
        table = pd.concat(found) if found else pd.DataFrame(columns=["a", "component", "coordinate", "variance_share"])
        return table.assign(callset=sums["callset"].iloc[0])[["callset", "a", "component", "coordinate", "variance_share"]]

    sums = pair_sums(vectors, products, block).select("callset", "a", "b", "total")
    axes = sums.groupBy("callset").applyInPandas(solve, "callset string, a int, component int, coordinate double, variance_share double")
    names = samples.select("callset", F.posexplode("names").alias("a", "sample"))
    return axes.join(names, ["callset", "a"]).select("callset", "sample", "component", "coordinate", "variance_share")
