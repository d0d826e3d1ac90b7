"""Repeated passages by suffix arrays.

A passage of ``length`` bytes that occurs again anywhere later is removed there.
Equal passages contain the same smallest gram (by hash), so passages meet by
that gram: grams that occur once rule out almost all text, and the others decide
which task sees a stretch of text.  Stretches that are equal as a whole are
settled by an aggregate over their digests.  Only one copy of each of the others
travels as text, and each task builds the suffix array of its stretches by a
difference cover: it sorts and names triples at two of every
three places, names triples of names until a name covers a passage, merges the
remaining suffixes in, and compares neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.session import run_dir

LENGTH = 100
GRAM = 32
#: Bits of the maps that tasks get, of repeated grams and of stretches to
#: compare; it bounds their size.  A full map rules out less text, but loses no
#: passage.
MAP_BITS = 2**27
#: Bytes of the stretches that a task sorts at a time.
BLOCK_BYTES = 1_500_000
#: Different stretches of one gram that a task takes; those of more common
#: grams are compared passage by passage in an aggregate.
MOST_STRETCHES = 20_000


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def grams(data: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest gram hash of each passage, all places where a gram is the
    smallest of some passage, and the hashes there."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    span = 1
    while span < gram:
        hashes = hashes[:-span] * np.uint64(0xBF58476D1CE4E5B9) + hashes[span:]
        hashes ^= hashes >> np.uint64(31)
        span *= 2
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(32)
    width = length - gram + 1
    least = _slide(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    reached = _slide(np.concatenate([edge, least, edge]), width, np.maximum)
    places = np.flatnonzero(hashes == reached)
    return least.view(np.int64), places, hashes[places].view(np.int64)


def stretches(data: bytes, known: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of passages with the same smallest gram, where the map
    ``known`` has that gram: the gram, the first byte, the end, and whether the
    gram occurs more than once there.  Only then can a run repeat a passage
    within itself."""
    least, places, hashes = grams(data, length, gram)
    cuts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1], [True]])) if len(least) else np.zeros(1, np.int64)
    values = least[cuts[:-1]]
    hit = np.flatnonzero(_has(known, values))
    values, starts, ends = values[hit], cuts[hit], cuts[hit + 1] + length - 1
    ordered = np.sort(hashes)
    if not len(hit) or not (ordered[1:] == ordered[:-1]).any():
        return values, starts, ends, np.zeros(len(hit), bool)
    distinct, number = np.unique(hashes, return_inverse=True)
    keys = np.sort((number << 32) | places)
    own = np.searchsorted(distinct, values) << 32
    times = np.searchsorted(keys, own | (ends - gram + 1)) - np.searchsorted(keys, own | starts)
    return values, starts, ends, times > 1


def _bit_map(keys: DataFrame) -> np.ndarray:
    """A map with the bit of each value of a table's only column, in words of
    32 bits."""
    bit = keys.select(F.pmod(F.col(keys.columns[0]), F.lit(MAP_BITS)).alias("bit"))
    one = F.expr("shiftleft(1L, cast(bit % 32 as int))")
    words = bit.groupBy(F.shiftright("bit", 5).cast("int").alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    table = np.zeros(MAP_BITS // 32, np.uint32)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy().astype(np.uint32)
    return table


def _together(batches: Iterator[pa.RecordBatch], number: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows with up to ``number`` batches joined into one."""
    while some := list(islice(batches, number)):
        yield from pa.Table.from_batches(some).combine_chunks().to_batches()


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys % MAP_BITS
    return (table[place >> 5] >> (place & 31).astype(np.uint32) & 1).astype(bool)


def _named(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, and their ranks from 1; equal keys share one."""
    order = np.argsort(keys)
    ordered = keys[order]
    names = np.empty(len(keys), np.uint64)
    names[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(keys)])
    return order, names


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """All places of ``data`` in the order of the suffixes there, by
    ``length`` bytes at least."""
    n = len(data)
    text = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(3, np.uint64)])
    places = np.arange(n)
    sample = places[places % 3 != 0]
    # Names of triples at the sampled places; 0 stands for what lies beyond.
    packed = (text[sample] << np.uint64(18)) | (text[sample + 1] << np.uint64(9)) | text[sample + 2]
    names, covered = np.zeros(n + 3, np.uint64), 3
    names[sample] = _named(packed)[1]

    def at(place: np.ndarray) -> np.ndarray:
        return names[np.minimum(place, n)]

    order = np.arange(len(sample))
    while covered < length:
        bits = np.uint64(21)  # three names in one number, if they are few
        first = at(sample)
        if len(sample) >= 2**21 - 1:
            bits, first = np.uint64(32), _named((first << np.uint64(32)) | at(sample + covered))[1]
        else:
            first = (first << bits) | at(sample + covered)
        order, names[sample] = _named((first << bits) | at(sample + 2 * covered))
        covered *= 3
        if names.max() == len(sample):
            break
    sample = sample[order]
    # The rest, by their first byte and the name behind it, goes between.
    rest, one, two = places[places % 3 == 0], sample[sample % 3 == 1], sample[sample % 3 == 2]

    def by_one(place: np.ndarray) -> np.ndarray:
        return (text[place] << np.uint64(40)) | at(place + 1)

    def by_two(place: np.ndarray) -> np.ndarray:
        return (text[place] << np.uint64(49)) | (text[place + 1] << np.uint64(40)) | at(place + 2)

    rest = rest[np.argsort(by_one(rest), kind="stable")]
    before = np.searchsorted(np.sort(by_one(one)), by_one(rest)) + np.searchsorted(np.sort(by_two(two)), by_two(rest))
    keys = np.concatenate([2 * before, 2 * np.arange(len(sample)) + 1])
    return np.concatenate([rest, sample])[np.argsort(keys, kind="stable")]


def later_passages(stretches: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each stretch the starts of passages that also start earlier: in a
    stretch before it, or further left in itself."""
    data = np.frombuffer(b"".join(stretches), np.uint8)
    sizes = np.array([len(s) for s in stretches])
    ends = np.cumsum(sizes)
    order = suffix_order(data, length)
    inside = np.repeat(ends, sizes)[order] - order >= length
    order = order[inside]
    # Neighbours are compared eight bytes at a time.
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words[: len(data) - i] |= data[i:].astype(np.uint64) << np.uint64(8 * i)
    steps = [*range(0, length - 7, 8), length - 8]
    same = np.ones(max(len(order) - 1, 0), bool)
    for step in steps:
        same &= words[order[:-1] + step] == words[order[1:] + step]
    group = np.concatenate([[0], np.cumsum(~same)]).astype(np.int64)[: len(order)]
    first = np.full(len(order), len(data))
    np.minimum.at(first, group, order)
    later = np.sort(order[order > first[group]])
    cuts = np.searchsorted(later, ends)
    return [later[a:b] - (e - s) for a, b, e, s in zip([0, *cuts[:-1]], cuts, ends, sizes)]


def _runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The bytes that passages at ``starts`` cover, as spans."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > length) + 1
    return [(int(x[0]), int(x[-1]) + length) for x in np.split(starts, breaks)]


def repeated_spans(docs: DataFrame, length: int = LENGTH, most: int = MOST_STRETCHES) -> DataFrame:
    """``doc``, ``start`` and ``end`` of bytes covered by passages that also
    start earlier, in a document of a smaller id or further left in the same.
    Spans of a document may touch and overlap.  ``docs`` has ``doc``, ``text``
    and ``base``, which is added to the places of the text: texts of one id
    follow each other without touching."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                found = [grams(t.encode(), length)[2] for t in batch.column(0).slice(start, 200).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["gram"])

    again = docs.select("text").mapInArrow(smallest, "gram long").groupBy("gram").count().where("count > 1")
    repeated = spark.sparkContext.broadcast(_bit_map(again.select("gram")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, base in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = text.as_py().encode()
                values, starts, ends, twice = stretches(data, repeated.value, length)
                if len(values):
                    marks = [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(starts.tolist(), ends.tolist())]
                    columns = [pa.array(values), pa.array([doc] * len(values), pa.int64()), pa.array(starts + base), pa.array(ends + base), pa.array(twice), pa.array(marks, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["gram", "doc", "start", "end", "twice", "digest"])

    marked = docs.select("doc", "text", "base").mapInArrow(lambda batches: _together(digests(batches)), "gram long, doc long, start long, end long, twice boolean, digest binary")
    held = stored(marked, "stretches")
    place = F.struct("doc", "start")
    firsts = stored(held.groupBy("gram", "digest").agg(F.min(place).alias("first"), F.max("twice").alias("twice")), "firsts")
    copies = held.join(firsts.drop("twice"), ["gram", "digest"]).where(place > F.col("first")).select("doc", "start", "end")

    # Different stretches of a gram are compared as text, and so is one that
    # may repeat within itself.
    number = firsts.groupBy("gram").agg(F.count("*").alias("number"), F.max("twice").alias("twice")).where("number > 1 or twice")
    unsettled = stored(firsts.drop("twice").join(number, "gram").select("gram", "first.doc", "first.start", "number"), "unsettled")
    wanted = spark.sparkContext.broadcast(_bit_map(unsettled.select(F.expr("gram ^ doc ^ shiftleft(start, 12)"))))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, base in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = text.as_py().encode()
                values, starts, ends, _ = stretches(data, repeated.value, length)
                hit = _has(wanted.value, values ^ doc ^ (starts + base << 12))
                if hit.any():
                    parts = [data[a:b] for a, b in zip(starts[hit].tolist(), ends[hit].tolist())]
                    columns = [pa.array(values[hit]), pa.array([doc] * len(parts), pa.int64()), pa.array(starts[hit] + base), pa.array(parts, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["gram", "doc", "start", "stretch"])

    found = docs.select("doc", "text", "base").mapInArrow(lambda batches: _together(texts(batches)), "gram long, doc long, start long, stretch binary")
    # Rows that repeat an id may bring the same stretch of the same place twice.
    rest = stored(found.join(unsettled, ["gram", "doc", "start"]).dropDuplicates(["gram", "doc", "start", "stretch"]), "texts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def settle(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["doc", "start"], kind="stable")
            spans = [(doc, start + a, start + b) for doc, start, found in zip(rows["doc"], rows["start"], later_passages(rows["stretch"].tolist(), length)) for a, b in _runs(found, length)]
            return pd.DataFrame(spans, columns=["doc", "start", "end"])

        # Grams come in order; a gram is complete when the next one begins.
        waiting: list[pd.DataFrame] = []
        size = 0
        for rows in batches:
            waiting.append(rows)
            size += int(rows["stretch"].str.len().sum())
            if size >= BLOCK_BYTES:
                rows = pd.concat(waiting)
                last = rows["gram"] == rows["gram"].iloc[-1]
                if not last.all():
                    yield settle(rows[~last])
                waiting = [rows[last]]
                size = int(rows[last]["stretch"].str.len().sum())
        if waiting:
            yield settle(pd.concat(waiting))

    usual = rest.where(F.col("number") <= most).repartition("gram").sortWithinPartitions("gram").drop("number")
    sorted_out = usual.mapInPandas(compare, "doc long, start long, end long")
    common = rest.where(F.col("number") > most)
    single = common.select("doc", F.explode(F.sequence(F.lit(0), F.length("stretch") - length)).alias("at"), "start", "stretch")
    single = single.select("doc", (F.col("start") + F.col("at")).alias("start"), F.substring("stretch", F.col("at") + 1, F.lit(length)).alias("passage"))
    earliest = single.groupBy("passage").agg(F.min(F.struct("doc", "start")).alias("first"))
    later = single.join(earliest, "passage").where(F.struct("doc", "start") > F.col("first")).select("doc", "start", (F.col("start") + length).alias("end"))
    return copies.unionByName(sorted_out).unionByName(later)


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``spans`` (``start`` and ``end`` of
    the maximal removed runs) and ``kept``, the remaining bytes, for each row
    of ``docs``.

    Texts count as UTF-8; null and short texts lose nothing.  Ids must be whole
    numbers: they order the documents.  Different texts of one id count one after
    the other, in an order that only depends on them; equal rows count once, so
    both stay whole.  Rows with a null id stay whole and take no part.  An empty
    table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    hashes = texts.where("doc is not null").select("doc", "hash").distinct()
    several = hashes.groupBy("doc").count().where("count > 1").select("doc")
    number = F.row_number().over(Window.partitionBy("doc").orderBy("hash"))
    path = run_dir(docs.sparkSession, "repeated-ids")
    hashes.join(several, "doc").select("doc", "hash", F.shiftleft(number.cast("long"), 32).alias("base")).write.parquet(path)
    bases = docs.sparkSession.read.schema("doc long, hash long, base long").parquet(path)
    texts = texts.join(bases, ["doc", "hash"], "left").select("doc", "text", F.coalesce("base", F.lit(0).cast("long")).alias("base"))
    spans = repeated_spans(texts.where("doc is not null"), length)
    base = F.shiftleft(F.shiftright("start", 32), 32)
    span = F.struct((F.col("start") - base).cast("int").alias("start"), (F.col("end") - base).cast("int").alias("end"))
    by_doc = spans.groupBy("doc", base.alias("base")).agg(F.sort_array(F.collect_set(span)).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                sizes, removed, merged, kept = [], [], [], []
                for text, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    data, runs = text.encode(), []
                    for x in found or []:
                        if runs and x["start"] <= runs[-1]["end"]:
                            runs[-1]["end"] = max(runs[-1]["end"], x["end"])
                        else:
                            runs.append(dict(x))
                    sizes.append(len(data))
                    removed.append(sum(x["end"] - x["start"] for x in runs))
                    merged.append(runs)
                    kept.append(b"".join(data[a:b] for a, b in zip([0, *(x["end"] for x in runs)], [*(x["start"] for x in runs), len(data)])))
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(merged, span), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_removed", "spans", "kept"])

    return texts.join(by_doc, ["doc", "base"], "left").select("doc", "text", "spans").mapInArrow(cut, "id long, n_bytes long, n_removed long, spans array<struct<start: int, end: int>>, kept binary")
