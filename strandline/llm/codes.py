"""Token ids on disk as directly addressable codes.

An id is cut into chunks of eight bits.  The first level holds the lowest chunk
of every id, the next level the second chunk of those ids that need one, and so
on.  A bitmap beside each level tells which ids go on, and a directory counts
the set bits before each block of the bitmap.  So any id can be read by looking
at a byte or two, without decoding what stands before it.

Segments of documents are rows of a Parquet table, in ascending order of
document id; the table can lie in any store that Spark writes to.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.llm.pieces import runs
from strandline.llm.tokens import KEPT_PIECES, PieceEncoder

BLOCK_BITS = 512
#: Bytes of text in a segment.
SEGMENT_BYTES = 4_000_000
LEVEL = "array<struct<codes: binary, more: binary, ranks: binary>>"
SEGMENT = f"part int, segment long, ids array<ID>, lengths array<long>, n_tokens long, levels {LEVEL}"

Level = dict[str, bytes]


def pack(ids: np.ndarray) -> list[Level]:
    """The levels of an array of ids below 2**32."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        onward = rest >= 256
        bits = np.packbits(onward, bitorder="little")
        counts = np.add.reduceat(onward, np.arange(0, len(onward), BLOCK_BITS), dtype=np.uint32) if len(onward) else np.zeros(0, np.uint32)
        ranks = np.cumsum(counts, dtype=np.uint64) - counts
        levels.append({"codes": (rest & 255).astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.astype("<u8").tobytes()})
        rest = rest[onward] >> 8
        if not len(rest):
            return levels


def token_at(levels: list[Level], place: int) -> int:
    """The id at ``place``, read from its own chunks only."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["codes"][place] << 8 * depth
        if not level["more"][place >> 3] >> (place & 7) & 1:
            break
        block = place // BLOCK_BITS
        before = np.frombuffer(level["more"], np.uint8, (place >> 3) - block * BLOCK_BITS // 8, block * BLOCK_BITS // 8)
        low = level["more"][place >> 3] & ((1 << (place & 7)) - 1)
        place = int(np.frombuffer(level["ranks"], "<u8")[block]) + int(np.unpackbits(before).sum()) + low.bit_count()
    return value


def unpack(levels: list[Level]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(len(levels[0]["codes"]), np.uint32)
    places = np.arange(len(ids))
    for depth, level in enumerate(levels):
        codes = np.frombuffer(level["codes"], np.uint8)
        ids[places] |= codes.astype(np.uint32) << np.uint32(8 * depth)
        places = places[np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(codes), bitorder="little").astype(bool)]
    return ids


@lru_cache(maxsize=1)
def file_encoder(path: str, kept: int = KEPT_PIECES) -> PieceEncoder:
    """The encoder of a byte-level tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(path)
    coder.encode_special_tokens = True
    # The file writes each byte as a letter: printable ones as themselves, the
    # others as the letters from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    spelling = [bytes(map(letters.__getitem__, coder.id_to_token(i))) for i in range(coder.get_vocab_size())]
    return PieceEncoder(lambda texts: [x.ids for x in coder.encode_batch_fast(texts, add_special_tokens=False)], spelling, kept)


def write_codes(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode the whole texts of ``docs``, append ``end_id`` to each, and write
    them to the folder ``path`` in ascending order of id, null first.

    ``tokenizer`` is the path of a byte-level BPE file that all executors have.
    Null and empty texts hold the end id only; repeated rows are written each;
    an empty table gives a table without segments.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, number = file_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1)
            for a, b in runs(texts, SEGMENT_BYTES):
                ids, sizes = coder(texts.slice(a, b - a))
                levels = pack(np.insert(ids, np.cumsum(sizes), end_id))
                lengths = (sizes + 1).tolist()
                rows = {"part": [part], "segment": [number], "ids": [batch.column(0).slice(a, b - a).to_pylist()], "lengths": [lengths], "n_tokens": [sum(lengths)], "levels": [levels]}
                yield pa.RecordBatch.from_pydict(rows, schema=schema(batch.column(0).type))
                number += 1

    def schema(of_id: pa.DataType) -> pa.Schema:
        level = pa.struct([("codes", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
        return pa.schema([("part", pa.int32()), ("segment", pa.int64()), ("ids", pa.list_(of_id)), ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("levels", pa.list_(level))])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(segments, SEGMENT.replace("ID", id_type)).write.parquet(path)


def read_codes(stored: DataFrame) -> DataFrame:
    """``id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) for each
    document of a table that ``write_codes`` wrote."""
    id_type = stored.schema["ids"].dataType.elementType.simpleString()
    all_before = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(all_before), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("part", "segment", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("segment_start"))
    starts = starts.join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("segment_start")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                lengths = row.column("lengths").flatten()
                ends = np.cumsum(lengths.to_numpy())
                data = memoryview(unpack(row.column("levels")[0].as_py()).astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.to_pylist())]
                n = len(sums)
                same = [pa.concat_arrays([row.column(c)] * n) for c in ("part", "segment")]
                yield pa.RecordBatch.from_arrays([*same, row.column("ids").flatten(), pa.array(ends - lengths.to_numpy()), lengths, pa.array(sums, pa.int64())], ["part", "segment", "id", "within", "n_tokens", "ids_crc32"])

    each = stored.select("part", "segment", "ids", "lengths", "levels").mapInArrow(
        documents, f"part int, segment long, id {id_type}, within long, n_tokens long, ids_crc32 long"
    )
    return each.join(starts, ["part", "segment"]).select("id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
