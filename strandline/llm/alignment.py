"""Where the tokens of two tokenizers meet.

Both tokenizers cover the bytes of a text.  The places where tokens of both end
cut it into groups, and tokens of either side are linked where they share a
byte.  These places come from a galloping intersection of the two lists of token
ends: each end of the shorter list starts from a place of the longer one that
an earlier end has reached, doubles its step until it has passed, and searches
the last step by halves.  Differences of the ranks found are the tokens that
overlap.

Texts are cut at single spaces, where both tokenizers always break, and each
distinct piece of a block of documents is aligned once.  Counts of linked
pairs come from the whole corpus: blocks send one row for each of their pairs,
and get the counts of these back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.llm.codes import file_encoder
from strandline.llm.pieces import cut, runs, single_spaces, sums, take_lists, text_bytes
from strandline.session import run_dir

#: Bytes of text in a block.
BLOCK_BYTES = 1_000_000
#: Pieces that a task remembers; it needs its memory for the alignments.
KEPT_PIECES = 60_000
#: One in so many ends is looked up first, and the others start from there.
LANDMARK = 16



def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each of the ascending values ``short`` the number of values in the
    ascending list ``long`` that are smaller."""
    if not len(short) or not len(long):
        return np.zeros(len(short), np.int64)
    low = np.zeros(len(short), np.int64)
    if len(short) > LANDMARK:
        low = np.repeat(gallop(short[::LANDMARK], long), LANDMARK)[: len(short)]
    # All values before ``low`` are smaller; double the step until one isn't.
    high, step = low.copy(), 1
    going = np.flatnonzero(long[np.minimum(high, len(long) - 1)] < short)
    while len(going):
        low[going] = np.minimum(high[going] + 1, len(long))
        high[going] = np.minimum(high[going] + step, len(long))
        step *= 2
        inside = going[high[going] < len(long)]
        going = inside[long[high[inside]] < short[inside]]
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        less = long[middle] < short[going]
        low[going[less]], high[going[~less]] = middle[less] + 1, middle[~less]
        going = going[low[going] < high[going]]
    return low


def meet(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ranks in both lists of ends that they have in common, and all links:
    the ranks of two tokens that overlap.  The lists end with the same value."""
    if len(ends_a) > len(ends_b):
        b, a, right, left = meet(ends_b, ends_a)
        return a, b, left, right
    rank = gallop(ends_a, ends_b)
    same = ends_b[np.minimum(rank, len(ends_b) - 1)] == ends_a if len(ends_b) else np.zeros(0, bool)
    # A token begins where the one before it ends, so the tokens that it
    # overlaps lie between the ranks of both ends.
    first = np.concatenate([[0], (rank + same)[:-1]]) if len(rank) else rank
    number = rank - first + 1
    left = np.repeat(np.arange(len(ends_a)), number)
    right = np.arange(len(left)) - np.repeat(np.cumsum(number) - number - first, number)
    return np.flatnonzero(same), rank[same], left, right


class Tokens:
    """A tokenizer with the bytes that each of its ids stands for.

    ``encode`` gives the ids of an array of pieces, all in a row, and their
    number in each piece.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], token_bytes: list[bytes]):
        self.encode = encode
        self.sizes = np.array([len(t) for t in token_bytes])
        self.spelling = np.frombuffer(b"".join(token_bytes), np.uint8)

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids, their number in each piece, and whether they spell it."""
        ids, number = self.encode(pieces)
        data, offsets = text_bytes(pieces)
        bounds = np.concatenate([[0], np.cumsum(number)])
        good = sums(self.sizes[ids], bounds) == np.diff(offsets)
        spelled = take_lists(self.spelling, self.sizes, ids[np.repeat(good, number)])
        wrong = np.flatnonzero(spelled != data[np.repeat(good, np.diff(offsets))])
        ends = np.cumsum(np.diff(offsets)[good])
        good[np.flatnonzero(good)[np.searchsorted(ends, wrong, "right")]] = False
        return ids.astype(np.int64), number, good


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, with_fallback: str) -> tuple[Tokens, Tokens]:
    """A byte-level tokenizer and one of pieces with bytes as fallback, from
    their files."""
    from sentencepiece import SentencePieceProcessor

    a = file_encoder(byte_level, KEPT_PIECES)
    b = SentencePieceProcessor(model_file=with_fallback)
    names = [b.id_to_piece(i) for i in range(b.get_piece_size())]

    def encode_b(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # This tokenizer puts a space before what it gets.
        coded = b.encode([p[1:] for p in pieces.to_pylist()], num_threads=1)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        return np.fromiter(chain.from_iterable(coded), np.int64, int(sizes.sum())), sizes

    return Tokens(a, a.token_bytes), Tokens(encode_b, [bytes([int(n[1:-1], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)])


def _lists(values: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values), separator)


def align_texts(texts: pa.Array, a: Tokens, b: Tokens) -> dict[str, np.ndarray | pa.Array]:
    """Align the tokens of each text, with a space put before it.

    Texts without tokens, and those that the tokens don't spell, have none.
    ``words`` has the piece at each place of the texts, ``links`` the pair of each
    link of a piece, and ``new`` which tokens of a link the one before it lacks:
    1 for the first, 2 for the second, 3 for both, which begins a group.
    """
    texts = texts.fill_null("")
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    bounds, found = cut(spaced, single_spaces)
    pieces = found.dictionary
    ids_a, n_a, good_a = a(pieces)
    ids_b, n_b, good_b = b(pieces)
    good = good_a & good_b
    keep_a, keep_b = np.repeat(good, n_a), np.repeat(good, n_b)
    ids_a, ids_b = ids_a[keep_a], ids_b[keep_b]
    n_a, n_b = np.where(good, n_a, 0), np.where(good, n_b, 0)

    common_a, common_b, left, right = meet(np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b]))
    piece_of = np.repeat(np.arange(len(pieces)), n_a)
    n_groups = np.bincount(piece_of[common_a], minlength=len(pieces))
    n_links = np.bincount(piece_of[left], minlength=len(pieces))
    new = (np.diff(left, prepend=-1) != 0) + 2 * (np.diff(right, prepend=-1) != 0)

    words = found.indices.to_numpy()
    spelled = sums(~good[words], bounds) == 0
    kept = np.repeat(spelled, np.diff(bounds))
    words, bounds = words[kept], np.concatenate([[0], np.cumsum(np.diff(bounds) * spelled)])
    pairs, which = np.unique(ids_a[left] << 32 | ids_b[right], return_inverse=True)
    times = np.bincount(words, minlength=len(pieces))
    return {
        "n_a": sums(n_a[words], bounds),
        "n_b": sums(n_b[words], bounds),
        "n_groups": sums(n_groups[words], bounds),
        "n_links": sums(n_links[words], bounds),
        "words": words.astype(np.int32),
        "n_words": np.diff(bounds),
        "links": which.astype(np.int32),
        "links_of_piece": n_links,
        "new": new.astype(np.uint8),
        "pairs": pairs,
        "times": np.bincount(which, np.repeat(times, n_links), len(pairs)).astype(np.int64),
    }


def groups_of_pieces(pairs: np.ndarray, new: np.ndarray, piece: np.ndarray) -> pa.Array:
    """The groups of each piece as text, from the pair of ids of each link.
    ``piece`` has the place of each piece's first link, and the end."""
    starts = np.flatnonzero(new == 3)
    sides = []
    for bit, ids in ((1, pairs >> 32), (2, pairs & 0xFFFFFFFF)):
        at = np.flatnonzero(new & bit)
        sides.append(_lists(pa.array(ids[at]).cast(pa.string()), np.append(np.searchsorted(at, starts), len(at)), ","))
    return _lists(pc.binary_join_element_wise(*sides, "|"), np.searchsorted(starts, piece), ";")


def as_row(values: pa.Array) -> pa.ListArray:
    """All values as one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def packed(lists: dict[str, pa.Array]) -> bytes:
    """Arrays of any lengths, compressed."""
    batch = pa.RecordBatch.from_pydict({k: as_row(v) for k, v in lists.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> dict[str, pa.Array]:
    batch = pa.ipc.open_stream(data).read_next_batch()
    return {name: column.flatten() for name, column in zip(batch.schema.names, batch.columns)}


def align(docs: DataFrame, byte_level: str, with_fallback: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers over whole texts.

    ``byte_level`` and ``with_fallback`` are the paths of a byte-level file and
    of a model of pieces with bytes as fallback; all executors have both.
    Returns for each row of ``docs``: ``id``; ``n_a`` and ``n_b``, the tokens of
    either side; ``n_groups``, the stretches between common ends; ``n_links``,
    the pairs of tokens that share a byte; ``groups``, the ids as text
    (``a1,a2|b1;a3|b2``); ``count_sum``, how often the pairs of ids are linked
    in the corpus, summed over the links; and ``n_best``, the links whose pair
    is the most frequent one of its second id.

    Null and empty texts have no tokens, nor have texts that either side
    doesn't spell byte by byte.  Rows may repeat ids, which may be null, and an
    empty table gives an empty result.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "token-alignment")
    id_type = docs.schema[id_col].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(byte_level, with_fallback)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in runs(batch.column(1), BLOCK_BYTES):
                found = align_texts(batch.column(1).slice(start, end - start), a, b)
                lists = {"id": batch.column(0).slice(start, end - start)} | {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in found.items()}
                pairs, times = (as_row(lists.pop(k)) for k in ("pairs", "times"))
                columns = {"block": pa.array([number], pa.int64()), "pairs": pairs, "times": times, "rest": pa.array([packed(lists)], pa.binary())}
                yield pa.RecordBatch.from_pydict(columns)
                number += 1
                pa.default_memory_pool().release_unused()

    schema = "block long, pairs array<long>, times array<long>, rest binary"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Small row groups keep the long rows of a reader's batch few.
    texts.mapInArrow(blocks, schema).write.option("parquet.block.size", 16 << 20).parquet(path)
    stored = spark.read.schema(schema).parquet(path)

    own = stored.select(F.col("block").alias("user"), F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("user", "x.pairs", "x.times")
    totals = own.groupBy("pairs").agg(F.sum("times").alias("count"))
    # One second id has at most as many partners as there are first ids.
    most = F.max("count").over(Window.partitionBy(F.col("pairs").bitwiseAND(0xFFFFFFFF)))
    counted = own.select("user", "pairs").join(totals.withColumn("best", F.col("count") == most), "pairs")

    def documents(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = unpacked(block.column("rest")[0].as_py())
        order = np.argsort(counts.column("pairs").to_numpy())
        links = row["links"].to_numpy()
        piece = np.concatenate([[0], np.cumsum(row["links_of_piece"].to_numpy())])
        words, bounds = row["words"].to_numpy(), np.concatenate([[0], np.cumsum(row["n_words"].to_numpy())])
        totals = [sums(sums(counts.column(c).to_numpy()[order][links], piece)[words], bounds) for c in ("best", "count")]
        groups = groups_of_pieces(counts.column("pairs").to_numpy()[order][links], row["new"].to_numpy(), piece)
        groups = _lists(groups.take(pa.array(words)), bounds, ";")
        return pa.table({n: row[n] for n in ("id", "n_a", "n_b", "n_groups", "n_links")} | {"groups": groups, "n_best": totals[0], "count_sum": totals[1]})

    return stored.select("block", "rest").groupBy("block").cogroup(counted.groupBy("user")).applyInArrow(
        documents, f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    )
