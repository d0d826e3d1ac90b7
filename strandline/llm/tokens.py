"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into chunks that overlap, and each chunk is split into
pre-tokens by a task of its own.  A split that starts in mid-text may begin
wrongly, but soon falls into step with the split of the chunk before; the first
boundary that both have in their overlap is a boundary of the whole text.
Texts are cut there, and the pieces are encoded apart from each other.
Decoding joins the raw bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.llm.pieces import cut, runs, sums, take_lists, word_starts

#: How texts are split before merges apply; it belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that the pattern may look at beyond the end of a pre-token.
LOOK_AHEAD = 4
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
#: Encoded pieces that a task keeps, and new words that it encodes as one text.
KEPT_PIECES = 1_000_000
#: The same where the ids of whole texts take memory beside them.
KEPT_RANKED = 150_000
JOINED_WORDS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceEncoder:
    """Encodes texts by encoding each distinct piece of them once.

    ``encode_texts`` turns a list of strings into their ids, and
    ``token_bytes`` has the bytes of each id.  The encoder starts to remember
    anew when it knows more than ``kept`` pieces.  Pieces end where every text has
    a boundary, so joined ids equal those of the text.
    """

    def __init__(self, encode_texts: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes], kept: int = KEPT_PIECES):
        self.encode_texts, self.token_bytes, self.kept = encode_texts, token_bytes, kept
        self.token_sizes = np.array([len(t) for t in token_bytes])
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces.  Words behind a space go many to a text; where a
        word ends in it follows from the bytes of the tokens."""
        words = [p for p in pieces if p[0] == " " and not p[1:2].isspace() and len(p) > 1]
        others = list(set(pieces).difference(words))
        coded = self.encode_texts(["".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)] + others)
        ids = np.fromiter(chain.from_iterable(coded), "<u4")
        all_pieces = words + others
        ends = np.cumsum([len(p.encode()) for p in all_pieces], dtype=np.int64)
        cuts = (4 * np.searchsorted(np.cumsum(self.token_sizes[ids]), ends, "right")).tolist()
        data = ids.tobytes()
        self.known.update(zip(all_pieces, (data[a:b] for a, b in zip([0, *cuts], cuts))))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each."""
        bounds, found = cut(texts, word_starts)
        pieces = found.dictionary.to_pylist()
        if len(self.known) > self.kept:
            self.known.clear()
        if new := [p for p in pieces if p not in self.known]:
            self._learn(new)
        coded = [self.known[p] for p in pieces]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        picks = found.indices.to_numpy()
        return take_lists(np.frombuffer(b"".join(coded), "<u4"), sizes, picks), sums(sizes[picks], bounds)


@lru_cache(maxsize=2)
def _rank_encoder(path: str, pattern: str) -> PieceEncoder:
    coder = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=read_ranks(path), special_tokens={})
    return PieceEncoder(lambda texts: [coder.encode_ordinary(t) for t in texts], _token_bytes(path), KEPT_RANKED)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _encode_pieces(pieces: DataFrame, path: str, pattern: str) -> DataFrame:
    """Replace ``text``, the last column, by its ``ids``."""
    kept = pieces.columns[:-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _rank_encoder(path, pattern)
        for batch in batches:
            texts = batch.column(len(kept))
            for start, end in runs(texts):
                ids, sizes = coder(texts.slice(start, end - start))
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(start, end - start) for i in range(len(kept))), lists], [*kept, "ids"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields[:-1])
    return pieces.mapInArrow(encode, f"{fields}, ids array<int>")


def cut_long_texts(texts: DataFrame, pattern: str = SPLIT_PATTERN, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Cut the texts of ``row``, ``id`` and ``text`` into pieces ``row``,
    ``id``, ``piece`` and ``text`` that can be encoded apart.

    Where two chunks don't fall into step within their overlap, as inside a
    word longer than that, the rest of the text stays in one piece.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2).to_pylist()):
                starts = range(0, max(1, len(text)), chunk)
                n = len(starts)
                own = batch.slice(i, 1)
                same = [pa.concat_arrays([own.column(k)] * n) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(range(n), pa.int32()), pa.array([text[s : s + chunk + overlap] for s in starts])], ["row", "id", "chunk", "text"])

    def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(pattern).finditer
        for batch in batches:
            heads, tails = [], []
            for text in batch.column(3).to_pylist():
                starts = np.array([m.start() for m in find(text)], np.int32)
                heads.append(starts[starts < overlap])
                tails.append(starts[(starts >= chunk) & (starts <= len(text) - LOOK_AHEAD)] - chunk)
            more = [pa.array(x, pa.list_(pa.int32())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], ["row", "id", "chunk", "text", "head", "tail"])

    id_type = texts.schema["id"].dataType.simpleString()
    cut = texts.select("row", "id", "text").mapInArrow(chunks, f"row long, id {id_type}, chunk int, text string")
    split = cut.repartition("row", "chunk").mapInArrow(boundaries, f"row long, id {id_type}, chunk int, text string, head array<int>, tail array<int>")
    order = Window.partitionBy("row").orderBy("chunk")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    met = F.when(F.col("chunk") == 0, 0).otherwise(F.array_min(F.array_intersect(F.lag("tail").over(order), "head")))
    joined = split.withColumn("start", met).withColumn("start", F.when(F.count(F.when(F.col("start").isNull(), 1)).over(so_far) == 0, F.col("start")))
    last = F.lead("chunk").over(order).isNull()
    end = F.when(last, F.length("text")).otherwise(chunk + F.coalesce(F.lead("start").over(order), F.lit(0)))
    parts = joined.select(
        "row",
        "id",
        "chunk",
        F.count("start").over(so_far).cast("int").alias("piece"),
        F.col("text").substr(F.coalesce("start", F.lit(0)) + 1, end - F.coalesce("start", F.lit(0))).alias("part"),
    )
    whole = F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("chunk", "part"))), lambda x: x["part"]))
    return parts.groupBy("row", "id", "piece").agg(whole.alias("text"))


def encode(
    docs: DataFrame,
    ranks: str,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """``id`` and ``ids`` (the whole text's token ids) for each row of ``docs``.

    ``ranks`` is the path of a rank file that all executors have.  Null and
    empty texts have no ids.  Special tokens in a text are ordinary text.
    Repeated rows and rows with a null id are encoded one by one, and an empty
    table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    is_long = F.length("text") > chunk + overlap
    short = _encode_pieces(texts.where(~is_long), ranks, pattern)
    long = texts.where(is_long).select(F.monotonically_increasing_id().alias("row"), "id", "text")
    pieces = _encode_pieces(cut_long_texts(long, pattern, chunk, overlap), ranks, pattern)
    in_order = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    joined = pieces.groupBy("row", "id").agg(F.flatten(F.transform(in_order, lambda x: x["ids"])).alias("ids"))
    return short.unionByName(joined.select("id", "ids"))


def decode(ids: Column | str, ranks: str) -> Column:
    """The raw bytes of an array of token ids; null for null."""

    @F.arrow_udf("binary")
    def joined(column: pa.Array) -> pa.Array:
        table = _token_bytes(ranks).__getitem__
        values, ends = column.values.to_numpy(), column.offsets.to_numpy()
        out = [b"".join(map(table, values[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(out, pa.binary(), mask=column.is_null().to_numpy(zero_copy_only=False))

    return joined(ids)
