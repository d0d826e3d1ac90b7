"""The operators applied to the tables of a data folder.

Each function takes a session and a folder of ``<table>.parquet`` and returns
one row per document (or per query and rank)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm import alignment, codes, lexical, mixing, neardup, repeats, sharding, surrogates, tokens, toxicity, vectors, warc
from strandline.session import run_dir
from strandline.sources.tables import load


def tokenizer_file(name: str) -> str:
    """A file of the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = tokens.encode(load(spark, folder, "documents"), ranks)
    return coded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(tokens.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document and read them back."""
    path = run_dir(spark, "token-codes")
    codes.write_codes(load(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return codes.read_codes(spark.read.parquet(path)).withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix(load(spark, folder, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document among 24 shards, and its shard
    among 25."""
    placed = sharding.shard_documents(load(spark, folder, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document.  One in five documents is held
    out: their labels teach nothing."""
    docs = load(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    field = toxicity.fit_labels(docs, load(spark, folder, "labels").where(fold != 0))
    scored = toxicity.score_documents(docs, field).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    found = neardup.near_duplicates(load(spark, folder, "documents"), words=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    rows = load(spark, folder, "embeddings")
    return vectors.nearest(rows, rows.where(F.col("vec_id") % 100 == 0))


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector."""
    rows = load(spark, folder, "embeddings")
    return vectors.best_products(rows, rows.where(F.col("vec_id") % 50 == 0))


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets.  The key
    is the one of the variable SURROGATE_KEY."""
    docs = load(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return surrogates.replace_entities(docs, os.environ.get("SURROGATE_KEY", "surrogates"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that also
    start earlier."""
    cut = repeats.remove_repeats(load(spark, folder, "documents"))
    return cut.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans"
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how
    common the linked pairs are in all of them."""
    aligned = alignment.align(load(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups.alias("groups_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write a web archive of all pages, equal ones as revisits, and read it."""
    path = run_dir(spark, "archives")
    warc.write_archives(load(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False).where("problem is null")

    def number(record: str) -> Column:
        return F.substring_index(record, ":", -1).try_cast("long")

    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "archive", "start", "end")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    return lexical.search(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
