"""From raw documents to token ids for training, in five stages.

Toxic documents go, one of each group of near-duplicates stays, personal data
gets surrogates, sources are mixed to their weights, and the texts are encoded.
Each stage is written before the next one reads it, so a lost executor costs no
more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strandline.llm import mixing, neardup, surrogates, tokens, toxicity
from strandline.session import run_dir
from strandline.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a tagger learned from ``labels`` doesn't find toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_labels(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares 80 % of five-word shingles."""
    return neardup.drop_near_duplicates(docs)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates under the key in SURROGATE_KEY."""
    return surrogates.replace_entities(docs, os.environ.get("SURROGATE_KEY", "surrogates"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    return mixing.repeat_documents(docs, mixing.mix(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ids of every document of the mix."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return tokens.encode(docs, ranks).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", replace_private_data),
    ("source_mixture", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = load(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
