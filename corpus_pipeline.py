"""Prepare the `documents` table for training: filter, deduplicate, mask, mix, encode.

Every stage is a function of (spark, docs, folder) that returns a DataFrame. It is written to
the session's shared folder and read again as the next stage's documents, so a lost executor
never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import bpe, mixing, neardup, secrets, toxicity
from postflow.llm.queries import vocabulary_file
from postflow.session import read_table, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labelled ones, does not reject."""
    network = toxicity.train(docs, read_table(spark, folder, "labels"), F.lit(True))
    return toxicity.without_toxic(docs, network)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near duplicates."""
    return neardup.first_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    return secrets.without_secrets(docs, secrets.train(secrets.labelled_samples(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian 32-bit integers) of every document."""
    encoded = bpe.encode_documents(docs, vocabulary_file())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    target = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
