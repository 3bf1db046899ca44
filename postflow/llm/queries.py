"""The operators applied to the `documents` table, each as job(spark, tables_folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import (
    bpe,
    centroids,
    fingerprints,
    idfiles,
    linededup,
    lines,
    lmscore,
    mixing,
    neardup,
    neighbours,
    secrets,
    sharding,
    toxicity,
)
from postflow.session import read_table, run_folder


def _blocks(spark: SparkSession) -> int:
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def shard_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """Documents on 40 shards, copies together, with row counts at most one apart."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    size = mixing.word_count(F.col("document.text"))
    mixed = mixing.mix(read_table(spark, folder, "documents"))
    return mixed.select("document.doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(documents, secrets.train(secrets.labelled_samples(documents)))
    names = F.array(*map(F.lit, secrets.KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "document.doc_id",
        *[count(i).alias(f"n_{name}") for i, name in enumerate(secrets.KINDS[:3])],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def _edited(text: Column, following: Column) -> Column:
    """A text whose last quarter gives way to the start of another text."""
    changed = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - changed), F.substring(following, F.lit(1), changed))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    documents = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = documents.withColumn("fp", fingerprints.fingerprint(F.col("text")))
    pairs = neighbours.with_next(printed, "doc_id", ["text", "fp"], _blocks(spark))
    pairs = pairs.withColumn("edited", _edited(F.col("text"), F.coalesce("next.text", F.lit(""))))
    pairs = pairs.withColumn("edited_fp", fingerprints.fingerprint(F.col("edited")))
    return pairs.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("fp")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_fp")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
        fingerprints.likeness(F.col("fp"), F.col("next.fp")).alias("near_next"),
    )


def encode_bpe(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    definition = vocabulary_file(vocabulary)
    decoded = bpe.decode_documents(bpe.encode_documents(read_table(spark, folder, "documents"), definition), definition)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def vocabulary_file(path: str | None = None) -> str:
    """Content of a vocabulary file, by default byte_bpe_50k.json in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that describe every document, and whether it is worth keeping."""
    documents = read_table(spark, folder, "documents")
    judged = lines.judge_documents(documents, lines.train(documents, read_table(spark, folder, "labels")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("mostly_content")).alias("kept"),
        "content_share",
    )


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document lies in the fold that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every text is by models of six sevenths of the documents."""
    scored = lmscore.score_documents(read_table(spark, folder, "documents"), ~_held_out(7, 2))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    found = neardup.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a network that learned from four fifths of the labels."""
    documents = read_table(spark, folder, "documents")
    network = toxicity.train(documents, read_table(spark, folder, "labels"), ~_held_out(5, 0))
    return toxicity.score_documents(documents, network).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def write_token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write all token ids to compressed files and report each document as read from them."""
    target = run_folder(spark, "token-ids")
    definition = vocabulary_file(vocabulary)
    idfiles.write_ids(read_table(spark, folder, "documents"), definition, target)
    alphabet = bpe.tokenizer(definition).size
    return idfiles.read_ids(spark, target, alphabet).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once the lines of ten or more documents are gone."""
    cleaned = linededup.without_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with how tight it is."""
    return centroids.cluster(read_table(spark, folder, "embeddings"))
