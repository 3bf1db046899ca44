"""Drop the lines that many documents share: menus, licences, footers.

Every line is normalised and hashed, and the documents that hold each hash are counted. Then
the places of the lines to drop are gathered for each document, and its other lines are put
together again in their order. Only hashes and places travel for that; a document's text
moves once.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.small import attach, checkpointed

WHITE = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    """The lines of a text. Null counts as empty, and an empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hash(line: Column) -> Column:
    """MD5 of a line without white space at its ends and with A to Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE))
    # `lower` is much faster than `translate`, but it also changes letters beyond A to Z.
    low = F.when(F.octet_length(line) == F.length(line), F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))
    return F.md5(low)


def shared_lines(documents: DataFrame, min_documents: int) -> DataFrame:
    """(shared): the hashes of all non-blank lines that at least `min_documents` rows hold."""
    hashes = F.array_distinct(F.transform(lines_of(F.col("text")), line_hash))
    held = documents.select(F.explode(hashes).alias("shared")).filter(F.col("shared") != F.md5(F.lit("")))
    counts = held.groupBy(F.unhex("shared").alias("shared")).agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= min_documents).select("shared")


def without_shared_lines(documents: DataFrame, min_documents: int = 10) -> DataFrame:
    """Return `document` (a struct of all columns), n_lines, n_dropped and the `kept` text.

    A line is dropped from every document if at least `min_documents` rows hold its normalised
    form. Blank lines stay. Null texts count as empty; a text that loses all lines is empty
    too. Repeated rows count and are returned one by one, whatever their ids. An empty table
    gives an empty result.
    """
    shared = checkpointed(shared_lines(documents, min_documents))
    text = F.coalesce(F.col("text"), F.lit(""))
    # Rows with this key in common are equal in all that matters here.
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.octet_length(text), F.crc32(text), F.xxhash64(text))
    lines = documents.select(key.alias("row"), F.posexplode(F.transform(lines_of(F.col("text")), line_hash)).alias("place", "line"))
    found = attach(lines, shared, F.unhex("line") == F.col("shared"), "left_semi")
    dropped = found.groupBy("row").agg(F.collect_set("place").alias("dropped"))
    whole = documents.select(F.struct("*").alias("document"), key.alias("row"), lines_of(F.col("text")).alias("lines"))
    whole = whole.join(dropped, "row", "left")
    n_lines = F.size("lines")
    places = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    kept = F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")
    return whole.select(
        "document",
        n_lines.cast("bigint").alias("n_lines"),
        (n_lines - F.size(places)).cast("bigint").alias("n_dropped"),
        kept.alias("kept"),
    )
