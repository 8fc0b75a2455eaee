"""Exact duplicates, found by comparing whole texts without a hot task.

Copies are combined three times: inside each input partition (the map side of
the first grouping), among the partitions that share a salt, and among the
salts. So a text that makes up a third of the corpus reaches the last grouping
as at most ``salts`` rows. Every grouping compares the full normalised text;
the digest only joins the verdict back to the rows, without their text.

Defined results: a NULL text counts as empty, and empty texts are copies of one
another. The row with the most code points before normalisation stays, then the
smallest ``doc_id``; a NULL id comes last. Rows repeated with the same id share
their verdict, and ``drop_exact_duplicates`` keeps one of them. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import packed

_IGNORED = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; NULL becomes the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _IGNORED, "")


def _rank(text: Column, doc_id: Column) -> Column:
    """Larger is better: more code points, then the smaller id, a NULL id last."""
    length = F.length(F.coalesce(text, F.lit(""))).cast("decimal(12,0)")
    place = F.coalesce(doc_id.cast("decimal(20,0)"), F.lit("1e19").cast("decimal(20,0)"))
    return (length * F.lit("1e20").cast("decimal(21,0)") - place).cast("decimal(38,0)")


def _winners(docs: DataFrame, salts: int) -> DataFrame:
    """(text_sha256, keep_id, group_size), one row per distinct normalised text."""
    rows = docs.select(
        F.col("doc_id"), _rank(F.col("text"), F.col("doc_id")).alias("rank"),
        normalised(F.col("text")).alias("content"),
        (F.spark_partition_id() % salts).alias("salt"))
    per_salt = rows.groupBy("content", "salt").agg(
        F.max_by("doc_id", "rank").alias("keep_id"), F.max("rank").alias("rank"),
        F.count(F.lit(1)).alias("copies"))
    return per_salt.groupBy("content").agg(
        F.max_by("keep_id", "rank").alias("keep_id"), F.sum("copies").alias("group_size")
    ).select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    rows = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return rows.join(_winners(docs, salts), "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """The documents that stay, with their own columns."""
    def key(doc_id: str) -> Column:
        return F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id")

    winners = _winners(docs, salts).select(F.col("text_sha256").alias("digest"), key("keep_id"))
    rows = packed(docs, F.sha2(normalised(F.col("text")), 256).alias("digest"), key("doc_id"))
    # Joined by digest and id together, the copies of a hot text are spread, and
    # repeated rows already lie together: the texts are shuffled once for both.
    keys = ["digest", "id"]
    return rows.join(winners, keys, "left_semi").dropDuplicates(keys).select("doc.*")
