"""From raw documents to a mixed training corpus whose tokens are counted.

Each stage takes (spark, docs, root) and returns the documents it keeps, in their
own columns; the last returns the encoded corpus. ``run`` stores every stage's
result in the cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, language
from marketlake.llm.common import stored, table
from marketlake.llm.exact_dedup import drop_exact_duplicates
from marketlake.llm.mixing import in_mixed_order
from marketlake.llm.near_dedup import drop_near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without any language; fills a missing ``lang`` with the prediction.

    If no labels can be learned from, every document with a letter stays as it is.
    """
    model = language.fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, model).where("lang_pred <> 'und'")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group that shares most of its five-word passages."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Orders the documents so that every stretch holds the sources at tempered weights."""
    return in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds the token ids of every document and their number."""
    return bpe.encode_texts(docs, bpe.ByteBPE.from_file()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("mix_sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
