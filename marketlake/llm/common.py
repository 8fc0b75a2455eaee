"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    It cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Hand whole texts to Python in batches of at most ``rows``, for this session."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def packed(docs: DataFrame, *columns: Column) -> DataFrame:
    """Whole rows as one column ``doc``, whose names then clash with none of ``columns``."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def own_columns(docs: DataFrame, *added: str) -> list[Column]:
    """The columns of ``docs`` taken out of ``doc``, but for those that a result adds anew."""
    return [F.col("doc").getField(name).alias(name) for name in docs.columns
            if name.lower() not in added]


def text_key(text: str = "text") -> Column:
    """Tells apart rows that share a ``doc_id``; NULL and empty texts are equal."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))
