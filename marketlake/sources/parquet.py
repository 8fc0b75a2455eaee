"""Parquet storage on any Hadoop-compatible URI (file:, hdfs:, s3a:)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def parquet_sink(df: DataFrame, uri: str, partition_by: Sequence[str] = (),
                 mode: str = "overwrite", dynamic: bool = False) -> None:
    """Write ``df`` as Parquet, optionally partitioned.

    Rows of a partition are brought together first, in tasks that adaptive
    execution sizes by their bytes: few files for a small partition, several
    tasks for a large one.
    Ids and texts take about half the space of the default compression.
    ``dynamic`` replaces only the partitions present in ``df`` and leaves the
    others as they are (used to refresh single months).
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode(mode).option("compression", "zstd")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)


def parquet_scan(spark: SparkSession, uri: str, columns: Sequence[str] | None = None,
                 where: Column | str | None = None) -> DataFrame:
    """Read a stored table; the filter and projection reach the scan.

    A filter on a partition column prunes whole directories; other filters
    become Parquet row-group predicates, and only ``columns`` are decoded.
    """
    df = spark.read.parquet(uri)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def rows_if_stored(spark: SparkSession, uri: str, schema: str) -> DataFrame:
    """The stored table, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(uri)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
