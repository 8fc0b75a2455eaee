"""Tables kept in buckets of a key, so that a merge rewrites only the buckets it touches.

A merge writes the touched buckets as a new version (``<table>/v=<n>/bucket=<b>``) and then
a small commit record, which names the version of every bucket. Readers follow the latest
record, so they never see half a merge, and a merge repeated after a failure writes the
same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.versions import next_version, version_path
from marketlake.sources.parquet import parquet_sink

BUCKETS = 64


def _record(spark: SparkSession, table: str) -> dict[int, int]:
    """The version of each bucket."""
    version = next_version(spark, table) - 1
    if version < 0:
        return {}
    rows = spark.read.parquet(version_path(f"{table.rstrip('/')}/commits", version))
    return {row["bucket"]: row["version"] for row in rows.collect()}  # one row per bucket


def _read(spark: SparkSession, table: str, record: dict[int, int], schema: str) -> DataFrame:
    if not record:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        *[f"{version_path(table, version)}/bucket={bucket}" for bucket, version in record.items()])


def read_buckets(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table as the latest committed merge left it; no rows before the first one."""
    return _read(spark, table, _record(spark, table), schema)


def merge_buckets(table: str, batch: DataFrame, key: str, schema: str,
                  merge: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the buckets that ``batch`` touches by ``merge`` of their rows and the batch.

    ``merge`` must give the same rows when part of its input is merged already.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    touched = [row[0] for row in batch.select(bucket).distinct().collect()]
    if not touched:
        return
    record, version = _record(spark, table), next_version(spark, table)
    before = _read(spark, table, {b: v for b, v in record.items() if b in touched}, schema)
    merged = merge(before.unionByName(batch)).withColumn("bucket", bucket)
    parquet_sink(merged, version_path(table, version), partition_by=["bucket"])
    record.update(dict.fromkeys(touched, version))
    spark.createDataFrame(list(record.items()), "bucket int, version int").coalesce(1) \
        .write.mode("overwrite").parquet(version_path(f"{table.rstrip('/')}/commits", version))
