"""Tables stored as whole versions, each followed by a small commit record.

A version (``<table>/v=<n>``) is written first and its record (``<table>/commits/v=<n>``)
last, so readers never see a half-written version and a write repeated after a failure
replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.files import child_names

VERSION_DIGITS = 12


def _versions(spark: SparkSession, table: str) -> list[int]:
    try:
        entries = child_names(spark, f"{table.rstrip('/')}/commits")
    except Exception as err:  # no commit yet: the folder does not exist
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise
    return sorted(int(name.split("=", 1)[1]) for name, _ in entries if name.startswith("v="))


def next_version(spark: SparkSession, table: str) -> int:
    """One more than the latest committed version; 0 for a new table."""
    known = _versions(spark, table)
    return known[-1] + 1 if known else 0


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v={version:0{VERSION_DIGITS}d}"


def read_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest committed version, or None."""
    latest = next_version(spark, table) - 1
    return spark.read.parquet(version_path(table, latest)) if latest >= 0 else None


def write_version(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Write ``df`` as the next version of ``table``, then its commit record."""
    version = next_version(spark, table)
    df.write.mode("overwrite").parquet(version_path(table, version))
    (spark.range(1).select(F.lit(version).alias("version"))
     .write.mode("overwrite").parquet(version_path(f"{table.rstrip('/')}/commits", version)))
