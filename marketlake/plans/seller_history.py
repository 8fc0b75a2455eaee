"""The stored history of the sellers' places, updated by each export as it lands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.history import HISTORY, with_export
from marketlake.plans.versions import read_version, write_version
from marketlake.sources.parquet import rows_if_stored


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The history as the last landed export left it; no rows before the first one."""
    stored = read_version(spark, table)
    return spark.createDataFrame([], HISTORY) if stored is None else stored


def land_export(table: str, sellers: DataFrame, day: dt.date) -> None:
    """Bring the history stored at ``table`` up to date with the full export of one day.

    An export that has landed before changes nothing. One older than the last landed raises
    ``ValueError``, as later places are already told apart without it.
    """
    spark, days = sellers.sparkSession, f"{table.rstrip('/')}/exports"
    landed = [row[0] for row in rows_if_stored(spark, days, "day date").collect()]  # one row per export
    if day in landed:
        return
    if landed and day < max(landed):
        raise ValueError(f"the export of {day} comes after that of {max(landed)}")
    # Stopped between the two writes, the export lands again, which gives the same history.
    write_version(spark, table, with_export(read_history(spark, table), sellers, day))
    spark.createDataFrame([(day,)], "day date").coalesce(1).write.mode("append").parquet(days)
