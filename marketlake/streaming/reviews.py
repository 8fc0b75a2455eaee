"""Landing reviews from a stream exactly once per (review, order)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.streaming.control import run_until


def stream_review_dedup(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str,
                        stop_after_batches: int | None = None) -> DataFrame:
    """Append each distinct (review_id, order_id) once; re-delivered copies are dropped.

    Keys already seen live in the streaming state store, so a copy arriving
    in the same or any later batch is dropped; the Parquet sink's commit log
    makes each batch land once even after a restart.
    """
    query = (feed.dropDuplicates(["review_id", "order_id"])
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(table))
    run_until(query, stop_after_batches)
    return spark.read.parquet(table)
