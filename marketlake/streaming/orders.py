"""Streams over the order feed: the current-orders table and daily order counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.current_orders import merge_orders, read_current
from marketlake.plans.versions import read_version, write_version
from marketlake.streaming.control import run_until

DAY_COUNTS = "day date, order_count bigint"


def stream_current_orders(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str,
                          stop_after_batches: int | None = None) -> DataFrame:
    """Keep ``table`` (see ``marketlake.plans.current_orders``) current from a stream of versions.

    Each micro-batch is merged into the stored table, whatever wrote the orders there: a late
    version older than the stored one changes nothing, and neither does a batch replayed after
    a failure. Returns the current table after the run.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_orders(batch.sparkSession, table, batch)

    query = (feed.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until(query, stop_after_batches)
    return read_current(spark, table)


def stream_daily_orders(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str,
                        stop_after_batches: int | None = None) -> DataFrame:
    """Distinct orders per purchase day from a stream of order versions, late rows included.

    State keeps each (order, day) seen, so versions and copies count once and
    no row is dropped for lateness (no watermark). The per-day counts are a
    bounded table (one row per calendar day) written whole after each batch as
    the next version of ``table``; readers take the latest committed
    version, so a batch cut short by a stop or a lost executor is never read
    and its replay writes the same counts.
    """
    days = (feed.select("order_id", F.to_date("purchased_at").alias("day"))
            .dropDuplicates(["order_id", "day"])
            .groupBy("day").agg(F.count(F.lit(1)).alias("order_count")))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.sparkSession, table, batch)

    query = (days.writeStream.outputMode("complete").foreachBatch(store)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until(query, stop_after_batches)
    counts = read_version(spark, table)
    return counts if counts is not None else spark.createDataFrame([], DAY_COUNTS)
