"""Warnings of parcels that missed the seller's shipping deadline, from two live feeds.

Orders and items arrive in any order. The stored table keeps, per order and seller, the
earliest deadline, and beside it the order's newest version, so every batch corrects or
withdraws what earlier ones said. Both are a least and a greatest value: copies change
nothing, nothing is dropped for being late, and the split into batches does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.operators.cleaning import clean_status
from marketlake.plans.buckets import merge_buckets, read_buckets
from marketlake.streaming.control import run_until

ROWS = ("order_id string, seller_id string, deadline timestamp_ntz, "
        "newest struct<updated_at:timestamp_ntz,shipped_at:timestamp_ntz,status:string>")
NOT_SHIPPED = ("created", "approved", "invoiced", "processing")


def _merged(rows: DataFrame) -> DataFrame:
    """One row per order and seller, and one without seller per order that has arrived."""
    grouped = rows.groupBy("order_id", "seller_id").agg(F.min("deadline").alias("deadline"),
                                                        F.max("newest").alias("newest"))
    return grouped.withColumn("newest", F.max("newest").over(Window.partitionBy("order_id")))


def late_shipments(spark: SparkSession, table: str) -> DataFrame:
    """The warnings in force: order_id, seller_id, deadline, shipped_at and state.

    'late' parcels were shipped after the deadline. 'open' ones are not shipped yet, and the
    newest order version of all is past their deadline.
    """
    rows = read_buckets(spark, table, ROWS)
    shipped, status = F.col("newest.shipped_at"), F.col("newest.status")
    now = rows.agg(F.max("newest.updated_at").alias("now"))
    state = (F.when(shipped > F.col("deadline"), "late")
             .when(shipped.isNull() & status.isin(*NOT_SHIPPED) & (F.col("deadline") < F.col("now")), "open"))
    return (rows.where("seller_id is not null and newest is not null").join(F.broadcast(now))
            .select("order_id", "seller_id", "deadline", shipped.alias("shipped_at"), state.alias("state"))
            .where("state is not null"))


def stream_late_shipments(spark: SparkSession, orders: DataFrame, items: DataFrame, table: str,
                          checkpoint: str, stop_after_batches: int | None = None) -> DataFrame:
    """Merge all that both feeds hold into ``table``, then stop; return the warnings in force.

    The checkpoint remembers how far each feed was read, so a run that was stopped goes on
    where it left off.
    """
    none = F.lit(None)
    versions = orders.select("order_id", none.cast("string").alias("seller_id"),
                             none.cast("timestamp_ntz").alias("deadline"),
                             F.struct("updated_at", "shipped_at", clean_status("status").alias("status")).alias("newest"))
    deadlines = items.select("order_id", "seller_id", F.col("ship_limit_at").alias("deadline"),
                             none.cast(versions.schema["newest"].dataType).alias("newest"))
    query = (versions.unionByName(deadlines).writeStream
             .foreachBatch(lambda batch, batch_id: merge_buckets(table, batch, "order_id", ROWS, _merged))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until(query, stop_after_batches)
    return late_shipments(spark, table)
