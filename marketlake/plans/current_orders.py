"""A stored current-orders table that merges batches of order versions.

Orders lie in buckets of their id (see ``marketlake.plans.buckets``), so a batch rewrites
only the buckets that its orders fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.cleaning import ORDER_COLUMNS, clean_status
from marketlake.plans.buckets import merge_buckets, read_buckets

ORDERS = ", ".join(f"{c} {'timestamp_ntz' if c.endswith('_at') else 'string'}" for c in ORDER_COLUMNS)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """One row per order as the latest merge left it; no rows before the first one."""
    return read_buckets(spark, table, ORDERS)


def newest_versions(orders: DataFrame) -> DataFrame:
    """One row per order: the greatest ``updated_at``, status trimmed and lower-cased."""
    rest = [c for c in ORDER_COLUMNS if c not in ("order_id", "updated_at")]
    cleaned = orders.select(*ORDER_COLUMNS).withColumn("status", clean_status("status"))
    return (cleaned.groupBy("order_id")
            .agg(F.max(F.struct("updated_at", *rest)).alias("v"))
            .select("order_id", *[F.col(f"v.{c}").alias(c) for c in ORDER_COLUMNS[1:]]))


def merge_orders(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the stored table; return the table after it.

    An incoming row older than the stored one leaves the order unchanged and
    exact copies are harmless, so merging a batch twice, or batches in any
    order, gives the same table.
    """
    merge_buckets(table, batch.select(*ORDER_COLUMNS), "order_id", ORDERS, newest_versions)
    return read_current(spark, table)
