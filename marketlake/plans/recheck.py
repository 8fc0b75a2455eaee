"""Taking quarantined rows back once the orders they were missing have arrived.

Items, payments and reviews can land before their order. They wait in quarantine under the
rule ``no_order``; this job looks at those rows again and leaves the rest of Silver alone,
so it costs little even where the tables are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.layout import table_dir
from marketlake.plans.silver import build_table, duplicate_rows, mark_survivors, silver_rows
from marketlake.sources.parquet import parquet_sink

ORDER_CHILDREN = ("order_items", "order_payments", "order_reviews")


def _add(rows: DataFrame, path: str) -> None:
    """Append the rows that the table lacks, so that a run repeated after a failure adds none twice."""
    stored = rows.sparkSession.read.parquet(path)
    same_orders = stored.join(rows.select("order_id").distinct(), "order_id", "left_semi")
    parquet_sink(rows.subtract(same_orders.select(rows.columns)), path, mode="append")


def recheck_quarantine(spark: SparkSession, shop_orders: DataFrame, root: str) -> DataFrame:
    """Bring Silver orders up to date with ``shop_orders``, then release the rows that waited for them.

    ``shop_orders`` is the whole order feed landed so far. A row whose order has arrived goes
    to Silver if it breaks no other rule; else it stays in quarantine under the rules that it
    does break. Silver and its quarantine are then as a build from all rows leaves them.

    Returns, per table of order rows, ``quarantined_before`` (rows that had no order) and how
    many of them are now ``released``, ``rejected`` and still ``waiting``; copies count once.
    """
    build_table(shop_orders, "shop_orders", root)
    arrived = spark.read.parquet(table_dir(root, "silver", "shop_orders")).select(
        "order_id", F.lit(True).alias("_arrived"))
    reports = []
    for table in ORDER_CHILDREN:
        quarantine, beside = table_dir(root, "quarantine", table), table_dir(root, "_rechecking", table)
        held = spark.read.parquet(quarantine)
        waited = F.array_contains("failed_rules", "no_order")
        left = F.when(F.col("_arrived"), F.array_remove("failed_rules", "no_order")).otherwise(F.col("failed_rules"))
        parquet_sink(held.withColumn("_waited", waited).join(arrived, "order_id", "left")
                     .withColumn("failed_rules", left).select(*held.columns, "_waited"), beside)
        checked = spark.read.parquet(beside)
        released, waiting = F.size("failed_rules") == 0, F.array_contains("failed_rules", "no_order")
        counts = checked.where("_waited").agg(
            F.count(F.lit(1)), F.count_if(released), F.count_if(~released & ~waiting), F.count_if(waiting))
        reports.append((table, *counts.first()))

        back = mark_survivors(checked.where(released).withColumnRenamed("copies", "_copies"), table)
        _add(silver_rows(back, table), table_dir(root, "silver", table))
        _add(duplicate_rows(back, table), table_dir(root, "duplicates", table))
        parquet_sink(checked.where(~released).select(held.columns), quarantine)
        # Rows may name people, so no second copy of them stays behind.
        parquet_sink(spark.createDataFrame([], checked.schema), beside)
    return spark.createDataFrame(
        reports, "table_name string, quarantined_before long, released long, rejected long, waiting long")
