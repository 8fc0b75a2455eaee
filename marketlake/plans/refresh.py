"""Rebuilding single purchase months of the Gold facts.

Late or changed orders touch a few months. The orders of those months are picked
first, then their items, payments and reviews, and only these rows are joined and
grouped into facts. They are written with dynamic partition overwrite; other
months keep their files. A month whose rows all moved away is overwritten
with an empty file set. Dimensions, the bridge and the answers are then
rebuilt from the stored facts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import month_start
from marketlake.plans.gold import (FACTS, MONTH, SilverMarketplace, gold_reader, write_answers,
                                   write_dimensions_and_bridge, write_fact)
from marketlake.plans.layout import table_dir
from marketlake.sources.tables import TableReader


def months_touched(stored_fact_orders: DataFrame, changed_orders: DataFrame) -> list[str]:
    """Purchase months a batch of order versions affects, old and new.

    A changed order affects the month of its new purchase time and the month
    it is stored under now (it may move out of it). Only the distinct months
    (a few dozen at most) reach the driver.
    """
    new = changed_orders.select(month_start("purchased_at").alias("m"))
    old = (stored_fact_orders.select("order_id", F.col(MONTH).alias("m"))
           .join(changed_orders.select("order_id").distinct(), "order_id", "left_semi")
           .select("m"))
    return sorted(str(r.m) for r in new.unionByName(old).distinct().collect())


def refresh_months(spark: SparkSession, silver: TableReader, root: str,
                   months: Iterable[str]) -> DataFrame:
    """Recompute ``months`` (``'yyyy-MM-01'``) of every fact, then the rest of Gold.

    Returns the refreshed ``fact_order_items``.
    """
    months = sorted(set(months))
    wanted = [F.lit(x).cast("date") for x in months]

    def of_months(table: str) -> DataFrame:
        orders = silver("shop_orders").where(month_start("purchased_at").isin(*wanted))
        if table == "shop_orders":
            return orders
        return silver(table).join(orders.select("order_id"), "order_id", "left_semi")

    m = SilverMarketplace(of_months)
    for name in FACTS if months else ():
        path = table_dir(root, "gold", name)
        fresh = getattr(m, name)
        rows = Observation()  # per month, counted while the rows are written
        write_fact(fresh.observe(rows, *[F.count_if(F.col(MONTH) == day).alias(month)
                                         for month, day in zip(months, wanted)]), path, dynamic=True)
        present = {str(r[MONTH]) for r in
                   spark.read.parquet(path).where(F.col(MONTH).isin(*wanted))
                   .select(MONTH).distinct().collect()}
        empty = fresh.drop(MONTH).limit(0)
        for month in months:
            if month in present and not rows.get[month]:
                empty.write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")
    write_dimensions_and_bridge(spark, SilverMarketplace(silver), root)
    write_answers(spark, root)
    return gold_reader(spark, root)("fact_order_items")
