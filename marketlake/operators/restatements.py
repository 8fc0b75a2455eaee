"""How reported figures changed after they were reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.functions.dates import month_start
from marketlake.operators.cleaning import ORDER_COLUMNS, clean_status, dedup_by_key, priced_items
from marketlake.operators.star import MONEY_SUM


def _next_month(moment: Column | str) -> Column:
    return F.add_months(month_start(moment), 1)


def revenue_restatements(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each purchase month's revenue as it stood at every month's end.

    An order version counts from the first report date after it until the next version
    takes its place. So each version adds its order to a month's figures at one report
    date and takes it out at another; these changes are summed up by month and date before
    running totals are made, and no order is repeated for the dates between.
    """
    versions = dedup_by_key(shop_orders.select(*ORDER_COLUMNS), ["order_id", "updated_at"], [])
    per_order = priced_items(order_items).groupBy("order_id").agg(F.sum("price").alias("revenue"))
    following = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    sold = F.col("revenue").isNotNull() & (clean_status("status") != "canceled")
    known = (versions.withColumn("until", following).join(per_order, "order_id", "left")
             .select(month_start("purchased_at").alias("month"), sold.cast("long").alias("orders"),
                     F.when(sold, F.col("revenue")).otherwise(0).cast(MONEY_SUM).alias("revenue"),
                     F.explode(F.array(F.struct(_next_month("updated_at").alias("report_date"), F.lit(1).alias("sign")),
                                       F.struct(_next_month("until").alias("report_date"), F.lit(-1).alias("sign"))))
                     .alias("at"))
             .where("at.report_date is not null"))
    sign = F.col("at.sign")
    changes = known.groupBy("month", F.col("at.report_date").alias("report_date")).agg(
        F.sum(sign).alias("known"), F.sum(sign * F.col("orders")).alias("orders"),
        F.sum(sign * F.col("revenue")).alias("revenue"))

    # From here on there is at most one row per month and report date.
    dates = (changes.groupBy("month").agg(F.min("report_date").alias("first"), F.max("report_date").alias("last"))
             .withColumn("last", F.max("last").over(Window.partitionBy()))
             .select("month", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("report_date")))
    so_far = Window.partitionBy("month").orderBy("report_date")
    totals = (dates.join(changes, ["month", "report_date"], "left")
              .select("report_date", "month", F.sum("known").over(so_far).alias("known"),
                      F.sum("orders").over(so_far).alias("order_count"),
                      F.sum("revenue").over(so_far).cast(MONEY_SUM).alias("revenue")))
    before = F.lag(F.when(F.col("known") > 0, F.col("revenue"))).over(so_far)
    return (totals.withColumn("change", (F.col("revenue") - before).cast(MONEY_SUM))
            .where("known > 0").select("report_date", "month", "order_count", "revenue", "change"))
