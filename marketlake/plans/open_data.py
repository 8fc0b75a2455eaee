"""Delivery times and review scores as open data in which no buyer can be singled out.

Whoever knows where a buyer lives and when they ordered must still face a crowd of people.
Each order is published with the finest place and period that holds one; an order without any
such crowd is withheld.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.star import delivery_seconds
from marketlake.session import fresh_dir
from marketlake.sources.parquet import parquet_sink

# Place (None: the whole country) and period, finest first.
LEVELS = (("zip_area", "month"), ("state", "month"), ("state", "year"), (None, "year"))
PUBLISHED = ("place", "period", "delivery_days", "score")


def order_outcomes(orders: DataFrame, buyers: DataFrame, canonical: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per current order: the person, the places and periods it can be published under, and its outcome.

    A ZIP area is the first three digits of a ZIP code of five digits. A customer id that is not
    among the buyers is a person of its own without a place.
    """
    return (orders.join(buyers.select("customer_id", "zip_code", "state"), "customer_id", "left")
            .join(canonical.select("customer_id", "canonical_customer_id"), "customer_id", "left")
            .join(reviews.select("order_id", "score"), "order_id", "left")
            .select(F.coalesce("canonical_customer_id", "customer_id").alias("person"),
                    F.when(F.col("zip_code").rlike("^[0-9]{5}$"), F.substring("zip_code", 1, 3)).alias("zip_area"),
                    "state", F.date_format("purchased_at", "yyyy-MM").alias("month"),
                    F.date_format("purchased_at", "yyyy").alias("year"),
                    F.floor(delivery_seconds() / 86400).cast("int").alias("delivery_days"),
                    F.col("score").cast("int").alias("score")))


def publish_open_orders(outcomes: DataFrame, target: str, people: int = 10) -> DataFrame:
    """Store the orders that stand in a crowd of at least ``people`` persons at ``target``.

    Returns the stored rows: ``place, period, delivery_days, score``. They hold no id and are
    sorted by their own values, so that neither their order nor their files tell more.
    """
    spark, work = outcomes.sparkSession, fresh_dir(outcomes.sparkSession, "open-orders")
    rest, published = outcomes, []
    for number, (place, period) in enumerate(LEVELS):
        where = F.col(place) if place else F.lit(None).cast("string")
        parquet_sink(rest.withColumns({"place": where, "period": F.col(period)}), f"{work}/{number}")
        rows = spark.read.parquet(f"{work}/{number}")
        keys = ["place", "period"] if place else ["period"]
        # One row per person and group first, so that a busy buyer or place is spread over tasks.
        crowds = (rows.dropna(subset=keys).select(*keys, "person").distinct().groupBy(*keys).count()
                  .where(F.col("count") >= people).select(*keys))
        published.append(rows.join(crowds, keys, "left_semi").select(*PUBLISHED))
        rest = rows.join(crowds, keys, "left_anti")
    out = published[0]
    for more in published[1:]:
        out = out.unionByName(more)
    parquet_sink(out.repartitionByRange(*PUBLISHED).sortWithinPartitions(*PUBLISHED), target)
    return spark.read.parquet(target)
