"""Past places of the sellers, and what was sold from each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.cleaning import unique_sellers

PLACE = ("seller_id", "zip_code", "city", "state")
HISTORY = "seller_id string, zip_code string, city string, state string, valid_from date, valid_to date"


def with_export(history: DataFrame, sellers: DataFrame, day: dt.date) -> DataFrame:
    """``history`` brought up to date with the full export of ``sellers`` of one day.

    A place is valid from the first export that shows it to the first later one that does
    not; ``valid_to`` is NULL while it lasts. Places are compared in their standard spelling,
    and a missing part equals a missing part.
    """
    shown = unique_sellers(sellers).select(*PLACE, F.lit(None).cast("date").alias("valid_from"),
                                           F.lit(True).alias("shown"))
    known = history.where("valid_to is null").select(*PLACE, "valid_from", F.lit(False).alias("shown"))
    current = known.unionByName(shown).groupBy(*PLACE).agg(
        F.coalesce(F.min("valid_from"), F.lit(day)).alias("valid_from"),
        F.when(~F.bool_or("shown"), F.lit(day)).alias("valid_to"))
    return history.where("valid_to is not null").unionByName(current)


def sales_by_place(history: DataFrame, fact_items: DataFrame) -> DataFrame:
    """``history`` with the items sold while each place was valid, canceled orders excluded.

    Items are summed per seller and day first, so a busy seller is one row a day in the join.
    """
    daily = (fact_items.where("status <> 'canceled'").groupBy("seller_id", "purchase_date")
             .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("paid")))
    during = (F.col("purchase_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("purchase_date") < F.col("valid_to")))
    sold = (history.select("seller_id", "valid_from", "valid_to").join(daily, "seller_id").where(during)
            .groupBy("seller_id", "valid_from").agg(F.sum("items").alias("items"), F.sum("paid").alias("paid")))
    return history.join(sold, ["seller_id", "valid_from"], "left").select(
        *PLACE, "valid_from", "valid_to", F.coalesce("items", F.lit(0)).cast("long").alias("item_count"),
        F.coalesce("paid", F.lit(0)).cast("decimal(22,2)").alias("revenue"))
