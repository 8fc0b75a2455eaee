"""Weekly demand per category, forecast for the coming weeks.

A category's weekly demand is its share of all items times the shop's recent weekly level.
Shares change slowly and are learned from the whole past, recent weeks counting more; the
level moves faster and is the mean of the last few weeks. Small categories so borrow
strength from the shop instead of following their own noise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.star import item_category

WEEK_KEPT = 0.95  # how much a week counts for the shares, compared with the week after it


def week_start(day: dt.date) -> dt.date:
    """The Monday of a day's week."""
    return day - dt.timedelta(days=day.weekday())


def forecast_category_demand(fact_items: DataFrame, product_dim: DataFrame, weeks: int = 8,
                             level_weeks: int = 8) -> DataFrame:
    """``category, week_start, items_forecast`` for the last ``weeks`` complete weeks.

    The week of the latest purchase is incomplete and left out. Only items purchased before
    the first forecast week are learned from. The forecast is the middle of the counts to
    expect: as many weeks should exceed it as fall short of it.
    """
    empty = fact_items.sparkSession.createDataFrame([], "category string, week_start date, items_forecast double")
    latest, earliest = fact_items.agg(F.max("purchase_date"), F.min("purchase_date")).first()
    if latest is None:
        return empty
    first = week_start(latest) - dt.timedelta(weeks=weeks)
    past_weeks = (first - week_start(earliest)).days // 7
    if past_weeks < 1:
        return empty
    level_weeks = min(level_weeks, past_weeks)
    ago = F.floor((F.datediff(F.lit(first), "purchase_date") - 1) / 7)  # 0 for the last week learned from
    per_week = (item_category(fact_items.where(F.col("purchase_date") < F.lit(first)), product_dim)
                .groupBy("category", ago.alias("ago")).agg(F.count(F.lit(1)).alias("items")))
    weighed = F.sum(F.col("items") * F.pow(F.lit(WEEK_KEPT), F.col("ago"))).alias("weight")
    recent = F.sum(F.when(F.col("ago") < level_weeks, F.col("items")).otherwise(0)).alias("recent")
    total, sold = per_week.agg(weighed, recent).first()
    expected = F.col("weight") / F.lit(total) * F.lit(sold / level_weeks)
    # Counts scatter about the expected number as in a Poisson process; this is their median.
    middle = F.greatest(F.lit(0.0), F.floor(expected + 1 / 3 - 0.02 / expected).cast("double"))
    coming = F.explode(F.array(*[F.lit(first + dt.timedelta(weeks=i)) for i in range(weeks)]))
    return (per_week.groupBy("category").agg(weighed)
            .select("category", coming.alias("week_start"),
                    F.when(expected > 0, middle).otherwise(0.0).alias("items_forecast")))
