"""How many days to promise a buyer at purchase.

A linear model learns the usual number of days from where the parcels go and come from. A
margin is added that would have kept the wanted share of promises on past orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.geo import haversine_km

MEASURES = ("distance", "log_distance", "no_distance", "other_state")
SETTLED = dt.timedelta(days=60)  # by then nearly every order is delivered
PRIOR_ORDERS = 5  # a state's own delivery time counts like the general one after so many orders


def purchase_features(orders: DataFrame, fact_items: DataFrame, seller_dim: DataFrame,
                      customer_dim: DataFrame) -> DataFrame:
    """One row per current order, from what is known when it is placed, and ``actual_days``.

    The distance is that of the farthest seller, in 1000 km; orders without items or without a
    known place have ``no_distance``. ``actual_days`` counts from the day of purchase to that
    of delivery, NULL without a sound delivery.
    """
    sellers = seller_dim.select("seller_id", F.col("state").alias("from_state"),
                                F.col("lat").alias("from_lat"), F.col("lng").alias("from_lng"))
    buyers = customer_dim.select("customer_id", "state", "lat", "lng")
    km = haversine_km(F.col("from_lat"), F.col("from_lng"), F.col("lat"), F.col("lng"))
    parcels = (fact_items.select("order_id", "customer_id", "seller_id")
               .join(sellers, "seller_id", "left").join(buyers, "customer_id", "left")
               .groupBy("order_id").agg(F.max(km).alias("km"),
                                        F.max(F.col("from_state") != F.col("state")).alias("crosses")))
    sound = (F.col("status") == "delivered") & (F.col("delivered_at") >= F.col("purchased_at"))
    placed = orders.select("order_id", "customer_id", F.to_date("purchased_at").alias("purchase_date"),
                           F.when(sound, F.to_date("delivered_at")).alias("delivery_date"))
    distance = F.coalesce(F.col("km") / 1000, F.lit(0.0))
    return (placed.join(parcels, "order_id", "left").join(buyers.select("customer_id", "state"), "customer_id", "left")
            .select("order_id", "purchase_date", "delivery_date",
                    F.datediff("delivery_date", "purchase_date").alias("actual_days"),
                    F.coalesce("state", F.lit("unknown")).alias("state"),
                    distance.alias("distance"), F.log1p(1000 * distance).alias("log_distance"),
                    F.col("km").isNull().cast("double").alias("no_distance"),
                    F.coalesce(F.col("crosses").cast("double"), F.lit(0.0)).alias("other_state")))


def fit_promises(orders: DataFrame, before: str, kept: float = 0.9) -> PipelineModel:
    """Learn ``promised_days`` from orders delivered before a day, so that ``kept`` of them hold.

    Orders of the last weeks before that day are left out: of those, only the quick ones have
    arrived. Without any order to learn from, raises ``ValueError``.
    """
    end = dt.date.fromisoformat(before)
    known = orders.where((F.col("delivery_date") < F.lit(end)) & (F.col("purchase_date") < F.lit(end - SETTLED)))
    count = known.count()
    if not count:
        raise ValueError(f"no order was delivered long enough before {before} to learn from")
    usual = Pipeline(stages=[
        StringIndexer(inputCol="state", outputCol="state_no", handleInvalid="keep"),
        OneHotEncoder(inputCol="state_no", outputCol="in_state", dropLast=False),
        VectorAssembler(inputCols=[*MEASURES, "in_state"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="actual_days", standardization=False,
                         regParam=PRIOR_ORDERS / count)]).fit(known)
    # A promise rounded up from `usual + margin` holds just when actual - 1 is less than that.
    margin = usual.transform(known).agg(F.percentile(F.expr("actual_days - 1 - prediction"), kept)).first()[0]
    promise = SQLTransformer(statement=(
        f"SELECT *, CAST(greatest(1, ceil(prediction + {margin!r}D)) AS INT) AS promised_days FROM __THIS__"))
    return PipelineModel([*usual.stages, promise])
