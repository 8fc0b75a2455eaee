"""What shipping an item to a buyer will cost, quoted before they pay.

A linear model of weight, distance and the states at both ends, learned from past items. Free
shipping is a gift of the seller, not a cost that follows from the parcel, so such items are
left out when learning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.geo import haversine_km

MEASURES = ("kilograms", "log_grams", "no_weight", "distance", "log_distance", "no_distance", "same_state")
FARTHEST_KM = 5000  # places farther apart than the country is wide are mistaken
PRIOR_ITEMS = 1  # how many items' worth of evidence a state needs before it counts half


def parcel_features(fact_items: DataFrame, product_dim: DataFrame, seller_dim: DataFrame,
                    customer_dim: DataFrame) -> DataFrame:
    """One row per item, from what is known before it is paid, with its ``freight``.

    Items whose product, seller or buyer is unknown stay, marked as lacking a weight or place.
    """
    sellers = seller_dim.select("seller_id", F.col("state").alias("from_state"),
                                F.col("lat").alias("from_lat"), F.col("lng").alias("from_lng"))
    buyers = customer_dim.select("customer_id", F.col("state").alias("to_state"), "lat", "lng")
    km = F.least(haversine_km(F.col("from_lat"), F.col("from_lng"), F.col("lat"), F.col("lng")), F.lit(FARTHEST_KM))
    rows = (fact_items.select("order_id", "item_seq", "customer_id", "product_id", "seller_id", "purchase_date",
                              F.col("freight").cast("double").alias("freight"))
            .join(product_dim.select("product_id", "weight_g"), "product_id", "left")
            .join(sellers, "seller_id", "left").join(buyers, "customer_id", "left")
            .withColumn("km", F.when(F.col("lat").isNotNull() & F.col("from_lat").isNotNull(), km))
            .withColumn("grams", F.when(F.col("weight_g") > 0, F.col("weight_g"))))

    def number(value: Column) -> Column:
        return F.coalesce(value.cast("double"), F.lit(0.0))

    return rows.select(
        "order_id", "item_seq", "purchase_date", "freight",
        F.coalesce("from_state", F.lit("unknown")).alias("from_state"),
        F.coalesce("to_state", F.lit("unknown")).alias("to_state"),
        number(F.col("grams") / 1000).alias("kilograms"), number(F.log("grams")).alias("log_grams"),
        number(F.col("grams").isNull()).alias("no_weight"),
        number(F.col("km") / 1000).alias("distance"), number(F.log1p("km")).alias("log_distance"),
        number(F.col("km").isNull()).alias("no_distance"),
        number(F.col("from_state") == F.col("to_state")).alias("same_state"))


def fit_quotes(items: DataFrame, before: str) -> PipelineModel:
    """Learn ``freight_quote`` from the items purchased before a day.

    Raises ``ValueError`` if no item with a freight was.
    """
    known = items.where((F.col("purchase_date") < before) & (F.col("freight") > 0))
    count = known.count()
    if not count:
        raise ValueError(f"no item with a freight was purchased before {before}")
    return Pipeline(stages=[
        StringIndexer(inputCols=["from_state", "to_state"], outputCols=["from_no", "to_no"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["from_no", "to_no"], outputCols=["from", "to"], dropLast=False),
        VectorAssembler(inputCols=[*MEASURES, "from", "to"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="freight", standardization=False,
                         regParam=PRIOR_ITEMS / count),
        SQLTransformer(statement="SELECT *, greatest(prediction, 0D) AS freight_quote FROM __THIS__"),
    ]).fit(known)
