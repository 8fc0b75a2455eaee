"""Groups of buyers who buy alike: how recently, how often and for how much."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.answers import person_orders
from marketlake.operators.star import MONEY_SUM

MEASURES = {"recency": F.col("recency_days").cast("double"), "frequency": F.log("order_count"),
            "money": F.log1p(F.greatest(F.col("spend").cast("double"), F.lit(0.0)))}
STARTS = 5


def buyer_measures(orders: DataFrame, items: DataFrame, canonical: DataFrame) -> DataFrame:
    """Per person with a non-canceled order: last purchase day, number of orders and money spent."""
    spent = items.groupBy("order_id").agg(F.sum("price").alias("spend"))
    return (person_orders(orders, canonical).join(spent, "order_id", "left").groupBy("person")
            .agg(F.max(F.to_date("purchased_at")).alias("last_day"), F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"))
            .withColumnRenamed("person", "canonical_customer_id"))


def with_recency(people: DataFrame) -> DataFrame:
    """``recency_days``: days from a person's last purchase to the latest purchase of all."""
    latest = people.agg(F.max("last_day")).first()[0]
    return people.select("canonical_customer_id", F.datediff(F.lit(latest).cast("date"), "last_day").alias("recency_days"),
                         "order_count", "spend")


def fit_segments(people: DataFrame, k: int = 5, starts: int = STARTS) -> PipelineModel:
    """k-means over the scaled measures; the closest fit of several random starts."""
    scale = Pipeline(stages=[
        VectorAssembler(inputCols=list(MEASURES), outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True)]).fit(people.withColumns(MEASURES))
    scaled = scale.transform(people.withColumns(MEASURES))
    fits = [KMeans(k=k, seed=seed, maxIter=200, tol=1e-6).fit(scaled) for seed in range(starts)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    return PipelineModel([*scale.stages, best])


def in_segments(model: PipelineModel, people: DataFrame) -> DataFrame:
    """``people`` with ``segment``, numbered from 1."""
    return model.transform(people.withColumns(MEASURES)).select(
        *people.columns, (F.col("prediction") + 1).alias("segment"))
