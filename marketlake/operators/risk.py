"""Predicting low review scores of delivered orders.

Features are what is known once an order is delivered: delivery time against
the promise, lateness, promised lead time, basket size, price and freight,
number of sellers, and seller-buyer distance and state. The label is a
review score of 1 or 2. Features are built with DataFrame joins and
aggregations; the model is a Spark ML logistic regression on standardized
features (L2 regularized: with a rare label, a simple model generalizes to
later months better than deep trees), trained on orders purchased before a
cut-off date and applied to the later ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("delivery_days", "days_late", "promised_days", "is_late", "no_delivery_date",
            "item_count", "revenue", "freight", "freight_share", "seller_count",
            "distance_km", "cross_state", "approval_hours")
TRAIN_BEFORE = "2018-05-01"


def order_features(fact_orders_df: DataFrame, orders: DataFrame, star_items: DataFrame,
                   distances: DataFrame, fact_items: DataFrame) -> DataFrame:
    """One feature row per delivered order (NULL features replaced by 0 plus flags)."""
    per_order_items = (fact_items.groupBy("order_id")
                       .agg(F.count_distinct("seller_id").alias("seller_count")))
    geo = (distances.groupBy("order_id").agg(F.avg("distance_km").alias("distance_km")))
    states = (star_items.groupBy("order_id")
              .agg(F.max((F.col("seller_state") != F.col("customer_state")).cast("int"))
                   .alias("cross_state")))
    approvals = orders.select(
        "order_id",
        (F.timestamp_diff("SECOND", F.col("purchased_at"), F.col("approved_at")) / 3600.0)
        .alias("approval_hours"))
    base = fact_orders_df.where(F.col("status") == "delivered").select(
        "order_id", "purchase_date",
        (F.col("delivery_seconds") / 86400.0).alias("delivery_days"),
        F.datediff(F.to_date("delivered_at"), F.to_date("estimated_at")).cast("double")
        .alias("days_late"),
        F.datediff(F.to_date("estimated_at"), F.to_date(F.col("purchased_at"))).cast("double")
        .alias("promised_days"),
        (F.to_date("delivered_at") > F.to_date("estimated_at")).cast("double").alias("is_late"),
        F.col("delivered_at").isNull().cast("double").alias("no_delivery_date"),
        F.col("item_count").cast("double").alias("item_count"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("freight").cast("double").alias("freight"),
        F.try_divide(F.col("freight").cast("double"),
                     (F.col("revenue") + F.col("freight")).cast("double")).alias("freight_share"))
    rows = (base.join(per_order_items, "order_id", "left").join(geo, "order_id", "left")
            .join(states, "order_id", "left").join(approvals, "order_id", "left"))
    return rows.select("order_id", "purchase_date",
                       *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def labelled(features: DataFrame, fact_reviews_df: DataFrame) -> DataFrame:
    """Feature rows of reviewed orders with ``label`` 1.0 for a score of 1 or 2."""
    labels = fact_reviews_df.select("order_id", (F.col("score") <= 2).cast("double").alias("label"))
    return features.join(labels, "order_id", "inner")


def fit_low_score_model(train: DataFrame, reg: float = 0.1) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg)
    return Pipeline(stages=[assembler, scaler, model]).fit(train)


def score_orders(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``order_id, p_low``: the model's probability of a low review."""
    return (model.transform(rows)
            .select("order_id", vector_to_array("probability")[1].alias("p_low")))


def split_by_purchase(rows: DataFrame, before: str = TRAIN_BEFORE) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(before).cast("date")
    return rows.where(F.col("purchase_date") < cut), rows.where(F.col("purchase_date") >= cut)
