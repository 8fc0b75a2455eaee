"""Star schema: dimensions, facts and the order-category bridge.

Facts carry the order context (customer, cleaned status, purchase date and
month) so the business questions group facts without re-joining the order
feed. Child tables are aggregated per order before any join, so items and
payments never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import month_start, seconds_between
from marketlake.operators.cleaning import with_canonical_id
from marketlake.operators.enrich import UNKNOWN, with_category

MONEY_SUM = "decimal(22,2)"


def order_context(orders: DataFrame) -> DataFrame:
    """Per current order: ``order_id, customer_id, status, purchase_date, purchase_month``."""
    return orders.select("order_id", "customer_id", "status",
                         F.to_date("purchased_at").alias("purchase_date"),
                         month_start("purchased_at").alias("purchase_month"))


def fact_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per accepted item of a current order, with the order context."""
    return (items.select("order_id", "item_seq", "product_id", "seller_id", "price", "freight")
            .join(order_context(orders), "order_id", "inner"))


def with_order_sums(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """``orders`` with item count, revenue, freight, payment count and amount paid.

    Items and payments are summed per order separately, then left-joined, so
    two items and two payments give the revenue of two items. Absent children
    give 0 and 0.00.
    """
    zero = F.lit(0).cast(MONEY_SUM)
    per_items = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast(MONEY_SUM).alias("revenue"),
        F.sum("freight").cast(MONEY_SUM).alias("freight"))
    per_payments = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_value").cast(MONEY_SUM).alias("paid"))
    return (orders.join(per_items, "order_id", "left")
            .join(per_payments, "order_id", "left")
            .select(*orders.columns,
                    F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"),
                    F.coalesce("revenue", zero).alias("revenue"),
                    F.coalesce("freight", zero).alias("freight"),
                    F.coalesce("payment_count", F.lit(0).cast("bigint")).alias("payment_count"),
                    F.coalesce("paid", zero).alias("paid")))


def order_rollup(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per current order: item count, revenue, freight, payment count, amount paid."""
    return with_order_sums(orders.select("order_id"), items, payments)


def delivery_seconds() -> F.Column:
    """Seconds from purchase to delivery for delivered orders with a sound date."""
    ok = (F.col("status") == "delivered") & (F.col("delivered_at") >= F.col("purchased_at"))
    return F.when(ok, seconds_between("purchased_at", "delivered_at"))


def fact_orders(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per current order: lifecycle times, delivery seconds, item and payment sums."""
    base = orders.select(
        "order_id", "customer_id", "status",
        F.to_date("purchased_at").alias("purchase_date"),
        month_start("purchased_at").alias("purchase_month"),
        "purchased_at", "delivered_at", "estimated_at",
        delivery_seconds().alias("delivery_seconds"))
    return with_order_sums(base, items, payments)


def fact_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments (value >= 0) of current orders, with the order context."""
    return (payments.where(F.col("payment_value") >= 0)
            .join(order_context(orders), "order_id", "inner")
            .select("order_id", "payment_seq", "payment_type", "installments", "payment_value",
                    "customer_id", "status", "purchase_date", "purchase_month"))


def fact_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """The surviving review of each current order, with the order context."""
    return (reviews.join(order_context(orders), "order_id", "inner")
            .select("order_id", "review_id", "score", "has_comment", "answered_at",
                    "customer_id", "status", "purchase_date", "purchase_month"))


def dim_date(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last purchase day of current orders."""
    bounds = orders.agg(F.min(F.to_date("purchased_at")).alias("lo"),
                        F.max(F.to_date("purchased_at")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        "date",
        F.trunc("date", "month").alias("month_start"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        (F.weekday("date") + 1).alias("iso_weekday"))


def dim_customer(located_buyers: DataFrame) -> DataFrame:
    """Per buyer id: canonical person, standardized place and ZIP centroid.

    ``located_buyers`` is one standardized row per buyer id with the ZIP
    centroid attached; the person is added in the same pass (no join of the
    buyers to themselves).
    """
    return with_canonical_id(located_buyers).select(
        "customer_id", "canonical_customer_id", "zip_code", "city", "state", "lat", "lng")


def dim_product(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Per product: display category, Portuguese category, weight and size.

    One pass over the products: the category comes from the broadcast name
    lookup, not from joining products to their own translation.
    """
    return with_category(products, category_names).select(
        "product_id", "category", "category_pt", "weight_g", "length_cm", "height_cm",
        "width_cm")


def dim_payment_type(order_payments: DataFrame) -> DataFrame:
    """Per payment type: a display label ('credit_card' -> 'Credit Card')."""
    return (order_payments.select("payment_type").distinct()
            .withColumn("label", F.initcap(F.regexp_replace("payment_type", "_", " "))))


def item_category(fact_items: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Add each item's display category; 'unknown' when the product is missing."""
    return (fact_items.join(product_dim.select("product_id", "category"), "product_id", "left")
            .withColumn("category", F.coalesce("category", F.lit(UNKNOWN))))


def order_categories(fact_items: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Per order and category among its items: status of the order, revenue and items."""
    return (item_category(fact_items.select("order_id", "product_id", "status", "price"), product_dim)
            .groupBy("order_id", "category", "status")
            .agg(F.sum("price").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("item_count")))


def bridge_order_category(fact_items: DataFrame, product_dim: DataFrame) -> DataFrame:
    """One row per distinct (order, category) among the order's items."""
    return item_category(fact_items.select("order_id", "product_id"), product_dim) \
        .select("order_id", "category").distinct()


def customer_labels(df: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Add ``state`` ('unknown' if missing) and ``person`` (canonical id, else the id)."""
    c = customer_dim.select("customer_id", F.col("state").alias("_state"),
                            "canonical_customer_id")
    return (df.join(c, "customer_id", "left")
            .withColumn("state", F.coalesce("_state", F.lit(UNKNOWN)))
            .withColumn("person", F.coalesce("canonical_customer_id", "customer_id"))
            .drop("_state", "canonical_customer_id"))


def star_join_items(fact_items: DataFrame, product_dim: DataFrame, seller_dim: DataFrame,
                    customer_dim: DataFrame) -> DataFrame:
    """Item fact with category, seller state, customer state and person attached."""
    with_cat = item_category(fact_items, product_dim)
    sellers = seller_dim.select("seller_id", F.col("state").alias("seller_state"))
    customers = customer_dim.select("customer_id", F.col("state").alias("customer_state"),
                                    "canonical_customer_id")
    joined = (with_cat.join(sellers, "seller_id", "left")
              .join(customers, "customer_id", "left"))
    return joined.select(
        "order_id", "item_seq", "purchase_month", "price", "category",
        F.coalesce("seller_state", F.lit(UNKNOWN)).alias("seller_state"),
        F.coalesce("customer_state", F.lit(UNKNOWN)).alias("customer_state"),
        F.coalesce("canonical_customer_id", "customer_id").alias("canonical_customer_id"))


def route_states(df: DataFrame, seller_dim: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Add ``seller_state`` and ``customer_state`` ('unknown' if missing) to rows that
    carry ``seller_id`` and ``customer_id``."""
    sellers = seller_dim.select("seller_id", F.col("state").alias("_s_state"))
    customers = customer_dim.select("customer_id", F.col("state").alias("_c_state"))
    return (df.join(sellers, "seller_id", "left").join(customers, "customer_id", "left")
            .withColumn("seller_state", F.coalesce("_s_state", F.lit(UNKNOWN)))
            .withColumn("customer_state", F.coalesce("_c_state", F.lit(UNKNOWN)))
            .drop("_s_state", "_c_state"))
