"""The business questions, answered from the star schema.

Distinct counts are computed in two grouping steps (first per order or person,
then per output group) so both steps combine rows map-side; no group is ever
collected whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import month_index, ratio
from marketlake.functions.geo import haversine_km
from marketlake.operators.charts import chart_dataset
from marketlake.operators.enrich import UNKNOWN
from marketlake.operators.star import (MONEY_SUM, customer_labels, item_category, order_categories,
                                       route_states)

CANCELED = "canceled"


def not_canceled(df: DataFrame) -> DataFrame:
    return df.where(F.col("status") != CANCELED)


def revenue_of_months(orders: DataFrame) -> DataFrame:
    """Sums per purchase month of orders with their ``revenue``, ``freight`` and ``item_count``."""
    return (orders.groupBy(F.col("purchase_month").alias("month"))
            .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                 F.sum("freight").cast(MONEY_SUM).alias("freight"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.sum("item_count").alias("item_count")))


def monthly_revenue(fact_items: DataFrame) -> DataFrame:
    """Revenue (item price), freight, orders and items per purchase month, canceled excluded."""
    return revenue_of_months(
        not_canceled(fact_items).groupBy("purchase_month", "order_id")
        .agg(F.sum("price").alias("revenue"), F.sum("freight").alias("freight"),
             F.count(F.lit(1)).alias("item_count")))


def revenue_of_categories(order_categories: DataFrame) -> DataFrame:
    """Sums per category of ``order_categories``, canceled excluded."""
    return (not_canceled(order_categories).groupBy("category")
            .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.sum("item_count").alias("item_count")))


def revenue_by_category(fact_items: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Revenue, orders and items per display category, canceled excluded."""
    return revenue_of_categories(order_categories(not_canceled(fact_items), product_dim))


def seller_totals(fact_items: DataFrame) -> DataFrame:
    """Per seller: revenue, distinct orders and items of non-canceled orders."""
    per_order = (not_canceled(fact_items)
                 .groupBy("seller_id", "order_id")
                 .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("items")))
    return (per_order.groupBy("seller_id")
            .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.sum("items").alias("item_count")))


def top_sellers(fact_items: DataFrame, seller_dim: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest revenue (ties to the smaller id), ranked.

    ``orderBy().limit()`` plans as a top-k that keeps ``n`` rows per task, and
    only those ``n`` rows meet the seller dimension.
    """
    top = seller_totals(fact_items).orderBy(F.desc("revenue"), "seller_id").limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("revenue"), "seller_id")))
    states = seller_dim.select("seller_id", "state")
    return (ranked.join(states, "seller_id", "left")
            .select(F.col("rank").cast("int"), "seller_id", "state", "revenue", "order_count",
                    "item_count").orderBy("rank"))


def sales_of_states(orders: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Sums per customer state of orders with their ``customer_id`` and ``revenue``."""
    labelled = customer_labels(orders.select("customer_id", "revenue"), customer_dim)
    per_person = (labelled.groupBy("state", "person")
                  .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    out = (per_person.groupBy("state")
           .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                F.sum("orders").alias("order_count"),
                F.count(F.lit(1)).alias("customer_count")))
    return out.withColumn("avg_order_value", ratio(F.col("revenue"), F.col("order_count")))


def sales_by_state(fact_items: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Revenue, orders, distinct people and average order value per customer state."""
    return sales_of_states(not_canceled(fact_items).groupBy("order_id", "customer_id")
                           .agg(F.sum("price").alias("revenue")), customer_dim)


def delivered(fact_orders_df: DataFrame) -> DataFrame:
    """Orders with a sound delivery time."""
    return fact_orders_df.where(F.col("delivery_seconds").isNotNull())


def delivery_time_by_state(fact_orders_df: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Average days from purchase to delivery per customer state."""
    rows = customer_labels(delivered(fact_orders_df).select("customer_id", "delivery_seconds"),
                           customer_dim)
    out = rows.groupBy("state").agg(F.count(F.lit(1)).alias("order_count"),
                                     F.sum("delivery_seconds").alias("_secs"))
    return out.select("state", "order_count",
                      ratio(F.col("_secs"), F.col("order_count") * 86400).alias("avg_delivery_days"))


def payment_method_trends(fact_payments_df: DataFrame) -> DataFrame:
    """Per purchase month and payment type: payments, orders, value, value share, installments.

    The share divides by the month total over the already aggregated
    (month, type) rows, a handful per month.
    """
    per_order = (not_canceled(fact_payments_df)
                 .groupBy("purchase_month", "payment_type", "order_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("value"),
                      F.sum("installments").alias("inst")))
    out = (per_order.groupBy(F.col("purchase_month").alias("month"), "payment_type")
           .agg(F.sum("n").alias("payment_count"), F.count(F.lit(1)).alias("order_count"),
                F.sum("value").cast(MONEY_SUM).alias("payment_value"),
                F.sum("inst").alias("_inst")))
    month_total = F.sum("payment_value").over(Window.partitionBy("month"))
    return out.select(
        "month", "payment_type", "payment_count", "order_count", "payment_value",
        ratio(F.col("payment_value"), month_total).alias("value_share"),
        ratio(F.col("_inst"), F.col("payment_count")).alias("avg_installments"))


def review_score_by_category(fact_reviews_df: DataFrame, bridge: DataFrame) -> DataFrame:
    """Mean review score per category; a review counts once per distinct category."""
    rows = fact_reviews_df.select("order_id", "score").join(bridge, "order_id", "inner")
    out = rows.groupBy("category").agg(F.count(F.lit(1)).alias("review_count"),
                                       F.sum("score").alias("_s"))
    return out.select("category", "review_count",
                      ratio(F.col("_s"), F.col("review_count")).alias("avg_score"))


def chart_orders_by_month_status(orders: DataFrame) -> DataFrame:
    """Current orders per purchase month and status, ordered for a stacked bar chart."""
    return chart_dataset(orders.select(F.col("purchased_at").alias("month"), "status"),
                         ["month", "status"], {"order_count": F.count(F.lit(1))},
                         time_grain="month")


def installment_mix(fact_payments_df: DataFrame) -> DataFrame:
    """Card payments of non-canceled orders by number of installments."""
    rows = not_canceled(fact_payments_df).where(F.col("payment_type") == "credit_card")
    out = rows.groupBy("installments").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_value").cast(MONEY_SUM).alias("payment_value"))
    return out.withColumn("avg_value", ratio(F.col("payment_value"), F.col("payment_count")))


def late_flag() -> F.Column:
    """Delivered on a later calendar day than promised."""
    return F.to_date("delivered_at") > F.to_date("estimated_at")


def seller_scorecard(fact_items: DataFrame, fact_orders_df: DataFrame,
                     fact_reviews_df: DataFrame) -> DataFrame:
    """Per seller: revenue, orders, delivered and late orders, reviews and mean score.

    Each (seller, order) pair counts once, so a seller's multi-item order is
    one order and its review one review.
    """
    pairs = (not_canceled(fact_items).groupBy("seller_id", "order_id")
             .agg(F.sum("price").alias("revenue")))
    order_facts = fact_orders_df.select(
        "order_id",
        F.col("delivery_seconds").isNotNull().alias("is_delivered"),
        (F.col("delivery_seconds").isNotNull() & late_flag()).alias("is_late"))
    scores = fact_reviews_df.select("order_id", "score")
    rows = pairs.join(order_facts, "order_id", "left").join(scores, "order_id", "left")
    out = rows.groupBy("seller_id").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("is_delivered")).alias("delivered_orders"),
        F.count_if(F.col("is_late")).alias("late_orders"),
        F.count("score").alias("review_count"),
        F.sum("score").alias("_s"))
    return out.select("seller_id", "revenue", "order_count", "delivered_orders", "late_orders",
                      "review_count", ratio(F.col("_s"), F.col("review_count")).alias("avg_score"))


def basket_size_distribution(fact_orders_df: DataFrame) -> DataFrame:
    """Orders and revenue by number of items (non-canceled orders with items)."""
    rows = not_canceled(fact_orders_df).where(F.col("item_count") >= 1)
    out = rows.groupBy("item_count").agg(F.count(F.lit(1)).alias("order_count"),
                                         F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    return out.withColumn("avg_order_value", ratio(F.col("revenue"), F.col("order_count")))


def _stage_seconds(start: str, end: str) -> F.Column:
    ok = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start))
    return F.when(ok, F.timestamp_diff("SECOND", F.col(start), F.col(end)))


def lifecycle_lead_times(orders: DataFrame) -> DataFrame:
    """Mean hours between order stages per purchase month."""
    rows = orders.select(
        F.trunc(F.to_date("purchased_at"), "month").alias("month"),
        _stage_seconds("purchased_at", "approved_at").alias("a"),
        _stage_seconds("approved_at", "shipped_at").alias("c"),
        _stage_seconds("shipped_at", "delivered_at").alias("d"))
    out = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(c).alias(f"{c}_s") for c in "acd"],
        *[F.count(c).alias(f"{c}_n") for c in "acd"])
    return out.select(
        "month", "orders",
        *[ratio(F.col(f"{c}_s"), F.col(f"{c}_n") * 3600).alias(name)
          for c, name in (("a", "approve_hours"), ("c", "carrier_hours"),
                          ("d", "delivery_hours"))])


def late_delivery_share_by_state(fact_orders_df: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived after the promised day, per customer state."""
    rows = customer_labels(
        delivered(fact_orders_df).select("customer_id", late_flag().alias("late")), customer_dim)
    out = rows.groupBy("state").agg(F.count(F.lit(1)).alias("delivered_orders"),
                                    F.count_if(F.col("late")).alias("late_orders"))
    return out.withColumn("late_share", ratio(F.col("late_orders"), F.col("delivered_orders")))


def freight_by_route(fact_items: DataFrame, seller_dim: DataFrame,
                     customer_dim: DataFrame) -> DataFrame:
    """Items and freight per (seller state, customer state) route, canceled excluded."""
    rows = route_states(not_canceled(fact_items).select("seller_id", "customer_id", "freight"),
                        seller_dim, customer_dim)
    out = rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("freight").cast(MONEY_SUM).alias("freight_total"),
        F.count_if(F.col("freight") == 0).alias("free_items"))
    return out.select("seller_state", "customer_state", "item_count", "freight_total",
                      ratio(F.col("freight_total"), F.col("item_count")).alias("avg_freight"),
                      "free_items")


def person_orders(orders: DataFrame, canonical: DataFrame) -> DataFrame:
    """Non-canceled current orders with the buying person (canonical id, else the id)."""
    return (not_canceled(orders).select("order_id", "customer_id", "purchased_at")
            .join(canonical.select("customer_id", "canonical_customer_id"), "customer_id", "left")
            .withColumn("person", F.coalesce("canonical_customer_id", "customer_id"))
            .select("order_id", "person", "purchased_at"))


def repeat_customers(orders: DataFrame, canonical: DataFrame) -> DataFrame:
    """People with two or more non-canceled orders, with first and last purchase."""
    out = person_orders(orders, canonical).groupBy("person").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("purchased_at").alias("first_purchase_at"),
        F.max("purchased_at").alias("last_purchase_at"))
    return (out.where(F.col("order_count") >= 2)
            .withColumnRenamed("person", "canonical_customer_id"))


def cohort_counts(active: DataFrame, member: str, count_name: str) -> DataFrame:
    """Per cohort (first active month) and months since it: active members and cohort size.

    ``active`` holds distinct (member, month) rows, so a member has at most one
    row per month and the per-member window that finds the cohort month is
    bounded however busy the member is. Every member is active in its cohort
    month, so the cohort size is the count at month 0, spread over the small
    aggregated table rather than counted again.
    """
    rows = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy(member)))
    counts = rows.groupBy(
        "cohort_month",
        (month_index("month") - month_index("cohort_month")).cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias(count_name))
    size = F.max(F.when(F.col("months_since") == 0, F.col(count_name))) \
        .over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", count_name, size.alias("cohort_size"))


def monthly_cohort_retention(orders: DataFrame, canonical: DataFrame) -> DataFrame:
    """People active in each month after their first purchase month."""
    active = (person_orders(orders, canonical)
              .select("person", F.trunc(F.to_date("purchased_at"), "month").alias("month"))
              .distinct())
    return cohort_counts(active, "person", "active_people")


def revenue_growth_by_month(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month's revenue, growth and running total.

    Works on the monthly answer (one row per month), so the global running
    window sees a few hundred rows at most.
    """
    prev = monthly.select(F.add_months("month", 1).alias("month"),
                          F.col("revenue").alias("prev_revenue"))
    rows = monthly.select("month", "revenue").join(prev, "month", "left")
    running = F.sum("revenue").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(
        "month", "revenue", "prev_revenue",
        (ratio(F.col("revenue"), F.col("prev_revenue")) - 1).alias("growth"),
        running.cast(MONEY_SUM).alias("running_revenue"))


def seller_monthly_rank(fact_items: DataFrame, top: int = 5) -> DataFrame:
    """Each month's ``top`` sellers by revenue (ties to the smaller id) with their rank.

    The rank filter over a window is planned as a group limit, which keeps
    only ``top`` rows per month in each task before the shuffle.
    """
    per = (not_canceled(fact_items).groupBy("purchase_month", "seller_id")
           .agg(F.sum("price").cast(MONEY_SUM).alias("revenue"),
                F.count(F.lit(1)).alias("item_count")))
    w = Window.partitionBy("purchase_month").orderBy(F.desc("revenue"), "seller_id")
    return (per.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select(F.col("purchase_month").alias("month"), F.col("rank").cast("int"),
                    "seller_id", "revenue", "item_count"))


def category_month_rollup(fact_items: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Revenue and items by (category, month), with category subtotals and a grand total."""
    rows = item_category(not_canceled(fact_items), product_dim)
    return (rows.rollup("category", F.col("purchase_month").alias("month"))
            .agg(F.sum("price").cast(MONEY_SUM).alias("revenue"),
                 F.count(F.lit(1)).alias("item_count")))


def category_pairs_in_orders(bridge: DataFrame) -> DataFrame:
    """How many orders hold each unordered pair of distinct categories.

    Orders are first reduced to their sorted category set and counted per
    set; pairs are generated once per distinct set (not once per order) and
    weighted by the number of orders holding that set. The bridge holds each
    (order, category) once, so a set is never longer than the category list
    and the pairs per set are bounded by that list, not by order size.
    """
    sets = (bridge.groupBy("order_id")
            .agg(F.sort_array(F.collect_list("category")).alias("cats"))
            .where(F.size("cats") >= 2)
            .groupBy("cats").agg(F.count(F.lit(1)).alias("orders")))
    pairs = sets.select(
        "orders",
        F.explode(F.expr(
            "flatten(transform(sequence(1, size(cats) - 1), i -> "
            "transform(slice(cats, i + 1, size(cats) - i), b -> "
            "named_struct('a', cats[i - 1], 'b', b))))")).alias("p"))
    return (pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
            .agg(F.sum("orders").alias("order_count")))


def score_by_delivery_lateness(fact_reviews_df: DataFrame, fact_orders_df: DataFrame) -> DataFrame:
    """Review scores by how many days after the promised day delivery came."""
    timing = delivered(fact_orders_df).select(
        "order_id",
        F.datediff(F.to_date("delivered_at"), F.to_date("estimated_at")).alias("days_late"))
    rows = fact_reviews_df.select("order_id", "score").join(timing, "order_id", "inner")
    bucket = (F.when(F.col("days_late") < 0, "early")
              .when(F.col("days_late") == 0, "on_time")
              .when(F.col("days_late") <= 7, "1_7")
              .otherwise("8_plus"))
    out = rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("score").alias("_s"),
        F.count_if(F.col("score") <= 2).alias("_low"))
    return out.select("bucket", "review_count",
                      ratio(F.col("_s"), F.col("review_count")).alias("avg_score"),
                      ratio(F.col("_low"), F.col("review_count")).alias("low_share"))


def seller_buyer_distance(fact_items: DataFrame, seller_dim: DataFrame,
                          customer_dim: DataFrame) -> DataFrame:
    """Great-circle km between the seller's and the buyer's ZIP centroids per item."""
    s = seller_dim.select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    c = customer_dim.select("customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    rows = (fact_items.select("order_id", "item_seq", "seller_id", "customer_id")
            .join(s, "seller_id", "left").join(c, "customer_id", "left"))
    return rows.select("order_id", "item_seq",
                       haversine_km(F.col("s_lat"), F.col("s_lng"),
                                    F.col("c_lat"), F.col("c_lng")).alias("distance_km"))


def delivery_promise_accuracy(fact_items: DataFrame, fact_orders_df: DataFrame,
                              seller_dim: DataFrame) -> DataFrame:
    """How far actual delivery fell from the promised day, per seller state and month.

    ``days_off`` is the calendar days from the promised day to the delivery
    day (positive late, negative early). Each delivered order counts once per
    distinct seller state among its items, so a multi-item order from one
    state is one observation. Mean, sample spread and mean absolute miss are
    built from sums that combine map-side.
    """
    timing = delivered(fact_orders_df).select(
        "order_id", "purchase_month",
        F.datediff(F.to_date("delivered_at"), F.to_date("estimated_at")).alias("days_off"))
    states = seller_dim.select("seller_id", F.col("state").alias("_state"))
    pairs = (fact_items.select("order_id", "seller_id")
             .join(states, "seller_id", "left")
             .select("order_id", F.coalesce("_state", F.lit(UNKNOWN)).alias("seller_state"))
             .distinct())
    rows = pairs.join(timing, "order_id", "inner")
    out = rows.groupBy("seller_state", F.col("purchase_month").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("days_off").alias("avg_days_off"),
        F.stddev_samp("days_off").alias("sd_days_off"),
        F.avg(F.abs("days_off")).alias("avg_abs_days_off"),
        F.count_if(F.col("days_off") > 0).alias("late_orders"))
    return out.select("seller_state", "month", "order_count", "avg_days_off", "sd_days_off",
                      "avg_abs_days_off", "late_orders")


def seller_cohort_activity(fact_items: DataFrame) -> DataFrame:
    """Sellers by first sale month, and how many of them sell in each later month.

    A sale is an item of a non-canceled current order, dated by the order's
    purchase month.
    """
    active = (not_canceled(fact_items)
              .select("seller_id", F.col("purchase_month").alias("month"))
              .distinct())
    return cohort_counts(active, "seller_id", "active_sellers")


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Hours from survey sent to answer, per month the survey was sent and score.

    Works on the surviving review of each order. An answer stamped before
    its survey is counted in ``review_count`` but left out of the timings.
    """
    secs = F.when(F.col("answered_at") >= F.col("created_at"),
                  F.timestamp_diff("SECOND", F.col("created_at"), F.col("answered_at")))
    rows = reviews.select(F.trunc(F.to_date("created_at"), "month").alias("month"), "score",
                          secs.alias("secs"))
    out = rows.groupBy("month", "score").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("secs").alias("timed_count"),
        F.sum("secs").alias("_s"),
        F.count_if(F.col("secs") <= 86400).alias("_d1"),
        F.count_if(F.col("secs") <= 3 * 86400).alias("_d3"))
    return out.select(
        "month", "score", "review_count", "timed_count",
        ratio(F.col("_s"), F.col("timed_count") * 3600).alias("avg_response_hours"),
        ratio(F.col("_d1"), F.col("timed_count")).alias("within_1_day_share"),
        ratio(F.col("_d3"), F.col("timed_count")).alias("within_3_days_share"))


def product_size_freight(fact_items: DataFrame, seller_dim: DataFrame, customer_dim: DataFrame,
                         product_dim: DataFrame) -> DataFrame:
    """Freight per kilogram and per litre of package per (seller state, customer state) route.

    Non-canceled items only. The rates are ratios of sums over the items
    whose package weight (or all three dimensions) is known and positive, so
    a heavy item weighs in by its size rather than counting like a light one.
    """
    sizes = product_dim.select(
        "product_id",
        F.when(F.col("weight_g") > 0, F.col("weight_g")).alias("weight_g"),
        F.when((F.col("length_cm") > 0) & (F.col("height_cm") > 0) & (F.col("width_cm") > 0),
               F.col("length_cm").cast("bigint") * F.col("height_cm") * F.col("width_cm"))
        .alias("volume_cm3"))
    items = not_canceled(fact_items).select("seller_id", "customer_id", "product_id", "freight")
    rows = route_states(items, seller_dim, customer_dim).join(sizes, "product_id", "left")
    weighed = F.col("weight_g").isNotNull()
    measured = F.col("volume_cm3").isNotNull()
    out = rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("freight").cast(MONEY_SUM).alias("freight_total"),
        F.count_if(weighed).alias("weighed_items"),
        F.sum(F.when(weighed, F.col("freight"))).alias("_fw"),
        F.sum("weight_g").alias("_g"),
        F.count_if(measured).alias("measured_items"),
        F.sum(F.when(measured, F.col("freight"))).alias("_fv"),
        F.sum("volume_cm3").alias("_cm3"))
    return out.select(
        "seller_state", "customer_state", "item_count", "freight_total",
        "weighed_items", ratio(F.col("_fw") * 1000, F.col("_g")).alias("freight_per_kg"),
        "measured_items", ratio(F.col("_fv") * 1000, F.col("_cm3")).alias("freight_per_litre"))
