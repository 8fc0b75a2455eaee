"""Named jobs: each takes a session and a storage root holding the nine raw
tables (``<root>/<name>.parquet``) and returns its result as a DataFrame.

These are the entry points a scheduler or notebook calls. The heavy lifting
lives in ``marketlake.operators``; a job only picks the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.model import Marketplace
from marketlake.operators import answers, approx, cleaning, demand, enrich, phrases, quality, restatements
from marketlake.functions.places import std_city, std_state, std_zip
from marketlake.functions.dates import month_start
from marketlake.plans.gold import write_fact
from marketlake.operators.models import stored_model
from marketlake.session import fresh_dir
from marketlake.sources import catalog, parquet
from marketlake.sources.tables import MARKET_TABLES


def _m(spark: SparkSession, root: str) -> Marketplace:
    return Marketplace.from_root(spark, root)


def _stored_fact(spark: SparkSession, name: str, fact: DataFrame) -> DataFrame:
    """``fact`` written by purchase month and read back."""
    target = fresh_dir(spark, name)
    write_fact(fact, target)
    return spark.read.schema(fact.schema).parquet(target).select(fact.columns)


def _stored_checked(spark: SparkSession, name: str, checked: DataFrame) -> DataFrame:
    """Rows with ``failed_rules``, written as ``layer=silver`` and ``layer=quarantine`` in one
    pass and read back."""
    rows = checked.withColumn("layer", F.when(F.size("failed_rules") == 0, "silver")
                              .otherwise("quarantine"))
    target = fresh_dir(spark, name)
    parquet.parquet_sink(rows, target, partition_by=["layer"])
    return spark.read.schema(rows.schema).parquet(target).select(checked.columns)


# Cleaning -----------------------------------------------------------------
def standardize_places(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw (zip, city, state) of buyers, sellers and geolocation with its
    standard spelling."""
    m = _m(spark, root)
    raw = (m.read("buyers").select("zip_code", "city", "state")
           .unionByName(m.read("sellers").select("zip_code", "city", "state"))
           .unionByName(m.read("geolocation").select("zip_code", "city", "state"))
           .distinct())
    return raw.select(F.col("zip_code").alias("raw_zip"), F.col("city").alias("raw_city"),
                      F.col("state").alias("raw_state"),
                      std_zip("zip_code").alias("zip_code"), std_city("city").alias("city"),
                      std_state("state").alias("state"))


def dedup_exact_items(spark: SparkSession, root: str) -> DataFrame:
    """Order items with exact copies removed."""
    return cleaning.dedup_exact(_m(spark, root).read("order_items"))


def latest_review_per_order(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).reviews


def canonical_customers(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).canonical


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).orders


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Distinct items with the rules each breaks, accepted and quarantined rows stored apart."""
    return _stored_checked(spark, "order_items", _m(spark, root).items_checked)


def silver_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Distinct possible points; impossible ones are stored apart with the rules they break."""
    checked = cleaning.dedup_exact(cleaning.geolocation_checked(_m(spark, root).read("geolocation")))
    return cleaning.accepted(_stored_checked(spark, "geolocation", checked))


# Enrichment ---------------------------------------------------------------
def translate_categories(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).translated


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).centroids


def attach_geo_buyers(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return enrich.attach_geo(m.buyers, m.centroids).select(
        "customer_id", "zip_code", "city", "state", "lat", "lng")


def attach_geo_sellers(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).dim_seller


# Star schema --------------------------------------------------------------
def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).dim_date


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).dim_customer


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).dim_seller


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).dim_product


def dim_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).dim_payment_type


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _stored_fact(spark, "fact_order_items", _m(spark, root).fact_order_items)


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return _stored_fact(spark, "fact_orders", _m(spark, root).fact_orders)


def fact_payments(spark: SparkSession, root: str) -> DataFrame:
    return _stored_fact(spark, "fact_payments", _m(spark, root).fact_payments)


def fact_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _stored_fact(spark, "fact_reviews", _m(spark, root).fact_reviews)


def order_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).order_rollup


def bridge_order_category(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).bridge


def star_join_items(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).star_items


# Business questions -------------------------------------------------------
def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return answers.monthly_revenue(_m(spark, root).fact_order_items)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.revenue_by_category(m.fact_order_items, m.dim_product)


def top_sellers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    m = _m(spark, root)
    return answers.top_sellers(m.fact_order_items, m.dim_seller, n)


def sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.sales_by_state(m.fact_order_items, m.dim_customer)


def delivery_time_by_state(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.delivery_time_by_state(m.fact_orders, m.dim_customer)


def payment_method_trends(spark: SparkSession, root: str) -> DataFrame:
    return answers.payment_method_trends(_m(spark, root).fact_payments)


def review_score_by_category(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.review_score_by_category(m.fact_reviews, m.bridge)


# Further reports ----------------------------------------------------------
def chart_orders_by_month_status(spark: SparkSession, root: str) -> DataFrame:
    return answers.chart_orders_by_month_status(_m(spark, root).orders)


def installment_mix(spark: SparkSession, root: str) -> DataFrame:
    return answers.installment_mix(_m(spark, root).fact_payments)


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.seller_scorecard(m.fact_order_items, m.fact_orders, m.fact_reviews)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return answers.basket_size_distribution(_m(spark, root).fact_orders)


def lifecycle_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return answers.lifecycle_lead_times(_m(spark, root).orders)


def late_delivery_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.late_delivery_share_by_state(m.fact_orders, m.dim_customer)


def seller_buyer_distance(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.seller_buyer_distance(m.fact_order_items, m.dim_seller, m.dim_customer)


def freight_by_route(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.freight_by_route(m.fact_order_items, m.dim_seller, m.dim_customer)


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.repeat_customers(m.orders, m.canonical)


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.monthly_cohort_retention(m.orders, m.canonical)


def revenue_growth_by_month(spark: SparkSession, root: str) -> DataFrame:
    return answers.revenue_growth_by_month(monthly_revenue(spark, root))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    read = _m(spark, root).read
    return restatements.revenue_restatements(read("shop_orders"), read("order_items"))


def seller_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    return answers.seller_monthly_rank(_m(spark, root).fact_order_items)


def category_month_rollup(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.category_month_rollup(m.fact_order_items, m.dim_product)


def category_pairs_in_orders(spark: SparkSession, root: str) -> DataFrame:
    return answers.category_pairs_in_orders(_m(spark, root).bridge)


def score_by_delivery_lateness(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.score_by_delivery_lateness(m.fact_reviews, m.fact_orders)


def delivery_promise_accuracy(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.delivery_promise_accuracy(m.fact_order_items, m.fact_orders, m.dim_seller)


def seller_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    return answers.seller_cohort_activity(_m(spark, root).fact_order_items)


def review_response_times(spark: SparkSession, root: str) -> DataFrame:
    return answers.review_response_times(_m(spark, root).reviews)


def product_size_freight(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return answers.product_size_freight(m.fact_order_items, m.dim_seller, m.dim_customer,
                                        m.dim_product)


# Data quality -------------------------------------------------------------
# Keys whose repetition the duplicate report lists, per raw table.
DUPLICATE_KEYS = {
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "item_seq"],
    "order_payments": ["order_id", "payment_seq"],
    "order_reviews": ["order_id"],
    "buyers": ["customer_id"],
    "geolocation": ["zip_code", "lat", "lng"],
}


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of every raw column."""
    read = _m(spark, root).read
    return quality.union_all([quality.profile_columns(read(t), t) for t in MARKET_TABLES])


def profile_columns_approx(spark: SparkSession, root: str) -> DataFrame:
    """The column profile with distinct counts estimated (HyperLogLog++, 1% deviation)."""
    read = _m(spark, root).read
    return quality.union_all([quality.profile_columns(read(t), t, approx=True)
                              for t in MARKET_TABLES])


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    read = _m(spark, root).read
    return quality.union_all([quality.duplicate_report(read(t), t, keys)
                              for t, keys in DUPLICATE_KEYS.items()])


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    read = _m(spark, root).read
    return quality.union_all([quality.check_rules(read(t), t, rules)
                              for t, rules in quality.market_rules().items()])


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_relationships(_m(spark, root).read)


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    read = _m(spark, root).read
    return quality.reconcile_payments(read("order_items"), read("order_payments"))


def complaint_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of low reviews against those of other reviews, by category."""
    m = _m(spark, root)
    reviews = cleaning.latest_reviews(m.read("order_reviews"), texts=["comment"]).where("has_comment")
    return phrases.complaint_phrases(reviews, m.bridge)


# Approximate reports ------------------------------------------------------
def approx_people_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return approx.approx_people_by_state_month(m.orders, m.dim_customer)


def approx_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return approx.approx_delivery_quantiles(m.fact_orders, m.dim_customer)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Most sold products by item count over distinct item rows, in one sketch pass."""
    items = cleaning.dedup_exact(_m(spark, root).read("order_items"))
    return approx.frequent_items(items, "product_id", limit=20, min_share=0.01)


# Storage ------------------------------------------------------------------
def parquet_month_scan(spark: SparkSession, root: str, month: str = "2018-01-01") -> DataFrame:
    """Store items partitioned by shipping-deadline month; read one month back.

    The read names one partition and three columns, so only that month's
    files are listed and only those columns are decoded.
    """
    items = _m(spark, root).read("order_items")
    target = fresh_dir(spark, "items_by_ship_month")
    parquet.parquet_sink(items.withColumn("ship_month", month_start("ship_limit_at")), target,
                         partition_by=["ship_month"])
    return parquet.parquet_scan(spark, target, ["order_id", "item_seq", "price"],
                                F.col("ship_month") == F.lit(month).cast("date"))


def sql_query(spark: SparkSession, root: str,
              text: str = ("SELECT lower(trim(status)) AS status, count(DISTINCT order_id) AS orders "
                           "FROM shop_orders GROUP BY 1")) -> DataFrame:
    """Register the raw tables of ``root`` and run ad hoc SQL over them in an isolated session."""
    catalog.register_tables(spark, root, only=MARKET_TABLES)
    return catalog.sql_query(spark, text)


# Layers -------------------------------------------------------------------
def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver tables built from the exports under ``root`` into a fresh folder; the audit."""
    from marketlake.plans.silver import build_silver as build
    return build(spark, _m(spark, root).read, fresh_dir(spark, "lake"))


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Silver then Gold from the exports under ``root`` into a fresh folder; Gold row counts."""
    from marketlake.plans.gold import build_gold as gold
    from marketlake.plans.silver import build_silver as silver
    from marketlake.sources.tables import parquet_tables
    lake = fresh_dir(spark, "lake")
    silver(spark, _m(spark, root).read, lake)
    return gold(spark, parquet_tables(spark, f"{lake}/silver", ""), lake)


def publish_open_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Delivery days and scores of orders whose buyer stands in a crowd of ten or more."""
    from marketlake.plans import open_data
    m = _m(spark, root)
    outcomes = open_data.order_outcomes(m.orders, m.buyers, m.canonical, m.reviews)
    return open_data.publish_open_orders(outcomes, target or fresh_dir(spark, "open-data"))


# Prediction ---------------------------------------------------------------
def low_score_risk(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Train on delivered orders purchased before 2018-05-01, store the model, score the rest."""
    from marketlake.operators import risk
    m = _m(spark, root)
    distances = answers.seller_buyer_distance(m.fact_order_items, m.dim_seller, m.dim_customer)
    features = risk.order_features(m.fact_orders, m.orders, m.star_items, distances,
                                   m.fact_order_items)
    stage = fresh_dir(spark, "low-score-features")
    risk.labelled(features, m.fact_reviews).write.parquet(stage)
    rows = spark.read.parquet(stage)
    train, test = risk.split_by_purchase(rows)
    model = stored_model(risk.fit_low_score_model(train), model_dir or fresh_dir(spark, "low-score-model"))
    return risk.score_orders(model, test)


def set_promised_dates(spark: SparkSession, root: str, model_dir: str | None = None,
                       before: str = "2018-05-01") -> DataFrame:
    """Days to promise on orders purchased from ``before`` on, learned from earlier deliveries."""
    from marketlake.operators import promises
    m = _m(spark, root)
    stage = fresh_dir(spark, "purchases")
    promises.purchase_features(m.orders, m.fact_order_items, m.dim_seller,
                               m.dim_customer).write.parquet(stage)
    rows = spark.read.parquet(stage)
    model = stored_model(promises.fit_promises(rows, before), model_dir or fresh_dir(spark, "promise-model"))
    return model.transform(rows.where(F.col("purchase_date") >= before)).select("order_id", "promised_days")


def quote_freight(spark: SparkSession, root: str, model_dir: str | None = None,
                  before: str = "2018-05-01") -> DataFrame:
    """Freight quotes for items purchased from ``before`` on, learned from earlier items."""
    from marketlake.operators import freight_quotes
    m = _m(spark, root)
    stage = fresh_dir(spark, "parcels")
    freight_quotes.parcel_features(m.fact_order_items, m.dim_product, m.dim_seller,
                                   m.dim_customer).write.parquet(stage)
    rows = spark.read.parquet(stage)
    model = stored_model(freight_quotes.fit_quotes(rows, before), model_dir or fresh_dir(spark, "freight-model"))
    return model.transform(rows.where(F.col("purchase_date") >= before)).select(
        "order_id", "item_seq", "freight_quote")


def forecast_category_demand(spark: SparkSession, root: str) -> DataFrame:
    """Items to expect per category in each of the last eight complete weeks."""
    m = _m(spark, root)
    return demand.forecast_category_demand(m.fact_order_items, m.dim_product)


def customer_segments(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Everyone who bought, in five segments by recency, number of orders and money spent."""
    from marketlake.operators import segments
    m = _m(spark, root)
    stage = fresh_dir(spark, "buyer-measures")
    segments.buyer_measures(m.orders, m.items, m.canonical).write.parquet(stage)
    people = segments.with_recency(spark.read.parquet(stage))
    if people.isEmpty():
        return people.withColumn("segment", F.lit(None).cast("int"))
    model = stored_model(segments.fit_segments(people), model_dir or fresh_dir(spark, "segment-model"))
    return segments.in_segments(model, people)
