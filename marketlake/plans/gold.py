"""Gold: the star schema and the business answers, stored.

Facts are written partitioned by purchase month (month filters prune whole
directories); a busy month is split over several tasks by its size. The answers are
computed from the stored facts and dimensions, so their lineage starts at
Gold and never repeats the cleaning work.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.model import Marketplace
from marketlake.operators import answers, cleaning, star
from marketlake.plans.layout import table_dir
from marketlake.sources.parquet import parquet_sink
from marketlake.sources.tables import TableReader, parquet_tables

DIMENSIONS = ("dim_date", "dim_customer", "dim_seller", "dim_product", "dim_payment_type")
FACTS = ("fact_order_items", "fact_orders", "fact_payments", "fact_reviews")
BRIDGE = "bridge_order_category"
ANSWERS = ("monthly_revenue", "revenue_by_category", "top_sellers", "sales_by_state",
           "delivery_time_by_state", "payment_method_trends", "review_score_by_category")
GOLD_TABLES = DIMENSIONS + FACTS + (BRIDGE,) + ANSWERS
MONTH = "purchase_month"
TOP_SELLERS = 10
ORDER_CATEGORIES = ("_staging", "order_categories")  # the bridge with its sales


class SilverMarketplace(Marketplace):
    """The model over Silver tables, which are already current, accepted and distinct."""

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("shop_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self.read("order_items").select("order_id", "item_seq", "product_id", "seller_id",
                                               "ship_limit_at", "price", "freight")

    @cached_property
    def payments(self) -> DataFrame:
        return self.read("order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.read("order_reviews").select(
            "order_id", "review_id", "score", cleaning.has_text("comment").alias("has_comment"),
            "created_at", "answered_at")

    @cached_property
    def buyers(self) -> DataFrame:
        return self.read("buyers").select("customer_id", "customer_entity_id", "zip_code",
                                          "city", "state")


def write_fact(df: DataFrame, path: str, dynamic: bool = False) -> None:
    """Store a fact partitioned by purchase month; without rows, an empty readable table."""
    parquet_sink(df, path, partition_by=[MONTH], dynamic=dynamic)
    if df.sparkSession.read.schema(df.schema).parquet(path).isEmpty():
        parquet_sink(df.limit(0), path)


def gold_reader(spark: SparkSession, root: str) -> TableReader:
    return parquet_tables(spark, f"{root.rstrip('/')}/gold", suffix="")


def write_answers(spark: SparkSession, root: str, only: Iterable[str] = ANSWERS) -> None:
    """Compute the seven answers, or ``only`` some, from the stored Gold facts and dimensions.

    Sums per order are taken from the order fact, and those per order and category from
    the stage of the bridge, so items are not grouped by order again.
    """
    g = gold_reader(spark, root)

    def sold_orders() -> DataFrame:
        return answers.not_canceled(g("fact_orders")).where("item_count > 0")

    def top_sellers() -> DataFrame:
        # Orders are told apart only for the sellers that get into the answer.
        items = g("fact_order_items")
        best = (answers.not_canceled(items).groupBy("seller_id").agg(F.sum("price").alias("revenue"))
                .orderBy(F.desc("revenue"), "seller_id").limit(TOP_SELLERS).select("seller_id"))
        return answers.top_sellers(items.join(F.broadcast(best), "seller_id", "left_semi"),
                                   g("dim_seller"), TOP_SELLERS)

    results = {
        "monthly_revenue": lambda: answers.revenue_of_months(sold_orders()),
        "revenue_by_category": lambda: answers.revenue_of_categories(
            spark.read.parquet(table_dir(root, *ORDER_CATEGORIES))),
        "top_sellers": top_sellers,
        "sales_by_state": lambda: answers.sales_of_states(sold_orders(), g("dim_customer")),
        "delivery_time_by_state": lambda: answers.delivery_time_by_state(
            g("fact_orders"), g("dim_customer")),
        "payment_method_trends": lambda: answers.payment_method_trends(g("fact_payments")),
        "review_score_by_category": lambda: answers.review_score_by_category(
            g("fact_reviews"), g(BRIDGE)),
    }
    for name in only:
        parquet_sink(results[name](), table_dir(root, "gold", name))


def write_dimensions_and_bridge(spark: SparkSession, m: Marketplace, root: str,
                                only: Iterable[str] = DIMENSIONS + (BRIDGE,)) -> None:
    if "dim_customer" in only or "dim_seller" in only:
        # Both look up places in the centroids, which are worked out once, from all points.
        centroids = table_dir(root, "_staging", "zip_centroids")
        parquet_sink(m.centroids, centroids)
        m.centroids = spark.read.parquet(centroids)
    for name in DIMENSIONS:
        if name in only:
            parquet_sink(getattr(m, name), table_dir(root, "gold", name))
    if BRIDGE not in only:
        return
    g = gold_reader(spark, root)
    per_category = table_dir(root, *ORDER_CATEGORIES)
    parquet_sink(star.order_categories(g("fact_order_items"), g("dim_product")), per_category)
    parquet_sink(spark.read.parquet(per_category).select("order_id", "category"),
                 table_dir(root, "gold", BRIDGE))


def gold_counts(spark: SparkSession, root: str, tables: Iterable[str] = GOLD_TABLES) -> DataFrame:
    """``table_name, rows`` of the stored Gold tables."""
    g = gold_reader(spark, root)
    frames = [g(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
              for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_gold(spark: SparkSession, silver: TableReader, root: str) -> DataFrame:
    """Build and store the star schema and the answers from Silver under ``<root>/gold``.

    Returns ``table_name, rows`` per Gold table (also stored as ``audit/gold``).
    """
    m = SilverMarketplace(silver)
    for name in FACTS:
        write_fact(getattr(m, name), table_dir(root, "gold", name))
    write_dimensions_and_bridge(spark, m, root)
    write_answers(spark, root)
    parquet_sink(gold_counts(spark, root), table_dir(root, "audit", "gold"))
    return spark.read.parquet(table_dir(root, "audit", "gold"))
