"""The marketplace model: raw tables to Silver rows to the star schema.

``Marketplace`` wires the operators together lazily. Each attribute is a
DataFrame plan built on first use; nothing is computed until an action or a
write, so a report that needs only orders reads only the order feed (and only
the columns it uses).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import cleaning, enrich, star
from marketlake.sources.tables import TableReader, parquet_tables


class Marketplace:
    """Silver and Gold DataFrames derived from the nine raw tables.

    ``read(name)`` returns a raw table by name (``shop_orders``,
    ``order_items``, ``order_payments``, ``order_reviews``, ``buyers``,
    ``sellers``, ``products``, ``geolocation``, ``category_names``).
    """

    def __init__(self, read: TableReader):
        self.read = read

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, suffix: str = ".parquet") -> "Marketplace":
        return cls(parquet_tables(spark, root, suffix))

    # Silver ---------------------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        """Current version of every order, status cleaned, delivery issues flagged."""
        return cleaning.current_orders(self.read("shop_orders"))

    @cached_property
    def items_checked(self) -> DataFrame:
        """Distinct item rows with the rules each breaks."""
        return cleaning.validate_items(self.read("order_items"), self.read("shop_orders"))

    @cached_property
    def items(self) -> DataFrame:
        """Items passing the value rules; every use joins them to current orders, which
        completes the acceptance check (an item of no order never meets one)."""
        return cleaning.priced_items(self.read("order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        """Distinct payment rows, value as decimal."""
        return cleaning.distinct_payments(self.read("order_payments"))

    @cached_property
    def reviews(self) -> DataFrame:
        """The surviving review of each order."""
        return cleaning.latest_reviews(self.read("order_reviews"))

    @cached_property
    def buyers(self) -> DataFrame:
        """One standardized row per buyer id."""
        return cleaning.unique_buyers(self.read("buyers"))

    @cached_property
    def canonical(self) -> DataFrame:
        """Buyer id to canonical person id."""
        return cleaning.canonical_customers(self.buyers)

    @cached_property
    def sellers(self) -> DataFrame:
        return cleaning.unique_sellers(self.read("sellers"))

    @cached_property
    def products(self) -> DataFrame:
        """One row per product id."""
        return cleaning.unique_products(self.read("products"))

    @cached_property
    def centroids(self) -> DataFrame:
        return enrich.zip_centroids(self.read("geolocation"))

    @cached_property
    def translated(self) -> DataFrame:
        return enrich.translate_categories(self.products, self.read("category_names"))

    # Gold -----------------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(enrich.attach_geo(self.buyers, self.centroids))

    @cached_property
    def dim_seller(self) -> DataFrame:
        return enrich.attach_geo(self.sellers, self.centroids).select(
            "seller_id", "zip_code", "city", "state", "lat", "lng")

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.products, self.read("category_names"))

    @cached_property
    def dim_payment_type(self) -> DataFrame:
        return star.dim_payment_type(self.read("order_payments"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.orders)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return star.fact_order_items(self.items, self.orders)

    @cached_property
    def valid_payments(self) -> DataFrame:
        return self.payments.where("payment_value >= 0")

    @cached_property
    def order_rollup(self) -> DataFrame:
        return star.order_rollup(self.orders, self.items, self.valid_payments)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.orders, self.items, self.valid_payments)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return star.fact_payments(self.payments, self.orders)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return star.fact_reviews(self.reviews, self.orders)

    @cached_property
    def bridge(self) -> DataFrame:
        return star.bridge_order_category(self.fact_order_items, self.dim_product)

    @cached_property
    def star_items(self) -> DataFrame:
        return star.star_join_items(self.fact_order_items, self.dim_product, self.dim_seller,
                                    self.dim_customer)
