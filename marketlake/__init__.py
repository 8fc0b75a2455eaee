"""Marketplace analytics on Spark.

Raw marketplace exports (orders, items, payments, reviews, buyers, sellers,
products, ZIP geolocation and category names) are landed as Parquet, cleaned
into a Silver layer and modelled as a star schema in a Gold layer that answers
the business questions. Every step is a DataFrame transformation, so Catalyst
plans it and the work scales with the cluster.
"""

from marketlake.model import Marketplace

__all__ = ["Marketplace"]
