"""Lookups that add labels and coordinates without changing row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.places import std_zip
from marketlake.operators.cleaning import dedup_exact

UNKNOWN = "unknown"


def with_category(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Add the display ``category`` to product rows carrying ``category_pt``.

    ``category`` is the English name of ``category_pt``, else ``category_pt``
    itself, else 'unknown'. Products are never dropped (left join), and a
    Portuguese name listed twice keeps its least English name, so no product
    is doubled.
    """
    names = category_names.groupBy("category_pt").agg(F.min("category_en").alias("category_en"))
    return (products.join(names, "category_pt", "left")
            .withColumn("category", F.coalesce("category_en", "category_pt", F.lit(UNKNOWN)))
            .drop("category_en"))


def translate_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Every product with its display category (see ``with_category``)."""
    return with_category(products, category_names).select("product_id", "category_pt", "category")


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One point per ZIP: mean of its distinct possible points, and how many there are.

    Points are de-duplicated on (zip, lat, lng) first; both steps aggregate
    map-side, so a ZIP holding a large share of the points stays cheap.
    """
    points = dedup_exact(
        geolocation
        .where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))
        .select(std_zip("zip_code").alias("zip_code"), "lat", "lng"))
    return (points.groupBy("zip_code")
            .agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"),
                 F.count(F.lit(1)).alias("point_count"))
            .where(F.col("zip_code").isNotNull()))


def attach_geo(df: DataFrame, centroids: DataFrame, zip_col: str = "zip_code") -> DataFrame:
    """Add ``lat, lng`` of the row's ZIP centroid; NULL when there is none."""
    c = centroids.select(F.col("zip_code").alias(zip_col), "lat", "lng")
    return df.join(c, zip_col, "left")
