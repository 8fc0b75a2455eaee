"""Locating the nine marketplace tables under a storage root."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# The nine source tables of the marketplace model, in landing order.
MARKET_TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "buyers",
    "sellers",
    "products",
    "geolocation",
    "category_names",
)

TableReader = Callable[[str], DataFrame]


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    """Path of table ``name`` under ``root``: ``<root>/<name><suffix>``."""
    return f"{root.rstrip('/')}/{name}{suffix}"


def parquet_tables(spark: SparkSession, root: str, suffix: str = ".parquet") -> TableReader:
    """A reader for Parquet tables stored as ``<root>/<name><suffix>``.

    Exports land as one Parquet file or folder per table (suffix ``.parquet``);
    layers written by this library use plain folder names (suffix ``""``).
    Reads are lazy, so column pruning and filters reach the scan.
    """
    def read(name: str) -> DataFrame:
        return spark.read.parquet(table_path(root, name, suffix))
    return read
