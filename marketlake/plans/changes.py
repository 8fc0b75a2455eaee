"""Rebuilding only the stored tables that depend on data that has changed.

Each source table is known by a fingerprint of its rows, kept with the lake. Frequent
scheduled runs compare it with the data as landed and leave every table alone whose sources
are the same, files included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.gold import (ANSWERS, FACTS, GOLD_TABLES, SilverMarketplace, write_answers,
                                   write_dimensions_and_bridge, write_fact)
from marketlake.plans.layout import layer_dir, table_dir
from marketlake.plans.recheck import ORDER_CHILDREN
from marketlake.plans.silver import build_table
from marketlake.plans.versions import read_version, write_version
from marketlake.sources.parquet import rows_if_stored
from marketlake.sources.tables import MARKET_TABLES, TableReader, parquet_tables

SOLD, LABELS = ("shop_orders", "order_items"), ("products", "category_names")

# The source tables that each Gold table depends on.
GOLD_SOURCES = {
    "dim_date": ("shop_orders",),
    "dim_customer": ("buyers", "geolocation"),
    "dim_seller": ("sellers", "geolocation"),
    "dim_product": LABELS,
    "dim_payment_type": ("order_payments",),
    "fact_order_items": SOLD,
    "fact_orders": (*SOLD, "order_payments"),
    "fact_payments": ("shop_orders", "order_payments"),
    "fact_reviews": ("shop_orders", "order_reviews"),
    "bridge_order_category": (*SOLD, *LABELS),
    "monthly_revenue": SOLD,
    "revenue_by_category": (*SOLD, *LABELS),
    "top_sellers": (*SOLD, "sellers", "geolocation"),
    "sales_by_state": (*SOLD, "buyers", "geolocation"),
    "delivery_time_by_state": ("shop_orders", "buyers"),
    "payment_method_trends": ("shop_orders", "order_payments"),
    "review_score_by_category": (*SOLD, "order_reviews", *LABELS),
}


def fingerprint(df: DataFrame) -> str:
    """The same for equal rows in any order, copies counted; else different, but for chance."""
    # A hash passes over NULLs, so which columns are NULL is hashed as well.
    cells = [*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")) for seed in (1, 2)]
    return " ".join(map(str, df.agg(F.count(F.lit(1)), *sums).first()))


def _stored_rows(spark: SparkSession, path: str) -> int:
    return rows_if_stored(spark, path, "any string").count()  # a count reads no column


def rebuild_changed(spark: SparkSession, read: TableReader, root: str) -> DataFrame:
    """Bring Silver and Gold below ``root`` up to date with the source tables of ``read``.

    The first run builds every table. Fingerprints are stored last, so a run that fails is
    made up for by the next one. Returns, per Silver and Gold table, whether it was
    ``rebuilt`` and its stored rows before and after.
    """
    prints = f"{root.rstrip('/')}/fingerprints"
    stored = read_version(spark, prints)
    known = dict(stored.collect()) if stored is not None else {}  # one row per source
    current = {table: fingerprint(read(table)) for table in MARKET_TABLES}
    changed = {table for table in MARKET_TABLES if current[table] != known.get(table)}
    sources = {("silver", t): (t, "shop_orders") if t in ORDER_CHILDREN else (t,) for t in MARKET_TABLES}
    sources |= {("gold", t): GOLD_SOURCES[t] for t in GOLD_TABLES}
    stale = {table for table, needed in sources.items() if changed.intersection(needed)}
    before = {table: _stored_rows(spark, table_dir(root, *table)) for table in sources}

    silver = parquet_tables(spark, layer_dir(root, "silver"), "")
    for table in MARKET_TABLES:  # orders come first
        if ("silver", table) in stale:
            ids = silver("shop_orders").select("order_id") if table in ORDER_CHILDREN else None
            build_table(read(table), table, root, ids)
    gold = [table for layer, table in stale if layer == "gold"]
    market = SilverMarketplace(silver)
    for name in FACTS:
        if name in gold:
            write_fact(getattr(market, name), table_dir(root, "gold", name))
    write_dimensions_and_bridge(spark, market, root, only=gold)
    write_answers(spark, root, only=[name for name in ANSWERS if name in gold])
    if changed:
        write_version(spark, prints, spark.createDataFrame(list(current.items()), "source string, print string"))
    return spark.createDataFrame(
        [(*table, table in stale, rows, _stored_rows(spark, table_dir(root, *table)) if table in stale else rows)
         for table, rows in before.items()],
        "layer string, table_name string, rebuilt boolean, rows_before long, rows_after long")
