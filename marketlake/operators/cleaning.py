"""Cleaning rules that turn raw rows into Silver rows.

Each function is a lazy DataFrame transformation. Survivor choices are
aggregations (``max``/``min`` of a struct) rather than windows, so Spark
combines rows map-side before the shuffle and a key holding a large share of
the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.places import std_city, std_state, std_zip

# Order statuses the shop exports, in their canonical spelling.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced",
                  "processing", "created", "approved")

ORDER_COLUMNS = ("order_id", "customer_id", "status", "purchased_at", "approved_at",
                 "shipped_at", "delivered_at", "estimated_at", "updated_at")
ITEM_COLUMNS = ("order_id", "item_seq", "product_id", "seller_id", "ship_limit_at",
                "price", "freight")
REVIEW_COLUMNS = ("review_id", "order_id", "score", "title", "comment", "created_at",
                  "answered_at")
GEO_COLUMNS = ("zip_code", "lat", "lng", "city", "state")


def clean_status(col: Column | str) -> Column:
    """Status trimmed and lower-cased ('` Delivered`' -> 'delivered')."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def failed_rules(*rules: tuple[str, Column]) -> Column:
    """Array of the names of the rules whose condition is true, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def standardize_places(df: DataFrame, zip_col: str = "zip_code", city_col: str = "city",
                       state_col: str = "state") -> DataFrame:
    """Replace ZIP, city and state columns by their standard spelling."""
    return df.withColumns({
        zip_col: std_zip(zip_col),
        city_col: std_city(city_col),
        state_col: std_state(state_col),
    })


def dedup_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULLs compare equal); copies are combined map-side."""
    return df.dropDuplicates()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                 keep: str = "last") -> DataFrame:
    """One row per key: the greatest (``keep="last"``) or least (``"first"``) row
    under the ``order_by`` columns, then the remaining columns in their order,
    so the choice is total and repeatable. NULL compares lowest.

    The choice is a grouped ``max``/``min`` of one struct, which Spark combines
    map-side before the shuffle: a key holding a large share of the rows is
    reduced in every task and never gathered whole. The result has the key
    columns, then the ``order_by`` columns, then the rest.
    """
    if keep not in ("last", "first"):
        raise ValueError(f"keep must be 'last' or 'first', not {keep!r}")
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    pick = F.max if keep == "last" else F.min
    return (df.groupBy(*keys).agg(pick(F.struct(*order_by, *rest)).alias("_kept"))
            .select(*keys, "_kept.*"))


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """Newest version of every order with a cleaned status and a delivery flag.

    The version with the greatest ``updated_at`` wins; exact copies are equal
    and collapse. ``delivery_issue`` is 'missing' for a delivered order without
    a delivery time and 'backwards' for a delivery before the purchase; such
    orders are kept.
    """
    newest = dedup_by_key(shop_orders.select(*ORDER_COLUMNS), ["order_id"], ["updated_at"]) \
        .select(*ORDER_COLUMNS)
    status = clean_status("status")
    return (newest
            .withColumn("status", status)
            .withColumn("delivery_issue",
                        F.when((F.col("status") == "delivered") & F.col("delivered_at").isNull(),
                               "missing")
                        .when(F.col("delivered_at") < F.col("purchased_at"), "backwards")))


def distinct_items(order_items: DataFrame) -> DataFrame:
    """Distinct item rows with money as decimal(12,2)."""
    return (dedup_exact(order_items.select(*ITEM_COLUMNS))
            .withColumn("price", F.col("price").cast("decimal(12,2)"))
            .withColumn("freight", F.col("freight").cast("decimal(12,2)")))


def item_value_rules() -> list[tuple[str, Column]]:
    """Rules on an item's own values, in reporting order."""
    return [("price_null", F.col("price").isNull()),
            ("price_negative", F.col("price") < 0),
            ("freight_negative", F.col("freight") < 0)]


def priced_items(order_items: DataFrame) -> DataFrame:
    """Distinct items that break no value rule.

    Joined to current orders (inner, or left from the orders side) these are
    exactly the accepted items, so the order check needs no join of its own.
    """
    ok = ~F.coalesce(*[F.when(c, F.lit(True)) for _, c in item_value_rules()], F.lit(False))
    return distinct_items(order_items).where(ok)


def validate_items(order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Distinct item rows, money as decimal(12,2), with the hard rules each breaks.

    Rules, in order: price_null, price_negative, freight_negative, no_order (the
    order_id is in no version of the order feed). ``failed_rules`` is empty for
    accepted rows. A product or seller missing from its table is no rule.
    """
    known = shop_orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    return (distinct_items(order_items).join(known, "order_id", "left")
            .withColumn("failed_rules", failed_rules(
                *item_value_rules(), ("no_order", F.col("_known").isNull())))
            .select(*ITEM_COLUMNS, "failed_rules"))


def accepted(df: DataFrame) -> DataFrame:
    """Rows that broke no rule."""
    return df.where(F.size("failed_rules") == 0).drop("failed_rules")


def has_text(col: Column | str) -> Column:
    """True when the text is not NULL and not blank after trimming white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.regexp_replace(c, r"^\s+|\s+$", "") != "")


def valid_score(col: Column | str = "score") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.between(1, 5)


def latest_reviews(order_reviews: DataFrame, texts: Sequence[str] = ()) -> DataFrame:
    """One valid review per order: the latest answered survey, with its ``texts`` if any are named.

    Valid means a score from 1 to 5. The survivor has the greatest
    ``answered_at``, then ``created_at``, then ``review_id``. A review id shared
    by several orders survives once per order.
    """
    rows = order_reviews.where(valid_score()).select(
        "order_id", "answered_at", "created_at", "review_id", "score",
        has_text("comment").alias("has_comment"), *texts)
    best = dedup_by_key(rows, ["order_id"], ["answered_at", "created_at", "review_id"])
    return best.select("order_id", "review_id", "score", "has_comment", "created_at",
                       "answered_at", *texts)


def unique_buyers(buyers: DataFrame) -> DataFrame:
    """One standardized row per ``customer_id``.

    Copies collapse. A buyer id listed more than once keeps its least row, those
    with a ``customer_entity_id`` first (a NULL entity means unknown, not another
    person).
    """
    std = standardize_places(buyers.select("customer_id", "customer_entity_id", "zip_code",
                                           "city", "state"))
    return dedup_by_key(
        std.withColumn("_unknown", F.col("customer_entity_id").isNull()), ["customer_id"],
        ["_unknown", "customer_entity_id", "zip_code", "city", "state"], keep="first").drop("_unknown")


def unique_sellers(sellers: DataFrame) -> DataFrame:
    """One standardized row per ``seller_id`` (copies collapse; a repeated id keeps
    its least place, so a seller never doubles the items it joins to)."""
    std = standardize_places(sellers.select("seller_id", "zip_code", "city", "state"))
    return dedup_by_key(std, ["seller_id"], ["zip_code", "city", "state"], keep="first")


def unique_products(products: DataFrame) -> DataFrame:
    """One row per ``product_id``; a repeated id keeps its least row."""
    rest = [c for c in products.columns if c != "product_id"]
    return dedup_by_key(products, ["product_id"], rest, keep="first")


def with_canonical_id(buyers: DataFrame) -> DataFrame:
    """Add ``canonical_customer_id``: the smallest buyer id of the same person.

    ``buyers`` holds one row per ``customer_id`` (see ``unique_buyers``). A
    person is a non-NULL ``customer_entity_id``; a NULL entity matches
    nothing, so that id maps to itself. The smallest id per entity is a
    grouped ``min`` (combined map-side, so a person with many ids is cheap),
    joined back on the entity; adaptive execution splits the join partition
    of a person with very many ids.
    """
    canon = (buyers.where(F.col("customer_entity_id").isNotNull())
             .groupBy("customer_entity_id")
             .agg(F.min("customer_id").alias("_canon")))
    return (buyers.join(canon, "customer_entity_id", "left")
            .withColumn("canonical_customer_id", F.coalesce("_canon", "customer_id"))
            .drop("_canon"))


def canonical_customers(buyers: DataFrame) -> DataFrame:
    """Map each buyer id (one row per id) to the smallest buyer id of the same person."""
    return with_canonical_id(buyers.select("customer_id", "customer_entity_id")).select(
        "customer_id", "customer_entity_id", "canonical_customer_id")


def geolocation_checked(geolocation: DataFrame) -> DataFrame:
    """Standardized geolocation rows with the coordinate rules each breaks."""
    std = standardize_places(geolocation.select(*GEO_COLUMNS))
    return std.withColumn("failed_rules", failed_rules(
        ("lat_out_of_range", ~F.col("lat").between(-90, 90)),
        ("lng_out_of_range", ~F.col("lng").between(-180, 180))))


def distinct_payments(order_payments: DataFrame) -> DataFrame:
    """Distinct payment rows with the value as decimal(12,2)."""
    return (dedup_exact(order_payments.select("order_id", "payment_seq", "payment_type",
                                              "installments", "payment_value"))
            .withColumn("payment_value", F.col("payment_value").cast("decimal(12,2)")))
