"""Small hand-made marketplace tables for unit cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "shop_orders": "order_id string, customer_id string, status string, purchased_at timestamp_ntz, "
                   "approved_at timestamp_ntz, shipped_at timestamp_ntz, delivered_at timestamp_ntz, "
                   "estimated_at timestamp_ntz, updated_at timestamp_ntz",
    "order_items": "order_id string, item_seq int, product_id string, seller_id string, "
                   "ship_limit_at timestamp_ntz, price double, freight double",
    "order_payments": "order_id string, payment_seq int, payment_type string, installments int, "
                      "payment_value double",
    "order_reviews": "review_id string, order_id string, score int, title string, comment string, "
                     "created_at timestamp_ntz, answered_at timestamp_ntz",
    "buyers": "customer_id string, customer_entity_id string, zip_code string, city string, state string",
    "sellers": "seller_id string, zip_code string, city string, state string",
    "products": "product_id string, category_pt string, name_length int, description_length int, "
                "photo_count int, weight_g int, length_cm int, height_cm int, width_cm int",
    "geolocation": "zip_code string, lat double, lng double, city string, state string",
    "category_names": "category_pt string, category_en string",
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def order(order_id, customer_id="c1", status="delivered", purchased="2018-01-10 10:00:00",
          delivered=None, estimated="2018-01-20 00:00:00", updated=None, approved=None, shipped=None):
    return (order_id, customer_id, status, ts(purchased), approved and ts(approved),
            shipped and ts(shipped), delivered and ts(delivered), ts(estimated),
            ts(updated or purchased))


def item(order_id, seq, product="p1", seller="s1", price=10.0, freight=1.0):
    return (order_id, seq, product, seller, ts("2018-01-15 00:00:00"), price, freight)


def payment(order_id, seq, value, kind="credit_card", installments=1):
    return (order_id, seq, kind, installments, value)


def review(review_id, order_id, score, answered="2018-02-01 00:00:00", comment=None,
           created="2018-01-31 00:00:00"):
    return (review_id, order_id, score, None, comment, ts(created), ts(answered))


def buyer(customer_id, entity=None, zip_code="01001", city="sao paulo", state="SP"):
    return (customer_id, entity or customer_id, zip_code, city, state)


def make(spark: SparkSession, **rows) -> dict[str, DataFrame]:
    """All nine tables; those not given are empty."""
    return {name: spark.createDataFrame(rows.get(name, []), schema)
            for name, schema in SCHEMAS.items()}


def reader(tables: dict[str, DataFrame]):
    return lambda name: tables[name]
