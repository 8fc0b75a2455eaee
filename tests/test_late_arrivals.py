"""Orders that land after their items, sellers who move, and freight quotes on later items."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from marketlake import jobs
from marketlake.model import Marketplace
from marketlake.operators.history import sales_by_place
from marketlake.plans.seller_history import land_export, read_history


def _rows(spark, path: str) -> Counter:
    df = spark.read.parquet(path)
    return Counter(map(repr, df.select(sorted(df.columns)).collect()))


def test_places_of_sellers_over_time(spark, scratch):
    table = f"{scratch}/history"
    days = [dt.date(2018, month, 1) for month in (1, 2, 3, 4)]
    exports = [
        [("a", "01000", "Rio", "RJ"), ("b", None, "x", "SP")],
        [("a", "1000", " rio ", "rj"), ("b", None, "x", "MG"), ("b", None, "x", "MG")],
        [("a", "01000", "rio", "RJ"), ("c", "9", "y", "SP")],
        [("a", "01000", "rio", "SP"), ("b", None, "x", "SP")],
    ]
    schema = "seller_id string, zip_code string, city string, state string"
    for day, rows in zip(days, exports):
        for _ in range(2):
            land_export(table, spark.createDataFrame(rows, schema), day)
    land_export(table, spark.createDataFrame(exports[0], schema), days[0])
    with pytest.raises(ValueError, match="comes after"):
        land_export(table, spark.createDataFrame(exports[0], schema), dt.date(2018, 1, 15))
    sold = [("a", "2017-12-31", "delivered", 1), ("a", "2018-01-01", "delivered", 2), ("a", "2018-03-31", "shipped", 3),
            ("a", "2018-04-01", "delivered", 4), ("b", "2018-02-28", "delivered", 5), ("b", "2018-03-02", "delivered", 6),
            ("b", "2018-05-02", "canceled", 7), (None, "2018-05-02", "delivered", 8)]
    items = spark.createDataFrame(sold, "seller_id string, day string, status string, price int").selectExpr(
        "seller_id", "date(day) as purchase_date", "status", "cast(price as decimal(12,2)) as price")
    got = {(r.seller_id, r.state, r.valid_from): (r.valid_to, r.item_count, r.revenue)
           for r in sales_by_place(read_history(spark, table), items).collect()}
    assert got == {
        ("a", "RJ", days[0]): (days[3], 2, Decimal("5.00")),
        ("a", "SP", days[3]): (None, 1, Decimal("4.00")),
        ("b", "SP", days[0]): (days[1], 0, Decimal("0.00")),
        ("b", "MG", days[1]): (days[2], 1, Decimal("5.00")),
        ("b", "SP", days[3]): (None, 0, Decimal("0.00")),
        ("c", "SP", days[2]): (days[3], 0, Decimal("0.00")),
    }


@pytest.mark.parametrize("scale", ("sf0.01", "odd"))
def test_quotes_beat_the_usual_freight_of_the_state(spark, data_dir, scale, tmp_path):
    root = f"{data_dir}/{scale}"
    quotes = {(r.order_id, r.item_seq): r.freight_quote
              for r in jobs.quote_freight(spark, root, model_dir=str(tmp_path / "model")).collect()}
    m = Marketplace.from_root(spark, root)
    items = m.fact_order_items.join(m.dim_customer.select("customer_id", "state"), "customer_id", "left").selectExpr(
        "order_id", "item_seq", "state", "double(freight) as freight", "purchase_date < '2018-05-01' as known").collect()
    by_state = defaultdict(list)
    for r in items:
        if r.known:
            by_state[r.state].append(r.freight)
            by_state["all"].append(r.freight)
    usual = {state: statistics.median(values) for state, values in by_state.items()}
    later = [r for r in items if not r.known]
    assert sorted(quotes) == sorted((r.order_id, r.item_seq) for r in later) and min(quotes.values()) >= 0
    error = sum(abs(quotes[r.order_id, r.item_seq] - r.freight) for r in later)
    assert error <= 0.85 * sum(abs(usual.get(r.state, usual["all"]) - r.freight) for r in later)
    assert (tmp_path / "model" / "metadata").exists()
