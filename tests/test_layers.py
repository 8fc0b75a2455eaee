"""Bronze, Silver and Gold on small made-up exports: laws, reruns and refreshes."""

from __future__ import annotations

import datetime as dt
from marketlake.plans.current_orders import merge_orders, read_current
from marketlake.plans.gold import build_gold, gold_reader, write_answers
from tests.tables import buyer, item, make, order, payment, review


def small_tables(spark, moved: bool = False):
    return make(
        spark,
        shop_orders=[order("o1", delivered="2018-01-12 00:00:00"),
                     order("o1", delivered="2018-01-12 00:00:00"),
                     order("o2", purchased="2018-03-02 00:00:00" if moved else "2018-02-02 00:00:00",
                           delivered="2018-03-10 00:00:00")],
        order_items=[item("o1", 1), item("o1", 1), item("o2", 1, price=-5.0), item("o2", 2),
                     item("o9", 1)],
        order_payments=[payment("o1", 1, 11.0), payment("o2", 1, 11.0)],
        order_reviews=[review("r1", "o1", 5), review("r2", "o1", 3, answered="2018-01-01 00:00:00"),
                       review("r3", "o2", 0)],
        buyers=[buyer("c1"), buyer("c1")],
        sellers=[("s1", "1001", "São  Paulo", "sp")],
        products=[("p1", "x", 1, 1, 1, 1, 1, 1, 1)],
        geolocation=[("01001", -23.5, -46.6, "sao paulo", "SP"), ("01001", 99.0, -46.6, "x", "SP")],
        category_names=[("x", "ex")])


def test_merge_keeps_newest_in_any_order(spark, tmp_path):
    t = make(spark, shop_orders=[order("o1", status="shipped", updated="2018-01-11 00:00:00"),
                                 order("o1", status="Delivered ", updated="2018-01-12 00:00:00"),
                                 order("o2", updated="2018-01-05 00:00:00")])["shop_orders"]
    old, new = t.where("updated_at < '2018-01-12'"), t.where("updated_at >= '2018-01-12'")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    merge_orders(spark, a, old)
    merge_orders(spark, a, new)
    merge_orders(spark, a, new)
    merge_orders(spark, b, new)
    merge_orders(spark, b, old)
    got_a = sorted((r.order_id, r.status) for r in read_current(spark, a).collect())
    got_b = sorted((r.order_id, r.status) for r in read_current(spark, b).collect())
    assert got_a == got_b == [("o1", "delivered"), ("o2", "delivered")]


def test_monthly_revenue_needs_only_the_order_fact(spark, tmp_path):
    (spark.sql("SELECT 'delivered' AS status, 2L AS item_count, 20.00BD AS revenue, 1.00BD AS freight, "
               "DATE'2018-01-01' AS purchase_month")
     .write.parquet(f"{tmp_path}/gold/fact_orders"))
    write_answers(spark, str(tmp_path), only=["monthly_revenue"])
    assert gold_reader(spark, str(tmp_path))("monthly_revenue").first().item_count == 2
