"""Hand-computed cases for the cleaning rules, the star schema and the answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.model import Marketplace
from marketlake.operators import answers, approx, cleaning, enrich
from tests.tables import buyer, item, make, order, payment, reader, review, ts


def model(spark, **rows) -> Marketplace:
    return Marketplace(reader(make(spark, **rows)))


def test_place_spelling(spark):
    rows = [(" SÃO  Paulo", "sp", "1001"), ("Ribeirão\tPreto ", " SP ", "01001000"),
            ("", "", ""), (None, None, None), ("  são paulo", "Sp", " 165 ")]
    df = spark.createDataFrame(rows, "city string, state string, zip_code string")
    once = cleaning.standardize_places(df)
    got = [tuple(r) for r in once.collect()]
    assert got == [("sao paulo", "SP", "01001"), ("ribeirao preto", "SP", "01001000"),
                   (None, None, None), (None, None, None), ("sao paulo", "SP", "00165")]
    twice = cleaning.standardize_places(once)
    assert [tuple(r) for r in twice.collect()] == got


def test_current_orders_pick_newest_version_and_flag_dates(spark):
    m = model(spark, shop_orders=[
        order("o1", status="shipped", updated="2018-01-11 00:00:00"),
        order("o1", status=" Delivered", delivered="2018-01-12 00:00:00", updated="2018-01-13 00:00:00"),
        order("o1", status=" Delivered", delivered="2018-01-12 00:00:00", updated="2018-01-13 00:00:00"),
        order("o2", status="delivered", delivered=None),
        order("o3", status="DELIVERED", delivered="2018-01-01 00:00:00"),
        order("o4", status="weird"),
    ])
    got = {r.order_id: (r.status, r.delivery_issue) for r in m.orders.collect()}
    assert got == {"o1": ("delivered", None), "o2": ("delivered", "missing"),
                   "o3": ("delivered", "backwards"), "o4": ("weird", None)}


def test_exact_copies_only(spark):
    rows = [item("o1", 1), item("o1", 1), item("o1", 2), item("o1", 3, price=None),
            item("o1", 3, price=None)]
    df = spark.createDataFrame(rows, make(spark)["order_items"].schema)
    out = cleaning.dedup_exact(df)
    assert out.count() == 3
    assert cleaning.dedup_exact(out).count() == 3
    assert cleaning.dedup_exact(df.orderBy(F.desc("item_seq"))).count() == 3


def test_item_rules_in_order(spark):
    m = model(spark, shop_orders=[order("o1")], order_items=[
        item("o1", 1), item("o1", 2, price=None), item("o1", 3, price=-1.0, freight=-2.0),
        item("o9", 1, freight=-1.0)])
    got = {(r.order_id, r.item_seq): list(r.failed_rules) for r in m.items_checked.collect()}
    assert got == {("o1", 1): [], ("o1", 2): ["price_null"],
                   ("o1", 3): ["price_negative", "freight_negative"],
                   ("o9", 1): ["freight_negative", "no_order"]}
    assert {(r.order_id, r.item_seq) for r in m.fact_order_items.collect()} == {("o1", 1)}


def test_latest_valid_review_survives(spark):
    m = model(spark, order_reviews=[
        review("r1", "o1", 2, answered="2018-02-01 00:00:00"),
        review("r2", "o1", 4, answered="2018-02-02 00:00:00", comment=" \n "),
        review("r3", "o1", 0, answered="2018-02-03 00:00:00"),
        review("r4", "o2", None), review("r5", "o3", 5, comment=" bom "),
        review("r5", "o4", 5, comment="bom")])
    got = {r.order_id: (r.review_id, r.score, r.has_comment) for r in m.reviews.collect()}
    assert got == {"o1": ("r2", 4, False), "o3": ("r5", 5, True), "o4": ("r5", 5, True)}


def test_canonical_ids(spark):
    m = model(spark, buyers=[("b", "e1", "1", "x", "y"), ("a", "e1", "1", "x", "y"),
                             ("c", None, "1", "x", "y"), ("d", None, "1", "x", "y"),
                             ("a", "e1", "1", "x", "y")])
    got = {r.customer_id: r.canonical_customer_id for r in m.canonical.collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "d"}


def test_zip_centroid_uses_distinct_valid_points(spark):
    geo = [("01001", -10.0, -40.0, "x", "y"), ("01001", -10.0, -40.0, "x", "y"),
           ("1001", -12.0, -40.0, "x", "y"), ("01001", 999.0, -40.0, "x", "y")]
    got = model(spark, geolocation=geo).centroids.collect()
    assert [(r.zip_code, r.lat, r.lng, r.point_count) for r in got] == [("01001", -11.0, -40.0, 2)]


def test_rollup_sums_children_separately(spark):
    m = model(spark, shop_orders=[order("o1"), order("o2")],
              order_items=[item("o1", 1, price=10.0, freight=0.0), item("o1", 2, price=20.0, freight=0.0)],
              order_payments=[payment("o1", 1, 25.0), payment("o1", 2, 5.0), payment("o1", 3, -1.0)])
    got = {r.order_id: (r.item_count, r.revenue, r.payment_count, r.paid) for r in m.order_rollup.collect()}
    assert got == {"o1": (2, Decimal("30.00"), 2, Decimal("30.00")),
                   "o2": (0, Decimal("0.00"), 0, Decimal("0.00"))}


def test_month_boundaries_and_canceled(spark):
    m = model(spark, shop_orders=[
        order("o1", purchased="2018-01-31 23:59:59"), order("o2", purchased="2018-02-01 00:00:00"),
        order("o3", status="canceled", purchased="2018-03-05 00:00:00")],
        order_items=[item("o1", 1), item("o2", 1), item("o3", 1)])
    got = sorted((r.month, r.order_count) for r in answers.monthly_revenue(m.fact_order_items).collect())
    assert got == [(dt.date(2018, 1, 1), 1), (dt.date(2018, 2, 1), 1)]


def test_categories_fall_back(spark):
    m = model(spark, shop_orders=[order("o1")],
              order_items=[item("o1", 1, "p1", price=1.0), item("o1", 2, "p2", price=2.0),
                           item("o1", 3, "p3", price=4.0), item("o1", 4, "p4", price=8.0)],
              products=[("p1", "a_pt", 1, 1, 1, 1, 1, 1, 1), ("p2", "b_pt", 1, 1, 1, 1, 1, 1, 1),
                        ("p3", None, 1, 1, 1, 1, 1, 1, 1)],
              category_names=[("a_pt", "a_en"), ("zz", "unused")])
    got = {r.category: (r.revenue, r.order_count) for r in
           answers.revenue_by_category(m.fact_order_items, m.dim_product).collect()}
    assert got == {"a_en": (Decimal("1.00"), 1), "b_pt": (Decimal("2.00"), 1),
                   "unknown": (Decimal("12.00"), 1)}


def test_top_seller_tie_goes_to_smaller_id(spark):
    m = model(spark, shop_orders=[order("o1"), order("o2")],
              order_items=[item("o1", 1, seller="b"), item("o2", 1, seller="a")],
              sellers=[("a", "01001", "x", "sp")])
    got = [tuple(r) for r in answers.top_sellers(m.fact_order_items, m.dim_seller, 1).collect()]
    assert got == [(1, "a", "SP", Decimal("10.00"), 1, 1)]
    got = [tuple(r) for r in answers.top_sellers(m.fact_order_items, m.dim_seller, 5).collect()]
    assert [r[:3] for r in got] == [(1, "a", "SP"), (2, "b", None)]


def test_delivery_days(spark):
    m = model(spark, buyers=[buyer("c1")], shop_orders=[
        order("o1", purchased="2018-01-01 00:00:00", delivered="2018-01-02 12:00:00"),
        order("o2", purchased="2018-01-01 00:00:00", delivered="2018-01-03 12:00:00"),
        order("o3", purchased="2018-01-02 00:00:00", delivered="2018-01-01 00:00:00"),
        order("o4", purchased="2018-01-01 00:00:00", delivered=None),
        order("o5", customer_id="nobody", status="shipped", delivered="2018-01-03 00:00:00")])
    got = [tuple(r) for r in answers.delivery_time_by_state(m.fact_orders, m.dim_customer).collect()]
    assert got == [("SP", 2, 2.0)]


def test_payment_shares(spark):
    m = model(spark, shop_orders=[order("o1")],
              order_payments=[payment("o1", 1, 75.0), payment("o1", 2, 25.0, "voucher")])
    got = {r.payment_type: r.value_share for r in answers.payment_method_trends(m.fact_payments).collect()}
    assert got == {"credit_card": 0.75, "voucher": 0.25}


def test_review_counts_once_per_category(spark):
    m = model(spark, shop_orders=[order("o1"), order("o2")],
              order_items=[item("o1", 1), item("o1", 2), item("o1", 3), item("o2", 1)],
              products=[("p1", "c", 1, 1, 1, 1, 1, 1, 1)],
              order_reviews=[review("r1", "o1", 5), review("r2", "o2", 1)])
    got = [tuple(r) for r in answers.review_score_by_category(m.fact_reviews, m.bridge).collect()]
    assert got == [("c", 2, 3.0)]


def test_category_pairs_match_brute_force(spark, data_dir):
    m = Marketplace.from_root(spark, f"{data_dir}/odd")
    bridge = m.bridge
    got = {(r.category_a, r.category_b): r.order_count
           for r in answers.category_pairs_in_orders(bridge).collect()}
    a, b = bridge.alias("a"), bridge.alias("b")
    brute = (a.join(b, (F.col("a.order_id") == F.col("b.order_id"))
                    & (F.col("a.category") < F.col("b.category")))
             .groupBy(F.col("a.category"), F.col("b.category")).count().collect())
    assert got == {(r[0], r[1]): r[2] for r in brute}


def test_frequent_items_on_order_of_rows(spark):
    # Made-up keys: a hot key holding a third of the rows, arriving last.
    rows = [(f"k{i % 500}",) for i in range(2000)] + [("hot",)] * 1000
    df = spark.createDataFrame(rows, "product_id string").coalesce(1)
    got = {r.product_id: r.items for r in approx.frequent_items(df, "product_id", capacity=99).collect()}
    assert set(got) == {"hot"} and 1000 - 3000 / 100 <= got["hot"] <= 1000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revenue_totals_agree_and_shares_sum_to_one(spark, data_dir, scale):
    m = Marketplace.from_root(spark, f"{data_dir}/{scale}")
    totals = [answers.monthly_revenue(m.fact_order_items).agg(F.sum("revenue")).first()[0],
              answers.revenue_by_category(m.fact_order_items, m.dim_product).agg(F.sum("revenue")).first()[0],
              answers.sales_by_state(m.fact_order_items, m.dim_customer).agg(F.sum("revenue")).first()[0]]
    assert len(set(totals)) == 1
    shares = answers.payment_method_trends(m.fact_payments).groupBy("month").agg(F.sum("value_share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares.collect())
    sub = answers.category_month_rollup(m.fact_order_items, m.dim_product)
    detail = sub.where("category IS NOT NULL AND month IS NOT NULL").agg(F.sum("revenue")).first()[0]
    grand = sub.where("category IS NULL AND month IS NULL").first().revenue
    assert detail == grand == totals[0]


def test_enrich_keeps_every_row(spark, data_dir):
    m = Marketplace.from_root(spark, f"{data_dir}/odd")
    assert m.star_items.count() == m.fact_order_items.count()
    assert enrich.translate_categories(m.read("products"), m.read("category_names")).count() == \
        m.read("products").count()
    assert m.dim_customer.count() == m.read("buyers").select("customer_id").distinct().count()


def test_promise_accuracy_counts_each_seller_state_once(spark):
    m = model(spark, sellers=[("s1", "01001", "x", "SP"), ("s2", "20001", "y", "RJ"),
                              ("s3", "01002", "z", "sp")],
              shop_orders=[
                  order("o1", delivered="2018-01-22 08:00:00"),
                  order("o2", delivered="2018-01-15 00:00:00"),
                  order("o3", status="shipped", delivered="2018-01-25 00:00:00"),
                  order("o4", delivered="2018-01-05 00:00:00"),
                  order("o5", delivered="2018-01-20 23:00:00")],
              order_items=[item("o1", 1, seller="s1"), item("o1", 2, seller="s3"),
                           item("o1", 3, seller="s2"), item("o2", 1, seller="s1"),
                           item("o3", 1, seller="s1"), item("o4", 1, seller="s1"),
                           item("o5", 1, seller="zz")])
    got = {r.seller_state: r for r in answers.delivery_promise_accuracy(
        m.fact_order_items, m.fact_orders, m.dim_seller).collect()}
    assert set(got) == {"SP", "RJ", "unknown"}
    sp = got["SP"]
    assert (sp.month, sp.order_count, sp.avg_days_off, sp.avg_abs_days_off, sp.late_orders) == \
        (dt.date(2018, 1, 1), 2, -1.5, 3.5, 1)
    assert sp.sd_days_off == pytest.approx(24.5 ** 0.5)
    assert tuple(got["RJ"])[2:] == (1, 2.0, None, 2.0, 1)
    assert tuple(got["unknown"])[2:] == (1, 0.0, None, 0.0, 0)


def test_seller_cohorts_skip_canceled_sales(spark):
    m = model(spark, shop_orders=[
        order("o1", purchased="2018-01-10 00:00:00"), order("o2", purchased="2018-03-10 00:00:00"),
        order("o3", purchased="2018-02-10 00:00:00"),
        order("o4", status="canceled", purchased="2018-02-10 00:00:00"),
        order("o5", status="canceled", purchased="2018-01-10 00:00:00"),
        order("o6", purchased="2018-03-31 23:59:59")],
        order_items=[item("o1", 1, seller="a"), item("o2", 1, seller="a"), item("o3", 1, seller="b"),
                     item("o4", 1, seller="a"), item("o5", 1, seller="b"),
                     item("o6", 1, seller="b"), item("o6", 2, seller="b")])
    got = sorted(tuple(r) for r in answers.seller_cohort_activity(m.fact_order_items).collect())
    assert got == [(dt.date(2018, 1, 1), 0, 1, 1), (dt.date(2018, 1, 1), 2, 1, 1),
                   (dt.date(2018, 2, 1), 0, 1, 1), (dt.date(2018, 2, 1), 1, 1, 1)]


def test_response_times_leave_out_answers_before_the_survey(spark):
    m = model(spark, order_reviews=[
        review("r1", "o1", 5, created="2018-01-31 00:00:00", answered="2018-01-31 12:00:00"),
        review("r5", "o1", 1, created="2018-01-29 00:00:00", answered="2018-01-30 00:00:00"),
        review("r2", "o2", 5, created="2018-01-05 00:00:00", answered="2018-01-08 00:00:00"),
        review("r3", "o3", 5, created="2018-01-10 00:00:00", answered="2018-01-09 00:00:00"),
        review("r4", "o4", 1, created="2018-02-01 00:00:00", answered="2018-02-10 00:00:00")])
    got = sorted(tuple(r) for r in answers.review_response_times(m.reviews).collect())
    assert got == [(dt.date(2018, 1, 1), 5, 3, 2, 42.0, 0.5, 1.0),
                   (dt.date(2018, 2, 1), 1, 1, 1, 216.0, 0.0, 0.0)]


def test_freight_rates_use_known_sizes_only(spark):
    m = model(spark, sellers=[("s1", "01001", "x", "SP")], buyers=[buyer("c1")],
              products=[("p1", "a", 1, 1, 1, 2000, 10, 10, 10), ("p2", "a", 1, 1, 1, 0, 0, 0, 0),
                        ("p4", "a", 1, 1, 1, 500, 20, 10, None)],
              shop_orders=[order("o1"), order("o2", status="canceled"), order("o3", customer_id="c2")],
              order_items=[item("o1", 1, "p1", freight=10.0), item("o1", 2, "p2", freight=5.0),
                           item("o1", 3, "p3", freight=3.0), item("o1", 4, "p4", freight=4.0),
                           item("o2", 1, "p1", freight=100.0), item("o3", 1, "p1", freight=6.0)])
    got = sorted(tuple(r) for r in answers.product_size_freight(
        m.fact_order_items, m.dim_seller, m.dim_customer, m.dim_product).collect())
    assert got == [("SP", "SP", 4, Decimal("22.00"), 2, 5.6, 1, 10.0),
                   ("SP", "unknown", 1, Decimal("6.00"), 1, 3.0, 1, 6.0)]


def test_dedup_by_key_is_total_and_null_lowest(spark):
    rows = [("k", None, "z"), ("k", 2, "a"), ("k", 2, "b"), ("k", 2, "b"), ("j", None, "y"),
            ("j", None, "x")] + [("hot", i % 7, f"v{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "key string, version int, payload string")
    last = {r.key: (r.version, r.payload) for r in
            cleaning.dedup_by_key(df, ["key"], ["version"]).collect()}
    first = {r.key: (r.version, r.payload) for r in
             cleaning.dedup_by_key(df, ["key"], ["version"], keep="first").collect()}
    hot = [(v, p) for k, v, p in rows if k == "hot"]
    assert last == {"k": (2, "b"), "j": (None, "y"), "hot": max(hot)}
    assert first == {"k": (None, "z"), "j": (None, "x"), "hot": min(hot)}
    with pytest.raises(ValueError):
        cleaning.dedup_by_key(df, ["key"], ["version"], keep="middle")


def test_repeated_lookup_keys_never_double_items(spark):
    m = model(spark, shop_orders=[order("o1")], order_items=[item("o1", 1, "p1", seller="s1")],
              sellers=[("s1", "20001", "rio", "RJ"), ("s1", "01001", "sao paulo", "SP")],
              products=[("p1", "a_pt", 1, 1, 1, 1, 1, 1, 1), ("p1", "a_pt", 1, 1, 1, 9, 1, 1, 1)],
              category_names=[("a_pt", "b_en"), ("a_pt", "a_en"), ("a_pt", None)])
    assert [tuple(r) for r in m.dim_seller.select("seller_id", "state").collect()] == [("s1", "SP")]
    got = [tuple(r) for r in answers.revenue_by_category(m.fact_order_items, m.dim_product).collect()]
    assert got == [("a_en", Decimal("10.00"), 1, 1)]
    assert m.star_items.count() == 1
    assert [tuple(r) for r in m.dim_product.select("product_id", "weight_g").collect()] == [("p1", 1)]


def test_buyer_listed_with_and_without_entity_joins_its_person(spark):
    m = model(spark, buyers=[("b", None, "2", "x", "RJ"), ("b", "e1", "1", "x", "sp"),
                             ("a", "e1", "1", "x", "SP"), ("c", None, "3", "y", "MG")])
    got = {r.customer_id: (r.canonical_customer_id, r.zip_code, r.state)
           for r in m.dim_customer.collect()}
    assert got == {"a": ("a", "00001", "SP"), "b": ("a", "00001", "SP"), "c": ("c", "00003", "MG")}
    assert {r.customer_id: r.canonical_customer_id for r in m.canonical.collect()} == \
        {"a": "a", "b": "a", "c": "c"}
