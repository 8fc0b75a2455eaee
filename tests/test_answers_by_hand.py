"""One small made-up shop whose reports are worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from marketlake.model import Marketplace
from marketlake.operators import answers
from marketlake.operators.restatements import revenue_restatements
from tests.tables import buyer, item, make, order, payment, reader, review, ts

JAN, FEB = date(2018, 1, 1), date(2018, 2, 1)
FIRST, SECOND = "2018-01-10 10:00:00", "2018-02-10 10:00:00"

# Buyers c1 and c2 are one person; o1 came a day late, o2 early, o3 was canceled.
EXPECTED = {
    "installment_mix": [(2, 2, 61, 30.5)],
    "basket_size_distribution": [(1, 1, 20, 20.0), (2, 1, 40, 40.0)],
    "lifecycle_lead_times": [(JAN, 1, 2.0, 24.0, 228.0), (FEB, 2, None, None, None)],
    "late_delivery_share_by_state": [("SP", 2, 1, 0.5)],
    "freight_by_route": [("RJ", "SP", 1, 0, 0.0, 1), ("SP", "SP", 2, 2, 1.0, 0)],
    "repeat_customers": [("c1", 2, ts(FIRST), ts(SECOND))],
    "monthly_cohort_retention": [(JAN, 0, 1, 1), (JAN, 1, 1, 1)],
    "revenue_growth_by_month": [(JAN, 40, None, None, 40), (FEB, 20, 40, -0.5, 60)],
    "seller_monthly_rank": [(JAN, 1, "s2", 30, 1), (JAN, 2, "s1", 10, 1), (FEB, 1, "s1", 20, 1)],
    "score_by_delivery_lateness": [("1_7", 1, 2.0, 1.0), ("early", 1, 5.0, 0.0)],
}


@pytest.fixture(scope="module")
def reports(spark):
    m = Marketplace(reader(make(
        spark,
        shop_orders=[order("o1", "c1", purchased=FIRST, approved="2018-01-10 12:00:00",
                           shipped="2018-01-11 12:00:00", delivered="2018-01-21 00:00:00"),
                     order("o2", "c2", purchased=SECOND, delivered="2018-02-12 00:00:00",
                           estimated="2018-02-20 00:00:00"),
                     order("o3", "c3", "canceled", purchased=SECOND)],
        order_items=[item("o1", 1), item("o1", 2, seller="s2", price=30.0, freight=0.0),
                     item("o2", 1, price=20.0), item("o3", 1, price=99.0)],
        order_payments=[payment("o1", 1, 40.0, installments=2), payment("o2", 1, 21.0, installments=2),
                        payment("o3", 1, 99.0, installments=2)],
        order_reviews=[review("r1", "o1", 2), review("r2", "o2", 5)],
        buyers=[buyer("c1", "e1"), buyer("c2", "e1"), buyer("c3")],
        sellers=[("s1", "1001", "x", "SP"), ("s2", "2001", "y", "RJ")])))
    return {
        "installment_mix": answers.installment_mix(m.fact_payments),
        "basket_size_distribution": answers.basket_size_distribution(m.fact_orders),
        "lifecycle_lead_times": answers.lifecycle_lead_times(m.orders),
        "late_delivery_share_by_state": answers.late_delivery_share_by_state(m.fact_orders, m.dim_customer),
        "freight_by_route": answers.freight_by_route(m.fact_order_items, m.dim_seller, m.dim_customer),
        "repeat_customers": answers.repeat_customers(m.orders, m.canonical),
        "monthly_cohort_retention": answers.monthly_cohort_retention(m.orders, m.canonical),
        "revenue_growth_by_month": answers.revenue_growth_by_month(
            answers.monthly_revenue(m.fact_order_items)),
        "seller_monthly_rank": answers.seller_monthly_rank(m.fact_order_items),
        "score_by_delivery_lateness": answers.score_by_delivery_lateness(m.fact_reviews, m.fact_orders),
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_report(reports, name):
    got = sorted((tuple(r) for r in reports[name].collect()), key=lambda row: str(row[:2]))
    assert got == EXPECTED[name]


def test_restated_revenue_follows_the_versions_known_then(spark):
    tables = make(spark, shop_orders=[
        order("o1", purchased=FIRST), order("o1", status="canceled", purchased=FIRST, updated="2018-03-05 00:00:00"),
        order("o2", purchased="2018-01-31 23:00:00", updated="2018-02-01 00:00:00"), order("o3", purchased=SECOND)],
        order_items=[item("o1", 1), item("o1", 1), item("o2", 1, price=5.0), item("o2", 2, price=-1.0)])
    got = revenue_restatements(tables["shop_orders"], tables["order_items"])
    mar, apr = date(2018, 3, 1), date(2018, 4, 1)
    assert sorted(tuple(r) for r in got.collect()) == [
        (FEB, JAN, 1, 10, None), (mar, JAN, 2, 15, 5), (mar, FEB, 0, 0, None),
        (apr, JAN, 1, 5, -10), (apr, FEB, 0, 0, 0)]
