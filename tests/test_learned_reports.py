"""Learned reports judged on data they have not seen, and the phrases of made-up reviews."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.model import Marketplace
from marketlake.operators.demand import forecast_category_demand
from marketlake.operators.star import item_category

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
def test_promises_hold_for_nine_in_ten(spark, data_dir, scale, tmp_path):
    root = f"{data_dir}/{scale}"
    promised = {r.order_id: r.promised_days
                for r in jobs.set_promised_dates(spark, root, model_dir=str(tmp_path / "model")).collect()}
    m = Marketplace.from_root(spark, root)
    later = m.fact_orders.where("purchase_date >= '2018-05-01'").selectExpr(
        "order_id", "delivery_seconds is not null as arrived",
        "datediff(to_date(delivered_at), purchase_date) as days").collect()
    assert sorted(promised) == sorted(r.order_id for r in later) and min(promised.values()) >= 1
    arrived = [(promised[r.order_id], r.days) for r in later if r.arrived]
    kept = sum(days <= promise for promise, days in arrived) / len(arrived)
    assert 0.85 <= kept <= 0.95
    same_for_all = sorted(days for _, days in arrived)[math.ceil(kept * len(arrived)) - 1]
    assert sum(promise for promise, _ in arrived) / len(arrived) <= same_for_all - 0.5
    assert (tmp_path / "model" / "metadata").exists()


@pytest.mark.parametrize("scale", SCALES)
def test_demand_is_no_worse_than_the_recent_mean(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {(r.category, r.week_start): r.items_forecast for r in jobs.forecast_category_demand(spark, root).collect()}
    m = Marketplace.from_root(spark, root)
    sold = {(r[0], r[1].date()): r[2] for r in item_category(m.fact_order_items, m.dim_product).groupBy(
        "category", F.date_trunc("week", "purchase_date")).count().collect()}
    first = max(week for _, week in sold) - dt.timedelta(weeks=8)
    weeks = [first + dt.timedelta(weeks=i) for i in range(8)]
    known = {category for category, week in sold if week < first}
    assert set(got) == {(category, week) for category in known for week in weeks}
    assert min(got.values()) >= 0
    error = plain = 0.0
    for category, week in got:
        before = [sold.get((category, w - dt.timedelta(weeks=8)), 0) for w in weeks]
        error += abs(got[category, week] - sold.get((category, week), 0))
        plain += abs(sum(before) / 8 - sold.get((category, week), 0))
    assert error <= 1.05 * plain


def test_demand_learns_only_from_earlier_weeks(spark):
    def forecast(*later):
        days = [dt.date(2018, 1, 1) + dt.timedelta(days=i) for i in range(70)] + list(later)
        items = spark.createDataFrame([("p1", day) for day in days], "product_id string, purchase_date date")
        products = spark.createDataFrame([("p1", "toys")], "product_id string, category string")
        return sorted(forecast_category_demand(items, products, weeks=2).collect())
    last = dt.date(2018, 3, 11)
    assert forecast(last) == forecast(*[last] * 50)
    assert [(str(r.week_start), r.items_forecast) for r in forecast()] == [("2018-02-19", 7), ("2018-02-26", 7)]
    none = spark.createDataFrame([], "product_id string, purchase_date date")
    assert forecast_category_demand(none, none.select("product_id", F.lit("x").alias("category"))).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_segments_are_close_to_the_best_k_means(spark, data_dir, scale):
    people = jobs.customer_segments(spark, f"{data_dir}/{scale}").collect()
    assert {p.segment for p in people} == {1, 2, 3, 4, 5}
    assert len({p.canonical_customer_id for p in people}) == len(people)
    columns = []
    for values in ([p.recency_days for p in people], [math.log(p.order_count) for p in people],
                   [math.log1p(p.spend) for p in people]):
        mean = sum(values) / len(values)
        spread = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        columns.append([(v - mean) / spread if spread else 0.0 for v in values])
    points = list(zip(*columns))

    def means(groups):
        out = {}
        for g in set(groups):
            members = [p for p, of in zip(points, groups) if of == g]
            out[g] = tuple(sum(axis) / len(members) for axis in zip(*members))
        return out

    def nearest(centres):
        return [min(centres, key=lambda g: math.dist(p, centres[g])) for p in points]

    def cost(groups, centres):
        return sum(math.dist(p, centres[g]) ** 2 for p, g in zip(points, groups))

    own = [p.segment for p in people]
    centres = means(own)
    assert sum(a != b for a, b in zip(own, nearest(centres))) <= 0.01 * len(people)
    best, pick = math.inf, random.Random(1)
    for _ in range(10):
        tried = dict(enumerate(pick.sample(points, 5)))
        for _ in range(25):
            tried = means(nearest(tried))
        best = min(best, cost(nearest(tried), tried))
    assert cost(own, centres) <= 1.2 * best
