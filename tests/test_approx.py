"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.model import Marketplace
from marketlake.operators import approx


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir.rstrip('/')}/{request.param}"


def test_people_estimates_within_five_percent(spark, root):
    m = Marketplace.from_root(spark, root)
    est = {(r.state, r.month): r.people for r in jobs.approx_people_by_state_month(spark, root).collect()}
    rows = (m.orders.where("status <> 'canceled'")
            .join(m.dim_customer.select("customer_id", "state", "canonical_customer_id"),
                  "customer_id", "left")
            .select(F.coalesce("state", F.lit("unknown")).alias("state"),
                    F.trunc(F.to_date("purchased_at"), "month").alias("month"),
                    F.coalesce("canonical_customer_id", "customer_id").alias("p")))
    exact = {(r.state, r.month): r.n for r in
             rows.groupBy("state", "month").agg(F.count_distinct("p").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (1 if n < 20 else 0.05 * n), (k, est[k], n)


def test_delivery_quantiles_within_rank_error(spark, root):
    m = Marketplace.from_root(spark, root)
    got = {r.state: r for r in jobs.approx_delivery_quantiles(spark, root).collect()}
    rows = (m.fact_orders.where("delivery_seconds IS NOT NULL")
            .join(m.dim_customer.select("customer_id", "state"), "customer_id", "left")
            .select(F.coalesce("state", F.lit("unknown")).alias("state"),
                    (F.col("delivery_seconds") / 86400.0).alias("d")))
    values = {}
    for r in rows.collect():
        values.setdefault(r.state, []).append(r.d)
    assert set(got) == set(values)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[state].order_count == n
        slack = max(1, math.floor(0.01 * n))
        for q, est in ((0.5, got[state].p50_days), (0.9, got[state].p90_days)):
            target = math.ceil(q * n)
            lo = sum(1 for v in vals if v < est) + 1
            hi = sum(1 for v in vals if v <= est)
            assert lo - slack <= target <= hi + slack, (state, q, est, target, lo, hi)


def test_top_products_guarantees(spark, root):
    got = {r.product_id: r.items for r in jobs.approx_top_products(spark, root).collect()}
    items = spark.read.parquet(f"{root}/order_items.parquet").dropDuplicates()
    total = items.count()
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    assert len(got) <= 20
    for pid, n in exact.items():
        if n >= 0.01 * total:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= 0.005 * total
        assert abs(est - exact[pid]) <= 0.001 * total


def test_frequent_items_with_tiny_capacity_matches_bounds(spark):
    # Made-up skewed rows: one hot key with a third of the rows, many singletons.
    rows = [("hot",)] * 3000 + [("warm",)] * 400 + [(f"k{i}",) for i in range(5600)]
    df = spark.createDataFrame(rows, "product_id string").repartition(7)
    got = {r.product_id: r.items for r in
           approx.frequent_items(df, "product_id", limit=5, min_share=0.04, capacity=63).collect()}
    n = len(rows)
    assert set(got) == {"hot", "warm"}
    assert 3000 - n / 64 <= got["hot"] <= 3000
    assert 400 - n / 64 <= got["warm"] <= 400


def test_approx_profile_every_table_within_bound(spark, root):
    exact = {(r.table_name, r.column_name): r for r in jobs.profile_columns(spark, root).collect()}
    est = {(r.table_name, r.column_name): r
           for r in jobs.profile_columns_approx(spark, root).collect()}
    assert set(est) == set(exact)
    for k, e in exact.items():
        a = est[k]
        assert (a.rows, a.nulls, a.min_value, a.max_value) == (e.rows, e.nulls, e.min_value, e.max_value)
        n = e.distinct_values
        assert abs(a.distinct_values - n) <= (1 if n < 20 else 0.05 * n), (k, a.distinct_values, n)
