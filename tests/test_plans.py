"""Query plans stay on the JVM and never pair all rows."""

from __future__ import annotations

import inspect
import re

import pytest

from marketlake import jobs
from marketlake.model import Marketplace
from marketlake.operators import answers
from marketlake.plans.gold import build_gold

# Jobs that store data while being built; their plans are checked elsewhere.
WRITING = {"parquet_month_scan", "sql_query", "build_silver", "build_gold", "low_score_risk",
           "fact_order_items", "fact_orders", "fact_payments", "fact_reviews",
           "silver_order_items", "silver_geolocation"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

READING_JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                      if fn.__module__ == jobs.__name__ and not name.startswith("_")
                      and name not in WRITING)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READING_JOBS)
def test_no_cross_join_or_row_python(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_order_fact_reads_the_order_feed_once(spark, data_dir):
    m = Marketplace.from_root(spark, f"{data_dir}/sf0.001")
    by_state = answers.delivery_time_by_state(m.fact_orders, m.dim_customer)
    for df in (m.fact_orders, by_state):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall(r"Relation \[order_id#\d+,customer_id#", plan)) == 1
