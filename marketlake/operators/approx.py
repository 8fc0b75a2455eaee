"""Approximate aggregates for dashboards over very large tables.

* distinct people per group: HyperLogLog++ (``approx_count_distinct``), a
  fixed-size sketch per group merged map-side;
* delivery-time quantiles: Spark's ``percentile_approx`` (a mergeable
  quantile summary with rank error about n / accuracy);
* most sold products: a Misra-Gries frequent-items summary built per
  partition and merged by summing counters, so the shuffle carries at most
  ``capacity`` counters per partition however many products exist.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.answers import delivered, not_canceled
from marketlake.operators.star import customer_labels


def approx_people_by_state_month(orders: DataFrame, customer_dim: DataFrame,
                                 rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying people per customer state and purchase month."""
    rows = customer_labels(
        not_canceled(orders).select("customer_id",
                                    F.trunc(F.to_date("purchased_at"), "month").alias("month")),
        customer_dim)
    return rows.groupBy("state", "month").agg(
        F.approx_count_distinct("person", rsd).cast("bigint").alias("people"))


def approx_delivery_quantiles(fact_orders_df: DataFrame, customer_dim: DataFrame,
                              accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of delivery days per customer state (exact counts)."""
    rows = customer_labels(
        delivered(fact_orders_df).select(
            "customer_id", (F.col("delivery_seconds") / F.lit(86400.0)).alias("days")),
        customer_dim)
    out = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("q"))
    return out.select("state", "order_count", F.col("q")[0].alias("p50_days"),
                      F.col("q")[1].alias("p90_days"))


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count, keep positives."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(key: str, capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            values = pdf[key].dropna()
            total += len(values)
            counts = _prune(counts.add(values.value_counts(), fill_value=0).astype("int64"),
                            capacity)
        yield pd.DataFrame({key: list(counts.index) + [None],
                            "n": list(counts.values) + [total],
                            "is_total": [False] * len(counts) + [True]})
    return summarize


def frequent_items(df: DataFrame, key: str, limit: int = 20, min_share: float = 0.01,
                   capacity: int = 4095) -> DataFrame:
    """Up to ``limit`` values of ``key`` that may hold at least ``min_share`` of the rows.

    Each partition keeps a Misra-Gries summary of ``capacity`` counters;
    summed summaries undercount any value by at most N / (capacity + 1). Every
    value whose true share reaches ``min_share`` is listed (its estimate is at
    least ``min_share - 1/(capacity+1)`` of N) and each estimate is within
    N / (capacity + 1) of the truth. The grand total N travels with the
    counters as one extra row, so the whole answer is one pass over the data.
    """
    eps = 1.0 / (capacity + 1)
    sketches = df.select(key).mapInPandas(
        _summaries(key, capacity), schema=f"{key} string, n long, is_total boolean")
    merged = sketches.groupBy(key, "is_total").agg(F.sum("n").alias("n"))
    # The total row has the largest count, so it is always among the top limit + 1.
    top = merged.orderBy(F.desc("n")).limit(limit + 1)
    total = F.max(F.when(F.col("is_total"), F.col("n"))).over(Window.partitionBy(F.lit(1)))
    return (top.withColumn("_total", total)
            .where(~F.col("is_total") & (F.col("n") >= F.lit(min_share - eps) * F.col("_total")))
            .orderBy(F.desc("n"), key).limit(limit)
            .select(key, F.col("n").alias("items")))
