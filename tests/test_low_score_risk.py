"""The low-review model ranks held-out orders well and never sees their reviews."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.model import Marketplace


def auc(pairs: list[tuple[float, float]]) -> float:
    """Area under the ROC curve by the rank-sum formula (ties count one half)."""
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y == 1.0)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if pairs[k][1] == 1.0)
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_auc_on_later_orders(spark, data_dir, scale, tmp_path):
    root = f"{data_dir}/{scale}"
    scores = jobs.low_score_risk(spark, root, model_dir=str(tmp_path / "model"))
    m = Marketplace.from_root(spark, root)
    truth = (m.fact_reviews.join(m.fact_orders.where("status = 'delivered'").select("order_id"),
                                 "order_id")
             .where(F.col("purchase_date") >= F.lit("2018-05-01").cast("date"))
             .select("order_id", (F.col("score") <= 2).cast("double").alias("y")))
    rows = scores.join(truth, "order_id", "inner").collect()
    assert len(rows) == scores.count() == truth.count()
    assert all(0.0 <= r.p_low <= 1.0 for r in rows)
    assert auc([(r.p_low, r.y) for r in rows]) >= 0.65
    assert (tmp_path / "model" / "metadata").exists()


def test_scores_after_an_observed_write(spark, data_dir, tmp_path):
    counted = Observation()  # stays with the session, as after a refresh of months
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(str(tmp_path / "rows"))
    assert counted.get["rows"] == 3
    assert jobs.low_score_risk(spark, f"{data_dir}/sf0.01").count() > 0


def test_auc_helper():
    assert auc([(0.1, 0.0), (0.9, 1.0)]) == 1.0
    assert auc([(0.5, 0.0), (0.5, 1.0)]) == 0.5
