"""Open data holds only orders that stand in a crowd."""

from __future__ import annotations

from collections import Counter

from marketlake.plans.open_data import publish_open_orders

SCHEMA = ("person string, zip_area string, state string, month string, year string, "
          "delivery_days int, score int")


def test_small_groups_fall_back_to_wider_ones(spark, scratch):
    rows = [(f"a{i}", "010", "SP", "2018-03", "2018", i, 5) for i in range(10)]
    # One buyer with many orders is no crowd.
    rows += [("b0", "020", "SP", "2018-03", "2018", 7, 1)] * 30
    rows += [(f"b{i}", "020", "SP", "2018-03", "2018", 7, 1) for i in range(1, 9)]
    rows += [("c", None, "SP", "2018-03", "2018", None, None)]
    rows += [(f"d{i}", None, None, "2017-01", "2017", 3, 4) for i in range(9)]
    got = publish_open_orders(spark.createDataFrame(rows, SCHEMA), f"{scratch}/open")
    assert got.columns == ["place", "period", "delivery_days", "score"]
    assert Counter(map(tuple, got.collect())) == Counter(
        [("010", "2018-03", i, 5) for i in range(10)] + [("SP", "2018-03", 7, 1)] * 38
        + [("SP", "2018-03", None, None)])
    assert publish_open_orders(spark.createDataFrame([], SCHEMA), f"{scratch}/none").count() == 0
