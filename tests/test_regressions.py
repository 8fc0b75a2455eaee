"""Rows and tables that were once lost, merged or dropped."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from marketlake.operators.cleaning import standardize_places, unique_buyers
from marketlake.plans.current_orders import ORDER_COLUMNS, merge_orders, read_current
from marketlake.plans.gold import build_gold
from marketlake.sources.catalog import register_tables
from marketlake.streaming.ingest import ingest_new_files
from marketlake.streaming.orders import stream_current_orders
from tests.tables import  order


def test_files_with_old_timestamps_land_once(spark, scratch):
    os.makedirs(f"{scratch}/in")

    def land(name: str, days_old: int) -> list[str]:
        with open(f"{scratch}/in/{name}", "w") as out:
            out.write(f"a\n{name}\n")
        moment = datetime.now().timestamp() - days_old * 86400
        os.utime(f"{scratch}/in/{name}", (moment, moment))
        ingest_new_files(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress", ["a"])
        return sorted(r.a for r in spark.read.parquet(f"{scratch}/out").collect())

    assert land("new.csv", 0) == ["new.csv"]
    assert land("old.csv", 40) == ["new.csv", "old.csv"]


def test_orders_streamed_into_an_existing_table_are_seen(spark, scratch):
    def orders(*ids: str):
        types = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.001/shop_orders.parquet").schema
        moment = datetime(2018, 1, 1)
        rows = [tuple(i if f.name == "order_id" else moment if f.name.endswith("_at") else "x"
                      for f in types) for i in ids]
        return spark.createDataFrame(rows, types).select(*ORDER_COLUMNS)

    for order in ("o1", "o2"):
        merge_orders(spark, f"{scratch}/table", orders(order))
    orders("o3").write.parquet(f"{scratch}/feed")
    feed = spark.readStream.schema(orders("o3").schema).parquet(f"{scratch}/feed")
    stream_current_orders(spark, feed, f"{scratch}/table", f"{scratch}/progress")
    assert {r.order_id for r in read_current(spark, f"{scratch}/table").collect()} == {"o1", "o2", "o3"}


def test_a_managed_table_keeps_its_data(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS owned")
    spark.range(3).write.mode("overwrite").saveAsTable("owned.things")
    spark.range(5).write.parquet(f"{scratch}/layer/things")
    with pytest.raises(ValueError, match="owns its data"):
        register_tables(spark, f"{scratch}/layer", "owned")
    assert spark.table("owned.things").count() == 3
    for _ in range(2):
        assert register_tables(spark, f"{scratch}/layer", "pointed").first().rows == 5


def test_streamed_files_are_checked_like_scanned_ones(spark, scratch):
    os.makedirs(f"{scratch}/in")

    def land(name: str, text: str) -> None:
        with open(f"{scratch}/in/{name}", "w") as out:
            out.write(text)
        ingest_new_files(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress", ["a", "b"])

    land("good.csv", 'a,b\n1,""\n2,\n')
    assert {(r.a, r.b) for r in spark.read.parquet(f"{scratch}/out").collect()} == {("1", ""), ("2", None)}
    with pytest.raises(StreamingQueryException):
        land("swapped.csv", "b,a\n1,2\n")


def test_places_written_with_unusual_characters(spark):
    # Accents as marks of their own, rare letters, tabs and non-breaking spaces.
    rows = spark.createDataFrame([("\t1001 ", "São  ẽx ", " sp\t")],
                                 "zip_code string, city string, state string")
    assert tuple(standardize_places(rows).first()) == ("01001", "sao ex", "SP")
