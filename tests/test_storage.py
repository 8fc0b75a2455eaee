"""CSV round trips, file listing, catalog registration and isolated SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlake.model import Marketplace
from marketlake.plans.gold import write_dimensions_and_bridge
from marketlake.sources.catalog import register_tables, sql_query
from marketlake.sources.parquet import parquet_scan, parquet_sink
from tests.tables import make, reader

# Made-up review texts exercising CSV quoting.
COMMENTS = ['ótimo, "recomendo"\nchegou', "linha\r\noutra", "  espaços  ", "", None, "😀 emoji"]


def test_register_twice_sees_all_partitions(spark, tmp_path):
    layer = str(tmp_path / "layer")
    df = spark.createDataFrame([(1, "2018-01-01"), (2, "2018-02-01"), (3, "2018-02-01")],
                               "id int, m string").withColumn("m", F.to_date("m"))
    parquet_sink(df, f"{layer}/events", partition_by=["m"])
    parquet_sink(df.select("id"), f"{layer}/plain")
    first = {r.table_name: r.rows for r in register_tables(spark, layer, database="t_layer").collect()}
    second = {r.table_name: r.rows for r in register_tables(spark, layer, database="t_layer").collect()}
    assert first == second == {"events": 3, "plain": 3}
    assert sql_query(spark, "SELECT count(*) AS n FROM t_layer.events WHERE m = DATE'2018-02-01'").first().n == 2


def test_isolated_sql_does_not_see_temp_views(spark):
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("only_here")
    with pytest.raises(Exception):
        sql_query(spark, "SELECT * FROM only_here").collect()
    assert sql_query(spark, "SELECT :v AS v", {"v": 5}).first().v == 5


def test_parquet_scan_prunes_partitions_and_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", "2018-01-01")], "id int, s string, m string")
    parquet_sink(df, str(tmp_path / "t"), partition_by=["m"])
    scan = parquet_scan(spark, str(tmp_path / "t"), ["id"], F.col("m") == "2018-01-01")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(m" in plan
    assert "ReadSchema: struct<id:int>" in plan
    assert os.path.isdir(tmp_path / "t" / "m=2018-01-01")


def test_stored_ids_take_half_their_length(spark, tmp_path):
    parquet_sink(spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("order_id")).coalesce(1), str(tmp_path / "t"))
    assert sum(f.stat().st_size for f in (tmp_path / "t").glob("part-*")) < 20_000 * 32 * 0.6


def test_centroids_are_worked_out_once_for_both_dimensions(spark, tmp_path):
    market = Marketplace(reader(make(spark, sellers=[("s1", "01001", "x", "sp")],
                                     geolocation=[("01001", -23.0, -46.0, "x", "sp")])))
    write_dimensions_and_bridge(spark, market, str(tmp_path), only=["dim_seller"])
    assert spark.read.parquet(f"{tmp_path}/gold/dim_seller").first().lat == -23.0
    plan = market.dim_customer._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet [zip_code" in plan and "avg(" not in plan
