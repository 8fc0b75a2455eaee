"""Streams stop and restart without losing or repeating rows."""

from __future__ import annotations

import shutil

from marketlake.streaming.ingest import ingest_new_files
from marketlake.streaming.late import stream_late_shipments
from marketlake.streaming.orders import stream_current_orders, stream_daily_orders
from marketlake.streaming.reviews import stream_review_dedup
from tests.tables import SCHEMAS, item, make, order, review


def land(spark, df, folder, name):
    tmp = f"{folder}_tmp_{name}"
    df.coalesce(1).write.parquet(tmp)
    import glob
    part = sorted(glob.glob(f"{tmp}/part-*.parquet"))[0]
    shutil.copyfile(part, f"{folder}/{name}.parquet")


def test_review_copies_dropped_across_batches(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    rows = [review("r1", "o1", 5), review("r1", "o1", 5), review("r1", "o2", 5), review("r2", "o1", 3)]
    schema = SCHEMAS["order_reviews"]
    land(spark, spark.createDataFrame(rows[:2], schema), str(feed), "000")
    land(spark, spark.createDataFrame(rows[2:] + rows[:1], schema), str(feed), "001")
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(feed))
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    stream_review_dedup(spark, stream(), table, ckpt, stop_after_batches=1)
    land(spark, spark.createDataFrame(rows, schema), str(feed), "002")
    got = stream_review_dedup(spark, stream(), table, ckpt)
    assert sorted((r.review_id, r.order_id) for r in got.collect()) == [("r1", "o1"), ("r1", "o2"), ("r2", "o1")]


def test_late_versions_never_win_and_days_count_once(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    schema = SCHEMAS["shop_orders"]
    new = order("o1", status="delivered", updated="2018-01-12 00:00:00")
    old = order("o1", status="shipped", updated="2018-01-11 00:00:00")
    land(spark, spark.createDataFrame([new, order("o2", purchased="2018-01-11 09:00:00")], schema),
         str(feed), "000")
    land(spark, spark.createDataFrame([old, new], schema), str(feed), "001")
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(feed))
    current = stream_current_orders(spark, stream(), str(tmp_path / "cur"), str(tmp_path / "c1"))
    assert sorted((r.order_id, r.status) for r in current.collect()) == [("o1", "delivered"), ("o2", "delivered")]
    days = stream_daily_orders(spark, stream(), str(tmp_path / "days"), str(tmp_path / "c2"))
    assert sorted((str(r.day), r.order_count) for r in days.collect()) == [("2018-01-10", 1), ("2018-01-11", 1)]


def test_ingest_only_new_files(spark, tmp_path):
    land_dir, bronze, ckpt = tmp_path / "land", str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    land_dir.mkdir()
    (land_dir / "a.csv").write_text("id,v\n1,x\n2, y \n", encoding="utf-8")
    ingest_new_files(spark, str(land_dir), bronze, ckpt, ["id", "v"])
    ingest_new_files(spark, str(land_dir), bronze, ckpt, ["id", "v"])
    (land_dir / "b.csv").write_text("id,v\n3,z\n", encoding="utf-8")
    ingest_new_files(spark, str(land_dir), bronze, ckpt, ["id", "v"])
    got = sorted(tuple(r) for r in spark.read.parquet(bronze).select("id", "v", "source_file").collect())
    assert got == [("1", "x", "a.csv"), ("2", " y ", "a.csv"), ("3", "z", "b.csv")]
    assert make(spark)["shop_orders"].count() == 0


def test_late_shipments_are_corrected_and_withdrawn(spark, tmp_path):
    orders = [order("o1", status="approved"),  # shipped late, as a later row tells
              order("o1", status="shipped", shipped="2018-01-16 00:00:00", updated="2018-01-16 00:00:00"),
              order("o2", shipped="2018-01-16 00:00:00", updated="2018-01-16 00:00:00"),  # corrected to in time
              order("o2", shipped="2018-01-14 00:00:00", updated="2018-01-17 00:00:00"),
              order("o3", status=" Created"), order("o4", status="canceled"),
              order("o5", updated="2018-02-01 00:00:00", shipped="2018-01-15 00:00:00")]
    items = [item("o1", 1), item("o1", 2, seller="s2"), item("o2", 1), item("o3", 1), item("o4", 1),
             item("o5", 1), item("o9", 1)]
    want = [("o1", "s1", "late"), ("o1", "s2", "late"), ("o3", "s1", "open")]
    for split, (first, second) in enumerate([((orders[:3], items[2:]), (orders[3:], items[:2] + items[2:3])),
                                             ((orders[3:] + orders[:1], []), (orders[1:3], items))]):
        base = tmp_path / str(split)
        feeds = {"shop_orders": base / "orders", "order_items": base / "items"}
        for no, batch in enumerate((first, second)):
            for (name, feed), rows in zip(feeds.items(), batch):
                feed.mkdir(parents=True, exist_ok=True)
                land(spark, spark.createDataFrame(rows, SCHEMAS[name]), str(feed), f"{no:03d}")
        for stop in (1, None):
            found = stream_late_shipments(
                spark, *[spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(str(feed))
                         for name, feed in feeds.items()], str(base / "t"), str(base / "c"), stop)
        assert sorted((r.order_id, r.seller_id, r.state) for r in found.collect()) == want
