"""End-to-end run: raw CSV to Bronze, Silver and Gold, registered for SQL.

Run from the command line with a raw directory (one folder of CSV files per
table) and a storage root::

    python -m marketlake.plans.medallion --raw /landing --root hdfs:///lake

Exports in one flat folder, or with other column names, are described by table in
a JSON file given as ``--layout``; our column names come first::

    {"buyers": {"files": "customers*.csv", "columns": {"customer_id": "id"}}}

Every layer is written with overwrite semantics from the layer below, so a
rerun over the same files gives the same tables and the same audit.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.bronze import land_bronze
from marketlake.plans.erase import LIST, apply_erasures
from marketlake.plans.gold import build_gold
from marketlake.plans.layout import LAYERS, layer_dir, table_dir
from marketlake.plans.silver import build_silver
from marketlake.sources.catalog import register_tables
from marketlake.sources.parquet import parquet_sink, rows_if_stored
from marketlake.sources.tables import parquet_tables


def run_medallion(spark: SparkSession, raw_dir: str, root: str,
                  layout: Mapping[str, Mapping] | None = None) -> DataFrame:
    """Bronze, Silver, Gold, then register each layer as a database of tables.

    ``layout`` holds, by table, ``files`` and ``columns`` as in the module's example. People
    on the stored list of erasures are cleared from what is landed.
    Returns (and stores as ``audit/medallion``) one row per layer and table:
    ``layer, table_name, rows_in, rows_out, quarantined, duplicates``.
    """
    bronze = land_bronze(spark, raw_dir, root, layout=layout)
    parquet_sink(bronze, table_dir(root, "audit", "bronze"))
    erasures = layer_dir(root, "erasures")
    if not rows_if_stored(spark, erasures, LIST).isEmpty():
        apply_erasures(spark, root, erasures)
    silver = build_silver(spark, parquet_tables(spark, layer_dir(root, "bronze"), ""), root)
    gold = build_gold(spark, parquet_tables(spark, layer_dir(root, "silver"), ""), root)
    for layer in LAYERS:
        register_tables(spark, layer_dir(root, layer), database=layer).collect()
    b = spark.read.parquet(table_dir(root, "audit", "bronze"))
    audit = (b.select(F.lit("bronze").alias("layer"), "table_name", F.col("rows").alias("rows_in"),
                      F.col("rows").alias("rows_out"), F.lit(0).cast("bigint").alias("quarantined"),
                      F.lit(0).cast("bigint").alias("duplicates"))
             .unionByName(silver.select(F.lit("silver").alias("layer"), "table_name", "rows_in",
                                        "rows_out", "quarantined", "duplicates"))
             .unionByName(gold.select(F.lit("gold").alias("layer"), "table_name",
                                      F.lit(None).cast("bigint").alias("rows_in"),
                                      F.col("rows").alias("rows_out"),
                                      F.lit(0).cast("bigint").alias("quarantined"),
                                      F.lit(0).cast("bigint").alias("duplicates"))))
    parquet_sink(audit, table_dir(root, "audit", "medallion"))
    return spark.read.parquet(table_dir(root, "audit", "medallion"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--raw", required=True, help="landing folder, one sub-folder per table")
    parser.add_argument("--root", required=True, help="storage root for the layers")
    parser.add_argument("--layout", help="JSON file with other file patterns and column names")
    args = parser.parse_args(argv)
    layout = None
    if args.layout:
        with open(args.layout, encoding="utf-8") as source:
            layout = json.load(source)
    from marketlake.session import build_session
    spark = build_session("marketlake-medallion")
    run_medallion(spark, args.raw, args.root, layout).orderBy("layer", "table_name").show(60, False)


if __name__ == "__main__":
    main()
