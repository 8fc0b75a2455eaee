"""Named tables for SQL and chart tools."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.files import child_names

# Session settings an isolated SQL session inherits from its parent.
INHERITED_SETTINGS = ("spark.sql.session.timeZone", "spark.sql.ansi.enabled",
                      "spark.sql.shuffle.partitions")


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_tables(spark: SparkSession, layer_dir: str, database: str | None = None,
                    only: Iterable[str] | None = None) -> DataFrame:
    """Expose every stored table under ``layer_dir`` as a catalog table.

    Each sub-folder (or ``<name>.parquet`` file) becomes table ``name``
    (in ``database`` if given) pointing at the files, so any session of the
    application and any SQL client of the catalog can query it. Repeating the
    call refreshes the tables; partitioned tables have their partitions
    recovered so every partition is visible. A managed table of the same name is
    left as it is and raises an error. Returns ``table_name, rows``.
    """
    wanted = set(only) if only is not None else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    counts = []
    for name, location in child_names(spark, layer_dir):
        if wanted is not None and name not in wanted:
            continue
        full = f"{database}.{name}" if database else name
        if spark.catalog.tableExists(full):
            if spark.catalog.getTable(full).tableType == "MANAGED":
                raise ValueError(f"table {full} owns its data and would lose it; "
                                 "register into another database")
            spark.sql(f"DROP TABLE {_quoted(full)}")
        spark.catalog.createTable(full, path=location, source="parquet")
        if any(c.isPartition for c in spark.catalog.listColumns(full)):
            spark.catalog.recoverPartitions(full)
        spark.catalog.refreshTable(full)
        counts.append(spark.table(full).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    if not counts:
        return spark.createDataFrame([], "table_name string, rows bigint")
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def sql_query(spark: SparkSession, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run ad hoc SQL in an isolated session over the catalog tables.

    The new session shares the catalog (registered tables) but not temporary
    views or runtime settings, except the time zone and the settings in
    ``INHERITED_SETTINGS``, so a client's SQL cannot change the caller's state.
    """
    session = spark.newSession()
    for key in INHERITED_SETTINGS:
        value = spark.conf.get(key, None)
        if value is not None:
            session.conf.set(key, value)
    return session.sql(text, args=dict(args) if args else None)
