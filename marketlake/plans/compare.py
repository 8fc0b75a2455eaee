"""What a rebuilt Gold layer would change, before it replaces the old one.

The rows of each table are paired by key. Rows that only one build has, and pairs that
differ, are stored with their old and new values; the report counts them by column.
Neither build is written to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.quality import union_all
from marketlake.plans.gold import gold_reader

GOLD_KEYS: dict[str, tuple[str, ...]] = {
    "dim_date": ("date",), "dim_customer": ("customer_id",), "dim_seller": ("seller_id",),
    "dim_product": ("product_id",), "dim_payment_type": ("payment_type",),
    "fact_order_items": ("order_id", "item_seq"), "fact_orders": ("order_id",),
    "fact_payments": ("order_id", "payment_seq"), "fact_reviews": ("order_id",),
    "bridge_order_category": ("order_id", "category"),
    "monthly_revenue": ("month",), "revenue_by_category": ("category",), "top_sellers": ("rank",),
    "sales_by_state": ("state",), "delivery_time_by_state": ("state",),
    "payment_method_trends": ("month", "payment_type"), "review_score_by_category": ("category",),
}


def _same(old: Column, new: Column, kind: str) -> Column:
    """Equal, NULL and NaN included; floating-point values within a relative 1e-9."""
    if kind not in ("double", "float"):
        return old.eqNullSafe(new)
    near = F.abs(old - new) <= 1e-9 * F.greatest(F.abs(old), F.abs(new))
    return old.eqNullSafe(new) | F.coalesce(near, F.lit(False))


def differing_rows(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The key columns, ``old`` and ``new`` (NULL where a build lacks the row) and ``changed``,
    the names of the columns whose values differ in a row that both have."""
    others = [c for c in old.columns if c not in keys]
    kinds = dict(old.dtypes)
    # A constant keeps the structs of tables without other columns from being empty.
    left = old.select(*[F.col(k).alias(f"_old_{k}") for k in keys],
                      F.struct(F.lit(True).alias("_there"), *others).alias("_old"))
    right = new.select(*[F.col(k).alias(f"_new_{k}") for k in keys],
                       F.struct(F.lit(True).alias("_there"), *others).alias("_new"))
    paired = F.lit(True)
    for k in keys:
        paired = paired & F.col(f"_old_{k}").eqNullSafe(F.col(f"_new_{k}"))
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    changed = F.array_compact(F.array(*[
        F.when(both & ~_same(F.col("_old")[c], F.col("_new")[c], kinds[c]), F.lit(c)) for c in others]
        or [F.lit(None).cast("string")]))
    return (left.join(right, paired, "full_outer")
            .select(*[F.when(F.col("_old").isNotNull(), F.col(f"_old_{k}")).otherwise(F.col(f"_new_{k}")).alias(k)
                      for k in keys], F.col("_old").alias("old"), F.col("_new").alias("new"),
                    changed.alias("changed"))
            .where("old is null or new is null or size(changed) > 0"))


def compare_builds(spark: SparkSession, old_root: str, new_root: str, target: str) -> DataFrame:
    """Compare all Gold tables below two roots; store the differing rows as ``<target>/<table>``.

    Returns, by table, a row for each column outside the key and one named ``*`` for the
    whole row: ``table_name, column_name, old_rows, new_rows, removed, added, changed``.
    """
    before, after = gold_reader(spark, old_root), gold_reader(spark, new_root)
    reports = []
    for table, keys in GOLD_KEYS.items():
        old, new = before(table), after(table).select(before(table).columns)
        found = differing_rows(old, new, keys)
        path = f"{target.rstrip('/')}/{table}"
        found.write.mode("overwrite").parquet(path)
        stored = spark.read.schema(found.schema).parquet(path)
        names = ["*"] + [c for c in old.columns if c not in keys]
        counts = stored.agg(
            F.count_if(F.col("new").isNull()).alias("removed"), F.count_if(F.col("old").isNull()).alias("added"),
            *[F.count_if(F.size("changed") > 0 if name == "*" else F.array_contains("changed", name))
              .alias(f"_{i}") for i, name in enumerate(names)])
        by_column = F.inline(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"_{i}").alias("changed"))
                                       for i, name in enumerate(names)]))
        reports.append(counts.select("removed", "added", by_column).select(
            F.lit(table).alias("table_name"), "column_name", F.lit(old.count()).cast("long").alias("old_rows"),
            F.lit(new.count()).cast("long").alias("new_rows"), "removed", "added", "changed"))
    return union_all(reports)
