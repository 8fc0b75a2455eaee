"""Small ordered tables behind charts.

A chart needs a few hundred rows at most: one per bar, point or slice. The
grouping runs in Spark over the whole input and combines map-side; only the
aggregated rows are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Periods a time dimension can be rounded down to.
TIME_GRAINS = ("day", "week", "month", "quarter", "year")


def chart_dataset(df: DataFrame, dimensions: Sequence[str], metrics: Mapping[str, Column],
                  time_grain: str | None = None, where: str | Column | None = None,
                  limit: int | None = None) -> DataFrame:
    """Aggregate ``df`` into the rows of a bar, line or pie chart.

    ``dimensions`` are column names; with ``time_grain`` the first one (a date
    or timestamp) is rounded down to the start of its day, ISO week (Monday),
    month, quarter or year, as a DATE under the same name. ``metrics`` maps
    output names to aggregate columns. ``where`` filters rows before grouping.
    Without ``limit`` the rows come ordered by the dimensions; with it, only the
    ``limit`` rows with the largest first metric are kept (ties to the smaller
    dimensions), ordered that way, which Spark plans as a top-k.
    """
    if not dimensions or not metrics:
        raise ValueError("a chart needs at least one dimension and one metric")
    if time_grain is not None and time_grain not in TIME_GRAINS:
        raise ValueError(f"time_grain must be one of {TIME_GRAINS}, not {time_grain!r}")
    rows = df if where is None else df.where(where)
    keys = [F.col(d) for d in dimensions]
    if time_grain is not None:
        keys[0] = F.to_date(F.date_trunc(time_grain, F.col(dimensions[0]))).alias(dimensions[0])
    out = rows.groupBy(*keys).agg(*[agg.alias(name) for name, agg in metrics.items()])
    if limit is None:
        return out.orderBy(*dimensions)
    first = next(iter(metrics))
    return out.orderBy(F.desc(first), *dimensions).limit(limit)
