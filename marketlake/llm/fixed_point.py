"""Vectors as whole numbers, so that sums of products are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 2**27  # 64 squared differences of such numbers still fit a long


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, NULL if one is NULL or not finite.

    Numbers beyond ``LARGEST`` in size count as that bound.
    """
    doubles = vector.cast("array<double>")
    sound = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bound = float(LARGEST)
    whole = F.transform(doubles, lambda x: F.greatest(F.least(F.floor(
        F.greatest(F.least(x, F.lit(bound)), F.lit(-bound)) * scale),
        F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return F.when(sound, whole)
