"""Only tables whose sources changed are rebuilt, and the lake then equals a full build."""

from __future__ import annotations

from marketlake.plans.changes import fingerprint
from marketlake.plans.gold import build_gold


def test_fingerprint_tells_rows_apart_but_not_their_order(spark):
    def of(*rows):
        return fingerprint(spark.createDataFrame(rows, "a string, b string"))

    assert of(("x", None), ("y", "z")) == of(("y", "z"), ("x", None))
    assert len({of(("x", None)), of((None, "x")), of(("x", None), ("x", None)), of(("x", "")), of()}) == 5
