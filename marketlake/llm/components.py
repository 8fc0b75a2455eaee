"""Connected components by repeated contraction, all on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every end of the links (a, b); root is one of its nodes.

    Each round hangs every node below its least neighbour and keeps only the
    links that still join different parents. Groupings combine on the map side,
    so a node with very many links costs no more than its partial minima. Nodes
    should be digests: in random order a long chain shrinks by a share each round.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                         .select("node", F.least("node", "least").alias("root")), "parents")
        if labels is None:
            labels = parents
        else:
            step = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = stored(labels.join(step, "root", "left")
                            .select("node", F.coalesce("next", "root").alias("root")), "labels")
        of_a = parents.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        of_b = parents.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        links = stored(links.join(of_a, "a").join(of_b, "b").where("ra <> rb")
                       .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
                       .distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
