"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under one of
its leaves. A query walks the tree best bin first: a priority queue holds the
branches not yet taken, nearest centre first, and yields leaves until as many
have been visited as reached the wanted recall on sample queries whose true
neighbours are known. Leaves are cut into blocks of bounded size, for the vectors
and for the queries alike, so a crowded leaf is spread over many tasks.

Equal vectors are filed once, with only the ids that could be among the nearest,
so a vector that a third of the rows share costs no more than any other.

Defined results: vectors that are NULL, zero or hold a NULL or non-finite
component, and rows without an id, take no part. An id repeated with several
vectors counts with its least vector. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.common import stored

SAMPLE, BRANCHES, LEAF = 20_000, 8, 64  # rows fitted on, children of a node, sample rows in a leaf
_BLOCK = 4096  # vectors or queries of one leaf compared in one task


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class KMeansTree:
    """Nested spherical k-means; a node is (centres, children) or a leaf number."""

    def __init__(self, units: np.ndarray, seed: int = 3):
        self.leaves, self._rng = 0, np.random.default_rng(seed)
        self.root = self._grow(units)

    def _grow(self, rows: np.ndarray):
        if len(rows) > LEAF:
            centres = rows[self._rng.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(8):
                own = (rows @ centres.T).argmax(axis=1)
                sums = np.array([rows[own == c].sum(axis=0) for c in range(BRANCHES)])
                size = np.linalg.norm(sums, axis=1, keepdims=True)
                centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
            own = (rows @ centres.T).argmax(axis=1)
            if np.bincount(own).max() < len(rows):
                return centres, [self._grow(rows[own == c]) for c in range(BRANCHES)]
        self.leaves += 1
        return self.leaves - 1

    def file(self, units: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        out = np.empty(len(units), np.int64)
        waiting = [(self.root, np.arange(len(units)))]
        while waiting:
            node, rows = waiting.pop()
            if isinstance(node, int):
                out[rows] = node
            elif len(rows):
                own = (units[rows] @ node[0].T).argmax(axis=1)
                waiting += [(child, rows[own == c]) for c, child in enumerate(node[1])]
        return out

    def visit(self, unit: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue, count = [(0.0, 0, self.root)], 0
        while queue:
            node = heapq.heappop(queue)[2]
            while not isinstance(node, int):
                near = node[0] @ unit
                best = int(near.argmax())
                for c, child in enumerate(node[1]):
                    if c != best:
                        count += 1
                        heapq.heappush(queue, (-float(near[c]), count, child))
                node = node[1][best]
            yield node


def calibrated_visits(tree: KMeansTree, units: np.ndarray, k: int, recall: float,
                      trials: int = 200) -> int:
    """Leaves to visit so that sample queries find ``recall`` of their k nearest."""
    leaf = tree.file(units)
    needed = []
    for query in range(0, len(units), max(1, len(units) // trials)):
        near = units @ units[query]
        near[query] = -np.inf
        order = {number: place for place, number in enumerate(tree.visit(units[query]), 1)}
        needed += [order[leaf[row]] for row in np.argsort(-near)[:min(k, len(units) - 1)]]
    return sorted(needed)[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1


def _usable(vector: Column) -> Column:
    """The vector as doubles, or NULL if it takes no part."""
    doubles = vector.cast("array<double>")
    sound = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & F.exists(doubles, lambda x: x != 0), doubles)


def nearest(vectors: DataFrame, queries: Column, k: int = 5, recall: float = 0.98) -> DataFrame:
    """The k nearest rows of every row for which ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, the cosine of the original
    vectors in double precision.
    """
    rows = (vectors.select("vec_id", _usable(F.col("embedding")).alias("v"), queries.alias("asks"))
            .where("vec_id is not null and v is not null")
            .groupBy("vec_id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")))
    rows = stored(rows, "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toPandas()["v"]
    result = "query_id long, rank int, vec_id long, score double"
    if sample.empty:
        return rows.sparkSession.createDataFrame([], result)
    units = np.unique(_units(np.stack(sample.to_numpy())), axis=0)
    tree = KMeansTree(units)
    visits = calibrated_visits(tree, units, k, recall)

    @F.pandas_udf("int")
    def leaf_of(batch: pd.Series) -> pd.Series:
        return pd.Series(tree.file(_units(np.stack(batch.to_numpy()))))

    @F.pandas_udf("array<int>")
    def leaves_of(batch: pd.Series) -> pd.Series:
        return pd.Series([[leaf for leaf, _ in zip(tree.visit(unit), range(visits))]
                          for unit in _units(np.stack(batch.to_numpy()))])

    # Of equal vectors only the k + 1 smallest ids can be among any k nearest.
    same = Window.partitionBy("v").orderBy("vec_id")
    few = rows.select("v", "vec_id", F.row_number().over(same).alias("n")).where(F.col("n") <= k + 1)
    filed = few.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    filed = stored(filed.withColumn("leaf", leaf_of("v")), "leaves")
    # Equal queries are asked once, under their smallest id.
    asking = stored(rows.where("asks").groupBy("v").agg(F.min("vec_id").alias("query")), "queries")
    asked = stored(asking.withColumn("leaf", F.explode(leaves_of("v"))), "visits")

    # One row per leaf of the tree, whose size the sample bounds.
    blocks = F.broadcast(filed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).alias("down"))
                         .join(asked.groupBy("leaf").agg(
                             F.ceil(F.count(F.lit(1)) / _BLOCK).alias("across")), "leaf"))

    def dealt(df: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        every = F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)
        return (df.join(blocks, "leaf").withColumn(own, F.pmod(F.xxhash64("v"), F.col(own_count)))
                .withColumn(other, F.explode(every)).select(*df.columns, "r", "c")
                .toDF(*df.columns, "r", "c"))

    def compare(queries: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(near):
            return pd.DataFrame(columns=["query", "ids", "score"])
        matrix = _units(np.stack(near["v"].to_numpy()))
        out = []
        for query, vector in zip(queries["query"], queries["v"]):
            score = matrix @ (vector / np.linalg.norm(vector))
            # One more than k, as the query's own vector may be among them; ties stay.
            least = np.partition(score, -min(k + 1, len(score)))[-min(k + 1, len(score))]
            out += [(query, near["ids"].iloc[i], score[i]) for i in np.flatnonzero(score >= least - 1e-12)]
        return pd.DataFrame(out, columns=["query", "ids", "score"])

    keys = ["leaf", "r", "c"]
    found = (dealt(asked, "c", "across", "r", "down").groupBy(keys)
             .cogroup(dealt(filed, "r", "down", "c", "across").groupBy(keys))
             .applyInPandas(compare, "query long, ids array<long>, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    of_query = (found.select("query", F.explode("ids").alias("vec_id"), "score")
                .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n"))
    mine = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows.where("asks").select(F.col("vec_id").alias("query_id"), "v").join(asking, "v")
            .join(of_query, "query").where("vec_id <> query_id").withColumn("rank", F.row_number().over(mine))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
