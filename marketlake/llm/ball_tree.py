"""Exact search for the largest inner products with ball trees, branch and bound.

The vectors are dealt into shards of bounded size. A task builds the ball tree of its
shard and takes, for each query, always the ball with the largest possible inner
product next: that of its centre plus radius times length of the query. It stops when
no ball can reach the query's current k-th score. All queries search the first shard
first; the k-th scores found there are shared with all other shards, which so skip most
balls from the start.

Equal vectors are kept once, with only the ids that could be among the best, and equal
queries are asked once, so a vector that a third of the rows share costs no more than
any other.

Defined results: vectors that are NULL or hold a NULL or non-finite component, and rows
without an id, take no part. A shorter vector counts as filled up with zeros. An id
repeated with several vectors counts with its least one. Ties go to the smaller id. An
empty table gives an empty result. Columns other than those named are not read.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.common import stored
from marketlake.llm.fixed_point import fixed_point

SHARD, QUERIES = 65_536, 16_384  # vectors and queries that meet in one task
_LEAF = 64
_FOUND = "query long, ids array<long>, score long"


class BallTree:
    """Balls over rows of ``vectors``, halved along the widest dimension."""

    def __init__(self, vectors: np.ndarray):
        self.rows, self.children, centres, radii = [], [], [], []
        self._vectors = vectors
        waiting = [(np.arange(len(vectors)), None)]
        while waiting:
            rows, parent = waiting.pop()
            own, ball = vectors[rows], len(centres)
            centres.append(own.mean(axis=0))
            radii.append(np.sqrt(((own - centres[-1]) ** 2).sum(axis=1).max()))
            self.rows.append(rows)
            self.children.append([])
            if parent is not None:
                self.children[parent].append(ball)
            if len(rows) > _LEAF:
                widest = own[:, np.ptp(own, axis=0).argmax()]
                order, half = np.argpartition(widest, len(rows) // 2), len(rows) // 2
                waiting += [(rows[order[:half]], ball), (rows[order[half:]], ball)]
        self._centres, self._radii = np.array(centres), np.array(radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """By query and ball, the largest inner product that a row could have."""
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))[:, None]
        reach = np.sqrt((self._centres ** 2).sum(axis=1)) + self._radii
        # The last term outweighs any rounding of the others.
        return queries @ self._centres.T + lengths * self._radii + (lengths * reach * 1e-12 + 1e-6)

    def best(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, count: int,
             least: float) -> list[tuple[int, int, int]]:
        """(score, -id, row) of the ``count`` best rows that reach ``least``, ties to smaller ids."""
        found: list[tuple[int, int, int]] = []
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= least:
            ball = heapq.heappop(queue)[1]
            for child in self.children[ball]:
                if bounds[child] >= least:
                    heapq.heappush(queue, (-bounds[child], child))
            if not self.children[ball]:
                rows = self.rows[ball]
                scores = self._vectors[rows] @ query
                for place in np.flatnonzero(scores >= least):
                    row = rows[place]
                    entry = (int(scores[place]), -int(ids[row]), int(row))
                    if len(found) < count:
                        heapq.heappush(found, entry)
                    else:
                        heapq.heappushpop(found, entry)
                if len(found) == count:
                    least = max(least, found[0][0])
        return found


def _exact(vectors: pd.Series) -> np.ndarray:
    """The vectors as doubles if all their products are exact in them, else as longs."""
    rows = np.stack(vectors.to_numpy()).astype(np.int64)
    return rows.astype(np.float64) if rows.shape[1] * int(np.abs(rows).max(initial=0)) ** 2 < 2**52 else rows


def _searched(queries: DataFrame, shards: DataFrame, k: int) -> DataFrame:
    """The k + 1 best vectors of every query in every shard that it meets."""
    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(shard):
            vectors, wanted = _exact(shard["v"]), _exact(asked["v"])
            if vectors.dtype != wanted.dtype:
                vectors, wanted = vectors.astype(np.int64), wanted.astype(np.int64)
            tree, ids = BallTree(vectors), shard["ids"].to_numpy()
            first = np.array([of_row[0] for of_row in ids])
            for start in range(0, len(wanted), 256):
                part = slice(start, start + 256)
                for name, query, bounds, least in zip(asked["query"][part], wanted[part],
                                                      tree.bounds(wanted[part]), asked["least"][part]):
                    least = -np.inf if pd.isna(least) else least
                    # One more than k, as the query's own vector may be among them.
                    out += [(name, ids[row], score)
                            for score, _, row in tree.best(query, bounds, first, k + 1, least)]
        return pd.DataFrame(out, columns=["query", "ids", "score"])

    keys = ["shard", "block"]
    return queries.groupBy(keys).cogroup(shards.groupBy(keys)).applyInPandas(search, _FOUND)


def largest_products(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The k rows with the largest inner product for every row where ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the vectors
    in whole numbers (see ``fixed_point``).
    """
    rows = (vectors.select("vec_id", fixed_point(F.col("embedding")).alias("v"), queries.alias("asks"))
            .where("vec_id is not null and v is not null")
            .groupBy("vec_id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")))
    rows = stored(rows, "vectors")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    filled = F.concat("v", F.array_repeat(F.lit(0), F.lit(width) - F.size("v")))
    rows = rows.withColumn("v", filled)

    # Of equal vectors only the k + 1 smallest ids can be among any k best.
    same = Window.partitionBy("v").orderBy("vec_id")
    few = rows.select("v", "vec_id", F.row_number().over(same).alias("n")).where(F.col("n") <= k + 1)
    kept = stored(few.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct")
    asking = stored(rows.where("asks").groupBy("v").agg(F.min("vec_id").alias("query")), "queries")

    count, tasks = kept.count(), rows.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-count // SHARD), min(tasks, -(-count // _LEAF)), 1)
    blocks = max(-(-asking.count() // QUERIES), 1)
    of_shard = F.pmod(F.xxhash64("v"), F.lit(shards)).alias("shard")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    dealt = kept.select("v", "ids", of_shard, every_block)
    asked = asking.select("query", "v", F.pmod(F.xxhash64("v"), F.lit(blocks)).cast("int").alias("block"))

    first = stored(_searched(asked.select("*", F.lit(0).cast("long").alias("shard"),
                                          F.lit(None).cast("long").alias("least")),
                             dealt.where("shard = 0"), k), "first-shard")
    # The k-th of the other vectors' scores is at least the (k + 1)-th of all.
    least = first.groupBy("query").agg(F.when(F.count(F.lit(1)) > k, F.min("score")).alias("least"))
    others = (asked.join(least, "query", "left")
              .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1)).cast("array<long>")))
              if shards > 1 else None)
    found = first if others is None else first.unionAll(
        _searched(others, dealt.where("shard > 0"), k))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    of_query = (found.select("query", F.explode("ids").alias("vec_id"), "score")
                .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n"))
    mine = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows.where("asks").select(F.col("vec_id").alias("query_id"), "v").join(asking, "v")
            .join(of_query, "query").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(mine)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
