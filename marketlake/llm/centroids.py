"""Centroid clustering of whole-number vectors with scalar lookup tables.

In every round a task tabulates, for each dimension, the squared difference between
each value that occurs in it and each centroid. The distances of a block of vectors
are then gathered from these tables and summed, without multiplying again. Tasks
return one partial sum per cluster, so only centroids, whose number and width are
parameters, ever reach the driver.

Defined results: vectors that are NULL, of another width or hold a NULL or non-finite
component take no part. Repeated rows and repeated ids count as often as they occur,
and rows without an id are clustered but never seeds. With fewer vectors than
clusters, every vector with an id is a seed; without any, the result is empty. Ties go
to the smaller cluster number. Columns other than ``vec_id`` and ``embedding`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import stored
from marketlake.llm.fixed_point import fixed_point

_BLOCK = 2048  # vectors whose distances are summed at a time


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance."""
    codes, tables = [], []
    for dimension, of_centroids in zip(vectors.T, centroids.T):
        code, values = pd.factorize(dimension)
        codes.append(code)
        tables.append((values.astype(np.int64)[:, None] - of_centroids) ** 2)
    own = np.empty(len(vectors), np.int64)
    distance = np.empty(len(vectors), np.int64)
    for start in range(0, len(vectors), _BLOCK):
        block = slice(start, start + _BLOCK)
        total = np.zeros((len(own[block]), len(centroids)), np.int64)
        for code, table in zip(codes, tables):
            total += table.take(code[block], axis=0)
        own[block] = total.argmin(axis=1)
        distance[block] = total.min(axis=1)
    return own, distance


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of its vectors; empty ones stay."""
    count, width = centroids.shape

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            rows = _matrix(batch, width)
            own, _ = nearest_centroids(rows, centroids)
            sizes += np.bincount(own, minlength=count)
            for cluster in np.unique(own):
                sums[cluster] += rows[own == cluster].sum(axis=0, dtype=np.int64)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(used, pa.int32()), "size": pa.array(sizes[used], pa.int64()),
             "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    parts = vectors.select("v").mapInArrow(partial_sums, "cluster int, size long, sums array<long>")
    totals = parts.groupBy("cluster").agg(
        F.sum("size").alias("size"),
        F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)]).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():  # one row per cluster
        moved[row["cluster"]] = [int(total) // row["size"] for total in row["sums"]]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64,
                    seed: str = "2") -> tuple[DataFrame, DataFrame]:
    """(vec_id, cluster, distance) per vector, and (cluster, centroid) per cluster.

    The vectors whose ids have the smallest SHA-256 of ``<seed>:<vec_id>`` are the first
    centroids. ``distance`` is the squared distance to the final centroid.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.select("vec_id", fixed_point(F.col("embedding")).alias("v"))
                  .where(F.size("v") == width), "vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    seeds = rows.where("vec_id is not null").orderBy(digest, "v").limit(clusters).collect()
    centroids = np.array([row["v"] for row in seeds], np.int64).reshape(len(seeds), width)
    for _ in range(rounds if seeds else 0):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, distance = nearest_centroids(_matrix(batch, width), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(own, pa.int32()), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    found = (rows if seeds else rows.limit(0)).mapInArrow(
        assign, "vec_id long, cluster int, distance long")
    named = [(number, centroid.tolist()) for number, centroid in enumerate(centroids)]
    return found, spark.createDataFrame(named, "cluster int, centroid array<long>")
