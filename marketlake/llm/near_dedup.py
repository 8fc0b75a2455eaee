"""Near duplicates: banded MinHash, sequential Bayesian pruning, exact checks.

Documents with equal shingle sets form one node, so copies are never paired.
Nodes that agree on a whole band of their signature share a bucket. A bucket
first links every member to two others, its first member and the one before it,
which costs one row per membership whatever the bucket's size. This starts with a
few bands; the others pair only nodes that are not yet in one connected component,
so a crowd of near copies costs a few pairs per text. Where a bucket still holds
members of different components, these are compared with all others, in blocks.
Candidates are compared signature batch by signature batch and dropped once the
posterior chance of reaching the similarity falls below ``miss``; survivors are
confirmed on their full shingle sets.

Defined results: documents without words have ``n_shingles`` 0 and are linked
with nothing. Rows repeated with the same id and text share their verdict. A
component whose ids are all NULL has a NULL ``component_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.common import packed, small_batches, stored, text_key
from marketlake.llm.components import connected_components
from marketlake.llm.shingles import permutations, shingle_set, signature

BANDS, BAND_ROWS = 25, 5
_ROUNDS = ((0, 2), (2, 7), (7, BANDS))  # bands whose buckets link their members together
_BATCH = 25  # signature values compared at a time
_CELL = 1024  # members of a bucket compared with each other in one task


def least_matches(similarity: float, miss: float, compared: int) -> int:
    """Fewest equal values out of ``compared`` that do not rule a pair out.

    With a uniform prior the chance that the similarity is reached after m of n
    matches is P(Binomial(n + 1, similarity) <= m).
    """
    total = 0.0
    for matches in range(compared + 1):
        total += (comb(compared + 1, matches) * similarity**matches
                  * (1 - similarity)**(compared + 1 - matches))
        if total >= miss:
            return matches
    return compared


def _surviving(left: np.ndarray, right: np.ndarray, similarity: float, miss: float) -> np.ndarray:
    """Row numbers of the signature pairs that no batch rules out."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for end in range(_BATCH, left.shape[1] + 1, _BATCH):
        part = slice(end - _BATCH, end)
        matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
        keep = matches >= least_matches(similarity, miss, end)
        alive, matches = alive[keep], matches[keep]
    return alive


def _matrix(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint32).reshape(len(signatures), BANDS * BAND_ROWS)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, key, n_shingles, node (digest of the shingle set), signature."""
    hashes = permutations(BANDS * BAND_ROWS)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch.pop("text")]
            yield batch.assign(
                n_shingles=[len(s) for s in sets],
                node=[xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                signature=[signature(s, hashes).tobytes() if len(s) else None for s in sets])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("key"), "text")
    return rows.mapInPandas(
        sign, "doc_id long, key long, n_shingles long, node binary, signature binary")


def _buckets(nodes: DataFrame) -> DataFrame:
    """band, value, node, members: buckets of two nodes or more."""
    size = BAND_ROWS * 4
    values = F.array(*[F.xxhash64(F.substring("signature", band * size + 1, size))
                       for band in range(BANDS)])
    members = nodes.select("node", F.posexplode(values).alias("band", "value"))
    bucket = Window.partitionBy("band", "value")
    return members.select("band", "value", "node", F.count(F.lit(1)).over(bucket).alias("members")
                          ).where("members > 1")


def _apart(buckets: DataFrame, labels: DataFrame | None) -> DataFrame:
    """(a, b): bucket members with the first of their bucket and the one before, if not yet joined.

    The first belongs to the bucket's largest component, so only members outside it are paired.
    """
    if labels is None:
        rows = buckets.withColumn("root", F.col("node")).withColumn("joined", F.lit(1))
    else:
        of_component = Window.partitionBy("band", "value", "root")
        rows = (buckets.join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))
                .repartition("band", "value")
                .withColumn("joined", F.count(F.lit(1)).over(of_component)))
    # Another order in each band, so that a crowd's members meet many different others.
    ordered = Window.partitionBy("band", "value").orderBy(
        F.desc("joined"), F.xxhash64("band", "root"), F.xxhash64("band", "node"))
    member = F.struct("node", "root")
    others = F.array(F.first(member).over(ordered), F.lag(member).over(ordered))
    return (rows.select("node", "root", others.alias("others"))
            .select("node", F.explode(F.filter("others", lambda other: other["root"] != F.col("root"))).alias("other"))
            .select(*_ordered(F.col("node"), F.col("other.node"))).distinct())


def _likely(pairs: DataFrame, nodes: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The pairs (a, b) that their signatures do not rule out."""
    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                alive = _surviving(_matrix(batch["sa"]), _matrix(batch["sb"]), similarity, miss)
                yield batch.iloc[alive][["a", "b"]]

    signed = nodes.select("node", "signature")
    return (pairs.join(signed.toDF("a", "sa"), "a").join(signed.toDF("b", "sb"), "b")
            .mapInPandas(prune, "a binary, b binary"))


def _full_sets(wanted: DataFrame, docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """node, shingles: the whole sets of the wanted nodes, from one document of each."""
    @F.pandas_udf("binary")
    def full_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, width).tobytes() for text in texts])

    samples = wanted.distinct().join(nodes.select("node", "sample"), "node").select(
        "node", F.col("sample.doc_id").alias("id"), F.col("sample.key").alias("key"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), text_key().alias("key"), "text")
    same = samples["id"].eqNullSafe(texts["id"]) & (samples["key"] == texts["key"])
    return (samples.join(texts, same).select("node", full_set("text").alias("shingles"))
            .dropDuplicates(["node"]))


def _linked(own: np.ndarray, others: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the other non-empty sets reach the similarity with this one."""
    sizes = np.array([len(other) for other in others])
    values = np.concatenate(others)
    place = np.minimum(np.searchsorted(own, values), len(own) - 1)
    both = np.add.reduceat((own[place] == values).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * both >= round(similarity * 100) * (len(own) + sizes - both)


def _sets(column: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(shingles, np.uint64) for shingles in column]


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([bool(_linked(x, [y], similarity)[0])
                          for x, y in zip(_sets(left), _sets(right))], dtype=bool)

    return (pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
            .where(linked("sa", "sb")).select("a", "b"))


def _ordered(left: Column, right: Column) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _remaining(buckets: DataFrame, labels: DataFrame, nodes: DataFrame, sets: DataFrame,
               similarity: float, miss: float) -> DataFrame:
    """Links across components in buckets not yet compared in full.

    The full sets travel with the members, so that only links leave a task: the
    unlinked pairs of a crowd are far too many to write down.
    """
    # Up to three members, the links to the first and to the one before are all pairs.
    members = (buckets.where("members > 3").select("band", "value", "node")
               .join(labels, "node", "left").withColumn("root", F.coalesce("root", "node")))
    mixed = (members.groupBy("band", "value", "root").count().groupBy("band", "value")
             .agg(F.max_by("root", "count").alias("main"), F.sum("count").alias("members"),
                  F.count(F.lit(1)).alias("roots")).where("roots > 1"))
    # Members outside the largest component meet all members.
    rows = (members.join(mixed, ["band", "value"]).join(nodes.select("node", "signature"), "node")
            .join(sets, "node").withColumn("cells", F.ceil(F.col("members") / _CELL).cast("int"))
            .withColumn("cell", F.pmod(F.xxhash64("node"), F.col("cells")).cast("int")))
    every = F.sequence(F.lit(0), F.col("cells") - 1)
    columns = ["band", "value", "row", "column", "node", "root", "signature", "shingles"]
    right = rows.withColumn("row", F.explode(every)).withColumn("column", F.col("cell")).select(columns).toDF(*columns)
    left = (rows.where("root <> main").withColumn("column", F.explode(every))
            .withColumn("row", F.col("cell")).select(columns).toDF(*columns))

    def compare(few: pd.DataFrame, many: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(few) and len(many):
            signatures, roots = _matrix(many["signature"]), many["root"].to_numpy()
            names, others = many["node"].to_numpy(), _sets(many["shingles"])
            for node, root, own, shingles in zip(
                    few["node"], few["root"], _matrix(few["signature"]), _sets(few["shingles"])):
                other = np.flatnonzero(roots != root)
                near = other[_surviving(np.broadcast_to(own, (len(other), len(own))),
                                        signatures[other], similarity, miss)]
                if len(near):
                    near = near[_linked(shingles, [others[i] for i in near], similarity)]
                # One link to each other component connects as much as all of them.
                found += {roots[i]: (min(node, names[i]), max(node, names[i])) for i in near}.values()
        return pd.DataFrame(found, columns=["a", "b"])

    keys = ["band", "value", "row", "column"]
    return (left.groupBy(keys).cogroup(right.groupBy(keys))
            .applyInPandas(compare, "a binary, b binary").distinct())


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8,
                    miss: float = 1e-5) -> DataFrame:
    """One row per document: doc_id, key, n_shingles, component_id, kept."""
    small_batches(docs.sparkSession)
    signed = stored(_signed(docs, width), "signatures")
    nodes = stored(signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "key")).alias("sample"),
        F.first("signature").alias("signature")), "nodes")
    buckets = stored(_buckets(nodes), "buckets")
    sets = stored(_full_sets(buckets.select("node"), docs, nodes, width), "shingles")
    links, labels = None, None
    for first, end in _ROUNDS:
        pairs = _apart(buckets.where(F.col("band").between(first, end - 1)), labels)
        likely = stored(_likely(pairs, nodes, similarity, miss), "pairs")
        new = stored(_confirmed(likely, sets, similarity), "links")
        links = new if links is None else links.unionAll(new)
        labels = connected_components(links)
    more = stored(_remaining(buckets, labels, nodes, sets, similarity, miss), "links")
    if not more.isEmpty():
        labels = connected_components(links.unionAll(more))
    ids = nodes.select("node", "doc_id")
    least = labels.join(ids, "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_node = (ids.join(labels, "node", "left").join(least, "root", "left")
               .select("node", F.coalesce("component_id", "doc_id").alias("component_id")))
    found = signed.select("doc_id", "key", "n_shingles", "node").join(of_node, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "key", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents with one of each group of near duplicates, in their own columns."""
    dropped = (near_duplicates(docs, width, similarity).where("not kept")
               .select("doc_id", "key").distinct())
    rows = packed(docs, F.col("doc_id"), text_key().alias("key"))
    return rows.join(dropped, rows["doc_id"].eqNullSafe(dropped["doc_id"])
                     & (rows["key"] == dropped["key"]), "left_anti").select("doc.*")
