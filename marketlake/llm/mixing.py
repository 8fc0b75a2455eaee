"""Interleaving sources at target weights by Pfair scheduling.

A source's documents are cut into half blocks. Half block k of a source with weight w
may run from slot floor(k / w) and must run before slot ceil((k + 1) / w); the released
one with the earliest deadline is served. This is done twice. A bounded number of long
frames first share out how many half blocks each source has in them; then each frame
orders its own, in any task. Either step leaves a source less than half a block off, so
it stays within less than one block of its target share after every slot, however long
the mix.

Every document appears at least once. The mix ends when the source that is
slowest to run through has appeared whole; sources that finish sooner start
again, with a higher ``epoch``. The documents are read more than once, so store them first
if reading them again could give other rows. Defined results: a NULL source is a source of its
own, repeated rows are separate documents, an empty table gives an empty mix.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.common import own_columns, packed, stored, text_key

FRAME, FRAMES = 4096, 1000  # least slots of a frame, most frames of a mix
_CHUNK = 4096  # documents of a source numbered by one task, about


def shares(weights: list) -> list[int]:
    """Whole numbers in exactly the proportion of the weights."""
    exact = [Fraction(weight) for weight in weights]
    common = lcm(*(weight.denominator for weight in exact))
    return [int(weight * common) for weight in exact]


def frames(whole: list[int], end: int, length: int) -> Iterator[tuple[int, list[int], list[int]]]:
    """First slot of each frame, half blocks of each source before it and within it."""
    cycle, before = sum(whole), [0] * len(whole)
    for start in range(0, end, length):
        stop = min(start + length, end)
        after = [max(done, share * stop // cycle) for done, share in zip(before, whole)]
        # A half block whose time spans the end of the frame may run in it; the most urgent ones do.
        spanning = [(-(-(done + 1) * cycle // share), source)
                    for source, (done, share) in enumerate(zip(after, whole)) if done * cycle < share * stop]
        for _, source in heapq.nsmallest(stop - sum(after), spanning):
            after[source] += 1
        yield start, before, [late - early for late, early in zip(after, before)]
        before = after


def schedule(start: int, before: list[int], due: list[int]) -> Iterator[tuple[int, int, int]]:
    """Source, number within the source and slot of each half block of one frame."""
    length = sum(due)
    waiting = [(0, -(-length // count), source, 0) for source, count in enumerate(due) if count]
    heapq.heapify(waiting)
    ready = []
    for slot in range(length):
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, source, number = heapq.heappop(ready)
        yield source, before[source] + number, start + slot
        number += 1
        if number < due[source]:
            heapq.heappush(waiting, (number * length // due[source],
                                     -(-(number + 1) * length // due[source]), source, number))


def _slots(spark: SparkSession, names: list[str], plan: list[tuple]) -> DataFrame:
    """``source``, ``half`` and ``slot`` of the whole mix, each frame scheduled in a task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, before, due in zip(batch["start"].tolist(), batch["before"], batch["due"]):
                halves = schedule(start, before.tolist(), due.tolist())
                while rows := list(islice(halves, 100_000)):
                    yield pd.DataFrame([(names[source], half, slot) for source, half, slot in rows],
                                       columns=["source", "half", "slot"])

    return (spark.createDataFrame(plan, "start long, before array<long>, due array<long>")
            .mapInPandas(run, "source string, half long, slot long"))


def _keyed(docs: DataFrame, by: str) -> DataFrame:
    """``doc`` (the whole row), its ``source``, and hashes that only equal rows share: ``order`` and ``same``."""
    whole = F.xxhash64(*[docs[name] for name, kind in docs.dtypes if "map<" not in kind])
    same = F.xxhash64(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    return packed(docs, F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit("")).alias("source"),
                  F.xxhash64("doc_id", text_key()).alias("order"), whole.alias("whole"), same.alias("same"))


def _numbered(rows: DataFrame, total: int) -> DataFrame:
    """Adds ``n``, the number of a document within its source, in hash order."""
    chunks = total // _CHUNK + 1
    rows = rows.withColumn("chunk", F.pmod("order", F.lit(chunks)))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "chunk").count().select(
        "source", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    # Rows that tie are equal, so a lost task numbers them as before when it runs again.
    within = Window.partitionBy("source", "chunk").orderBy("order", "whole", "same")
    return (rows.withColumn("n", F.row_number().over(within) - 1)
            .join(starts, ["source", "chunk"])
            .withColumn("n", F.col("n") + F.col("start")))


def _placed(docs: DataFrame, weights: dict | None, by: str, temperature: float, block: int) -> DataFrame:
    """``doc`` (the whole row), ``position`` and ``epoch``.

    Places are dealt out by the hashes of the rows alone; the texts are moved once, to meet them.
    """
    sizes = {row[0]: row["count"] for row in docs.groupBy(by).count().collect()}
    if not sizes:
        return packed(docs, F.lit(0).cast("long").alias("position"), F.lit(0).cast("long").alias("epoch"))
    half = max(1, block // 2)
    whole = shares([weights[s] if weights else n**temperature for s, n in sizes.items()])
    end = max(-(-(-(-n // half) * sum(whole)) // share) for n, share in zip(sizes.values(), whole))
    plan = list(frames(whole, end, max(FRAME, -(-end // FRAMES))))
    halves = [early + due for early, due in zip(*plan[-1][1:])]
    names = ["" if source is None else f"={source}" for source in sizes]
    spark = docs.sparkSession
    # One row per source, as the driver has them already.
    totals = F.broadcast(spark.createDataFrame(
        [(name, n, count * half) for name, n, count in zip(names, sizes.values(), halves)],
        "source string, size long, rows long"))
    row = F.col("epoch") * F.col("size") + F.col("n")
    last = F.floor((F.col("rows") - 1 - F.col("n")) / F.col("size"))
    # Written first, so that Spark knows its size and sends it to every task only if it is small.
    slots = stored(_slots(spark, names, plan), "slots")
    rows = _keyed(docs, by)
    placed = (_numbered(rows.drop("doc"), sum(sizes.values())).join(totals, "source")
              .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), last)))
              .withColumn("row", row).withColumn("half", F.floor(F.col("row") / half))
              .join(slots, ["source", "half"])
              .withColumn("position", F.col("slot") * half + F.col("row") % half)
              .select("order", "same", "position", "epoch"))
    # Equal rows are told apart by their places only, so one of them serves for all.
    return (rows.select("doc", "order", "same").dropDuplicates(["order", "same"])
            .join(placed, ["order", "same"]).select("doc", "position", "epoch"))


def mix_sources(docs: DataFrame, weights: dict | None = None, by: str = "source",
                temperature: float = 0.7, block: int = 16) -> DataFrame:
    """``docs`` with ``position`` (0, 1, 2 ... in mixed order) and ``epoch``.

    ``weights`` maps every source to a positive number; without it a source
    weighs its number of documents to the power ``temperature``. ``block`` is the
    number of documents that a source may be off its share; a block of one cannot
    be halved and allows two. Columns of ``docs`` with one of the new names are
    replaced.
    """
    return _placed(docs, weights, by, temperature, block).select(
        *own_columns(docs, "position", "epoch"), "position", "epoch")


def in_mixed_order(docs: DataFrame, weights: dict | None = None, by: str = "source",
                   temperature: float = 0.7, block: int = 16) -> DataFrame:
    """The mixed documents in their own columns, files and rows in mixed order."""
    return (_placed(docs, weights, by, temperature, block).repartitionByRange("position")
            .sortWithinPartitions("position").select("doc.*"))
