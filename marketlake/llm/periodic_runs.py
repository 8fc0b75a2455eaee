"""Periodic runs of words, found in tiles of their own scale and stitched together.

A run is a longest stretch of at least 12 words, and at least two periods, in which the
words one period apart are the same. Periods are searched by octave. For each octave a
document is cut into overlapping tiles whose length and distance grow with the period,
so that every octave costs about the same. A tile is solved by itself: Z-functions from
its boundaries, forwards and backwards, give for every period of the octave how far the
words agree with those one period later. These intervals are shuffled by document and
period, and stitched where they touch.

Only tiles where a few words recur at a distance of the octave are handed on; others
cannot hold a part of a run.

Defined results: NULL and empty texts and texts of under 12 words have no runs. Documents
are told apart by ``doc_id`` and text, so repeated rows each get the same result, and rows
without an id get theirs. Columns other than ``doc_id`` and ``text`` are not read. An empty
table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.common import small_batches, stored, text_key

SHORTEST = 12  # words of a run
_GRAMS = (3, 7)  # words compared to find out whether a tile can hold a part of a run
_TILE = 512  # least words between the first boundaries of two tiles
_HANDED_ON = 200_000  # words in one batch of tiles
_RUNS = "array<struct<start:long,length:long,period:long>>"


def _words(text: str | None) -> np.ndarray:
    """A number for each word, equal for equal words only."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    last_places = dict(zip(words, range(len(words))))
    return np.fromiter(map(last_places.__getitem__, words), np.int64, len(words))


def _octave(low: int) -> tuple[int, int]:
    """Where the octave from this period ends, and how many places surely agree in its runs."""
    return (SHORTEST // 2 + 1, SHORTEST - SHORTEST // 2) if low == 1 else (2 * low, low)


def _grams(words: np.ndarray) -> dict[int, np.ndarray]:
    """By length, odd hashes of all stretches of that many words, then zeros."""
    values, out = words.astype(np.uint64), {}
    hashes = np.zeros(len(words), np.uint64)
    for size in range(1, max(_GRAMS) + 1):
        last = len(words) - size + 1
        hashes = (hashes[:last] ^ values[size - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        if size in _GRAMS:
            out[size] = np.zeros(2 * len(words), np.uint64)
            out[size][:last] = hashes | np.uint64(1)
    return out


def _gram(agree: int) -> int:
    """The words compared first, few enough that every part of a run shows at some boundary."""
    return max(size for size in _GRAMS if size <= agree - agree // 2)


def _tiles(words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(least period, first word's number, boundaries in it, words) of tiles that may hold runs."""
    count, high = len(words), 1
    grams = _grams(words) if count >= SHORTEST else {}
    while count >= max(SHORTEST, 2 * high):
        low = high
        high, agree = _octave(low)
        step, size = agree // 2, _gram(agree)
        own = grams[size][:count - size + 1:step]
        later = np.lib.stride_tricks.sliding_window_view(
            grams[size][low:], min(high - low, count - low))[:count - size + 1:step]
        places = np.flatnonzero((later == own[:len(later), None]).any(axis=1)) * step
        size = max(_TILE, 4 * agree)
        for of_tile in np.split(places, np.flatnonzero(np.diff(places // size)) + 1) if len(places) else ():
            first = max(int(of_tile[0]) - step, 0)
            yield low, first, of_tile - first, words[first:of_tile[-1] + agree + high]


def _z_function(words: list[int]) -> dict[int, int]:
    """By place after the first, how many words from there on equal those from the beginning on.

    Places where not even one word does are left out.
    """
    out: dict[int, int] = {}
    count, left, right = len(words), 0, 0
    for place in [place for place, word in enumerate(words) if word == words[0]][1:]:
        same = min(right - place, out.get(place - left, 0)) if place < right else 0
        if place + same >= right:
            while place + same < count and words[same] == words[place + same]:
                same += 1
            left, right = place, place + same
        out[place] = same
    return out


def _around(boundary: int, low: int, words: list[int]) -> Iterator[tuple[int, int, int]]:
    """(period, start, end): places at the boundary equal to those one period later."""
    high, agree = _octave(low)
    before, size = min(boundary, agree // 2), _gram(agree)
    after = words[boundary:boundary + agree + high]
    ahead = _z_function(after)
    periods = [p for p, same in ahead.items() if low <= p < high and same >= size]
    if not periods:
        return
    # The least period of a prefix is the first place from which words agree to its end.
    places, ends = [], []
    for place, same in ahead.items():
        if not ends or place + same > ends[-1]:
            places.append(place)
            ends.append(place + same)
    # A stretch that repeats a shorter word sequence is found with that one's period.
    least = [places[bisect_left(ends, period)] for period in periods]
    periods = [p for p, shorter in zip(periods, least) if shorter == p or p % shorter]
    if periods:
        last = boundary + min(high, len(after))
        earlier = words[boundary - before:boundary][::-1]
        back = _z_function(earlier + [-1] + words[boundary - before:last][::-1]) if before else {}
        for period in periods:
            same_before = min(back.get(before + 1 + last - boundary - period, 0), before)
            yield period, boundary - same_before, boundary + min(ahead[period], agree)


def _intervals(low: int, first: int, boundaries: np.ndarray, words: np.ndarray) -> list[tuple[int, int, int]]:
    """(period, start, end) of the tile's intervals, in words of the document."""
    found: list[tuple[int, int, int]] = []
    latest: dict[int, tuple[int, int]] = {}
    window = words.tolist()
    for boundary in boundaries.tolist():
        for period, start, end in _around(boundary, low, window):
            known = latest.get(period)
            if known and start <= known[1]:
                start = known[0]
            elif known:
                found.append((period, first + known[0], first + known[1]))
            latest[period] = start, end
    return found + [(period, first + start, first + end) for period, (start, end) in latest.items()]


def _agreements(docs: DataFrame) -> DataFrame:
    """(id, key, period, start, end): what the tiles of all documents found."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, held, size = ["id", "key", "low", "first", "boundaries", "words"], [], 0
        for batch in batches:
            for name, key, text in zip(batch["id"], batch["key"], batch["text"]):
                for tile in _tiles(_words(text)):
                    held.append((name, key, *tile))
                    size += len(tile[-1])
                    if size > _HANDED_ON:
                        yield pd.DataFrame(held, columns=names)
                        held, size = [], 0
        yield pd.DataFrame(held, columns=names)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(name, key, *interval)
                     for name, key, *tile in batch.itertuples(index=False)
                     for interval in _intervals(*tile)]
            yield pd.DataFrame(found, columns=["id", "key", "period", "start", "end"])

    tiles = docs.mapInPandas(
        cut, "id string, key long, low long, first long, boundaries array<int>, words array<int>")
    return tiles.mapInPandas(solve, "id string, key long, period long, start long, end long")


def _stitched(agreements: DataFrame) -> DataFrame:
    """(id, key, runs): intervals that touch joined, those too short for a run dropped."""
    ordered = Window.partitionBy("id", "key", "period").orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    pieces = (agreements.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
              .withColumn("stretch", F.sum("apart").over(ordered)))
    whole = pieces.groupBy("id", "key", "period", "stretch").agg(
        F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    runs = whole.where(F.col("length") >= F.greatest(F.lit(SHORTEST), 2 * F.col("period")))
    by_start = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    return runs.groupBy("id", "key").agg(F.transform(by_start, lambda run: F.struct(
        run["start"], run["length"], run["period"])).cast(_RUNS).alias("runs"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, runs (start, length, period in words) and collapsed.

    ``runs`` is ordered by start, then period. ``collapsed`` holds the words, joined by
    one space, without those that a run repeats after its first period.
    """
    small_batches(docs.sparkSession)
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")
    rows = docs.select("doc_id", name, text_key().alias("key"), "text")

    @F.pandas_udf("boolean")
    def may_repeat(texts: pd.Series) -> pd.Series:
        return pd.Series([next(_tiles(_words(text)), None) is not None for text in texts], dtype=bool)

    @F.pandas_udf("string")
    def without_repeats(texts: pd.Series, runs: pd.Series) -> pd.Series:
        out = []
        for text, of_text in zip(texts, runs):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            dropped = np.zeros(len(words) + 1, np.int64)
            for run in of_text if of_text is not None else ():
                dropped[run["start"] + run["period"]] += 1
                dropped[run["start"] + run["length"]] -= 1
            kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
            out.append(b" ".join([words[i] for i in kept]).decode("utf-8", "surrogatepass"))
        return pd.Series(out, dtype=object)

    # Most documents repeat nothing, so their texts are never shuffled.
    repeating = stored(rows.where(may_repeat("text")), "repeating")
    runs = _stitched(_agreements(repeating.select("id", "key", "text")))
    found = repeating.join(runs, ["id", "key"], "left")
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return (rows.where(~may_repeat("text"))
            .select("doc_id", F.array().cast(_RUNS).alias("runs"), spaced.alias("collapsed"))
            .unionByName(found.select("doc_id", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"),
                                      without_repeats("text", "runs").alias("collapsed"))))
