"""Exact and near duplicates against all-pairs comparisons."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlake.llm import near_dedup
from marketlake.llm.components import connected_components
from marketlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from marketlake.llm.near_dedup import drop_near_duplicates, least_matches, near_duplicates
from tests.llm import brute

SCHEMA = "doc_id long, text string, key string, rank int, content string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA)


TEXTS = [(1, "a b  c"), (2, "abc"), (3, "a\tb\r\nc "), (4, None), (5, ""), (6, " \n"), (7, "A b c"),
         (8, "a\xa0b c"), (9, "x" * 200_000), (9, "x" * 200_000), (None, "abc"), (-3, "a b  c"),
         (12, "héé 🙂"), (11, "héé\x0b🙂")]


def expected_exact(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[brute.WHITE.sub("", text or "")].append((i, text or ""))
    out = []
    for content, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        out += [(i, keep, len(members), i == keep, brute.sha(content)) for i, _ in members]
    return sorted(out, key=str)


def test_exact_duplicates_match_plain_grouping(spark, data_dir):
    got = exact_duplicates(frame(spark, TEXTS).repartition(4)).collect()
    assert sorted(map(tuple, got), key=str) == expected_exact(TEXTS)
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text")
    got = exact_duplicates(docs).collect()
    assert sorted(map(tuple, got), key=str) == expected_exact([tuple(r) for r in docs.collect()])


def test_one_row_of_each_text_stays(spark):
    kept = drop_exact_duplicates(frame(spark, TEXTS))
    assert kept.columns == ["doc_id", "text", "key", "rank", "content"]
    assert sorted(r.doc_id for r in kept.collect()) == [3, 6, 7, 8, 9, 11]
    assert drop_exact_duplicates(frame(spark, [])).count() == 0


def test_least_matches_grows_with_the_evidence():
    values = [least_matches(0.8, 1e-5, n) / n for n in (25, 50, 100)]
    assert values == sorted(values) and values[-1] < 0.8


def near_rows(seed=5):
    """Texts with copies, chains of edits and unrelated ones, made up of numbered words."""
    rng, rows = random.Random(seed), []
    for base in range(12):
        words = [f"w{base}x{rng.randrange(300)}" for _ in range(rng.choice([3, 12, 80, 200]))]
        for _ in range(rng.choice([1, 2, 9])):
            rows.append((len(rows) * 7 % 1000, " ".join(words)))
            words = list(words)
            for _ in range(max(1, len(words) // 25)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
    return rows + [(2001, None), (2002, " \n"), (2003, "One"), (2004, "one"), (2005, "one two"),
                   (2006, "ONE\ttwo"), (2007, "É a"), (2008, "é a")]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(spark, width):
    rows = near_rows()
    sets = {i: brute.shingles(text, width) for i, text in rows}
    root = brute.components(list(sets), lambda a, b: bool(sets[a] and sets[b]) and 100 * len(
        sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates(frame(spark, rows), width).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert sorted(r.doc_id for r in drop_near_duplicates(frame(spark, rows), width).collect()) == \
        sorted(i for i in sets if root[i] == i)


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    """One text with many small edits: most pairs of edits are just too different."""
    monkeypatch.setattr(near_dedup, "_CELL", 7)
    rng, words, rows = random.Random(1), [f"w{n}" for n in range(60)], []
    for i in range(60):
        own = list(words)
        for place in rng.sample(range(60), rng.choice([1, 3, 6])):
            own[place] = f"e{i}x{place}"
        rows.append((i, " ".join(own)))
    sets = {i: brute.shingles(text, 2) for i, text in rows}
    root = brute.components(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, rows), 2).collect()}
    assert got == root


def test_odd_documents_and_empty_tables(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    found = near_duplicates(docs)
    assert found.count() == docs.count()
    assert near_duplicates(frame(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select("id", F.col("id") + 1).unionAll(spark.sql("select 900L, 800L"))
    links = links.toDF("a", "b").select(F.md5(F.col("a").cast("string")).alias("a"),
                                        F.md5(F.col("b").cast("string")).alias("b"))
    roots = connected_components(links).collect()
    groups = defaultdict(set)
    for row in roots:
        groups[row.root].add(row.node)
    assert sorted(map(len, groups.values())) == [2, 201]
