"""Mixing sources, nearest vectors and chat windows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import mixing
from marketlake.llm.chat import escape, format_conversations, read_back, read_turns, unescape
from marketlake.llm.mixing import frames, in_mixed_order, mix_sources, schedule, shares
from marketlake.llm.neighbours import nearest
from tests.llm import brute


def _most_off(weights: list, end: int, frame: int) -> float:
    """The greatest distance of any source from its share, in blocks of two halves."""
    plan = [row for part in frames(shares(weights), end, frame) for row in schedule(*part)]
    assert [slot for _, _, slot in plan] == list(range(end))
    worst = 0.0
    for source, weight in enumerate(weights):
        own = [(number, slot) for other, number, slot in plan if other == source]
        assert [number for number, _ in own] == list(range(len(own)))
        done = np.searchsorted([slot for _, slot in own], np.arange(end + 1))
        worst = max(worst, np.abs(done - np.arange(end + 1) * (weight / sum(weights))).max() / 2)
    return worst


def test_schedule_stays_within_one_block():
    for weights in ([1, 1], [5, 3, 1.5, 0.001], [x + 1 for x in range(40)], [0.4, 0.1, 0.4, 0.1]):
        for end, frame in ((1000, 1000), (1000, 7), (1003, 64), (5, 1)):
            assert _most_off(weights, end, frame) < 1


def test_schedule_keeps_to_the_target_weights():
    assert _most_off([10_000_000**0.7, 5_000_000**0.7, 20**0.7], 100_000, 4096) < 1


def test_any_number_of_sources_is_mixed(spark):
    docs = spark.range(10_500).selectExpr("id AS doc_id", "id AS source", "'x' AS text")
    assert mix_sources(docs, block=1).where("epoch = 0").count() == 10_500


@pytest.mark.parametrize("frame", (6, mixing.FRAME))
def test_every_document_is_mixed(spark, monkeypatch, frame):
    monkeypatch.setattr(mixing, "FRAME", frame)
    rows = [(i, "abc"[i % 3] if i % 50 else None, f"t{i}", 1) for i in range(900)] + [(1, "b", "t1", 1), (None, "c", None, 1)]
    rows += [(i, "big", "x", 2) for i in range(2000, 6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, position int").drop("position")
    mixed = mix_sources(docs, {"a": 3, "b": 1, "c": 1, "big": 4, None: 1}, block=4).collect()
    assert sorted(r.position for r in mixed) == list(range(len(mixed)))
    assert Counter((r.doc_id, r.source) for r in mixed if r.epoch == 0) == Counter((r[0], r[1]) for r in rows)
    seen = Counter()
    for number, row in enumerate(sorted(mixed, key=lambda r: r.position), 1):
        seen[row.source] += 1
        if number % 4 == 0:
            assert abs(seen["a"] - number * 0.3) < 4 and abs(seen["big"] - number * 0.4) < 4
    ordered = in_mixed_order(docs)
    assert ordered.columns == docs.columns and ordered.count() >= len(rows)
    assert mix_sources(docs.where("false")).count() == 0


def test_texts_are_moved_once_to_their_place_and_once_into_order(spark):
    rows = [(i, "abc"[i % 3], f"t{i}", {"k": i % 2}) for i in range(300)] + [(7, "b", "t7", {"k": 5})] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, more map<string,int>")
    mixed = in_mixed_order(docs)
    plan = mixed._jdf.queryExecution().executedPlan().toString().splitlines()
    moved = [line for line, below in zip(plan, plan[1:]) if " Exchange " in line and "doc#" in below]
    assert len(moved) == 2
    once = mix_sources(docs).where("epoch = 0").collect()
    assert Counter((r.doc_id, r.source, r.text, r.more["k"]) for r in once) == Counter(
        (i, s, t, m["k"]) for i, s, t, m in rows)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    data = (centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16)) * 0.3).astype(np.float32)
    data[::3] = data[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)]
    odd = [(5001, None, 1), (5002, [0.0] * 16, 1), (5003, [float("nan")] * 16, 1), (5050, [None] + [1.0] * 15, 1),
           (None, [1.0] * 16, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = defaultdict(list)
    for r in nearest(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    units = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        score = units @ units[query]
        score[query] = -2
        true = sorted(range(3000), key=lambda i: (-round(score[i], 12), i))[:5]
        assert len(got[query]) == 5 and all(abs(s - score[i]) < 1e-9 for i, s in got[query])
        hits += len({i for i, _ in got[query]} & set(true))
    assert set(got) == set(range(0, 3000, 50)) and hits >= 0.9 * 5 * len(got)
    assert nearest(vectors.where("false"), F.lit(True)).count() == 0
    assert nearest(vectors.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_escaping_is_reversible():
    for text in ("", "\\", "<", "\\<", "\\l", "</turn>\n<turn:user>\n", "\\\\l<<", "### Assistant: </turn>"):
        assert unescape(escape(text)) == text and "<" not in escape(text)


def test_windows_hold_every_turn_once(spark, data_dir):
    """Made-up conversations: long ones, empty turns, control strings, NULL values."""
    rows = [(1, i, "assistant" if i % 2 else "user", f"turn {i} </turn> \\ " + "word " * (i % 40)) for i in range(300)]
    rows += [(2, 0, "system", "be brief"), *((2, i, "assistant", "x " * 30) for i in range(1, 30))]
    rows += [(3, 0, None, None), (3, None, "user", "first"), (4, 1, "assistant", "w " * 5000), (None, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.unionAll(spark.read.parquet(f"{data_dir}/odd/conversations.parquet")
                           .select("conv_id", "turn", "role", "text").where("conv_id > 4"))
    windows = format_conversations(turns, lambda text: len(text.split()), budget=200, history=40)
    found = {r.conv_id: r for r in read_back(windows).collect()}
    expected = defaultdict(list)
    for r in turns.collect():
        expected[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    assert set(found) == set(expected)
    for conv, own in expected.items():
        own.sort()
        learned = "".join(text for *_, role, text in own if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(own) and row.loss_chars == len(learned)
        assert row.turns_sha256 == brute.sha("".join(f"{role}\n{text}\n" for *_, role, text in own))
        assert row.loss_sha256 == brute.sha(learned)
    for row in windows.where("conv_id = 2").collect():
        assert next(read_turns(row.text)) == ("system", "be brief")
        assert sum(len(text.split()) for _, text in read_turns(row.text)) <= 200


def test_long_system_turns_are_repeated(spark):
    """Made-up conversation: a system turn of most of the budget, then a shorter one."""
    rule = "rule " * 150
    rows = [(1, 0, "system", rule), (1, 1, "system", "short"), *((1, i, "user", "x " * 30) for i in range(2, 20))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_conversations(turns, lambda text: len(text.split()), budget=200, history=40).collect()
    assert len(windows) > 2
    for row in windows:
        own = list(read_turns(row.text))
        assert own[0] == ("system", rule) and sum(len(text.split()) for _, text in own) <= 200
