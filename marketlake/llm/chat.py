"""Conversations as training texts: windows of whole turns within a token budget.

The running sum of turn tokens decides where a window ends, always between
turns; a turn longer than the budget has a window to itself. Every later window
begins with the conversation's first system turn, however long, and as many of the
last turns as fit into ``history`` tokens and leave room for the next turn. Only assistant texts are learned from, and a repeated one
is masked, so each counts once.

A turn is written as ``<turn:role>``, a line feed, its text, ``</turn>`` and a
line feed. In roles and texts a backslash becomes two and ``<`` becomes ``\\l``, in roles
also ``>`` becomes ``\\g``, so no text can look like a mark, and reading back is exact.

Defined results: NULL roles and texts count as empty; turns are ordered by
``turn``, NULL first, then by role and text; rows with a NULL ``conv_id`` are one
conversation. Rows pass as a stream, so a conversation of any length fits into
memory; only one window and one turn are held.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPED = re.compile(r"\\(.)")
_GREATER = "\\g"
_WINDOW = ("conv_id long, window int, text string, new_from int, "
           "loss array<struct<start:int,end:int>>")


def escape(text: str) -> str:
    """The text without any ``<``, reversibly."""
    return text.replace("\\", "\\\\").replace("<", "\\l")


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return _ESCAPED.sub(lambda found: {"l": "<", "g": ">"}.get(found[1], found[1]), text)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn written in a window."""
    for turn in text.split("</turn>\n")[:-1]:
        role, _, words = turn.removeprefix("<turn:").partition(">\n")
        yield unescape(role), unescape(words)


class _Conversation:
    """Builds the windows of one conversation, turn by turn."""

    def __init__(self, conv_id: int | None, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system, self.recent, self.number = None, deque(), 0
        self.parts, self.loss, self.length, self.tokens, self.repeated = [], [], 0, 0, 0

    def _write(self, turn: tuple[str, str, int], learned: bool) -> None:
        role, text, tokens = turn
        head = f"<turn:{escape(role).replace('>', _GREATER)}>\n"
        body = escape(text)
        if learned and role == "assistant":
            start = self.length + len(head)
            self.loss.append({"start": start, "end": start + len(body)})
        self.parts.append(f"{head}{body}</turn>\n")
        self.length += len(self.parts[-1])
        self.tokens += tokens

    def window(self, coming: int = 0) -> tuple:
        """The finished window; the next one starts with what it repeats, before ``coming`` tokens."""
        done = (self.conv_id, self.number, "".join(self.parts), self.repeated, self.loss)
        self.number, self.parts, self.loss, self.length, self.tokens = self.number + 1, [], [], 0, 0
        if self.system:
            self._write(self.system, False)
        self._forget(min(self.history, self.budget - self.tokens - coming))
        for turn in self.recent:
            self._write(turn, False)
        self.repeated = self.length
        return done

    def _forget(self, room: int) -> None:
        """Keeps as many of the last turns as fit into ``room`` tokens."""
        while self.recent and sum(t[2] for t in self.recent) > room:
            self.recent.popleft()

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        """Takes the next turn; yields a window if the turn does not fit into it."""
        turn = (role, text, tokens)
        if self.length > self.repeated and self.tokens + tokens > self.budget:
            yield self.window(tokens)
        self._write(turn, True)
        if role == "system" and self.system is None:
            self.system = turn
        else:
            self.recent.append(turn)
            self._forget(self.history)


def format_conversations(turns: DataFrame, count_tokens: Callable[[str], int], budget: int = 2048,
                         history: int = 256) -> DataFrame:
    """One row per window: conv_id, window, text, new_from, loss.

    ``new_from`` is where the repeated part ends and ``loss`` lists the learned
    spans, all in characters of ``text``. The windows of a conversation follow one
    another in one partition.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, done, size = None, [], 0
        for batch in batches:
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if current is None or current.conv_id != conv_id:
                    done += [current.window()] if current else []
                    current = _Conversation(conv_id, budget, history)
                done += current.add(role, text, count_tokens(text))
                size = len(done) and size + len(text)
                if size > 1 << 22:
                    yield _windows(done)
                    done, size = [], 0
        done += [current.window()] if current else []
        yield _windows(done)

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(build, _WINDOW))


def _windows(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["conv_id", "window", "text", "new_from", "loss"])
    return out.astype({"conv_id": "Int64"})


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of each conversation, read from its windows in their order.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed per
    turn), loss_chars, loss_sha256 and formatted_chars.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.window == 0:
                    done += [state] if state else []
                    conv_id = None if pd.isna(row.conv_id) else int(row.conv_id)
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row.text[row.new_from:]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for span in row.loss:
                    learned = unescape(row.text[span["start"]:span["end"]])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(row.text)
            yield digests(done)
        yield digests([state] if state else [])

    def digests(states: list[list]) -> pd.DataFrame:
        rows = [(i, n, turns.hexdigest(), chars, loss.hexdigest(), size)
                for i, n, turns, chars, loss, size in states]
        return pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})

    return windows.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, "
                                     "loss_chars long, loss_sha256 string, formatted_chars long")
