"""Byte-level BPE through a sentencepiece model built from a rank file.

The ranks become a sentencepiece BPE model without training: every token is a
piece written with one printable character per byte, scored by its negative
rank, and the text is not normalised. Each match of the split pattern is encoded
by itself; ids are decoded by looking their bytes up.

A NULL text counts as empty and has no ids. Lone surrogates cannot occur in a
Spark string. The vocabulary is read once, where the job is planned.
"""

from __future__ import annotations

import base64
import os
import struct
from codecs import charmap_decode
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import small_batches

# How the rank files split a text before any merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 200_000  # encoded pre-tokens kept per Python worker
_TOGETHER = 1 << 20  # characters encoded together, about
_LONGEST = 64  # characters of a pre-token that is worth remembering

# One printable character for each byte, none of them white space.
_CHARACTERS = "".join(chr(byte if 33 <= byte <= 126 else 256 + byte) for byte in range(256))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _varint(number: int) -> bytes:
    out = b""
    while number > 127:
        out, number = out + bytes([number & 127 | 128]), number >> 7
    return out + bytes([number])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or a byte string."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model in which a token's id is its rank."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without a gap")
    pieces = [_field(1, charmap_decode(token, "strict", _CHARACTERS)[0].encode()) + _field(2, float(-rank))
              + _field(3, 1) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    # Trainer: BPE, no sentence marks. Normaliser: identity, white space as it is.
    absent = (1 << 64) - 1
    trainer = (_field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
               + b"".join(_field(number, absent) for number in (41, 42, 43)))
    normaliser = _field(1, b"identity") + b"".join(_field(number, 0) for number in (3, 4, 5))
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normaliser)


class ByteBPE:
    """Encodes and decodes with one rank file; cheap to send to executors."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.model, self.pattern = piece_model(ranks), pattern
        self.tokens = sorted(ranks, key=ranks.get)

    @classmethod
    def from_file(cls, path: str | None = None) -> ByteBPE:
        """The rank file at ``path``; by default the multilingual one in TOKENIZER_DIR."""
        return cls(read_ranks(path or os.path.join(
            os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))

    def __getstate__(self) -> dict:
        return {name: self.__dict__[name] for name in ("model", "pattern", "tokens")}

    @cached_property
    def _pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _split(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _known(self) -> dict[str, list[int]]:
        return {}

    @cached_property
    def _whole(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    def _encode_new(self, parts: list[str]) -> dict[str, list[int]]:
        """Ids of distinct pre-tokens; one that is a token as a whole stays whole."""
        data = [part.encode("utf-8", "surrogatepass") for part in parts]
        out = {part: [self._whole[word]] for part, word in zip(parts, data) if word in self._whole}
        rest = [(part, charmap_decode(word, "strict", _CHARACTERS)[0])
                for part, word in zip(parts, data) if part not in out]
        if rest:
            ids = self._pieces.encode([written for _, written in rest], num_threads=1)
            out.update(zip((part for part, _ in rest), ids))
        return out

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of some whole texts; what is new in them is encoded in one call."""
        split = [self._split.findall(text) for text in texts]
        known = self._known
        new = set().union(*split).difference(known)
        if len(known) + len(new) > _REMEMBERED:
            known.clear()
            new = set().union(*split)
        known.update(self._encode_new(list(new)))
        out = [np.fromiter(chain.from_iterable(map(known.__getitem__, parts)), np.int32)
               for parts in split]
        for part in new:
            if len(part) > _LONGEST:
                del known[part]
        return out

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        return self.encode_all([text])[0].tolist()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, bpe: ByteBPE) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole text."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts, out, start, size = texts.fillna("").tolist(), [], 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size > _TOGETHER or end == len(texts):
                    out += shared.value.encode_all(texts[start:end])
                    start, size = end, 0
            yield pd.Series(out, dtype=object)

    return docs.withColumn("ids", encode("text"))


def decode_ids(encoded: DataFrame, bpe: ByteBPE) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``ids`` stand for."""
    small_batches(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(bpe)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([shared.value.decode(ids.tolist()) for ids in rows], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))
