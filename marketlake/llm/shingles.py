"""Word shingles as sorted 64-bit hashes, and their MinHash signatures.

Words are the runs between ASCII white space, with A-Z in lower case. A
document's set holds its distinct ``width``-word shingles; a shorter document
has its whole word sequence as its one shingle, and one without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MAX_WORDS = 200_000  # remembered word hashes per Python worker


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit shingle hashes of the whole text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for offset in range(width):
        out = _mix(out + hashes[offset:offset + count])
    return np.unique(out)


def permutations(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of ``count`` hash functions on 32-bit values."""
    rng = np.random.default_rng(seed)
    return (rng.integers(0, 2**31, count, np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, count, np.uint32))


def signature(shingles: np.ndarray, hashes: tuple[np.ndarray, np.ndarray],
              block: int = 4096) -> np.ndarray:
    """The least value of each hash function over a non-empty set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    multiply, add = hashes
    least = np.full(len(multiply), 2**32 - 1, np.uint32)
    for start in range(0, len(values), block):
        part = values[start:start + block]
        np.minimum(least, (multiply[:, None] * part + add[:, None]).min(axis=1), out=least)
    return least
