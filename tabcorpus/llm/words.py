"""Words of many texts at once, as NumPy arrays.

The Python operators receive texts as Arrow batches.  Arrow keeps the UTF-8 bytes
of a batch in one buffer, so words are found and hashed with whole-array
operations instead of a Python loop over words.  A word is a maximal run of bytes
that a 256-entry table marks; a document boundary always ends a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1_000_000

#: Digits, ASCII letters and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

#: Everything but space and the control characters from tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_rng = np.random.default_rng(7)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
#: Words of more bytes are hashed one by one.
LONG_WORD = 64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Words:
    """Words of a run of texts: byte ranges in ``data`` and the text of each word.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``begin[i]:begin[i + 1]``
    are its bytes.
    """

    data: np.ndarray
    begin: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``longest`` bytes; letter case is ignored.

        Words are hashed side by side, the longest first, so that those with an ``i``-th byte
        stand in front.  Memory goes with the number of words, not with the text.
        """
        size = self.end - self.start
        if longest is not None:
            size = np.minimum(size, longest)
        order = np.argsort(-np.minimum(size, LONG_WORD + 1), kind="stable")
        start, size = self.start[order], size[order]
        h = np.full(len(order), _BASE, np.uint64)
        many = int(np.searchsorted(-size, -LONG_WORD))
        for i in range(many):
            word = self.data[start[i]:start[i] + size[i]].tobytes().lower()
            h[i] = xxhash.xxh64_intdigest(word)
        for i in range(int(size[many]) if many < len(size) else 0):
            some = slice(many, int(np.searchsorted(-size, -i)))
            h[some] = h[some] * np.uint64(_BASE) + _BYTE[self.data[start[some] + i]]
        out = np.empty_like(h)
        out[order] = mix(h)
        return out

    def text(self, i: int, j: int) -> str:
        """The words from ``i`` to ``j``, in lower case, joined by single spaces."""
        raw = self.data
        return b" ".join(raw[a:b].tobytes() for a, b in
                         zip(self.start[i:j], self.end[i:j], strict=True)).lower().decode()


def words_of(texts: pa.Array, keep: np.ndarray = LETTERS) -> Words:
    """Split texts into words; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    begin = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[begin[0]:begin[-1]] if raw is not None else np.zeros(0, np.uint8)
    begin = begin - begin[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = keep[data]
    opens = inside[1:] & ~inside[:-1]
    shuts = ~inside[1:] & inside[:-1]
    opens[begin] = inside[begin + 1]
    shuts[begin] = inside[begin]
    start, end = np.flatnonzero(opens), np.flatnonzero(shuts)
    return Words(data, begin, start, end, np.searchsorted(start, begin))


def pieces(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each piece hold about ``limit`` bytes; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0))
    at = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), batch.num_rows]
    for i, j in zip(cuts, cuts[1:], strict=False):
        if j > i:
            yield batch.slice(i, j - i)


def gram_hashes(h: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive values; the result is ``k - 1`` shorter.

    Runs of doubling lengths are joined, so the passes grow with the logarithm of ``k``.
    """
    if len(h) < k:
        return np.zeros(0, np.uint64)
    size = len(h) - k + 1
    total, done, part, length, base = np.zeros(size, np.uint64), 0, h, 1, _BASE ^ 0x5A5A5A5A0
    while True:
        if k & length:
            total = total * np.uint64(base) + part[done:done + size]
            done += length
        if done == k:
            return mix(total)
        part = part[:-length] * np.uint64(base) + part[length:]
        length, base = 2 * length, base * base % 2**64


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of each window of ``width`` values, in logarithmically many passes."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the minimum of some window of ``width`` values; ties all count."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    low = sliding(values, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, values.dtype), low, np.zeros(width - 1, values.dtype)])
    return np.flatnonzero(sliding(padded, width, np.maximum) == values)
