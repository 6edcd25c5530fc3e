"""Words of many texts as arrays: a 64-bit hash of each, and the bytes it stands for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
BASE = _U(0x9E3779B97F4A7C15)
_INVERSE, _STEP = _U(pow(int(BASE), -1, 1 << 64)), _U(0xD6E8FEB86659FD93)
#: A random value for each byte of a word.
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_SOLID = np.ones(256, dtype=bool)
_SOLID[[32, 9, 10, 11, 12, 13]] = False
_BYTES[~_SOLID] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> _U(32))) * _STEP
    x = (x ^ (x >> _U(29))) * BASE
    return x ^ (x >> _U(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``, modulo 2 to the 64."""
    steps = np.full(n + 1, base)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class HashedWords:
    """The words of several texts: ``hashes``, and of text ``i`` those from ``first[i]`` to ``last[i]``."""

    def __init__(self, texts: list[str | None]):
        data = [(t or "").encode() for t in texts]
        self._bytes = np.frombuffer(b"\n".join([b"", *data, b""]), dtype=np.uint8)
        solid = _SOLID[self._bytes]
        self._begin = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
        self._end = np.flatnonzero(solid[:-1] & ~solid[1:]) + 1
        total = np.cumsum(_BYTES[self._bytes] * powers(BASE, len(solid) - 1))
        self.hashes = mix((total[self._end - 1] - total[self._begin - 1]) * powers(_INVERSE, len(solid) - 1)[self._begin])
        self.last = np.searchsorted(self._begin, np.cumsum([len(d) + 1 for d in data]))
        self.first = np.concatenate([[0], self.last[:-1]]).astype(np.int64)

    def joined(self, kept: np.ndarray) -> list[str]:
        """Each text's words where ``kept`` is true, joined by one space."""
        marks = np.zeros(len(self._bytes) + 1, dtype=np.int8)
        marks[self._begin[kept]] = 1
        marks[self._end[kept] + 1] -= 1
        chosen = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
        # The byte after a word is a separator.
        letters = np.where(_SOLID[self._bytes], self._bytes, 32).astype(np.uint8)[chosen].tobytes()
        sizes = np.concatenate([[0], np.cumsum(np.where(kept, self._end - self._begin + 1, 0))])
        return [letters[a : max(a, b - 1)].decode() for a, b in zip(sizes[self.first], sizes[self.last])]


def text_parts(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """A batch cut between rows into parts with at most ``most_bytes`` of text, or one longer text."""
    begin = size = 0
    for row, length in enumerate(pc.binary_length(batch[column]).to_pylist()):
        if size and size + (length or 0) > most_bytes:
            yield batch.slice(begin, row - begin)
            begin, size = row, 0
        size += length or 0
    if begin < batch.num_rows:
        yield batch.slice(begin)
