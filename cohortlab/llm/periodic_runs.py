"""Periodic runs of words, found through minimizers at several scales.

Inside a run of period q, what stands in a window stands q words later again,
and so does the smallest hash of the window.  For periods from P to 2P, windows
of about P / 4 words are taken all over the text; equal minima P to 2P words
apart are seeds, which are extended as far as the words stay equal.  One window
in P / 2 words is enough to seed every run, so the seeds of a scale never
outnumber the words four times, however repetitive a text is.  Periods too short
for windows are found by comparing the text with itself at each lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.hashed_words import BASE, HashedWords, mix, powers, text_parts

#: Periods below this are found by direct comparison; windows hold runs of GRAM words.
SHORT, GRAM = 32, 8
#: Text handled at once and seeds extended at once, which bound a task's memory.
BYTES_AT_ONCE, SEEDS_AT_ONCE = 2_000_000, 500_000


def _short_runs(words: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """``begin, end, period`` of stretches with a period below ``SHORT``, at least twice as long as it."""
    for lag in range(1, min(SHORT, len(words))):
        same = np.flatnonzero(words[lag:] == words[:-lag])
        if len(same):
            cuts = np.flatnonzero(np.diff(same) > 1)
            begin, end = same[np.concatenate([[0], cuts + 1])], same[np.append(cuts, len(same) - 1)] + 1
            long = end - begin >= max(least - lag, lag)
            yield np.stack([begin[long], end[long] + lag, np.full(long.sum(), lag)])


class _Extension:
    """Compares stretches of words at any two places in constant time."""

    def __init__(self, words: np.ndarray):
        self.power = powers(BASE, len(words))
        self.total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * self.power[:-1])])

    def _equal(self, a: np.ndarray, lag: np.ndarray, size: int) -> np.ndarray:
        b = a + lag
        inside = (a >= 0) & (b + size < len(self.total))
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        size = np.where(inside, size, 0)
        return inside & ((self.total[a + size] - self.total[a]) * self.power[lag] == self.total[b + size] - self.total[b])

    def __call__(self, at: np.ndarray, lag: np.ndarray) -> np.ndarray:
        """``begin, end, period`` of the longest stretch around ``at`` that repeats after ``lag`` words."""
        begin, end = at.copy(), at.copy()
        for size in 1 << np.arange(len(self.total).bit_length())[::-1]:
            end += np.where(self._equal(end, lag, size), size, 0)
            begin -= np.where(self._equal(begin - size, lag, size), size, 0)
        return np.stack([begin, end + lag, lag])


def _seeds(grams: np.ndarray, minima: np.ndarray, scale: int, tight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags of equal minima ``scale`` to twice ``scale`` words apart."""
    chosen = minima[np.concatenate([[True], minima[1:] != minima[:-1]])]
    by_gram = np.argsort(grams[chosen], kind="stable")
    placed, gram = chosen[by_gram], grams[chosen][by_gram]
    width = len(grams) + 2 * scale + 1
    key = np.cumsum(np.concatenate([[0], gram[1:] != gram[:-1]])) * width + placed
    row = np.empty(len(chosen), dtype=np.int64)
    row[by_gram] = np.arange(len(chosen))

    source = np.unique(minima[:: scale // 2])
    nearest = source + scale
    if tight.shape[1]:
        # Equal words inside a run of very short period only lead to multiples of that period.
        own = np.searchsorted(tight[0], source, side="right") - 1
        end = np.where(own >= 0, tight[1][own], 0)
        nearest = np.where(source + GRAM <= end, np.maximum(nearest, end - GRAM + 1), nearest)
    own_key = key[row[np.searchsorted(chosen, source)]] - source
    low = np.searchsorted(key, own_key + nearest)
    count = np.maximum(np.searchsorted(key, own_key + source + 2 * scale) - low, 0)
    at = np.repeat(source, count)
    partner = placed[np.arange(len(at)) - np.repeat(np.cumsum(count) - count - low, count)]
    return at, partner - at


def find_runs(texts: list[np.ndarray], least: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """All maximal runs of several texts, given as arrays of word hashes.

    Returns the text of each run and its ``start, length, period``, by text, start
    and period.  A run is at least ``least`` words and twice its smallest period long.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    size = np.array([len(texts[i]) for i in order], dtype=np.int64)
    first = np.cumsum(size + 1) - size - 1
    # A value of its own ends each text, so that no run goes on into the next one.
    ends = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
    words = np.concatenate([part for i, end in zip(order, ends) for part in (texts[i], end[None])] or [ends])
    found = [np.empty((3, 0), dtype=np.int64), *_short_runs(words, least)]
    tight = np.concatenate([run[:, run[2] <= GRAM // 2] for run in found], axis=1)
    tight = tight[:, np.argsort(tight[0], kind="stable")]

    scale, extend, grams, minima = SHORT, None, words, None
    while (taking := int((size >= 2 * scale).sum())):
        length = int(first[taking - 1] + size[taking - 1])
        if extend is None:
            words = words[:length]
            extend = _Extension(words)
            for width in (1, 2, 4):
                grams = grams[:-width] * powers(BASE, width)[-1] + grams[width:]
            grams = mix(grams)
            minima, window = np.arange(len(grams)), 1
        minima = minima[: length - GRAM + 1 - (window - 1)]
        while window < scale // 4:
            ahead, minima = minima[window:], minima[:-window]
            minima = np.where(grams[ahead] < grams[minima], ahead, minima)
            window *= 2
        at, lag = _seeds(grams, minima, scale, tight)
        for part in range(0, len(at), SEEDS_AT_ONCE):
            run = extend(at[part : part + SEEDS_AT_ONCE], lag[part : part + SEEDS_AT_ONCE])
            found.append(np.unique(run[:, run[1] - run[0] >= np.maximum(least, 2 * run[2])], axis=1))
        scale *= 2

    begin, end, period = np.concatenate(found, axis=1)
    by_span = np.lexsort((period, end, begin))
    begin, end, period = begin[by_span], end[by_span], period[by_span]
    # A stretch found at several lags has the smallest one as its period.
    fresh = np.concatenate([[True], (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])])[: len(begin)]
    begin, end, period = begin[fresh], end[fresh], period[fresh]
    text = np.searchsorted(first, begin, side="right") - 1
    runs, text = np.stack([begin - first[text], end - begin, period]), np.array(order, dtype=np.int64)[text]
    by_text = np.lexsort((period, runs[0], text))
    return text[by_text], runs[:, by_text]


def collapse_runs(docs: DataFrame, least: int = 12, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` of every row of ``docs``; other columns are ignored.

    ``runs`` lists the ``start`` (word number from 0), ``length`` and ``period`` of
    every maximal run of at least ``least`` words that holds its smallest period
    twice or more.  ``collapsed`` is the text without the repeats: words that a run
    covers after its first period are dropped, the others joined by one space.
    Null and blank texts have no runs and an empty result.
    """
    kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "text", BYTES_AT_ONCE):
                words = HashedWords(part["text"].to_pylist())
                owner, (start, length, period) = find_runs(
                    [words.hashes[a:b] for a, b in zip(words.first, words.last)], least)
                at = words.first[owner] + start
                n = len(words.hashes) + 1
                covered = np.cumsum(np.bincount(at + period, minlength=n) - np.bincount(at + length, minlength=n))[:-1] > 0
                spans = pa.StructArray.from_arrays([pa.array(a) for a in (start, length, period)], fields=list(kind))
                offsets = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), spans), pa.array(words.joined(~covered), pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
