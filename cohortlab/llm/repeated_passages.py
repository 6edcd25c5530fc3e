"""Removal of passages that an earlier document already holds, word for word.

Every ``window`` words in a row are an edge of a De Bruijn graph, between the
nodes of one word less.  A text is a path through this graph, and most of it
never branches.  So the edges of a text are joined into pieces: neighbouring
edges with the same anchor, the smallest hash of a few words inside an edge.
Equal edges have equal anchors, wherever they stand.  An anchor with a single
piece is a stretch without a branch, and one row stands for all its edges; only
where an anchor has several pieces, at the ends of copied passages and around
changed words, are pieces taken apart into edges.  The places of pieces and edges
in their documents then tell which words an earlier document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.hashed_words import BASE, HashedWords, mix, powers, text_parts
from cohortlab.session import output_dir

#: Words of an anchor.
ANCHOR = 10
#: Text handled at once, which bounds a task's memory.
BYTES_AT_ONCE = 3_000_000
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class _Stretches:
    """Hashes of any stretches of words, the same wherever they stand."""

    def __init__(self, words: np.ndarray):
        self.back = powers(_INVERSE, len(words))
        self.total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * powers(BASE, len(words))[:-1])])

    def __call__(self, begin: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.total[begin + size] - self.total[begin]) * self.back[begin] + np.uint64(7) * np.asarray(size, dtype=np.uint64))


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def text_pieces(words: HashedWords, window: int) -> tuple[np.ndarray, ...]:
    """``text, begin, edges, anchor, path`` of the pieces of several texts; ``begin`` counts words over all texts."""
    owner = np.repeat(np.arange(len(words.first)), words.last - words.first)
    if len(owner) < window:
        return tuple(np.empty(0, dtype=t) for t in (int, int, int, np.uint64, np.uint64))
    stretch = _Stretches(words.hashes)
    anchor = _least_within(stretch(np.arange(len(owner) - ANCHOR + 1), ANCHOR), window - ANCHOR + 1)
    whole = np.flatnonzero(owner[: len(anchor)] == owner[window - 1 :])
    cut = np.flatnonzero((np.diff(whole, prepend=-2) > 1) | (np.diff(anchor[whole], prepend=np.uint64(0)) != 0))
    begin, edges = whole[cut], np.diff(np.append(cut, len(whole)))
    return owner[begin], begin, edges, anchor[begin], stretch(begin, edges + window - 1)


def _piece_table(docs: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "text", BYTES_AT_ONCE):
                words = HashedWords(part["text"].to_pylist())
                text, begin, edges, anchor, path = text_pieces(words, window)
                rows = part.select(["doc_id", "version"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(path.view(np.int64)), *rows.columns,
                     pa.array(begin - words.first[text], pa.int32()), pa.array(edges, pa.int32())],
                    names=["anchor", "path", "doc_id", "version", "start", "edges"])

    return docs.mapInArrow(cut, "anchor long, path long, doc_id long, version int, start int, edges int")


def _edge_table(docs: DataFrame, window: int) -> DataFrame:
    """``edge, doc_id, version, start`` of each edge in the pieces that the column ``spans`` lists."""

    def open_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "text", BYTES_AT_ONCE):
                words = HashedWords(part["text"].to_pylist())
                text, start, edges = _spans(part["spans"])
                piece = np.repeat(np.arange(len(text)), edges)
                at = start[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(edges) - edges, edges)
                edge = _Stretches(words.hashes)(words.first[text[piece]] + at, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(edge.view(np.int64)), *part.select(["doc_id", "version"]).take(pa.array(text[piece])).columns,
                     pa.array(at, pa.int32())], names=["edge", "doc_id", "version", "start"])

    return docs.mapInArrow(open_pieces, "edge long, doc_id long, version int, start int")


def _spans(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, first number and second number of every entry of a column of lists."""
    flat = column.flatten()
    return tuple(np.asarray(a, dtype=np.int64) for a in (pc.list_parent_indices(column), flat.field(0), flat.field(1)))


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    listed = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return docs.join(listed, ["doc_id", "version"], how)


def remove_repeated_passages(docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every row of ``docs``; other columns are ignored.

    A word is removed if it lies in ``window`` consecutive words that also stand,
    in the same order, in a document with a smaller id.  Passages are judged on the
    input, not on what is left of it.  ``kept`` holds the other words, joined by one
    space.  Null and blank texts have no words; nothing is removed from rows without
    an id, and rows with the same id never remove each other's words.
    """
    if window < 2 * ANCHOR:
        raise ValueError(f"a window needs at least {2 * ANCHOR} words")
    spark, folder = docs.sparkSession, output_dir(docs.sparkSession, "passages")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       (F.crc32(F.coalesce(F.col(text), F.lit(""))) % (1 << 31)).cast("int").alias("version"))
    _piece_table(docs.where("doc_id is not null"), window).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    # Later holders repeat a piece from end to end; in the first one, other pieces of the anchor may hold some of its edges.
    paths = pieces.groupBy("anchor", "path").agg(F.min("doc_id").alias("first"))
    branches = paths.groupBy("anchor").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    copied = F.col("doc_id") > F.col("first")
    pieces.join(paths, ["anchor", "path"]).join(branches, "anchor", "left").where(copied | F.col("low").isNotNull()).select(
        "doc_id", "version", "start", F.col("edges").alias("size"), copied.alias("copied")).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    branching, whole = judged.where("not copied").drop("copied"), judged.where("copied").select(
        "doc_id", "version", "start", (F.col("size") + window - 1).alias("size"))

    _edge_table(_with_spans(docs, branching, "inner"), window).write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    earliest = edges.groupBy("edge").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    met = edges.join(earliest, "edge").where("doc_id > low").select("doc_id", "version", "start", F.lit(window).alias("size"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "text", BYTES_AT_ONCE):
                words = HashedWords(part["text"].to_pylist())
                row, start, size = _spans(part["spans"])
                at, n = words.first[row] + start, len(words.hashes) + 1
                covered = np.cumsum(np.bincount(at, minlength=n) - np.bincount(at + size, minlength=n)) > 0
                before = np.concatenate([[0], np.cumsum(covered[:-1])])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words.last - words.first), pa.array(before[words.last] - before[words.first]),
                     pa.array(words.joined(~covered[:-1]), pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return _with_spans(docs, whole.union(met), "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")
