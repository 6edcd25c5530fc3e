"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random sign flips and fast Hadamard transforms; the
largest coordinate, with its sign, is its hash.  Two hashes make a bucket, and a
vector also enters the bucket of its closest runner-up, so that near vectors
meet in at least one of several tables.  Vectors that meet are compared exactly.
A pair counts only in the first bucket that both are in, so links are counted
without a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.grouping import whole_groups
from cohortlab.session import checkpoint

#: Rows of a bucket that one task compares with as many others.
TILE = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, half = x.shape[1], 1
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        half *= 2
    return x


def bucket_codes(vectors: np.ndarray, tables: int, hashes: int, seed: int) -> np.ndarray:
    """Two buckets per table for each row: of its hashes, and with the least certain hash replaced by its runner-up."""
    rows, dims = vectors.shape
    width = 1 << max(1, (dims - 1).bit_length())
    padded = np.zeros((rows, width))
    padded[:, :dims] = vectors
    random, every, out = np.random.default_rng([seed, dims]), np.arange(rows), []
    for table in range(tables):
        first, second, gaps = [], [], []
        for _ in range(hashes):
            turned = padded
            for flips in random.choice([-1.0, 1.0], (3, width)):
                turned = hadamard(turned * flips)
            size = np.abs(turned)
            top = np.argpartition(-size, 1, axis=1)[:, :2]
            top = np.where(size[every, top[:, 0]] >= size[every, top[:, 1]], top.T, top.T[::-1])
            for place, codes in zip(top, (first, second)):
                codes.append(place * 2 + (turned[every, place] > 0))
            gaps.append((size[every, top[0]] - size[every, top[1]]) / size[every, top[0]])
        weakest = np.argmin(gaps, axis=0)
        for codes in (first, [np.where(weakest == i, s, f) for i, (f, s) in enumerate(zip(first, second))]):
            code = np.full(rows, table, dtype=np.int64)
            for part in codes:
                code = code * (2 * width) + part
            out.append(code)
    return np.stack(out, axis=1)


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest bucket that the rows of ``a`` and ``b`` have in common."""
    best = np.full(len(a), np.iinfo(np.int64).max)
    for i in range(0, a.shape[1], 2):
        for x in (a[:, i], a[:, i + 1]):
            for y in (b[:, i], b[:, i + 1]):
                best = np.where(x == y, np.minimum(best, x), best)
    return best


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``n`` positions reaches over the links (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links_of_tile(tile: pd.DataFrame, threshold: float, dtype: str) -> pd.DataFrame | None:
    """Links among the rows of one tile: number per vector, and the smallest vector reached inside the tile."""
    tile = tile.sort_values("cls")
    unit = np.frombuffer(b"".join(tile["vector"]), dtype=dtype).reshape(len(tile), -1).astype(np.float64)
    unit = unit / np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
    block, home, away = tile["block"].to_numpy(), tile["low"].iat[0], tile["high"].iat[0]
    if home != away:  # pairs inside one block are compared in that block's own tile
        a, b = a[block[a] != block[b]], b[block[a] != block[b]]
    if not len(a):
        return None
    codes = np.array(tile["codes"].to_list())
    first = _first_shared(codes[a], codes[b]) == tile["bucket"].iat[0]
    a, b = a[first], b[first]
    copies, cls = tile["copies"].to_numpy(), tile["cls"].to_numpy()
    n = np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    linked = n > 0
    return pd.DataFrame({"cls": cls[linked], "n": n[linked].astype(np.int64), "root": cls[_roots(len(tile), a, b)][linked]})


def link_vectors(vectors: DataFrame, threshold: float = 0.95, tables: int = 8, hashes: int = 2, seed: int = 11,
                 vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row; other columns are ignored.

    ``n_links`` counts the other vectors at a cosine of at least ``threshold``,
    equal vectors included; ``component_id`` is the smallest id reachable by
    links, and that vector is ``kept``.  Null, empty and all-zero vectors, those
    with a null or non-finite component, and vectors of different length link
    with nothing.  With the defaults about one pair in 10,000 at exactly the
    threshold is missed, and fewer above it.  Use more ``hashes`` per bucket, and
    more tables, for more than some hundred million vectors.
    """
    kind = "<f4" if "float" in dict(vectors.dtypes)[embedding] else "<f8"
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector"))
    finite = lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    equal = checkpoint(rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("cls"), F.count("*").alias("copies")))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].str.len()):
                codes = bucket_codes(np.array(same["vector"].to_list(), dtype=np.float64), tables, hashes, seed)
                width = same["vector"].str.len().iat[0]
                yield same[["cls", "copies"]].assign(vector=[np.asarray(v, dtype=kind).tobytes() for v in same["vector"]],
                                                     dims=width, codes=list(codes))

    dealt = equal.mapInPandas(deal, "cls long, copies long, vector binary, dims int, codes array<long>")
    placed = checkpoint(dealt)
    member = placed.select("cls", "dims", F.explode(F.array_distinct("codes")).alias("bucket"))
    sizes = member.groupBy("dims", "bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "dims", "bucket", F.ceil(F.col("n") / TILE).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("cls"), F.col("blocks")).cast("int").alias("block")
    tiles = member.join(sizes, ["dims", "bucket"]).select("*", block).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "cls", "dims", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    tile = F.xxhash64("dims", "bucket", "low", "high").alias("tile")
    full = tiles.join(placed.drop("dims"), "cls").select("*", tile)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, "tile"):
            found = [_links_of_tile(group, threshold, kind) for _, group in batch.groupby(
                ["dims", "bucket", "low", "high"], sort=False) if len(group) > 1]
            if found := [f for f in found if f is not None]:
                yield pd.concat(found)

    links = checkpoint(full.repartition("tile").sortWithinPartitions("tile").mapInPandas(compare, "cls long, n long, root long"))
    components = connected_components(links, "cls", "root").withColumnRenamed("id", "cls")
    counts = equal.join(links.groupBy("cls").agg(F.sum("n").alias("n")), "cls", "left").join(components, "cls", "left")
    result = rows.join(counts.where("vector is not null").select(
        "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component_id", "cls").alias("c")),
        "vector", "left")
    component = F.coalesce("c", "vec_id")
    return result.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
